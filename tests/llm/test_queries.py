"""Test the predefined corpus queries and the pipeline on sample, adversarial and empty tables."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, run_duckdb_query
from threadpulse.llm import queries, queries_sql
from threadpulse.llm.tokenizing import tokenizer_path
from threadpulse.storage.scratch import create_literal_df, materialize

EXPECTED_SCHEMAS = {
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string,",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.lm_scores: "doc_id:bigint,n_tokens:bigint,target_loss:double,background_loss:double,score:double",
    queries.near_duplicates: "doc_id:bigint,class_id:bigint,class_size:bigint,keep:boolean",
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.packed_sequences: "piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.deduplicated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.contamination: "doc_id:bigint,contaminated:boolean,",
    queries.quality_verdicts: "doc_id:bigint,keep:boolean,quality:double,",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.resampled_documents: "doc_id:bigint,n_features:bigint,weight:bigint,score:bigint,rank:bigint",
    queries.embedding_clusters: "cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,centroid_sha256:",
    corpus_pipeline.run: "doc_id:bigint,piece:int,",
}


@pytest.fixture(scope="module")
def empty_corpus(sample_folder, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_folder}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert EXPECTED_SCHEMAS[query] in result_df.schema.simpleString()
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.deduplicated_lines, queries.contamination]
)
def test_native_query_plans_avoid_python_udfs_and_cartesian_joins(
    spark, sample_folder, monkeypatch, capsys, query
):
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    query(spark, sample_folder).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plans
    )


def test_line_digests_match_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(sample_folder, queries_sql.DEDUPLICATED_LINES_SQL)
    assert any(expected["n_dropped"].to_pylist())
    assert_rows_equal(queries.deduplicated_lines(spark, sample_folder), expected)


def test_sample_token_counts_match_reference_tokenizer(spark, sample_folder):
    reference_tokenizer = Tokenizer.from_file(
        tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    expected = []
    for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        n_tokens = len(
            reference_tokenizer.encode(row["text"], add_special_tokens=False)
        )
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 2048)
        )
    assert_rows_equal(queries.token_counts(spark, sample_folder), expected)


def test_sample_packing_efficiency_exceeds_99_percent(spark, sample_folder):
    packed_df = queries.packed_sequences(spark, sample_folder)
    assert (
        packed_df.selectExpr(
            "sum(length) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.99
    )


def test_secret_spans_are_listed_and_hashed(spark, tmp_path):
    # Both keys are synthetic test data.
    text = f"é token='{'0f' * 16}' u8Xq2LmZ7pR4vK9sTb3NcW5e"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "assign:2:41,hex:9:41"
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in (pattern_spans, "")
    ]
    expected = [
        (1, 1, 0, 1, digests[0], f"{pattern_spans},random:43:67"),
        (2, 0, 0, 0, digests[1], ""),
    ]
    assert_rows_equal(queries.secret_spans(spark, str(tmp_path)), expected)


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("planted-corpus")
    footer = prose("footer", 12)
    benchmark_text = prose("item", 24)
    rows = [(doc_id, f"{prose(doc_id, 240)}\n{footer}") for doc_id in range(40)]
    rows += [
        (doc_id, "!! ".join(words(doc_id, 90)).upper()) for doc_id in range(100, 120)
    ]
    rows += [
        (200, prose(0, 240)),
        (201, prose(1, 240) + " Fine."),
        (300, f"{prose(300)} {benchmark_text}"),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [
        (doc_id, int(doc_id < 100)) for doc_id in (*range(10, 40), *range(105, 120))
    ]
    tables = {
        "documents": add_conflicting_columns(documents(spark, rows)),
        "labels": create_literal_df(spark, label_rows, "doc_id bigint, quality int"),
        "benchmark": create_literal_df(
            spark, [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_its_injected_defects(spark, planted_corpus):
    input_df = docs_df = queries.read_table(spark, planted_corpus, "documents")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted_corpus))
        assert_columns_preserved(docs_df, input_df)
        texts_by_stage[name] = dict(
            docs_df.where("doc_id BETWEEN 0 AND 300").select("doc_id", "text").collect()
        )
    assert (
        set(texts_by_stage["quality"])
        == set(texts_by_stage["line_dedup"])
        == {*range(40), 200, 201, 300}
    )
    assert [
        doc_id
        for doc_id in range(40)
        if texts_by_stage["line_dedup"][doc_id] != prose(doc_id, 240)
    ] == [39]
    assert set(texts_by_stage["near_dedup"]) == {*range(40), 300}
    assert set(texts_by_stage["decontamination"]) == set(range(40))
    assert_rows_equal(
        corpus_pipeline.run(spark, planted_corpus), queries.pack_documents(docs_df)
    )


def test_line_digests_match_reference_sql_for_edge_case_rows(spark, planted_corpus):
    expected = run_duckdb_query(planted_corpus, queries_sql.DEDUPLICATED_LINES_SQL)
    assert_rows_equal(queries.deduplicated_lines(spark, planted_corpus), expected)
