import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from threadpulse.llm import queries
from threadpulse.llm.crc_features import (
    MAX_COLUMNS,
    CHUNK_BYTES,
    crc32_of_spans,
    hash_features,
    hash_features_chunked,
)
from threadpulse.llm.importance import (
    FEATURES_PER_BATCH,
    filter_resampled,
    importance_resample,
)


def features(text, n_buckets=10_000):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )
    return [
        zlib.crc32(ngram.encode()) % n_buckets
        for ngram in (*tokens, *map(" ".join, pairwise(tokens)))
    ]


def brute_force(rows, targets, n_buckets=10_000):
    source_features = [features(text, n_buckets) for _, text in rows]
    source_counts, target_counts = (
        Counter(b for doc in corpus for b in doc)
        for corpus in (source_features, [features(x, n_buckets) for x in targets])
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    scored = []
    for (doc_id, _), buckets in zip(rows, source_features):
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * source_total
                    / ((source_counts[b] + 1) * target_total)
                )
            )
            for b in buckets
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        scored.append(
            [
                doc_id,
                len(log_ratios),
                weight,
                weight
                + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32))),
            ]
        )
    eligible = sorted(
        (row for row in scored if row[1] >= 39),
        key=lambda row: (-row[3], row[0] is None, row[0] or 0),
    )
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row.append(rank)
    return [(*row, None)[:5] for row in scored]


def test_crc32_of_spans_matches_zlib_for_all_lengths():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 2000, np.uint8)
    lengths = rng.integers(1, MAX_COLUMNS + 40, 3000)
    starts = rng.integers(0, len(data) - lengths + 1)
    expected = [
        zlib.crc32(data[start : start + length].tobytes())
        for start, length in zip(starts, lengths)
    ]
    assert crc32_of_spans(data, starts, lengths).tolist() == expected


@given(
    st.lists(
        st.text("aZ9 _`{\n\x00\x7fÉ 😀", max_size=12) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_hash_features_matches_reference_regardless_of_adjacent_texts(texts):
    buckets, offsets = hash_features(pa.array(["cut off", *texts]).slice(1), 2**31)
    actual = [sorted(buckets[start:stop]) for start, stop in pairwise(offsets)]
    assert actual == [sorted(features(text, 2**31)) for text in texts]


@given(
    st.lists(
        st.text("aZ9 _`{\n\x00\x7fÉ😀", max_size=40) | st.text(), min_size=1, max_size=6
    ),
    st.integers(1, 12),
)
def test_chunked_features_match_unchunked(texts, chunk_bytes):
    column = pa.array(["cut off", *texts]).slice(1)
    chunked = hash_features_chunked(column, 2**31, np.dtype(np.uint32), chunk_bytes)
    unchunked = hash_features(column, 2**31)
    assert [part.tolist() for part in chunked] == [part.tolist() for part in unchunked]


def test_hashing_long_text_has_bounded_memory_overhead():
    texts = pa.array([(prose("long", 1000) + " ") * 5000])
    tracemalloc.start()
    try:
        result = hash_features_chunked(texts, 10_000, np.dtype(np.uint16))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result.offsets.tolist() == [0, 2 * 5_000_000 - 1]
    assert peak < 2 * result.buckets.nbytes + 30 * CHUNK_BYTES


def test_multi_chunk_text_weight_matches_brute_force(spark):
    rows = [
        (1, prose(1, 30)),
        (2, (prose(2, 1000) + " ") * (FEATURES_PER_BATCH // 2000 + 5)),
        (3, prose(3, 30)),
        (4, ""),
    ]
    result_df = importance_resample(
        documents(spark, rows).coalesce(1), documents(spark, [(0, prose(2))]), seed=7
    )
    assert_rows_equal(result_df, brute_force(rows, [prose(2)]))


@pytest.mark.parametrize(
    ("n_targets", "n_buckets"), [(3, 10_000), (0, 200), (3, 100_000)]
)
def test_resampling_matches_brute_force(spark, configure, n_targets, n_buckets):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (doc_id, prose(doc_id % 90, 12 + doc_id % 30)) for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    targets = [None, prose(1), prose(2)][:n_targets]
    target_df = add_conflicting_columns(documents(spark, list(enumerate(targets))))
    result_df = importance_resample(
        add_conflicting_columns(documents(spark, rows)),
        target_df,
        seed=7,
        n_buckets=n_buckets,
    )
    assert_rows_equal(result_df, brute_force(rows, targets, n_buckets))


def test_score_ties_are_broken_by_lowest_id(spark):
    rows = [(doc_id, prose("same", 20)) for doc_id in range(800)]
    expected = brute_force(rows, [])
    assert len({row[3] for row in expected if row[4]}) < 200
    assert_rows_equal(
        importance_resample(documents(spark, rows), documents(spark, []), seed=7),
        expected,
    )


def test_resampling_favors_target_distribution(spark):
    off_target_translation = str.maketrans("ai", "yw")
    rows = [
        (
            doc_id,
            prose(doc_id, 300).translate(off_target_translation if doc_id % 4 else {}),
        )
        for doc_id in range(400)
    ]
    result_df = importance_resample(
        documents(spark, rows),
        documents(spark, [(0, prose("target", 100_000))]),
        n_buckets=10**6,
    )
    assert (
        result_df.where("rank IS NOT NULL")
        .selectExpr("avg(int(doc_id % 4 = 0))")
        .first()[0]
        > 0.3
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    ]
    targets = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"].to_pylist()
    assert_rows_equal(
        queries.resampled_documents(spark, sample_folder), brute_force(rows, targets)
    )


@pytest.mark.parametrize(
    ("rows", "percent"),
    [
        ([*EDGE_CASE_ROWS, *((n, prose(n, 15 + n)) for n in range(40))], 25),
        (EDGE_CASE_ROWS, 100),
        ([(1, prose(1))] * 10, 35),
        ([], 25),
    ],
    ids=["a part", "all", "the draw ends among copies", "empty"],
)
def test_filter_resampled_returns_sampled_rows_with_all_columns(spark, rows, percent):
    input_df = add_conflicting_columns(documents(spark, rows))
    target_df = documents(spark, [(0, prose(3))])
    filtered_df = filter_resampled(input_df, target_df, percent)
    assert_columns_preserved(filtered_df, input_df)
    sampled_df = (
        importance_resample(input_df, target_df, percent)
        .where("rank IS NOT NULL")
        .select("doc_id", "n_features")
    )
    assert_rows_equal(
        sampled_df,
        [(row.doc_id, len(features(row.text))) for row in filtered_df.collect()],
    )
