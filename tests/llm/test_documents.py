import pytest

from tests.support import assert_rows_equal
from threadpulse.llm import documents
from threadpulse.llm.sampling import sample_by_hash
from threadpulse.storage.scratch import create_literal_df


def test_explode_copies_distributes_one_row_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(documents, "COPIES_PER_PAGE", 10)
    counts = [(None, 7, 205), (1, 7, 1), (2, 7, 10)]
    exploded_df = documents.explode_copies(
        create_literal_df(
            spark, counts, "doc_id bigint, text_hash bigint, copies bigint"
        )
    )
    assert_rows_equal(
        exploded_df.select("doc_id", "copy"),
        [(i, copy + 1) for i, _, copies in counts for copy in range(copies)],
    )
    assert (
        exploded_df.where("doc_id IS NULL")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize("size", [1, 300, 50_000])
def test_sample_by_hash_matches_full_sort_and_limit(spark, size):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    assert_rows_equal(
        sample_by_hash(df, 20_000, size, "id"), df.orderBy("hash").limit(size)
    )
