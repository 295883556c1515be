import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tests.support import assert_rows_equal, to_multiset
from threadpulse.operators import relational
from threadpulse.operators.graph import adjacency_pages
from threadpulse.operators.relational import (
    keep_last,
    lookup,
    with_preceding_max,
    with_row_number,
    prefilter,
    top_k,
)
from threadpulse.storage.scratch import create_literal_df


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


@pytest.fixture
def skewed():
    rng = random.Random(3)
    return [
        (
            n,
            rng.choice("aaaabc"),
            rng.randrange(-60, 60),
            rng.choice([None, *range(500)]),
        )
        for n in range(600)
    ]


def test_keep_last_preserves_nulls_in_latest_row(spark):
    df = create_literal_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 3, "x")],
        "id int, line int, name string",
    )
    assert_rows_equal(
        keep_last(df, "id", ["line"], count_as="n"), [(1, 2, None, 2), (2, 3, "x", 1)]
    )


@pytest.mark.parametrize("block_bits", [0, 3, 20, None])
def test_with_preceding_max_spans_blocks_and_excludes_ties(
    spark, skewed, configure, block_bits
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = create_literal_df(spark, skewed, "n int, key string, at bigint, value bigint")
    actual = with_preceding_max(
        df, "best", col("value"), keys=["key"], order=col("at"), block_bits=block_bits
    )
    expected = [
        (
            n,
            max(
                (v for _, k, a, v in skewed if k == key and a < at and v is not None),
                default=None,
            ),
        )
        for n, key, at, _ in skewed
    ]
    assert_rows_equal(actual.select("n", "best"), expected)


def test_with_row_number_is_consecutive_across_partitions(spark, skewed, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    df = create_literal_df(spark, skewed, "n int, key string, at bigint, value bigint")
    expected = [
        (n, sum(k == key and (a, m) <= (at, n) for m, k, a, _ in skewed))
        for n, key, at, _ in skewed
    ]
    assert_rows_equal(
        with_row_number(df, "place", keys=["key"], order=["at", "n"]).select(
            "n", "place"
        ),
        expected,
    )


def test_adjacency_pages_fills_pages_in_order_for_hot_key(spark):
    edges = spark.range(25).selectExpr(
        "IF(id < 23, 1, 2) AS key", "id * 7 % 25 AS item"
    )
    hot_items = sorted(n * 7 % 25 for n in range(23))
    expected = [
        (1, 1, tuple(hot_items[:10])),
        (1, 2, tuple(hot_items[10:20])),
        (1, 3, tuple(hot_items[20:])),
        (2, 1, (11, 18)),
    ]
    assert_rows_equal(
        adjacency_pages(edges, "key", "item", "items", page_size=10), expected
    )


def test_prefilter_keeps_all_matching_rows_without_shuffling_them(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    filtered = prefilter(spark.range(100_000), spark.range(0, 100_000, 50), "id")
    assert set(range(0, 100_000, 50)) <= {row_id for (row_id,) in to_multiset(filtered)}
    assert filtered.count() < 2500
    assert "BroadcastHashJoin" in get_executed_plan(filtered, capsys)


def test_anti_join_keys_is_exact_despite_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BITMAP_WORDS", 2)
    assert_rows_equal(
        relational.anti_join_keys(spark.range(300), spark.range(200), "id"),
        spark.range(200, 300),
    )


def test_lookup_uses_skew_join_between_aggregations(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 0L, id % 1000) AS key")
    lookup_table = (
        spark.range(2000)
        .groupBy(expr("id % 1000 AS key"))
        .agg(F.max("id").alias("value"))
    )
    totals = (
        lookup(facts, lookup_table, "key")
        .groupBy("key")
        .agg(F.sum(col("id") * col("value")))
    )
    assert "skew=true" in get_executed_plan(totals, capsys)


def test_top_k_applies_group_limit_before_shuffle(spark, capsys):
    actual = top_k(
        spark.range(1000).selectExpr("id", "id % 2 AS key"), ["key"], [desc("id")], 2
    )
    assert_rows_equal(actual, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert (
        "Partial"
        in get_executed_plan(actual, capsys)
        .rpartition("WindowGroupLimit")[2]
        .partition("\n")[0]
    )
