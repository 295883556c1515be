"""Test shard watermarks, the global frontier and arrival delays against fixed examples and a sequential replay."""

import random

import pytest

from tests.support import assert_rows_equal, epoch_to_datetime
from threadpulse.operators import clocks, traffic
from threadpulse.storage.scratch import create_literal_df

WATERMARK_SCHEMA = (
    "msg_id bigint, topic string, shard int, arrived_at timestamp, mark_ts bigint"
)


def marks(spark, rows):
    """Build a watermark DataFrame from (message ID, shard, arrival time, watermark) tuples."""
    return create_literal_df(
        spark,
        [
            (msg_id, "posts", shard, epoch_to_datetime(arrival), ts)
            for msg_id, shard, arrival, ts in rows
        ],
        WATERMARK_SCHEMA,
    )


def test_stale_watermark_does_not_regress_shard_clock(spark):
    later_block_msg_id = 5 << clocks.MESSAGE_BLOCK_BITS
    result_df = clocks.shard_clocks(
        marks(
            spark,
            [(1, 0, 0, 10), (2, 0, 0, 10), (3, 1, 0, 4), (later_block_msg_id, 0, 0, 9)],
        )
    )
    expected = [
        (1, 10, False),
        (2, 10, False),
        (3, 4, False),
        (later_block_msg_id, 10, True),
    ]
    assert_rows_equal(result_df.select("msg_id", "clock_ts", "stale"), expected)


def test_advancing_watermark_releases_shard_events_in_event_time_order(spark):
    rows = [
        (1, 0, 1),
        (2, 0, 7),
        (3, 0, 3),
        (5, 0, 11),
        (6, 0, 13),
        (8, 0, 12),
        (10, 0, 2),
        (0, 1, 5),
    ]
    events_df = create_literal_df(
        spark, rows, "msg_id bigint, shard int, ts bigint"
    ).selectExpr("*", "'posts' AS topic")
    result_df = clocks.reorder_events(
        events_df, marks(spark, [(4, 0, 0, 10), (7, 0, 0, 9), (9, 0, 0, 15)])
    )
    released_rows = [
        (1, 4, 1),
        (3, 4, 2),
        (7, 4, 3),
        (11, 9, 1),
        (12, 9, 2),
        (13, 9, 3),
    ]
    assert_rows_equal(
        result_df.select("ts", "release_msg_id", "release_no"),
        [*released_rows, (2, None, None), (5, None, None)],
    )


@pytest.mark.parametrize("n_shards", [3, 4])
def test_global_frontier_matches_watermark_replay(spark, n_shards):
    rng = random.Random(2)
    rows = [
        (n, rng.randrange(3), n // 3 * 700, 10 * n + rng.randrange(-90, 90, 10) + 90)
        for n in range(150)
    ]
    first_reached_at = {}
    for now in sorted({arrival for _, _, arrival, _ in rows}):
        shard_watermarks = [
            [
                ts
                for _, row_shard, arrival, ts in rows
                if row_shard == shard and arrival <= now
            ]
            for shard in range(n_shards)
        ]
        if all(shard_watermarks):
            first_reached_at.setdefault(min(map(max, shard_watermarks)), now)
    shards_df = spark.range(n_shards).selectExpr("'posts' AS topic", "int(id) AS shard")
    assert_rows_equal(
        clocks.global_frontier(marks(spark, rows), shards_df),
        [(ts, arrival, arrival - ts) for ts, arrival in first_reached_at.items()],
    )


def test_event_lag_considers_only_strictly_earlier_arrivals(spark):
    timestamps = [(100, 200), (40, 200), (40, 201), (40, 201), (39.9, 202), (500, 203)]
    rows = [
        ("like", epoch_to_datetime(created_at), epoch_to_datetime(arrived_at))
        for created_at, arrived_at in timestamps
    ]
    events_df = create_literal_df(
        spark, rows, "event_type string, created_at timestamp, arrived_at timestamp"
    )
    expected = [("like", 0, 6, 3, 61), ("like", 60, 6, 1, 61), ("like", 61, 6, 0, 61)]
    assert_rows_equal(traffic.delay_bound_sweep(events_df, [0, 60, 61]), expected)


def test_arrival_burst_does_not_cause_partition_skew(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "30",
        }
    )
    arrival_expr = "timestamp_micros(IF(id % 3 = 0, id * 1000, id * 20000000))"
    events_df = spark.range(60_000).selectExpr(
        "'like' AS event_type", f"{arrival_expr} AS arrived_at", "arrived_at created_at"
    )
    sweep_df = traffic.delay_bound_sweep(events_df, [0])
    assert_rows_equal(sweep_df, [("like", 0, 60_000, 0, 0)])
    block_counts_df = (
        spark.read.parquet(*sweep_df.inputFiles()).groupBy("_block").count()
    )
    assert block_counts_df.selectExpr("max(count)").first()[0] < 60_000 / 15
