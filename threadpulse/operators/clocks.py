"""Track the event-time progress of sharded topics from their watermark messages.

``watermarks`` has ``msg_id``, ``topic``, ``shard``, ``arrived_at`` and ``mark_ts``. Traffic may be heavily skewed
toward one shard, so no operator scans a whole shard in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from threadpulse.operators.relational import with_preceding_max, with_row_number, union
from threadpulse.storage.scratch import materialize

SHARD = ("topic", "shard")

# Block sizes for parallel scans: about a million message ids, an hour of arrival time in
# microseconds, and a day and a half of watermark values.
MESSAGE_BLOCK_BITS = 20
ARRIVAL_BLOCK_BITS = 32
VALUE_BLOCK_BITS = 17

_NO_CLOCK = -1
_MAX_LONG = 2**63 - 1


def shard_clocks(watermarks: DataFrame) -> DataFrame:
    """Return each shard's monotonic clock after every watermark, flagging watermarks behind it as ``stale``."""
    with_previous_clock = with_preceding_max(
        watermarks,
        "seen",
        col("mark_ts"),
        keys=SHARD,
        order=col("msg_id"),
        block_bits=MESSAGE_BLOCK_BITS,
    )
    return with_previous_clock.selectExpr(
        "msg_id",
        *SHARD,
        "mark_ts",
        "greatest(seen, mark_ts) AS clock_ts",
        "coalesce(mark_ts < seen, false) AS stale",
    )


def frontier_steps(watermarks: DataFrame, shards: DataFrame) -> DataFrame:
    """Return each value of the minimum clock across ``shards`` (``frontier_ts``) with its ``reached_at`` time.

    A clock value is superseded (``left_at``) when a higher watermark arrives on its shard. The frontier reaches a
    value once all smaller values are superseded, and stays there if some shard supersedes it only later. This needs
    one aggregate per value instead of a scan of all shards at every timestamp.
    """
    arrival_micros = unix_micros("arrived_at")
    advances = (
        with_preceding_max(
            watermarks,
            "clock",
            col("mark_ts"),
            keys=SHARD,
            order=arrival_micros,
            block_bits=ARRIVAL_BLOCK_BITS,
        )
        .where("clock IS NULL OR mark_ts > clock")
        .select("clock", arrival_micros.alias("left_at"))
    )
    final_clocks = (
        union([watermarks.select(*SHARD, "mark_ts"), shards.select(*SHARD)])
        .groupBy(*SHARD)
        .agg(F.max("mark_ts").alias("clock"))
        .select("clock", lit(_MAX_LONG).alias("left_at"))
    )
    clock_values = materialize(
        union([advances, final_clocks])
        .groupBy(coalesce("clock", lit(_NO_CLOCK)).alias("frontier_ts"))
        .agg(F.max("left_at").alias("left_at"))
    )
    frontier_ts = col("frontier_ts")
    return (
        with_preceding_max(
            clock_values,
            "reached_at",
            col("left_at"),
            keys=[],
            order=frontier_ts,
            block_bits=VALUE_BLOCK_BITS,
        )
        .where("reached_at < left_at")
        .select("frontier_ts", timestamp_micros("reached_at").alias("reached_at"))
    )


def global_frontier(watermarks: DataFrame, shards: DataFrame) -> DataFrame:
    """Return the frontier steps in whole seconds, with each step's lag behind arrival time."""
    steps = frontier_steps(watermarks, shards).selectExpr(
        "frontier_ts", "unix_seconds(reached_at) AS reached_ts"
    )
    return steps.withColumn("lag_s", col("reached_ts") - col("frontier_ts"))


def find_late_events(
    events: DataFrame, steps: DataFrame, allowed_lateness: int
) -> DataFrame:
    """Return distinct (``arrived_at``, ``ts``) pairs arriving after the frontier passed ``ts + allowed_lateness``."""
    arrivals = events.select("arrived_at", "ts").distinct()
    timeline = union([arrivals, steps.withColumnRenamed("reached_at", "arrived_at")])
    with_frontier = with_preceding_max(
        timeline, "passed", col("frontier_ts"), keys=[], order=unix_micros("arrived_at")
    )
    return with_frontier.where(col("passed") > col("ts") + allowed_lateness).select(
        "arrived_at", "ts"
    )


def with_frontier_reached_time(
    df: DataFrame, output_column: str, steps: DataFrame, target_ts: Column
) -> DataFrame:
    """Add the time, in epoch seconds, at which the frontier first reached or passed ``target_ts``."""
    # Sort by descending timestamp, with steps first on ties, so a running max of negated times gives the earliest.
    keyed_dfs = [
        df.withColumn("_place", 1 - 2 * target_ts),
        steps.withColumn("_place", -2 * col("frontier_ts")),
    ]
    with_reached_time = with_preceding_max(
        union(keyed_dfs),
        output_column,
        -unix_seconds("reached_at"),
        keys=[],
        order=col("_place"),
    )
    return with_reached_time.where("reached_at IS NULL").select(
        *df.columns, (-col(output_column)).alias(output_column)
    )


def reorder_events(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Buffer events (``msg_id``, shard, ``ts``) until their shard's next non-stale watermark, then emit in time order.

    Adds ``release_msg_id``, the id of that watermark, and ``release_no``, the event's position in the released
    batch. Both are null for events that are still buffered.
    """
    valid_watermarks = (
        shard_clocks(watermarks).where("NOT stale").select("msg_id", *SHARD)
    )
    messages = materialize(
        union([events.select("msg_id", *SHARD, "ts"), valid_watermarks])
    )
    # Bitwise NOT reverses the id order, so the next watermark can be found with a preceding max.
    inverted_id = bitwise_not("msg_id")
    inverted_watermark_id = when(isnull("ts"), inverted_id)
    batches = (
        with_preceding_max(
            messages,
            "next_mark",
            inverted_watermark_id,
            keys=SHARD,
            order=inverted_id,
            block_bits=MESSAGE_BLOCK_BITS,
        )
        .where("ts IS NOT NULL")
        .select(
            "msg_id", *SHARD, "ts", bitwise_not("next_mark").alias("release_msg_id")
        )
    )
    numbered = with_row_number(
        batches, "release_no", keys=[*SHARD, "release_msg_id"], order=["ts", "msg_id"]
    )
    return numbered.withColumn(
        "release_no", expr("nvl2(release_msg_id, release_no, NULL)")
    )
