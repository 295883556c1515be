"""Stream monitoring metrics: volume per tick, arrival delays and hot posts. Events are not deduplicated.

``events`` has ``event_type``, ``created_at`` and, for delay metrics, ``arrived_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_micros,
    unix_seconds,
)

from threadpulse.functions.time import TimeGrid, created_ts, utc_day
from threadpulse.operators.relational import with_preceding_max

DELAY_BOUNDS = (0, 60, 300, 900, 3600, 43200)
DELAY_PER_MILLES = (500, 900, 990, 999)


def traffic_per_tick(events: DataFrame, ticks: TimeGrid) -> DataFrame:
    """Count the events that become visible at each tick, with a running total, per event type."""
    ts = created_ts()
    per_tick = events.groupBy("event_type", ticks.after(ts).alias("tick_ts")).agg(
        count("*").alias("n_events"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    # Each window partition has only one row per tick, regardless of event volume.
    return per_tick.withColumn(
        "n_so_far",
        F.sum("n_events").over(Window.partitionBy("event_type").orderBy("tick_ts")),
    )


def delay_bound_sweep(
    events: DataFrame, bounds: Sequence[int] = DELAY_BOUNDS
) -> DataFrame:
    """Count the late events that would be dropped for each watermark delay in ``bounds`` (seconds)."""
    counts = events.groupBy("event_type", "arrived_at", created_ts().alias("ts")).agg(
        count("*").alias("n")
    )
    with_max_ts = with_preceding_max(
        counts,
        "newest",
        col("ts"),
        keys=["event_type"],
        order=unix_micros("arrived_at"),
    )
    loss_sql = ", ".join(
        f"struct({bound}L AS bound_s, sum(IF(lag > {bound}, n, 0)) AS n_lost)"
        for bound in bounds
    )
    return (
        with_max_ts.withColumn("lag", expr("greatest(newest - ts, 0)"))
        .groupBy("event_type")
        .agg(
            F.sum("n").alias("n_events"),
            F.max("lag").alias("max_lag_s"),
            expr(f"array({loss_sql}) AS losses"),
        )
        .select("*", inline("losses"))
        .select("event_type", "bound_s", "n_events", "n_lost", "max_lag_s")
    )


def delay_quantiles(
    events: DataFrame,
    per_milles: Sequence[int] = DELAY_PER_MILLES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily arrival delay quantiles from mergeable sketches, with relative rank error <= ``1 / accuracy``."""
    delay = unix_seconds("arrived_at") - created_ts()
    quantiles = percentile_approx(
        delay, [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    return (
        events.groupBy("event_type", utc_day(created_ts()).alias("event_day"))
        .agg(count("*").alias("n_events"), quantiles.alias("delays"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(per_milles)), "delays")).alias(
                "per_mille", "delay_s"
            ),
        )
        .select("event_type", "event_day", "per_mille", "n_events", "delay_s")
    )


def heavy_hitter_posts(likes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find posts that receive at least ``min_share`` of a day's likes, using a daily frequent-items sketch.

    Only sketches are shuffled, not per-post counts. They are sized to keep the error below 25% of ``min_share``,
    so a threshold of 75% includes every post that reaches ``min_share`` and none below half of it.
    """
    k = int(2 / min_share) + 1
    max_items_tracked = int(20 / min_share)
    return (
        likes.groupBy(utc_day(created_ts()).alias("event_day"))
        .agg(
            count("*").alias("day_likes"),
            expr(f"approx_top_k(post_id, {k}, {max_items_tracked}) AS frequent"),
        )
        .select(
            "event_day", inline("frequent").alias("post_id", "est_likes"), "day_likes"
        )
        .where(col("est_likes") >= col("day_likes") * (0.75 * min_share))
    )
