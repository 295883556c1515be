"""Active posts and their running totals at each report time.

A post is active at time T if it has an interaction with ``T - window < ts < T``.

All operators first aggregate interactions to one row per post and tick. This limits skew: even a post with a third
of all likes is reduced to at most one row per tick before the shuffle, and only those rows pass through a per-post
window. Each row is then exploded to the reports for which it is the post's latest state, so the cost is linear in
the input and output sizes, with no range join against report times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
)

from threadpulse.defaults import STATS_WINDOW
from threadpulse.functions.time import TimeGrid, Schedule
from threadpulse.operators.relational import lookup, top_k, union
from threadpulse.storage.scratch import materialize

# 2 ** 14 registers give a standard error of 0.8%; a sketch of a small audience stays small.
AUDIENCE_SKETCH_BITS = 14

TOTALS = ("n_comments", "n_replies", "n_people")


def _post_window() -> WindowSpec:
    return Window.partitionBy("post_id").orderBy("tick")


def _cumulative_window() -> WindowSpec:
    return _post_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def count_kind(kind: str) -> Column:
    return count_if(col("kind") == kind)


def interactions(
    likes: DataFrame, linked_comments: DataFrame, distinct: bool = True
) -> DataFrame:
    """Build the interaction log: ``kind`` (like, comment or reply), post, person, timestamp and comment id.

    ``likes`` has ``post_id``, ``person_id`` and ``ts``. Likes repeated in the same second are deduplicated. Callers
    that never count likes can pass ``distinct=False`` to avoid shuffling the largest table.
    """
    likes = likes.select("post_id", "person_id", "ts")
    return union(
        [
            (likes.distinct() if distinct else likes).selectExpr("'like' AS kind", "*"),
            linked_comments.selectExpr(
                "IF(is_reply, 'reply', 'comment') AS kind",
                "post_id",
                "person_id",
                "ts",
                "comment_id",
            ),
        ]
    )


def post_audience(log: DataFrame) -> DataFrame:
    """Return the first and last interaction time for each post and person."""
    return log.groupBy("post_id", "person_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def steps(log: DataFrame, grid: TimeGrid, **measures: Column) -> DataFrame:
    """Aggregate each post's interactions by the grid time (``tick``) at which they become visible."""
    return log.groupBy("post_id", grid.after(col("ts")).alias("tick")).agg(
        F.max("ts").alias("last_ts"),
        *(expr.alias(name) for name, expr in measures.items()),
    )


def metric_deltas(
    log: DataFrame, first_engagements: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Compute the per-tick increase in each post's comments, replies and distinct users.

    ``first_engagements`` holds each person's ``first_ts`` on a post. Counting people only at their first
    interaction turns a running distinct count into a running sum.
    """
    new_user_events = first_engagements.selectExpr(
        "'newcomer' AS kind", "post_id", "first_ts AS ts"
    )
    return steps(
        union([log.select("kind", "post_id", "ts"), new_user_events]),
        grid,
        n_comments=count_kind("comment"),
        n_replies=count_kind("reply"),
        n_people=count_kind("newcomer"),
    )


def collapse_deltas(deltas: DataFrame) -> DataFrame:
    """Compact each post's deltas into a single row at its latest tick, preserving the totals."""
    totals = [F.sum(name).alias(name) for name in deltas.columns if name in TOTALS]
    return deltas.groupBy("post_id").agg(
        F.max("tick").alias("tick"), F.max("last_ts").alias("last_ts"), *totals
    )


def cumulative_states(deltas: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Convert deltas to states with running sums of ``sum_columns``, valid from ``tick`` until ``next_tick``."""
    running_sums = {
        name: F.sum(name).over(_cumulative_window()) for name in sum_columns
    }
    return deltas.withColumns(
        {**running_sums, "next_tick": lead("tick").over(_post_window())}
    )


def snapshot_at_reports(
    states: DataFrame, schedule: Schedule, window: int, *columns: str
) -> DataFrame:
    """Return one row per report and active post, with the given state columns as of the report time."""
    report_times = schedule.between(
        col("tick"), least(col("next_tick"), col("last_ts") + window)
    )
    return states.select(explode(report_times).alias("report_ts"), "post_id", *columns)


def active_posts(
    log: DataFrame, schedule: Schedule, window: int = STATS_WINDOW
) -> DataFrame:
    """Return the active posts at each report, with their latest interaction time. Expired posts can reactivate."""
    return snapshot_at_reports(
        cumulative_states(steps(log, schedule.grid)), schedule, window, "last_ts"
    )


def active_posts_sticky(
    log: DataFrame, ticks: TimeGrid, schedule: Schedule, window: int = STATS_WINDOW
) -> DataFrame:
    """Like :func:`active_posts`, but expiry is permanent and is checked at each tick before applying new events."""
    expires = col("last_ts") + window <= col("next_tick")
    preceding_window = _post_window().rowsBetween(Window.unboundedPreceding, -1)
    states = cumulative_states(steps(log, ticks)).withColumn(
        "expiries", count_if(expires).over(preceding_window)
    )
    return snapshot_at_reports(
        states.where("expiries = 0"), schedule, window, "last_ts"
    )


def post_counts(
    log: DataFrame, schedule: Schedule, window: int = STATS_WINDOW
) -> DataFrame:
    """Return each active post's cumulative comment and reply counts at each report."""
    deltas = steps(
        log,
        schedule.grid,
        n_comments=count_kind("comment"),
        n_replies=count_kind("reply"),
    )
    return snapshot_at_reports(
        cumulative_states(deltas, ["n_comments", "n_replies"]),
        schedule,
        window,
        "n_comments",
        "n_replies",
    )


def engaged_users(
    log: DataFrame, schedule: Schedule, window: int = STATS_WINDOW
) -> DataFrame:
    """Return each active post's exact cumulative count of distinct users at each report."""
    states = cumulative_states(
        metric_deltas(log, post_audience(log), schedule.grid), ["n_people"]
    )
    return snapshot_at_reports(states, schedule, window, "n_people")


def engaged_users_approx(
    log: DataFrame, schedule: Schedule, window: int = STATS_WINDOW
) -> DataFrame:
    """Approximate :func:`engaged_users` with HyperLogLog sketches, whose size is bounded for any audience."""
    sketches = steps(
        log, schedule.grid, sketch=hll_sketch_agg("person_id", AUDIENCE_SKETCH_BITS)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(_cumulative_window()))
    return snapshot_at_reports(
        cumulative_states(sketches).withColumn("est_people", estimate),
        schedule,
        window,
        "est_people",
    )


def post_stats(
    states: DataFrame, counts: Schedule, engaged: Schedule, window: int = STATS_WINDOW
) -> dict[str, DataFrame]:
    """Build the ``counts`` and ``engaged`` reports, keyed by name, from per-tick states with all ``TOTALS``."""
    return {
        "counts": snapshot_at_reports(
            states, counts, window, "n_comments", "n_replies"
        ),
        "engaged": snapshot_at_reports(states, engaged, window, "n_people"),
    }


def union_reports(**reports: DataFrame) -> DataFrame:
    """Union the reports, with each one's name in the ``report`` column. Missing measures are null."""
    return union(
        df.select(lit(name).alias("report"), "*") for name, df in reports.items()
    )


def _sliding_sums(spans: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` per post over spans with ``enter <= tick < leave``, keeping rows whose first sum is positive."""
    added = ", ".join(measures)
    removed = ", ".join(f"-{name}" for name in measures)
    endpoints = spans.selectExpr(
        "post_id", f"stack(2, enter, {added}, leave, {removed}) AS (tick, {added})"
    )
    deltas = endpoints.groupBy("post_id", "tick").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return cumulative_states(deltas, measures).where(col(measures[0]) > 0)


def _forward_fill_reports(
    states: DataFrame, schedule: Schedule, *columns: str
) -> DataFrame:
    report_times = schedule.between(col("tick"), col("next_tick"))
    return states.select(explode(report_times).alias("report_ts"), "post_id", *columns)


def _with_report_spans(log: DataFrame, schedule: Schedule, window: int) -> DataFrame:
    """Add the report times at which each interaction enters and leaves the sliding window."""
    ts = col("ts")
    return log.withColumns(
        {
            "enter": schedule.grid.after(ts),
            "leave": schedule.grid.at_or_after(ts + window),
        }
    )


def engaged_users_windowed(
    log: DataFrame, schedule: Schedule, window: int = STATS_WINDOW
) -> DataFrame:
    """Count each post's distinct users within the sliding window, and how many of them are new to the post.

    Each person's overlapping spans are trimmed to be disjoint, to avoid double counting.
    """
    spans = (
        _with_report_spans(log, schedule, window)
        .select("post_id", "person_id", "enter", "leave")
        .distinct()
    )
    previous_end = lag("leave").over(
        Window.partitionBy("post_id", "person_id").orderBy("enter", "leave")
    )
    disjoint_spans = spans.withColumn("covered", previous_end).selectExpr(
        "post_id",
        "greatest(enter, covered) AS enter",
        "leave",
        "1L AS n_people",
        "nvl2(covered, 0L, 1L) AS n_new",
    )
    return _forward_fill_reports(
        _sliding_sums(disjoint_spans, "n_people", "n_new"),
        schedule,
        "n_people",
        "n_new",
    )


def top_active_posts(
    log: DataFrame, schedule: Schedule, k: int = 10, window: int = STATS_WINDOW
) -> DataFrame:
    """Return the top ``k`` posts by interaction count within the window, at each report."""
    spans = _with_report_spans(log, schedule, window).selectExpr(
        "post_id", "enter", "leave", "1L AS n_recent"
    )
    rank_order = [desc("n_recent"), "post_id"]
    # Prune before exploding: among states with the same validity interval, only the top k can appear in a report.
    candidates = top_k(
        _sliding_sums(spans, "n_recent"), ["tick", "next_tick"], rank_order, k
    )
    return top_k(
        _forward_fill_reports(candidates, schedule, "n_recent"),
        ["report_ts"],
        rank_order,
        k,
    )


def _with_run_bounds(deltas: DataFrame, ticks: TimeGrid, window: int) -> DataFrame:
    """Flag the rows that start or end a run of active ticks. ``expiry`` is the tick at which a row expires."""
    expiry = col("expiry")
    return deltas.withColumn(
        "expiry", ticks.at_or_after(col("last_ts") + window)
    ).withColumns(
        {
            "starts": coalesce(
                lag(expiry).over(_post_window()) < col("tick"), lit(True)
            ),
            "ends": coalesce(expiry < lead("tick").over(_post_window()), lit(True)),
        }
    )


def active_intervals(
    log: DataFrame, ticks: TimeGrid, window: int = STATS_WINDOW
) -> DataFrame:
    """Sessionize each post's activity into maximal runs of consecutive active ticks, with interaction counts."""
    return (
        _with_run_bounds(steps(log, ticks, n=count("*")), ticks, window)
        .withColumn("run_no", count_if("starts").over(_cumulative_window()))
        .groupBy("post_id", "run_no")
        .agg(
            F.min("tick").alias("first_tick"),
            (F.max("expiry") - ticks.period).alias("last_tick"),
            F.sum("n").alias("n_interactions"),
        )
    )


def state_changes(
    deltas: DataFrame, ticks: TimeGrid, window: int = STATS_WINDOW
) -> DataFrame:
    """Derive each post's transitions to ``active`` or ``expired`` from its per-tick deltas."""
    return (
        _with_run_bounds(deltas, ticks, window)
        .selectExpr(
            "post_id",
            "last_ts",
            "stack(2, starts, tick, 'active', ends, expiry, 'expired') AS (happens, tick_ts, new_state)",
        )
        .where("happens")
        .select("post_id", "tick_ts", "new_state", "last_ts")
    )


def active_post_gauge(
    log: DataFrame, ticks: Schedule, window: int = STATS_WINDOW
) -> DataFrame:
    """Count the active, newly active and newly expired posts at every tick from the first interaction onward."""
    transition_counts = (
        state_changes(steps(log, ticks.grid), ticks.grid, window)
        .groupBy("tick_ts")
        .agg(
            F.expr("count_if(new_state = 'active') AS n_started"),
            F.expr("count_if(new_state = 'expired') AS n_expired"),
        )
    )
    # The unpartitioned window is safe: it sees one row per tick, regardless of event volume.
    n_active = F.expr("sum(n_started - n_expired)").over(Window.orderBy("tick_ts"))
    per_tick = (
        ticks.table(log.sparkSession, "tick_ts")
        .join(transition_counts, "tick_ts", "left")
        .fillna(0)
    )
    return per_tick.select(
        "tick_ts", n_active.alias("n_active"), "n_started", "n_expired"
    )


def active_post_people(
    log: DataFrame, as_of_ts: int, window: int = STATS_WINDOW
) -> DataFrame:
    """For each post active at ``as_of_ts``, return everyone who engaged with it before that time."""
    log = log.where(col("ts") < as_of_ts)
    active_post_ids = materialize(
        log.where(col("ts") > as_of_ts - window).select("post_id").distinct()
    )
    return post_audience(lookup(log, active_post_ids, "post_id", "semi"))


def post_totals(log: DataFrame) -> DataFrame:
    """Count each post's lifetime likes, comments, replies and distinct users, with its first and last event time."""
    return log.groupBy("post_id").agg(
        count_kind("like").alias("n_likes"),
        count_kind("comment").alias("n_comments"),
        count_kind("reply").alias("n_replies"),
        count_distinct("person_id").alias("n_people"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
