"""Post engagement queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from threadpulse.functions.time import Schedule
from threadpulse.jobs import upserts
from threadpulse.jobs.post_totals import PostTotals
from threadpulse.operators import activity, rollups
from threadpulse.operators.graph import current_titles
from threadpulse.operators.relational import get_earliest_versions, prefilter
from threadpulse.session import run_concurrently
from threadpulse.sources.replay import build_range_filters
from threadpulse.sources.tables import Tables
from threadpulse.storage.scratch import materialize, new_scratch_folder
from threadpulse.storage.tables import VersionedTables
from threadpulse.streaming.backfill import backfill
from threadpulse.streaming.post_stats import (
    FirstEngagements,
    PostExpiry,
    PostStats,
    ProvisionalPostStats,
)

Report = Callable[[DataFrame, Schedule], DataFrame]


def _run_half_hourly_report(
    spark: SparkSession, folder: str, report_fn: Report
) -> DataFrame:
    history = Tables(spark, folder).history()
    return report_fn(
        history.interactions(distinct=False), history.calendar.counts_reports()
    )


def _run_hourly_report(
    spark: SparkSession, folder: str, report_fn: Report
) -> DataFrame:
    history = Tables(spark, folder).history()
    return report_fn(
        history.interactions(distinct=False),
        history.calendar.engaged_reports(history.first_interaction),
    )


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unified log of likes, comments and replies that the reports are built from."""
    return Tables(spark, folder).history().interactions()


def active_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts with an interaction in the last 12 hours, for each half-hourly report."""
    return _run_half_hourly_report(spark, folder, activity.active_posts)


def active_posts_sticky(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active posts that have never had a 12-hour inactivity gap, for each half-hourly report."""
    history = Tables(spark, folder).history()
    calendar = history.calendar
    return activity.active_posts_sticky(
        history.interactions(distinct=False), calendar.ticks, calendar.counts_reports()
    )


def active_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tick intervals during which each post was active."""
    history = Tables(spark, folder).history()
    return activity.active_intervals(history.interactions(), history.ticks)


def active_post_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active, newly active and newly expired posts at each tick."""
    history = Tables(spark, folder).history()
    ticks = history.calendar.ticks_after(history.first_interaction)
    return activity.active_post_gauge(history.interactions(distinct=False), ticks)


def active_post_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts active at the tick after the latest event, with all users who ever engaged with them."""
    history = Tables(spark, folder).history()
    tick_ts = history.calendar.ticks_after(history.calendar.latest).last
    people_df = activity.active_post_people(
        history.interactions(distinct=False), tick_ts
    )
    return people_df.select(lit(tick_ts).cast("bigint").alias("tick_ts"), "*")


def post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative comment and reply counts per active post, for each half-hourly report."""
    return _run_half_hourly_report(spark, folder, activity.post_counts)


def engaged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct users who ever engaged with each active post, for each hourly report."""
    return _run_hourly_report(spark, folder, activity.engaged_users)


def engaged_users_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Count each post's distinct and first-time users over a 12-hour window that slides hourly."""
    return _run_hourly_report(spark, folder, activity.engaged_users_windowed)


def engaged_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who ever engaged with each active post, for each hourly report."""
    return _run_hourly_report(spark, folder, activity.engaged_users_approx)


def top_active_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active posts of the last 12 hours, with author and forum, for each half-hourly report."""
    history = Tables(spark, folder).history()
    top_df = materialize(
        activity.top_active_posts(
            history.interactions(), history.calendar.counts_reports()
        )
    )
    posts_df = get_earliest_versions(
        prefilter(history.posts, top_df, "post_id"), "post_id", "person_id", "forum_id"
    )
    return top_df.join(posts_df, "post_id", "left").selectExpr(
        "report_ts",
        "rank_no",
        "post_id",
        "n_recent",
        "person_id AS author_id",
        "forum_id",
    )


def forum_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate posts and engagement by forum and day, including how many engaged users are members."""
    reader = Tables(spark, folder)
    history = reader.history()
    posts_df = history.first_posts("forum_id")
    titles_df = current_titles(reader.read("forums"))
    return rollups.forum_activity(
        history.interactions(), posts_df, titles_df, reader.read("forum_members")
    )


def place_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts, comments and distinct authors by the place where the content was written."""
    reader = Tables(spark, folder)
    history = reader.history()
    comments_df = get_earliest_versions(
        history.comments, "comment_id", "place_id", "person_id"
    )
    return rollups.place_activity(
        history.first_posts("place_id", "person_id"), comments_df, reader.read("places")
    )


def interest_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's five most frequent tags across the posts they engaged with."""
    history = Tables(spark, folder).history()
    return rollups.interest_tags(
        history.interactions(distinct=False), history.first_posts("tags")
    )


def merge_post_totals(
    spark: SparkSession, folder: str, num_loads: int = 2
) -> DataFrame:
    """Compute lifetime totals per post by merging events in incremental loads, split by arrival time."""
    history = Tables(spark, folder).history()
    totals = PostTotals(new_scratch_folder(spark))
    arrival_filters = build_range_filters(
        [history.events("arrived_at")], unix_micros("arrived_at"), num_loads
    )
    for load_no, arrival_filter in enumerate(arrival_filters):
        totals.merge(f"load-{load_no}", history.where(arrival_filter))
    return totals.read()


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Store the counts as published without late data, backfill them, and return the corrections."""
    history = Tables(spark, folder).history()
    store = VersionedTables(spark, new_scratch_folder(spark))
    run_concurrently(
        spark,
        lambda: upserts.store_on_time_counts(history, store),
        lambda: history.threads,
    )
    upserts.backfill_counts(history, store)
    return store.read("corrections")


def post_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events through the statistics job, and return both of its reports."""
    return backfill(PostStats, spark, folder).reports()


def provisional_post_stats(
    spark: SparkSession, folder: str, num_batches: int = 4
) -> DataFrame:
    """Stream the events through the statistics job with provisional output, and return every revision."""
    return backfill(ProvisionalPostStats, spark, folder, num_batches).revisions()


def stream_post_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events, and return the change feed of post activations and expirations."""
    return backfill(PostExpiry, spark, folder).read("changes")


def stream_first_engagements(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events, and return the first engagement for each post and user."""
    return backfill(FirstEngagements, spark, folder).read("newcomers")
