"""Engagement-based follow recommendation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadpulse.jobs import reports
from threadpulse.operators import follow
from threadpulse.session import run_concurrently
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import materialize, new_scratch_folder
from threadpulse.streaming.backfill import backfill
from threadpulse.streaming.who_to_follow import WhoToFollow


def posts_of_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per hour, the posts active in the last 4 hours that each watchlist user has engaged with."""
    tables = Tables(spark, folder)
    history = tables.history()
    interactions = history.interactions(distinct=False)
    engagements = materialize(
        follow.engagements(interactions, tables.read("watchlist"))
    )
    return follow.active_engagements_from_log(
        interactions, engagements, history.calendar.follow_reports()
    )


def interest_forums(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per hour, the forums of the active posts that each watchlist user has engaged with."""
    tables = Tables(spark, folder)
    return reports.get_engaged_forums(tables.history(), tables.read("watchlist")).where(
        "forum_id IS NOT NULL"
    )


def follow_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist user's candidates across all reports, with how long each was a candidate."""
    tables = Tables(spark, folder)
    history = tables.history()
    watchlist = tables.read("watchlist")
    forums = reports.get_engaged_forums(history, watchlist)
    return follow.follow_candidates(
        forums, tables.graph(), watchlist, history.calendar.follow_reports()
    )


def candidate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared forums and mutual friends between each watchlist user and every non-friend with any overlap."""
    tables = Tables(spark, folder)
    return follow.candidate_scores(
        tables.graph().materialized(), tables.read("watchlist")
    )


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist user's hourly top five candidates with their score components."""
    tables = Tables(spark, folder)
    return follow.recommendations(
        *reports.compute_recommendation_inputs(
            tables.history(), tables.graph(), tables.read("watchlist")
        )
    )


def recommendation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly recommendations as a change feed of added and removed candidates."""
    tables = Tables(spark, folder)
    history = tables.history()
    ranked = follow.recommendations(
        *reports.compute_recommendation_inputs(
            history, tables.graph(), tables.read("watchlist")
        )
    )
    return follow.recommendation_changes(ranked, history.calendar.follow_reports())


def recommendations_without_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly recommendations, excluding candidates flagged for outlier posts as of each report."""
    tables = Tables(spark, folder)
    history = tables.history()
    posts = tables.read_spread("post_events")
    outliers, _ = run_concurrently(
        spark, lambda: reports.detect_outlier_posts(posts), lambda: history.threads
    )
    bans = outliers.groupBy(col("person_id").alias("candidate_id")).agg(
        F.min("report_ts").alias("banned_from")
    )
    ranked = follow.recommendations(
        *reports.compute_recommendation_inputs(
            history, tables.graph(), tables.read("watchlist"), bans
        )
    )
    return ranked.drop("n_forums", "n_friends")


def recommendations_everyone(
    spark: SparkSession, folder: str, output_folder: PathLike | None = None
) -> DataFrame:
    """Overwrite and return the stored recommendations for all known users. Output defaults to a scratch folder."""
    tables = Tables(spark, folder)
    return reports.refresh_recommendations(
        tables.history(), tables.graph(), output_folder or new_scratch_folder(spark)
    )


def who_to_follow(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the streaming recommendation job and return its hourly recommendation lists."""
    tables = Tables(spark, folder)
    job = backfill(
        WhoToFollow,
        spark,
        folder,
        people=tables.read("watchlist"),
        graph=tables.graph(),
    )
    return job.read("recommendations")
