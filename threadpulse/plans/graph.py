"""Queries over the static social graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadpulse.functions.time import created_ts
from threadpulse.jobs import models, upserts
from threadpulse.operators import follow, graph, overlap, score_weights
from threadpulse.sources.replay import build_range_filters
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import materialize, new_scratch_folder
from threadpulse.storage.tables import VersionedTables


def upsert_persons(spark: SparkSession, folder: str, n_batches: int = 2) -> DataFrame:
    """Upsert the person rows in successive batches and return the latest record for each user."""
    persons = Tables(spark, folder).read("persons")
    store = VersionedTables(spark, new_scratch_folder(spark))
    for batch_filter in build_range_filters([persons], col("line_id"), n_batches):
        upserts.upsert_persons(persons.where(batch_filter), store)
    return store.read("persons").select(
        "person_id",
        "line_id",
        "first_name",
        "last_name",
        "gender",
        "birthday",
        created_ts().alias("created_ts"),
        "location_ip",
        "browser_used",
    )


def forum_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forum with its latest title and its member list."""
    tables = Tables(spark, folder)
    return graph.forum_rosters(tables.read("forums"), tables.read("forum_members"))


def forum_roster_pages(
    spark: SparkSession, folder: str, page_size: int = 100
) -> DataFrame:
    """Paginate each forum's member list, to support forums too large for a single row."""
    memberships = Tables(spark, folder).graph().memberships
    return graph.adjacency_pages(
        memberships, "forum_id", "person_id", "member_ids", page_size
    )


def person_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known user with their friend list (outgoing edges only)."""
    tables = Tables(spark, folder)
    return graph.person_friends(tables.read("persons"), tables.read("person_knows"))


def person_forums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member with the known forums they belong to."""
    return graph.person_forums(Tables(spark, folder).graph().memberships)


def common_forums(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared forums for every pair of users with at least one."""
    return overlap.shared_group_counts(
        materialize(Tables(spark, folder).graph().memberships), "forum_id", "n_forums"
    )


def mutual_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Count mutual friends for every pair of users with at least one."""
    return overlap.shared_group_counts(
        materialize(Tables(spark, folder).graph().friendships), "friend_id", "n_friends"
    )


def cold_start_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top five graph-only recommendations, a fallback when active posts yield no candidates."""
    return follow.recommend_everyone(Tables(spark, folder).graph())


def recommendation_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate recommendation recall at each rank on a 10% holdout of friendships."""
    return follow.holdout_recall(Tables(spark, folder).graph())


def overlap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count ordered user pairs by shared forums, mutual friends and whether the first lists the second as a friend."""
    return overlap.Overlaps(Tables(spark, folder).graph()).histogram()


def follow_score_fit(
    spark: SparkSession, folder: str, output_folder: PathLike | None = None
) -> DataFrame:
    """Fit and save a friendship model on shared forums and mutual friends. Output defaults to a scratch folder."""
    weights = score_weights.fit_score_weights(overlap_histogram(spark, folder))
    return models.save_score_weights(
        weights, output_folder or new_scratch_folder(spark)
    ).drop("converged")


def candidate_pool_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users each member can reach through their forums."""
    return follow.candidate_pool_approx(
        materialize(Tables(spark, folder).graph().memberships)
    )
