"""Social graph operators for forum memberships and directed friendships."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, size, sort_array

from threadpulse.operators.relational import keep_last, lookup, with_row_number, union
from threadpulse.session import run_concurrently
from threadpulse.storage.scratch import materialize

GROUP = ("is_forum", "group_id")
PAIR = ("person_id", "candidate_id")


@dataclass(frozen=True)
class SkewThresholds:
    """Thresholds at which graph operators switch strategy to handle skew. They affect performance, never results.

    Attributes:
        group_size: A group with more members than this is a hub.
        person_groups: The pairs of a person in more groups than this are distributed across all tasks.
        profile_hubs: A profile with up to this many hubs is expanded to all its subsets. Wider profiles are
            compared with the other distinct profiles.
        lanes: Number of salt buckets per hub when comparing wide profiles.
        lane_size: Number of profiles with the same signature that are compared at a time.
        core_hubs: Number of largest hubs in which wide-profile pairs are counted without pairwise comparison.
        carried_forums: A person's forums and forums of interest are denormalized onto their group rows if there
            are at most this many.
    """

    group_size: int = 2000
    person_groups: int = 1000
    profile_hubs: int = 8
    lanes: int = 32
    lane_size: int = 2000
    core_hubs: int = 26
    carried_forums: int = 64


def filter_known_edges(
    edges: DataFrame, vertices: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return the distinct edges whose source exists in ``vertices``. The destination is not checked."""
    return lookup(
        edges.select(src_col, dst_col).distinct(),
        vertices.select(src_col).distinct(),
        src_col,
        "semi",
    )


@dataclass(frozen=True)
class SocialGraph:
    """Distinct ``people`` (person_id), ``memberships`` (forum_id, person_id) and directed ``friendships``
    (person_id, friend_id)."""

    people: DataFrame
    memberships: DataFrame
    friendships: DataFrame

    @classmethod
    def of(
        cls, persons: DataFrame, forums: DataFrame, members: DataFrame, knows: DataFrame
    ) -> SocialGraph:
        """Build a graph from raw tables, dropping duplicates and edges whose source forum or person is unknown."""
        return cls(
            persons.select("person_id").distinct(),
            filter_known_edges(members, forums, "forum_id", "person_id"),
            filter_known_edges(knows, persons, "person_id", "friend_id"),
        )

    def materialized(self) -> SocialGraph:
        """Return this graph with its edges materialized, so that repeated reads do not recompute them."""
        tasks = (
            partial(materialize, edges)
            for edges in (self.memberships, self.friendships)
        )
        return SocialGraph(
            self.people, *run_concurrently(self.people.sparkSession, *tasks)
        )

    def ties(self) -> DataFrame:
        """Return all edges as group memberships. A group is a forum's members or everyone who lists the same friend."""
        return union(
            [
                self.memberships.selectExpr(
                    "true AS is_forum", "forum_id AS group_id", "person_id"
                ),
                self.friendships.selectExpr(
                    "false AS is_forum", "friend_id AS group_id", "person_id"
                ),
            ]
        )


def current_titles(forums: DataFrame) -> DataFrame:
    """Return the latest title of each forum, by ``line_id``."""
    return keep_last(
        forums.select("forum_id", "line_id", "title"), "forum_id", ["line_id"]
    ).drop("line_id")


def adjacency_lists(
    edges: DataFrame, key: str, value_col: str, list_col: str, count_col: str
) -> DataFrame:
    """Return one row per ``key`` with its sorted values and their count. Null values are skipped, but their key is kept.

    This is an export format in which each list must fit in one row; :func:`adjacency_pages` has no such limit.
    """
    adjacency = edges.groupBy(key).agg(
        sort_array(collect_list(value_col)).alias(list_col)
    )
    return adjacency.withColumn(count_col, size(list_col).cast("bigint"))


def adjacency_pages(
    edges: DataFrame, key: str, value_col: str, list_col: str, page_size: int
) -> DataFrame:
    """Split each key's sorted values into numbered pages of ``page_size``, so that no row or task holds a whole list."""
    return (
        with_row_number(edges, "place", keys=[key], order=[value_col])
        .groupBy(key, expr(f"(place - 1) div {page_size} + 1 AS page_no"))
        .agg(sort_array(collect_list(value_col)).alias(list_col))
    )


def forum_rosters(forums: DataFrame, members: DataFrame) -> DataFrame:
    """Return each forum with its current title and its members."""
    edges = union(
        [members.select("forum_id", "person_id"), forums.select("forum_id")]
    ).distinct()
    member_lists = adjacency_lists(
        edges, "forum_id", "person_id", "member_ids", "n_members"
    )
    return current_titles(forums).join(member_lists, "forum_id")


def person_friends(persons: DataFrame, knows: DataFrame) -> DataFrame:
    """Return each known person with the friends they list."""
    people = persons.select("person_id")
    edges = union([knows.select("person_id", "friend_id"), people]).distinct()
    friend_lists = adjacency_lists(
        edges, "person_id", "friend_id", "friend_ids", "n_friends"
    )
    return friend_lists.join(people.distinct(), "person_id")


def person_forums(memberships: DataFrame) -> DataFrame:
    """Return each member with the forums they belong to."""
    return adjacency_lists(
        memberships, "person_id", "forum_id", "forum_ids", "n_forums"
    )
