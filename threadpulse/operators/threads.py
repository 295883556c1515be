"""Resolve each comment to the root post of its thread and diagnose comments that cannot be linked.

``comments`` always has one row per ``comment_id`` with ``person_id``, ``ts``, ``reply_to_post_id`` and
``reply_to_comment_id``; ``posts`` has one row per ``post_id`` with ``ts``. A comment that references a post is
direct, even if it also references a comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    max_by,
    when,
)

from threadpulse.functions.time import TimeGrid
from threadpulse.operators.ancestry import (
    find_cycle_representatives,
    propagate_root_labels,
)
from threadpulse.operators.relational import (
    get_earliest_versions,
    lookup,
    prefilter,
    union,
)
from threadpulse.storage.scratch import materialize

# State retained for each resolved comment so that later replies can be linked to it.
RESOLVED_SCHEMA = "comment_id bigint, ts bigint, is_direct boolean, post_id bigint"


def deduplicate_comments(comment_events: DataFrame) -> DataFrame:
    """Return the earliest version of each comment, without its text."""
    return get_earliest_versions(
        comment_events,
        "comment_id",
        "person_id",
        "reply_to_post_id",
        "reply_to_comment_id",
    )


def _candidate_parents(
    comments: DataFrame, posts: DataFrame, resolved: DataFrame | None
) -> DataFrame:
    """Return all possible parents, each with its root post (``label``) or, if unresolved, a node pointer (``up``)."""
    parents = [
        posts.selectExpr(
            "true AS is_direct",
            "post_id AS parent_id",
            "ts AS parent_ts",
            "true AS by_tick",
            "post_id AS label",
        ),
        comments.selectExpr(
            "false AS is_direct",
            "comment_id AS parent_id",
            "ts AS parent_ts",
            "reply_to_post_id IS NOT NULL AS by_tick",
            "comment_id AS up",
        ),
    ]
    if resolved is not None:
        parents.append(
            resolved.selectExpr(
                "false AS is_direct",
                "comment_id AS parent_id",
                "ts AS parent_ts",
                "is_direct AS by_tick",
                "post_id AS label",
            )
        )
    return union(parents)


def resolve_threads(
    comments: DataFrame,
    posts: DataFrame,
    ticks: TimeGrid,
    resolved: DataFrame | None = None,
) -> DataFrame:
    """Find each comment's root post, or the reason it cannot be linked.

    A comment is linked if its parent exists, is not newer, and is a post or a linked comment. Parent timestamps are
    rounded down to the tick for posts and direct comments, to tolerate small clock skew; parents that are replies are
    compared to the second. ``resolved`` holds results of earlier calls, which may also be parents.

    Returns one row per comment: ``comment_id``, ``person_id``, ``ts``, ``is_reply``, ``is_direct``, ``parent_id``,
    ``post_id`` (null if unlinked), ``depth`` (relative to the post or previously resolved comment) and ``reason``.
    """
    children = comments.selectExpr(
        "comment_id AS node",
        "person_id",
        "ts",
        "reply_to_comment_id IS NOT NULL AS is_reply",
        "reply_to_post_id IS NOT NULL AS is_direct",
        "coalesce(reply_to_post_id, reply_to_comment_id) AS parent_id",
    )
    parent_ts = col("parent_ts")
    min_reply_ts = when(col("by_tick"), ticks.at_or_before(parent_ts)).otherwise(
        parent_ts
    )
    failure_reason = (
        when(isnull("parent_id"), "no_parent")
        .when(
            parent_ts.isNull(), expr("IF(is_direct, 'unknown_post', 'unknown_comment')")
        )
        .when(col("ts") < min_reply_ts, "before_parent")
    )
    nodes = (
        lookup(
            children,
            _candidate_parents(comments, posts, resolved),
            ["is_direct", "parent_id"],
        )
        .withColumn("fault", failure_reason)
        .selectExpr(
            *children.columns,
            "fault",
            "nvl2(fault, NULL, up) AS up",
            "nvl2(fault, NULL, label) AS label",
        )
    )
    return propagate_root_labels(nodes).selectExpr(
        "node AS comment_id",
        *children.columns[1:],
        "label AS post_id",
        "nvl2(label, depth, NULL) AS depth",
        "nvl2(label, NULL, coalesce(fault, 'parent_unlinked')) AS reason",
    )


def linked_comments(threads: DataFrame) -> DataFrame:
    return threads.where("post_id IS NOT NULL").select(
        "comment_id", "post_id", "person_id", "ts", "is_reply"
    )


def unlinked_comments(threads: DataFrame) -> DataFrame:
    return threads.where("post_id IS NULL").select(
        "comment_id", "person_id", "ts", "reason"
    )


def thread_statistics(threads: DataFrame) -> DataFrame:
    """Compute the size, depth, width and leaf count of each post's reply tree."""
    levels = (
        threads.where("post_id IS NOT NULL")
        .groupBy("post_id", "depth", "parent_id")
        .agg(count("*").alias("width"), F.min("comment_id").alias("least_id"))
        .groupBy("post_id", "depth")
        .agg(
            F.sum("width").alias("width"),
            F.min("least_id").alias("least_id"),
            count("*").alias("n_parents"),
        )
    )
    return levels.groupBy("post_id").agg(
        F.sum("width").alias("n_linked"),
        F.max("depth").alias("max_depth"),
        F.max("width").alias("max_width"),
        expr("sum(width - IF(depth > 1, n_parents, 0))").alias("n_leaves"),
        max_by("least_id", "depth").alias("deepest_comment_id"),
    )


def _orphan_forest(threads: DataFrame) -> DataFrame:
    """Return unlinked comments as nodes, with a parent pointer (``up``) if the parent is also an unlinked comment."""
    orphans = threads.where("post_id IS NULL")
    parents = orphans.selectExpr(
        "false AS is_direct", "comment_id AS parent_id", "comment_id AS up"
    )
    nodes = orphans.selectExpr(
        "comment_id AS node", "person_id", "is_direct", "parent_id"
    )
    return lookup(nodes, parents, ["is_direct", "parent_id"])


def orphan_threads(threads: DataFrame) -> DataFrame:
    """Group unlinked comments into orphan threads, each identified by its lowest comment id."""

    def label_by_root(nodes: DataFrame) -> DataFrame:
        return propagate_root_labels(
            nodes.selectExpr(
                "node", "person_id", "parent_id", "up", "nvl2(up, NULL, node) AS label"
            )
        )

    labeled = label_by_root(_orphan_forest(threads))
    # A thread with no root contains a cycle. Break the cycle at its lowest comment id, which becomes the root.
    rootless = labeled.where("up IS NOT NULL").withColumn("up", col("parent_id"))
    cycle_roots = find_cycle_representatives(rootless).withColumn("leads", lit(True))
    acyclic = rootless.join(cycle_roots, "node", "left").withColumn(
        "up", expr("nvl2(leads, NULL, up)")
    )
    members = union(
        [
            labeled.where("up IS NULL").withColumn("has_cycle", lit(False)),
            label_by_root(acyclic).withColumn("has_cycle", lit(True)),
        ]
    )
    return (
        members.groupBy("label", "has_cycle")
        .agg(
            F.min("node").alias("thread_id"),
            count("*").alias("n_comments"),
            count_distinct("person_id").alias("n_people"),
        )
        .select("thread_id", "n_comments", "n_people", "has_cycle")
    )


def recoverable_comments(threads: DataFrame, posts: DataFrame) -> DataFrame:
    """Return unlinked comments that resolve to a post when timestamps are ignored, with that post and their depth.

    Only unlinked comments are traversed: each orphan thread's root is joined to its post or linked parent.
    """
    forest = materialize(_orphan_forest(threads))
    linked_parents = union(
        [
            posts.selectExpr(
                "true AS is_direct",
                "post_id AS parent_id",
                "struct(post_id, 0L AS depth) AS label",
            ),
            threads.where("post_id IS NOT NULL").selectExpr(
                "false AS is_direct",
                "comment_id AS parent_id",
                "struct(post_id, depth) AS label",
            ),
        ]
    )
    join_keys = ["is_direct", "parent_id"]
    nodes = lookup(
        forest, prefilter(linked_parents, forest, *join_keys), join_keys
    ).select("node", "up", "label")
    return (
        propagate_root_labels(nodes)
        .where("label IS NOT NULL")
        .selectExpr(
            "node AS comment_id", "label.post_id", "label.depth + depth AS depth"
        )
    )
