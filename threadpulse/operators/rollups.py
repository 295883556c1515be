"""Engagement rollups by forum, place, tag and author, and a referential integrity check.

``interactions`` is the interaction log; ``posts`` and ``comments`` hold the earliest version of each record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
)

from threadpulse.functions.time import utc_day
from threadpulse.operators.activity import count_kind
from threadpulse.operators.relational import lookup, prefilter, top_k, union
from threadpulse.storage.scratch import create_literal_df

# Maps each referenced id column (as table.column) to the foreign keys that reference it.
FOREIGN_KEYS = {
    "persons.person_id": (
        "post_events.person_id",
        "comment_events.person_id",
        "like_events.person_id",
        "forum_members.person_id",
        "person_knows.person_id",
        "person_knows.friend_id",
        "watchlist.person_id",
    ),
    "forums.forum_id": ("post_events.forum_id", "forum_members.forum_id"),
    "post_events.post_id": ("like_events.post_id", "comment_events.reply_to_post_id"),
    "comment_events.comment_id": ("comment_events.reply_to_comment_id",),
    "places.place_id": ("post_events.place_id", "comment_events.place_id"),
}


def forum_activity(
    interactions: DataFrame, posts: DataFrame, titles: DataFrame, members: DataFrame
) -> DataFrame:
    """Count new posts, interactions by kind, and distinct interacting people and members per known forum and day."""
    day = utc_day(col("ts")).alias("event_day")
    kinds = {"n_likes": "like", "n_comments": "comment", "n_replies": "reply"}
    per_person = (
        lookup(interactions, posts.select("post_id", "forum_id"), "post_id", "inner")
        .groupBy("forum_id", day, "person_id")
        .agg(
            *(count_kind(kind).alias(name) for name, kind in kinds.items()),
            lit(1).alias("n_people"),
        )
    )
    memberships = (
        members.select("forum_id", "person_id")
        .distinct()
        .withColumn("n_members", lit(1))
    )
    new_posts = posts.select("forum_id", day, lit(1).alias("n_posts"))
    contributions = union(
        [new_posts, per_person.join(memberships, ["forum_id", "person_id"], "left")]
    )
    measures = ["n_posts", *kinds, "n_people", "n_members"]
    daily = contributions.groupBy("forum_id", "event_day").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    )
    return daily.join(titles, "forum_id").select(
        "forum_id", "event_day", "title", *measures
    )


def place_activity(
    posts: DataFrame, comments: DataFrame, places: DataFrame
) -> DataFrame:
    """Count posts, comments and distinct authors per place. Unknown places are kept with a null name."""
    messages = union(
        [
            posts.withColumn("kind", lit("post")),
            comments.withColumn("kind", lit("comment")),
        ]
    )
    totals = messages.groupBy("place_id").agg(
        count_kind("post").alias("n_posts"),
        count_kind("comment").alias("n_comments"),
        count_distinct("person_id").alias("n_people"),
    )
    return totals.join(places, "place_id", "left").select(
        "place_id", "place_name", "place_type", *totals.columns[1:]
    )


def interest_tags(interactions: DataFrame, posts: DataFrame, k: int = 5) -> DataFrame:
    """Return each person's ``k`` most frequent tags, counted over the distinct posts they engaged with."""
    post_tags = posts.select("post_id", array_distinct("tags").alias("tags")).where(
        "size(tags) > 0"
    )
    counts = (
        lookup(
            interactions.select("post_id", "person_id").distinct(),
            post_tags,
            "post_id",
            "inner",
        )
        .select("person_id", explode("tags").alias("tag_id"))
        .where("tag_id IS NOT NULL")
        .groupBy("person_id", "tag_id")
        .agg(count("*").alias("n_posts"))
    )
    ranked = top_k(counts, ["person_id"], [desc("n_posts"), "tag_id"], k)
    return ranked.select("person_id", "rank_no", "tag_id", "n_posts")


def author_engagement(interactions: DataFrame, flagged_posts: DataFrame) -> DataFrame:
    """Aggregate engagement with ``flagged_posts`` (post_id, person_id, report_ts) by author, excluding their own."""
    authors = flagged_posts.selectExpr("post_id", "person_id AS author_id")
    engagement = (
        lookup(
            prefilter(interactions, flagged_posts, "post_id"),
            authors,
            "post_id",
            "inner",
        )
        .where("person_id <> author_id")
        .groupBy("author_id")
        .agg(
            count("*").alias("n_interactions"),
            count_distinct("person_id").alias("n_reached"),
        )
        .withColumnRenamed("author_id", "person_id")
    )
    author_stats = flagged_posts.groupBy("person_id").agg(
        count_distinct("report_ts").alias("n_reports"),
        F.max("report_ts").alias("last_report_ts"),
        count("*").alias("n_posts"),
    )
    return author_stats.join(engagement, "person_id", "left").fillna(
        0, ["n_interactions", "n_reached"]
    )


def dangling_references(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count the non-null and dangling references for each foreign key in ``FOREIGN_KEYS``.

    ``read_table`` loads a table by name. Values are aggregated before the join, so a hot key joins as one row.
    """

    def read_ids(column: str, target: str) -> DataFrame:
        table, name = column.split(".")
        return read_table(table).selectExpr(
            f"'{column}' AS ref_name", f"'{target}' AS target", f"{name} AS id"
        )

    foreign_keys = [
        (column, target)
        for target, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    references = union(read_ids(*foreign_key) for foreign_key in foreign_keys).where(
        "id IS NOT NULL"
    )
    ref_counts = references.groupBy("ref_name", "target", "id").count()
    targets = union(read_ids(target, target) for target in FOREIGN_KEYS)
    known_ids = targets.select("target", "id").distinct().withColumn("known", lit(True))
    # Add zero-count rows so that foreign keys with no values still appear in the result.
    zero_rows = [(column, 0, True) for column, _ in foreign_keys]
    zero_counts = create_literal_df(
        ref_counts.sparkSession,
        zero_rows,
        "ref_name string, count bigint, known boolean",
    )
    return (
        union([ref_counts.join(known_ids, ["target", "id"], "left"), zero_counts])
        .groupBy("ref_name")
        .agg(
            F.sum("count").alias("n_refs"),
            expr("sum(nvl2(known, 0, count)) AS n_dangling"),
            expr("count_if(known IS NULL) AS n_missing_ids"),
        )
    )
