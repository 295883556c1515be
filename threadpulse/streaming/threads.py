"""Streaming deduplication and linking of comments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadpulse.operators import activity
from threadpulse.operators.relational import union
from threadpulse.operators.threads import (
    RESOLVED_SCHEMA,
    linked_comments,
    resolve_threads,
)
from threadpulse.session import run_concurrently
from threadpulse.storage.keyed import StateSpec
from threadpulse.storage.scratch import create_literal_df, materialize
from threadpulse.streaming.settled import SettledStream, Step

COMMENT_FIELDS = ("person_id", "reply_to_post_id", "reply_to_comment_id")

POST_INPUT = {"post": ("msg_id", "post_id", "person_id", "forum_id")}
COMMENT_INPUT = {"comment": ("msg_id", "comment_id", *COMMENT_FIELDS)}
ALL_INPUTS = {**POST_INPUT, **COMMENT_INPUT, "like": ("post_id", "person_id")}

# All posts and comments seen so far, used to detect duplicates and link replies.
POSTS_STATE = StateSpec("post", "post_id")
COMMENTS_STATE = StateSpec("comment", "comment_id")


@dataclass(frozen=True)
class LinkedStep:
    """A step's new ``posts``, its ``linked`` comments and its ``interactions``."""

    posts: DataFrame
    linked: DataFrame
    interactions: DataFrame


def link_step(step: Step) -> LinkedStep:
    """Link a step's comments to parents from this or any earlier step, and save them to state as potential parents.

    A parent that is finalized later falls in a later tick than its reply, so it could not be linked anyway.
    """
    new_posts, comments = run_concurrently(
        step.job.spark,
        lambda: step.remember(
            POSTS_STATE, step.first_seen(POSTS_STATE, "forum_id").drop("msg_id")
        ),
        lambda: materialize(step.first_seen(COMMENTS_STATE, *COMMENT_FIELDS)),
    )
    parent_keys = comments.selectExpr(
        "reply_to_post_id AS post_id", "reply_to_comment_id AS comment_id"
    )
    earlier_posts, earlier_comments = run_concurrently(
        step.job.spark,
        lambda: step.look_up(POSTS_STATE, new_posts, parent_keys),
        lambda: step.look_up(
            COMMENTS_STATE,
            create_literal_df(step.job.spark, [], RESOLVED_SCHEMA),
            parent_keys,
        ),
    )
    threads = resolve_threads(
        comments,
        union([new_posts, earlier_posts]),
        step.calendar.ticks,
        earlier_comments,
    )
    linked = linked_comments(
        step.remember(COMMENTS_STATE, threads.drop("parent_id", "depth"))
    )
    return LinkedStep(
        new_posts,
        linked,
        activity.interactions(step.events("like"), linked, distinct=False),
    )


class CommentDeduplicator(SettledStream):
    """Deduplicates by comment ID and appends the earliest version to ``comments``, regardless of arrival order."""

    inputs = COMMENT_INPUT

    def process(self, step: Step) -> None:
        deduplicated = step.remember(
            COMMENTS_STATE, step.first_seen(COMMENTS_STATE, *COMMENT_FIELDS)
        )
        step.publish(
            "comments",
            deduplicated.select(
                "comment_id", "msg_id", "person_id", "ts", *COMMENT_FIELDS[1:]
            ),
        )


class ReplyLinker(SettledStream):
    """Appends every comment that resolves to a root post to ``links``, with the tick at which it became visible."""

    inputs = {**POST_INPUT, **COMMENT_INPUT}

    def process(self, step: Step) -> None:
        step.publish(
            "links",
            link_step(step).linked.withColumn(
                "tick_ts", step.calendar.ticks.after(col("ts"))
            ),
        )
