"""Queries about posts and their reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.jobs import upserts
from threadpulse.operators import threads
from threadpulse.operators.relational import get_earliest_versions
from threadpulse.sources.tables import Tables
from threadpulse.storage.scratch import new_scratch_folder
from threadpulse.storage.tables import VersionedTables
from threadpulse.streaming.backfill import backfill
from threadpulse.streaming.threads import CommentDeduplicator, ReplyLinker


def post_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest version of each post, with its row count before deduplication."""
    events = Tables(spark, folder).read("post_events")
    posts = get_earliest_versions(
        events, "post_id", "person_id", "forum_id", "tags", count_as="n_rows"
    )
    return posts.select(
        "post_id", "msg_id", "person_id", "ts", "forum_id", "tags", "n_rows"
    )


def link_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each comment and nested reply to the root post of its thread."""
    return threads.linked_comments(Tables(spark, folder).history().threads)


def unlinked_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments that do not resolve to a post, with the reason. These are excluded from all reports."""
    return threads.unlinked_comments(Tables(spark, folder).history().threads)


def orphan_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of unlinked comments, with their size and whether they contain a cycle."""
    return threads.orphan_threads(Tables(spark, folder).history().threads)


def thread_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, depth and width of each post's reply tree."""
    return threads.thread_statistics(Tables(spark, folder).history().threads)


def recover_unlinked_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Store the comment-to-post mapping, repair links broken only by clock skew, and return the recovered links."""
    history = Tables(spark, folder).history()
    store = VersionedTables(spark, new_scratch_folder(spark))
    upserts.store_links(history, store)
    upserts.recover_links(history, store)
    return store.read("links").where("recovered").drop("recovered")


def stream_dedup_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the comments, drop late ones and deduplicate by comment ID."""
    return backfill(CommentDeduplicator, spark, folder).read("comments")


def stream_link_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Stream posts and comments, and link the on-time comments to their posts."""
    return backfill(ReplyLinker, spark, folder).read("links")
