"""Upserts into stored tables. An interrupted merge leaves the previous version current and is safe to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from threadpulse.functions.time import is_late
from threadpulse.operators import activity, threads
from threadpulse.operators.history import EventHistory
from threadpulse.operators.relational import (
    keep_last,
    split_by_keys,
    union,
    anti_join_keys,
)
from threadpulse.storage.scratch import materialize, materialize_with_metrics
from threadpulse.storage.tables import VersionedTables

COUNTS_KEY = ["report_ts", "post_id"]


def upsert_persons(updates: DataFrame, store: VersionedTables) -> None:
    """Upsert into ``persons``, keeping the highest ``line_id`` per id so loads are idempotent and order-independent."""
    matched, unmatched = split_by_keys(
        store.read("persons") if store.exists() else updates.limit(0),
        updates,
        "person_id",
    )
    store.replace(
        persons=union(
            [unmatched, keep_last(union([matched, updates]), "person_id", ["line_id"])]
        )
    )


def store_links(history: EventHistory, store: VersionedTables) -> None:
    """Overwrite the ``links`` table, which maps comments to their posts."""
    linked = history.threads.where("post_id IS NOT NULL")
    store.replace(
        links=linked.selectExpr("comment_id", "post_id", "depth", "false AS recovered")
    )


def recover_links(history: EventHistory, store: VersionedTables) -> int:
    """Add comments excluded only by clock skew to ``links``, flagged as ``recovered``. Return the number added."""
    links = store.read("links")
    missing = threads.recoverable_comments(history.threads, history.post_times()).join(
        links, "comment_id", "anti"
    )
    recovered, metrics = materialize_with_metrics(
        missing.withColumn("recovered", lit(True)), n=count("*")
    )
    if metrics["n"]:
        store.replace(links=union([links, recovered]))
    return metrics["n"]


def _post_counts(history: EventHistory) -> DataFrame:
    return activity.post_counts(
        history.interactions(distinct=False), history.calendar.counts_reports()
    )


def store_on_time_counts(history: EventHistory, store: VersionedTables) -> None:
    """Overwrite ``counts`` with the report excluding late rows, which matches the streaming job's output."""
    store.replace(counts=_post_counts(history.where(~is_late())))


def compute_count_corrections(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Diff the published counts against the recomputed counts and return the inserts, updates and deletes."""
    old_counts = published.selectExpr(
        *COUNTS_KEY, "n_comments AS old_comments", "n_replies AS old_replies"
    )
    change_sql = "CASE WHEN old_comments IS NULL THEN 'insert' WHEN n_comments IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old_counts.join(recomputed, COUNTS_KEY, "full")
        .where("NOT (old_comments <=> n_comments AND old_replies <=> n_replies)")
        .selectExpr(
            *COUNTS_KEY,
            f"{change_sql} AS change_type",
            "old_comments",
            "old_replies",
            "n_comments",
            "n_replies",
        )
    )


def apply_corrections(counts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to ``counts``. This is idempotent because corrections hold full rows rather than deltas."""
    upserts = corrections.where("change_type <> 'delete'").select(*counts.columns)
    return union([anti_join_keys(counts, corrections, *COUNTS_KEY), upserts])


def backfill_counts(history: EventHistory, store: VersionedTables) -> None:
    """Backfill the stored ``counts`` with all late rows and save the applied changes as ``corrections``."""
    published = store.read("counts")
    corrections = materialize(
        compute_count_corrections(published, _post_counts(history))
    )
    store.replace(
        counts=apply_corrections(published, corrections), corrections=corrections
    )
