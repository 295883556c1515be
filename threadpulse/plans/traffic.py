"""Queries that monitor the health of the event streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import rollups, traffic
from threadpulse.operators.relational import union
from threadpulse.sources.deliveries import Deliveries
from threadpulse.sources.replay import Result, deliver_archive, replay
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.storage.scratch import new_scratch_folder
from threadpulse.streaming import monitors
from threadpulse.streaming.backfill import backfill
from threadpulse.streaming.ordering import EventOrderer


def tick_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events of each type that become visible at each 300-second tick."""
    history = Tables(spark, folder).history()
    return traffic.traffic_per_tick(history.events("created_at"), history.ticks)


def delay_bound_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events each stream would drop at each of several allowed-lateness thresholds."""
    return traffic.delay_bound_sweep(
        Tables(spark, folder).history().events("created_at", "arrived_at")
    )


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily quantiles of each stream's arrival delay."""
    return traffic.delay_quantiles(
        Tables(spark, folder).history().events("created_at", "arrived_at")
    )


def hot_posts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter posts that receive at least 1% of a day's likes, with approximate counts."""
    return traffic.heavy_hitter_posts(Tables(spark, folder).read("like_events"))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values of each foreign key column that have no match in the referenced table."""
    return rollups.dangling_references(Tables(spark, folder).read)


def delivery_ledger(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Deliver the events in equal arrival-time intervals, and summarize each batch from its commit metadata alone."""
    writer = Deliveries(spark, new_scratch_folder(spark))
    list(deliver_archive(Tables(spark, folder), writer, EVENT_TABLES, n_batches))
    return writer.ledger()


def _run_monitor(
    spark: SparkSession,
    folder: str,
    job: Callable[..., Result],
    columns: list[str] | None = None,
) -> Result:
    work_dir = new_scratch_folder(spark)
    input_tables = Tables(spark, work_dir / "input")

    def process_batch(is_last: bool) -> Result:
        return job(
            spark,
            input_tables.folder,
            work_dir / "output",
            work_dir / "state",
            finish=is_last,
        )

    return replay(
        Tables(spark, folder),
        input_tables,
        list(EVENT_TABLES.values()),
        process_batch,
        columns=columns,
    )


def stream_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events, and count the on-time ones in every five-minute window."""
    return _run_monitor(
        spark, folder, monitors.count_traffic, ["created_at", "arrived_at"]
    )


def stream_ordered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all three event streams, and emit the on-time events in event-time order at each tick."""
    return backfill(EventOrderer, spark, folder).read("events")


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events, route those that exceed the allowed lateness to side tables, and return them."""
    side_tables = _run_monitor(
        spark, folder, lambda *args, finish: monitors.capture_late_events(*args)
    )
    return union(
        side_table.selectExpr(
            f"'{event_type}' AS event_type",
            "comment_id AS ref_id" if event_type == "comment" else "post_id AS ref_id",
            "person_id",
            "unix_seconds(created_at) AS ts",
            "unix_seconds(arrived_at) AS arrived_ts",
        )
        for event_type, side_table in side_tables.items()
    )
