"""Delivery of typed events to streaming jobs, for producers that do not use a broker.

When files are written directly to a table, a job must list them all to find new ones, may see one table's files before
another's, and cannot discover a shard that has not produced data yet. A *delivery* is a numbered batch across all three
event tables, published atomically using the same commit format as ingestion. The commit lists the shards to wait for
and may include a completeness watermark, which guarantees that everything before that time has been delivered.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, unix_seconds
from pyspark.sql.types import StructType

from threadpulse.functions.time import DISTANT_PAST, MICROS_PER_SECOND
from threadpulse.session import run_concurrently
from threadpulse.sources.feeds import get_ingestion_manifest
from threadpulse.sources.roster import to_shard_set, write_shard_set, read_shard_set
from threadpulse.sources.tables import EVENT_TABLES, SCHEMAS, Tables
from threadpulse.sources.topics import EVENT_TYPES
from threadpulse.storage.location import PathLike, observe_metrics
from threadpulse.storage.tables import BatchLog

# Shard set for producers whose rows are not sharded.
UNSHARDED_TOPICS = to_shard_set((topic, None) for topic in EVENT_TYPES)

_RECEIPT_FILE = "_receipt.json"
_LEDGER_SCHEMA = (
    "complete_before bigint, receipts array<struct<"
    "event_type: string, n_events: bigint, first_arrived_ts: bigint, last_arrived_ts: bigint, n_overdue: bigint>>"
)


class Deliveries:
    """The single writer for a folder of event tables, which any number of streaming jobs may read concurrently.

    Jobs wait for all ``shards``, which default to the folder's stored shard set, or to unsharded topics if it has none.
    If ``ordered`` is true, each shard's rows are delivered in arrival order and advance that shard's clock. Otherwise,
    deliveries may overlap arbitrarily, and reports are emitted only as the completeness watermark advances.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        shards: Iterable[Iterable] | None = None,
        ordered: bool = True,
    ):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.ordered = ordered
        self.commits = get_ingestion_manifest(self.tables)
        stored_shards = read_shard_set(self.tables.folder)
        if stored_shards is None and any(
            self.tables.location(name).exists() for name in EVENT_TABLES.values()
        ):
            raise FileExistsError(f"{folder} holds event tables of another writer")
        self.roster = (
            (stored_shards or UNSHARDED_TOPICS)
            if shards is None
            else to_shard_set(shards)
        )
        if stored_shards not in (None, self.roster):
            raise ValueError(
                f"{folder} was set up with other shards: {sorted(stored_shards)}"
            )
        write_shard_set(self.tables.folder, self.roster)
        # Create the folder now so that jobs started before the first delivery know to expect commits.
        self.commits.folder.make_folder()

    def deliver(
        self,
        delivery_no: int,
        events: Mapping[str, DataFrame],
        complete_before: int | None = None,
    ) -> bool:
        """Commit ``events``, keyed by event type, as delivery ``delivery_no``. Numbers are consecutive from 0.

        ``complete_before`` is a watermark guaranteeing that all rows that arrived before this epoch second have been
        delivered, so idle shards do not block progress. It never moves backwards and may be sent without any events.
        Rows behind an earlier watermark are still stored and counted as overdue; jobs treat them as late if their
        tick has closed.

        After a failure, retry with the same rows and delivery number: data that was already written is skipped.
        Returns False if the delivery was already committed.
        """
        if unknown_types := set(events) - set(EVENT_TABLES):
            raise ValueError(f"unknown event types: {sorted(unknown_types)}")
        if delivery_no in self.commits:
            return False
        if delivery_no and delivery_no - 1 not in self.commits:
            raise ValueError(
                f"the next delivery is number {self.commits.count()}, not {delivery_no}"
            )
        prev_watermark = (
            self.commits[delivery_no - 1]["complete_before"] if delivery_no else None
        )
        writes = (
            partial(self._store, delivery_no, name, events.get(name), prev_watermark)
            for name in EVENT_TABLES
        )
        receipts = run_concurrently(self.spark, *writes)
        watermark = max(
            (ts for ts in (prev_watermark, complete_before) if ts is not None),
            default=None,
        )
        self.commits.add(
            delivery_no,
            shards=[
                {"topic": topic, "shard": shard, "arrival": watermark, "mark": None}
                for topic, shard in self.roster
            ],
            low_water=(
                None
                if self.ordered
                else (
                    DISTANT_PAST if watermark is None else watermark * MICROS_PER_SECOND
                )
            ),
            complete_before=watermark,
            receipts=receipts,
        )
        return True

    def ledger(self) -> DataFrame:
        """Return one row per delivery and non-empty event type, with the resulting watermark. Reads only metadata."""
        commits_df = self.commits.table(_LEDGER_SCHEMA)
        ledger_df = commits_df.selectExpr(
            "number AS delivery_no",
            "inline(receipts)",
            "complete_before AS complete_before_ts",
        )
        return ledger_df.where("n_events > 0")

    def _store(
        self,
        delivery_no: int,
        event_type: str,
        df: DataFrame | None,
        prev_watermark: int | None,
    ) -> dict[str, Any]:
        """Idempotently write one table's batch of a delivery and return its receipt (write metrics)."""
        table_name = EVENT_TABLES[event_type]
        batch_dir = BatchLog(self.spark, self.tables.location(table_name)).batch(
            delivery_no
        )
        if not batch_dir.exists():
            with batch_dir.staged() as staging_dir:
                receipt = {"event_type": event_type, "n_events": 0}
                if df is not None:
                    arrived_ts = unix_seconds("arrived_at")
                    typed_df, observation = observe_metrics(
                        df.to(StructType.fromDDL(f"{SCHEMAS[table_name]}, shard int")),
                        n_events=count("*"),
                        n_timed=expr("count(created_at, arrived_at)"),
                        first_arrived_ts=F.min(arrived_ts),
                        last_arrived_ts=F.max(arrived_ts),
                        n_overdue=count_if(arrived_ts < lit(prev_watermark)),
                    )
                    staging_dir.write_table(typed_df)
                    receipt |= observation.get
                    if receipt.pop("n_timed") < receipt["n_events"]:
                        raise ValueError(
                            f"every {event_type} needs created_at and arrived_at"
                        )
                (staging_dir / _RECEIPT_FILE).write_json(receipt)
        return (batch_dir / _RECEIPT_FILE).read_json()
