"""Input feeds for streaming jobs, with tracking of unread data.

Limiting the micro-batch size must not affect results. When files overlap in time, a clock mark can be read before the
events that precede it, so every feed also reports its *low watermark*: the earliest arrival time among available but
unread rows. A feed saves its position in a metadata folder, which the job persists with each micro-batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, unix_micros

from threadpulse.functions.time import DISTANT_FUTURE
from threadpulse.operators.relational import union
from threadpulse.sources import topics
from threadpulse.sources.brokers import Kafka, FileBroker
from threadpulse.sources.roster import (
    ShardSet,
    from_rows,
    to_shard_set,
    read_shard_set,
    to_rows,
    build_uniform_shard_set,
)
from threadpulse.sources.tables import EVENT_TABLES, SCHEMAS, Tables
from threadpulse.storage.location import Location, PathLike, observe_metrics
from threadpulse.storage.manifest import Manifest, get_latest_entry_number
from threadpulse.storage.scratch import materialize, materialize_with_metrics
from threadpulse.storage.tables import BatchLog

# The low watermark, in epoch microseconds, of a fully consumed feed.
ALL_READ = DISTANT_FUTURE

_FILE_PATH_EXPR = "_metadata.file_path AS file"


@dataclass(frozen=True)
class BatchMetadata:
    """A feed's metadata folders for the ``current`` micro-batch and the ``previous`` one, if any."""

    previous: Location | None
    current: Location

    def recall(self, name: str, default: Any) -> Any:
        return (
            (self.previous / f"_{name}.json").read_json() if self.previous else default
        )

    def keep(self, name: str, value: Any) -> None:
        (self.current / f"_{name}.json").write_json(value)

    def kept(self, name: str) -> Any:
        return (self.current / f"_{name}.json").read_json()


class Feed(ABC):
    """Base class for streaming inputs.

    For each micro-batch of :meth:`stream`, a job calls :meth:`rows`, stores the result, then calls :meth:`low_water`.
    """

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame that Spark splits into micro-batches and tracks in its checkpoint."""

    def rows(self, batch_df: DataFrame, metadata: BatchMetadata) -> DataFrame:
        """Resolve a micro-batch to its data rows."""
        return batch_df

    @abstractmethod
    def low_water(self, stored_df: DataFrame, metadata: BatchMetadata) -> int | None:
        """Return the earliest arrival time among unread rows, or None if only per-shard ordering is known."""

    def progress(self, metadata: BatchMetadata) -> list[dict[str, Any]]:
        """Return the latest ``arrival`` and highest ``mark`` the writer reported per ``topic`` and ``shard``."""
        return []


class TopicFeed(Feed):
    """A feed of raw messages, as described in :mod:`threadpulse.sources.topics`."""

    @abstractmethod
    def roster(self) -> ShardSet:
        """Return the shards to wait for, including those with no messages yet."""


def _track_earliest_unread_arrival(
    tables: Sequence[Location],
    stored_df: DataFrame,
    metadata: BatchMetadata,
    rate_limited: bool,
) -> int:
    """Record which files of plain tables have been read, and return the earliest arrival time in the unread files.

    These tables have no manifest, so rate-limited reads require a file listing. Only the arrival column of new files
    is scanned.
    """
    spark = stored_df.sparkSession
    tracked_df = stored_df.selectExpr("file", f"{ALL_READ}L AS arrival")
    if metadata.previous:
        tracked_df = union([tracked_df, (metadata.previous / "files").read_table()])
    tracked_df = tracked_df.groupBy("file").agg(F.max("arrival").alias("arrival"))
    if rate_limited:
        paths = [table.path for table in tables]
        tracked_df = materialize(tracked_df)
        listing_df = spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        ).selectExpr(_FILE_PATH_EXPR, "modificationTime")
        min_mtime = unix_micros(F.min("modificationTime"))
        new_files_df, metrics = materialize_with_metrics(
            listing_df.join(tracked_df, "file", "anti"), oldest=min_mtime
        )
        if metrics["oldest"] is not None:
            arrivals_df = spark.read.schema("arrived_at timestamp").parquet(
                *paths, recursiveFileLookup=True
            )
            arrivals_df = arrivals_df.where(
                f"_metadata.file_modification_time >= timestamp_micros({metrics['oldest']})"
            )
            earliest_df = arrivals_df.groupBy(expr(_FILE_PATH_EXPR)).agg(
                unix_micros(F.min("arrived_at")).alias("arrival")
            )
            tracked_df = union(
                [
                    tracked_df,
                    new_files_df.select("file")
                    .join(earliest_df, "file", "left")
                    .fillna({"arrival": ALL_READ}),
                ]
            )
    tracked_df, observation = observe_metrics(
        tracked_df, earliest=coalesce(F.min("arrival"), lit(ALL_READ))
    )
    (metadata.current / "files").write_table(tracked_df)
    return observation.get["earliest"]


def _get_new_manifest_entries(batch_df: DataFrame, metadata: BatchMetadata) -> range:
    """Return the manifest entry numbers that are new in this micro-batch, and save the latest one."""
    previous_entry = metadata.recall("entry", -1)
    latest_entry = get_latest_entry_number(batch_df, previous_entry)
    metadata.keep("entry", latest_entry)
    return range(previous_entry + 1, latest_entry + 1)


def deduplicate_messages(records: DataFrame, metadata: BatchMetadata) -> DataFrame:
    """Convert records to messages, dropping duplicates resent by a producer within or across micro-batches."""
    deduplicated_df, latest_keys = topics.drop_resent_records(
        records, from_rows(metadata.recall("keys", []))
    )
    metadata.keep("keys", to_rows(latest_keys))
    return topics.from_kafka(deduplicated_df)


class Capture(TopicFeed):
    """Reads a folder's ``topic_messages`` table, oldest file first. Files may overlap arbitrarily.

    Uses ``shards`` if given, falling back to the shard set stored in the folder and then to the default shard set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        shards: Iterable[Iterable] | None = None,
        max_files: int | None = None,
        max_bytes: int | None = None,
    ):
        self.tables = Tables(spark, folder)
        self.limits = (max_files, max_bytes)
        self.shards = (
            read_shard_set(self.tables.folder)
            if shards is None
            else to_shard_set(shards)
        )

    def roster(self) -> ShardSet:
        return build_uniform_shard_set() if self.shards is None else self.shards

    def stream(self) -> DataFrame:
        return self.tables.stream("topic_messages", *self.limits).selectExpr(
            "*", _FILE_PATH_EXPR
        )

    def low_water(self, stored_df: DataFrame, metadata: BatchMetadata) -> int:
        return _track_earliest_unread_arrival(
            [self.tables.location("topic_messages")],
            stored_df,
            metadata,
            any(self.limits),
        )


class FileBrokerFeed(TopicFeed):
    """Reads records from a file-backed broker. Each micro-batch is aligned to commit boundaries across all shards
    and spans as many commits as fit in ``max_bytes``, with a minimum of one."""

    def __init__(self, broker: FileBroker, max_bytes: int | None = None):
        self.broker, self.max_bytes = broker, max_bytes

    def roster(self) -> ShardSet:
        return self.broker.roster()

    def stream(self) -> DataFrame:
        if self.max_bytes is None:
            return self.broker.commits.stream()
        (max_commit_bytes,) = (
            self.broker.commits.table("n_bytes bigint").agg(F.max("n_bytes")).first()
        )
        return self.broker.commits.stream(
            max(1, self.max_bytes // (max_commit_bytes or self.max_bytes))
        )

    def rows(self, batch_df: DataFrame, metadata: BatchMetadata) -> DataFrame:
        return deduplicate_messages(
            self.broker.batches(_get_new_manifest_entries(batch_df, metadata)), metadata
        )

    def low_water(self, stored_df: DataFrame, metadata: BatchMetadata) -> int | None:
        return None if metadata.kept("entry") + 1 in self.broker.commits else ALL_READ


class KafkaFeed(TopicFeed):
    """Reads records from a Kafka cluster, at most ``max_messages`` per micro-batch."""

    def __init__(self, broker: Kafka, max_messages: int | None = None):
        self.broker = broker
        self.max_messages = max_messages

    def roster(self) -> ShardSet:
        return self.broker.roster()

    def stream(self) -> DataFrame:
        return self.broker.stream(self.max_messages)

    def rows(self, batch_df: DataFrame, metadata: BatchMetadata) -> DataFrame:
        return deduplicate_messages(materialize(batch_df), metadata)

    def low_water(self, stored_df: DataFrame, metadata: BatchMetadata) -> None:
        return None


class EventFileFeed(Feed):
    """Reads plain event tables, up to ``max_files`` from each per micro-batch, and adds an ``event_type`` column."""

    def __init__(
        self, tables: Tables, event_types: Collection[str], max_files: int | None = None
    ):
        self.tables, self.max_files = tables, max_files
        self.names = {
            event_type: EVENT_TABLES[event_type] for event_type in event_types
        }

    def stream(self) -> DataFrame:
        return union(
            self.tables.stream(
                name, self.max_files, schema=f"{SCHEMAS[name]}, shard int"
            ).selectExpr("*", _FILE_PATH_EXPR, f"'{event_type}' AS event_type")
            for event_type, name in self.names.items()
        )

    def low_water(self, stored_df: DataFrame, metadata: BatchMetadata) -> int:
        tables = [self.tables.location(name) for name in self.names.values()]
        return _track_earliest_unread_arrival(
            tables, stored_df, metadata, self.max_files is not None
        )


def get_ingestion_manifest(tables: Tables) -> Manifest:
    """Return the ingestion commit log.

    Each entry holds the latest arrival and highest mark per shard, plus the ingestion job's own low watermark.
    """
    return Manifest(tables.folder / "commits")


class IngestedEventFeed(EventFileFeed):
    """Reads event tables that use the ingestion commit format, up to ``max_files`` commits per micro-batch.

    Only the folders of those commits are listed, regardless of the length of the commit history.
    """

    def stream(self) -> DataFrame:
        return get_ingestion_manifest(self.tables).stream(self.max_files)

    def rows(self, batch_df: DataFrame, metadata: BatchMetadata) -> DataFrame:
        """Return the events from the new commits, plus any other rows the job has unioned into its stream."""
        batch_ids = _get_new_manifest_entries(batch_df, metadata)
        events_df = union(
            BatchLog(self.tables.spark, self.tables.location(name))
            .read_batches(batch_ids, f"{SCHEMAS[name]}, shard int")
            .withColumn("event_type", lit(event_type))
            for event_type, name in self.names.items()
        )
        return union([events_df, batch_df.where("number IS NULL").drop("number")])

    def low_water(self, stored_df: DataFrame, metadata: BatchMetadata) -> int | None:
        return self._commit(metadata)["low_water"]

    def progress(self, metadata: BatchMetadata) -> list[dict[str, Any]]:
        return self._commit(metadata)["shards"]

    def _commit(self, metadata: BatchMetadata) -> dict[str, Any]:
        batch_id = metadata.kept("entry")
        return (
            get_ingestion_manifest(self.tables)[batch_id]
            if batch_id >= 0
            else {"low_water": None, "shards": []}
        )
