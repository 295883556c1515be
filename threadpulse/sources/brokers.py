"""Message brokers. Each shard (topic partition) is an ordered, append-only log that is read by offset range.

Records use the schema of Spark's Kafka source and sink; see :func:`threadpulse.sources.topics.to_kafka`.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from threadpulse.operators.relational import with_row_number
from threadpulse.session import get_shuffle_partitions
from threadpulse.sources.roster import (
    ShardSet,
    Shard,
    from_rows,
    write_shard_set,
    read_shard_set,
    to_rows,
    build_uniform_shard_set,
)
from threadpulse.sources.topics import RECORD_NO_EXPR
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.manifest import Manifest
from threadpulse.storage.scratch import create_literal_df, new_scratch_folder
from threadpulse.storage.tables import BatchLog

# Maps each shard to the offset of its next record. Missing shards default to offset 0.
Offsets = Mapping[Shard, int]

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)

_SHARD_COLUMNS = ["topic", "partition"]


class Broker(ABC):
    """Broker interface used by publishers and consumers."""

    @abstractmethod
    def roster(self) -> ShardSet:
        """Return all shards, including empty ones."""

    @abstractmethod
    def append(self, records: DataFrame) -> None:
        """Append records to their shards in numeric key order. A failure may leave a partial write."""

    @abstractmethod
    def end_offsets(self) -> Offsets:
        """Return the current end offset of each shard."""

    @abstractmethod
    def read(self, start: Offsets, stop: Offsets) -> DataFrame:
        """Read the shards listed in ``stop``, from their ``start`` (inclusive) to ``stop`` (exclusive) offsets."""


class Kafka(Broker):
    """A Kafka cluster with the given ``shards``. Requires Spark's Kafka connector."""

    connector = "kafka"

    def __init__(
        self, spark: SparkSession, servers: str, shards: ShardSet | None = None
    ):
        self.spark = spark
        self.servers = servers
        self.shards = shards or build_uniform_shard_set()

    def roster(self) -> ShardSet:
        return self.shards

    def append(self, records: DataFrame) -> None:
        """Write each shard from a single task to preserve record order. Callers must bound the batch size."""
        sorted_df = records.repartition(*_SHARD_COLUMNS).sortWithinPartitions(
            expr(RECORD_NO_EXPR)
        )
        sorted_df.write.save(
            format=self.connector, mode="append", **self.write_options()
        )

    def end_offsets(self) -> Offsets:
        """Get end offsets from the progress of an empty stream started at ``latest``, as Spark has no API for them."""
        empty_stream = self.spark.readStream.load(
            format=self.connector, **self.read_options(start="latest")
        )
        with new_scratch_folder(self.spark).temporary_folder() as checkpoint:
            writer = empty_stream.writeStream.format("noop").option(
                "checkpointLocation", checkpoint.path
            )
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
        (source,) = json.loads(query.lastProgress.json)["sources"]
        offsets = {
            (topic, int(n)): end
            for topic, shards in source["endOffset"].items()
            for n, end in shards.items()
        }
        return {**dict.fromkeys(self.shards, 0), **offsets}

    def read(self, start: Offsets, stop: Offsets) -> DataFrame:
        return self.spark.read.load(
            format=self.connector, **self.range_options(start, stop)
        )

    def stream(self, max_messages: int | None = None) -> DataFrame:
        """Stream all records. Spark splits ``max_messages`` across the shards in proportion to their backlogs."""
        return self.spark.readStream.load(
            format=self.connector, **self.read_options(max_messages)
        )

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
        }

    def read_options(
        self, max_messages: int | None = None, start: str = "earliest"
    ) -> dict[str, str]:
        rate_limit = (
            {} if max_messages is None else {"maxOffsetsPerTrigger": str(max_messages)}
        )
        subscription = {
            "subscribe": ",".join(sorted({topic for topic, _ in self.shards}))
        }
        return {
            **self._source_options(),
            **subscription,
            "startingOffsets": start,
            **rate_limit,
        }

    def range_options(self, start: Offsets, stop: Offsets) -> dict[str, str]:
        assigned = {
            topic: [partition for name, partition in sorted(stop) if name == topic]
            for topic, _ in sorted(stop)
        }

        def to_json(offsets: Offsets) -> str:
            return json.dumps(
                {
                    topic: {n: offsets.get((topic, n), 0) for n in assigned[topic]}
                    for topic in assigned
                }
            )

        ranges = {
            "assign": json.dumps(assigned),
            "startingOffsets": to_json(start),
            "endingOffsets": to_json(stop),
        }
        return {**self._source_options(), **ranges}

    def _source_options(self) -> dict[str, str]:
        """Return the common source options. ``minPartitions`` splits a hot shard's offset range across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            "failOnDataLoss": "true",
            "minPartitions": str(get_shuffle_partitions(self.spark)),
        }


class FileBroker(Broker):
    """A file-backed broker. If ``shards`` is given, the folder is created when missing.

    Each append writes a batch to the ``records`` table, partitioned by topic and shard. Its entry in ``commits`` then
    records each shard's end offset, so readers open only the batches that contain the requested offsets.
    """

    def __init__(
        self, spark: SparkSession, folder: PathLike, shards: ShardSet | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.records, self.commits = BatchLog(spark, self.folder / "records"), Manifest(
            self.folder / "commits"
        )
        if shards is not None:
            self.commits.folder.make_folder()
            write_shard_set(self.folder, shards)

    def roster(self) -> ShardSet:
        shards = read_shard_set(self.folder)
        if shards is None:
            raise FileNotFoundError(f"{self.folder} does not stand in for a broker")
        return shards

    def append(self, records: DataFrame) -> None:
        batch_id = self.commits.count()
        # Like a real broker, keep records from a producer that failed after writing them.
        if self.records.batch(batch_id).exists():
            self._commit(batch_id)
            batch_id += 1
        previous_offsets = to_rows(self.offsets_after(batch_id - 1))
        end_offsets_df = create_literal_df(
            self.spark, previous_offsets, "topic string, partition int, end bigint"
        )
        ranked_df = with_row_number(
            records.withColumn("place", expr(RECORD_NO_EXPR)),
            "rank",
            keys=_SHARD_COLUMNS,
            order=["place"],
        )
        output_df = ranked_df.join(
            broadcast(end_offsets_df), _SHARD_COLUMNS, "left"
        ).selectExpr(
            *records.columns,
            "coalesce(end, 0) + rank - 1 AS offset",
            "concat(topic, '-', partition) AS log",
        )
        self.records.append(
            output_df.sortWithinPartitions("log", "offset"), batch_id, ["log"]
        )
        self._commit(batch_id)

    def end_offsets(self) -> Offsets:
        return self.offsets_after(self.commits.count() - 1)

    def offsets_after(self, batch_id: int) -> Offsets:
        """Return each shard's end offset as of a committed batch, or the initial offsets if ``batch_id`` is -1."""
        return (
            from_rows(self.commits[batch_id]["ends"])
            if batch_id >= 0
            else dict.fromkeys(self.roster(), 0)
        )

    def read(self, start: Offsets, stop: Offsets) -> DataFrame:
        ranges = {
            shard: range(start.get(shard, 0), end)
            for shard, end in stop.items()
            if end > start.get(shard, 0)
        }

        def exceeds_any_start(batch_id: int) -> bool:
            end_offsets = self.offsets_after(batch_id)
            return any(
                end_offsets.get(shard, 0) > offsets.start
                for shard, offsets in ranges.items()
            )

        def reaches_all_stops(batch_id: int) -> bool:
            end_offsets = self.offsets_after(batch_id)
            return all(
                end_offsets.get(shard, 0) >= offsets.stop
                for shard, offsets in ranges.items()
            )

        batch_ids = range(self.commits.count())
        first, last = (
            bisect_left(batch_ids, True, key=predicate)
            for predicate in (exceeds_any_start, reaches_all_stops)
        )
        records = self.batches(batch_ids[first : last + 1])
        if not ranges:
            return records
        # Push the overall offset range down to the Parquet reader, then filter on each shard's exact range.
        overall_range = min(offsets.start for offsets in ranges.values()), max(
            offsets[-1] for offsets in ranges.values()
        )
        bounds = [
            (*shard, offsets.start, offsets[-1]) for shard, offsets in ranges.items()
        ]
        bounds = create_literal_df(
            self.spark, bounds, "topic string, partition int, first bigint, last bigint"
        )
        candidates_df = records.where(col("offset").between(*overall_range)).join(
            broadcast(bounds), _SHARD_COLUMNS
        )
        return candidates_df.where("offset BETWEEN first AND last").select(
            *records.columns
        )

    def batches(self, batch_ids: range) -> DataFrame:
        """Read all records in the given batches."""
        return self.records.read_batches(batch_ids, RECORD_SCHEMA)

    def _commit(self, batch_id: int) -> None:
        offset_rows = (
            self.batches(range(batch_id, batch_id + 1))
            .groupBy(*_SHARD_COLUMNS)
            .agg(F.max("offset") + 1)
            .collect()
        )
        offsets = {**self.offsets_after(batch_id - 1), **from_rows(offset_rows)}
        self.commits.add(
            batch_id, ends=to_rows(offsets), n_bytes=self.records.batch(batch_id).size()
        )
