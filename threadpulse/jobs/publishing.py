"""Publish event files to sharded topics, with watermarks that signal event-time progress to consumers."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    timestamp_seconds,
    unix_seconds,
    when,
)

from threadpulse.defaults import MAX_DELAY, SEND_RECORDS, TICK_SECONDS, TOPIC_SHARDS
from threadpulse.functions import fields
from threadpulse.operators.relational import with_row_number, union
from threadpulse.session import run_concurrently
from threadpulse.sources import files, topics
from threadpulse.sources.brokers import Broker, Kafka, FileBroker
from threadpulse.sources.records import EVENT_SCHEMAS
from threadpulse.sources.roster import (
    ShardSet,
    write_shard_set,
    build_uniform_shard_set,
)
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.manifest import Manifest
from threadpulse.storage.scratch import materialize, scratch_scope

RECEIPT_FILE = "_receipt.json"
PARTS_FILE = "_parts.json"

_RANGES_SCHEMA = "ranges array<struct<topic: string, shard: int, first_key: long, last_key: long, n_records: long>>"


def _build_watermarks(
    spark: SparkSession, topic: str, origin: int, max_ts: int, shards: int
) -> DataFrame:
    """Build a watermark on every shard for each tick that is more than one tick before the topic's latest event."""
    ticks = spark.range(origin, max(origin, max_ts - TICK_SECONDS), TICK_SECONDS).toDF(
        "ts"
    )
    return ticks.select(
        lit(topic).alias("topic"),
        explode(lit(list(range(shards)))).alias("shard"),
        topics.format_watermark(col("ts")).alias("line"),
        lit(True).alias("is_mark"),
        "ts",
    )


class _EventFeed:
    """The event lines of a data folder that have a valid timestamp, and their watermarks."""

    def __init__(
        self, spark: SparkSession, data_folder: PathLike, shards: int, limit: int | None
    ):
        self.spark = spark
        self.shards = shards
        self.data = files.DataFolder(spark, data_folder)
        lines = files.filter_data_lines(self.data.lines(EVENT_SCHEMAS), *EVENT_SCHEMAS)
        if limit is not None:
            lines = files.get_first_records(lines, limit)
        with_raw_ts = lines.withColumn("ts", expr("split_part(line, '|', 3)"))
        self.lines = materialize(
            with_raw_ts.withColumn("ts", unix_seconds(fields.instant(col("ts"))))
        )
        topic_stats = self.lines.groupBy("dataset").agg(
            count("ts").alias("n_lines"),
            expr("min_by(ts, line_id) FILTER (WHERE ts IS NOT NULL) AS first_ts"),
            F.max("ts").alias("newest_ts"),
            expr("bit_xor(xxhash64(line_id, line)) AS checksum"),
        )
        self.facts = {row.dataset: row.asDict() for row in topic_stats.collect()}

    def messages(self) -> DataFrame:
        origin = self.facts.get("posts", {}).get("first_ts")
        watermarks = [
            _build_watermarks(
                self.spark, topic, origin, stats["newest_ts"], self.shards
            )
            for topic, stats in self.facts.items()
            if origin is not None and stats["n_lines"]
        ]
        shard_expr = f"int(pmod(line_id, {self.shards})) AS shard"
        events = self.lines.selectExpr(
            "dataset AS topic", shard_expr, "line", "false AS is_mark", "ts", "line_id"
        )
        return union([events.where("ts IS NOT NULL"), *watermarks]).withColumn(
            "payload", col("line").cast("binary")
        )

    def deliver_once(
        self, target: Location, write_fn: Callable[[Location], None], **settings: Any
    ) -> dict[str, int]:
        """Write ``target`` with ``write_fn``, plus a quarantine, the shard set and a receipt. Returns lines per topic.

        If ``target`` exists, this is a no-op, or raises ``FileExistsError`` if input or settings differ from its receipt.
        """
        receipt = {"shards": self.shards, "topics": self.facts, **settings}
        if not target.exists():
            rejected = self.data.quarantine(
                [self.lines.withColumn("reason", expr("nvl2(ts, NULL, 'created_at')"))]
            )
            with target.staged() as staging_dir:
                run_concurrently(
                    self.spark,
                    partial(write_fn, staging_dir),
                    partial((staging_dir / "quarantine").write_table, rejected),
                )
                write_shard_set(staging_dir, build_uniform_shard_set(self.shards))
                (staging_dir / RECEIPT_FILE).write_json(receipt)
        elif (target / RECEIPT_FILE).read_json() != receipt:
            raise FileExistsError(
                f"{target} was made from other input; choose a new output folder"
            )
        return {
            topic: self.facts.get(topic, {}).get("n_lines", 0)
            for topic in EVENT_SCHEMAS
        }


def publish_topics(
    spark: SparkSession,
    data_folder: PathLike,
    output_folder: PathLike,
    shards: int = TOPIC_SHARDS,
    limit: int | None = None,
) -> dict[str, int]:
    """Publish every event line that has a valid timestamp, unchanged, and return the number of lines per topic.

    Writes ``topic_messages`` under ``published``, partitioned by topic and shard, for ingestion to read. On every
    shard, a watermark follows all lines with an earlier timestamp. File modification times follow event time, so a
    rate-limited reader advances all shards together. Lines without a valid timestamp go to ``quarantine``. The write
    is atomic and idempotent: a rerun changes nothing, and fails if the input has changed.
    """
    feed = _EventFeed(spark, data_folder, shards, limit)

    def write_messages(staging_dir: Location) -> None:
        ordered = feed.messages().orderBy("ts", desc("is_mark"), "line_id")
        messages = ordered.select(
            monotonically_increasing_id().alias("msg_id"),
            "topic",
            "shard",
            timestamp_seconds("ts").alias("arrived_at"),
            "payload",
            "is_mark",
            concat_ws("-", "topic", "shard").alias("partition"),
        )
        table = Tables(spark, staging_dir).location("topic_messages")
        table.write_table(
            messages.sortWithinPartitions("partition", "msg_id"), ["partition"]
        )
        table.date_in_name_order("*/part-*")

    return feed.deliver_once(
        Location(spark, output_folder) / "published", write_messages
    )


def read_published_messages(spark: SparkSession, output_folder: PathLike) -> DataFrame:
    return (
        Tables(spark, Location(spark, output_folder) / "published")
        .location("topic_messages")
        .read_table()
    )


class Outbox:
    """Numbered outgoing messages, split into bounded parts, with a commit log (``ledger``) of the parts already sent.

    Each part holds the same fraction of every topic, and so the next key range of every shard. All messages are
    persisted before any is sent, so a retry reuses the same keys and consumers can deduplicate on them.
    """

    def __init__(self, spark: SparkSession, output_folder: PathLike):
        self.folder = Location(spark, output_folder) / "sent"
        self.ledger = Manifest(Location(spark, output_folder) / "ledger")

    @staticmethod
    def fill(staging_dir: Location, messages: DataFrame, part_records: int) -> None:
        counts = dict(messages.groupBy("topic").count().collect())
        # Cap the number of parts at the largest topic's record count so that no part is empty.
        n_parts = min(
            math.ceil(sum(counts.values()) / part_records),
            max(counts.values(), default=0),
        )
        topic_size = coalesce(
            *(when(col("topic") == topic, n) for topic, n in counts.items()), lit(1)
        )
        parts = messages.withColumn("part", floor(col("msg_id") * n_parts / topic_size))
        (staging_dir / "outbox").write_table(parts, ["part"])
        (staging_dir / PARTS_FILE).write_json(n_parts)

    def send(self, broker: Broker) -> None:
        """Send the uncommitted parts in order, committing each one once the broker has received all of it."""
        spark = self.folder.spark
        table = self.folder / "outbox"
        receipt = {
            key: value
            for key, value in (self.folder / RECEIPT_FILE).read_json().items()
            if key != "brokers"
        }
        fingerprint = hashlib.sha256(
            json.dumps(receipt, sort_keys=True).encode()
        ).hexdigest()[:16]
        self.ledger.folder.make_folder()
        for part in range(self.ledger.count(), (self.folder / PARTS_FILE).read_json()):
            messages = spark.read.schema(table.table_schema()).parquet(
                (table / f"part={part}").path
            )
            key_ranges = messages.groupBy("topic", "shard").agg(
                F.min("msg_id").alias("first_key"),
                F.max("msg_id").alias("last_key"),
                count("*").alias("n_records"),
            )
            with scratch_scope(spark):
                broker.append(topics.to_kafka(messages, fingerprint))
            self.ledger.add(part, ranges=[row.asDict() for row in key_ranges.collect()])

    def sent_ranges(self) -> DataFrame:
        """Return the key range and record count for each sent ``part`` and shard, from the commit log."""
        return self.ledger.table(_RANGES_SCHEMA).selectExpr(
            "number AS part", "inline(ranges)"
        )


def send_records(
    spark: SparkSession,
    data_folder: PathLike,
    output_folder: PathLike,
    brokers: str | None = None,
    shards: int = TOPIC_SHARDS,
    limit: int | None = None,
    delay: int = 1,
    part_records: int = SEND_RECORDS,
) -> dict[str, int]:
    """Send the lines and watermarks of :func:`publish_topics` as Kafka records, and return the line count per topic.

    A line's record timestamp is its event time plus ``delay``, so replayed history is not treated as late. A topic's
    records are keyed by a zero-based sequence number in time order, with lines ahead of watermarks, and each shard
    receives them in that order. Lines are assigned round-robin, so shards are evenly loaded over any time range.
    Without ``brokers``, the same records go to a file-backed broker in the output folder (see :func:`stand_in`).

    Records are sent in parts of about ``part_records``. An interrupted run resumes from the first uncommitted part,
    and a rerun after a completed run sends nothing. The library's consumers see every record exactly once.
    """
    if not 0 < delay < MAX_DELAY:
        raise ValueError(f"the delay must be from 1 to {MAX_DELAY - 1} seconds")
    feed = _EventFeed(spark, data_folder, shards, limit)
    outbox = Outbox(spark, output_folder)

    def write_outbox(staging_dir: Location) -> None:
        arrived_at = expr(f"timestamp_seconds(ts + IF(is_mark, 0, {delay}))")
        timestamped = (
            feed.messages().withColumn("arrived_at", arrived_at).drop("line", "ts")
        )
        numbered = with_row_number(
            timestamped,
            "place",
            keys=["topic"],
            order=["arrived_at", "is_mark", "line_id", "shard"],
        )
        sharded = numbered.withColumn(
            "shard", expr(f"IF(is_mark, shard, int((place - 1) % {shards}))")
        )
        outbox.fill(
            staging_dir,
            sharded.selectExpr(
                "place - 1 AS msg_id", *topics.ENVELOPE_COLUMNS[1:], "payload"
            ),
            part_records,
        )

    n_lines = feed.deliver_once(
        outbox.folder, write_outbox, brokers=brokers, delay=delay
    )
    shard_set = build_uniform_shard_set(shards)
    outbox.send(
        Kafka(spark, brokers, shard_set)
        if brokers
        else stand_in(spark, output_folder, shard_set)
    )
    return n_lines


def stand_in(
    spark: SparkSession, output_folder: PathLike, shards: ShardSet | None = None
) -> FileBroker:
    """Return the file-backed broker in the output folder of :func:`send_records`."""
    return FileBroker(spark, Location(spark, output_folder) / "broker", shards)


def read_sent_records(spark: SparkSession, output_folder: PathLike) -> DataFrame:
    """Read the file-backed broker's records as a consumer sees them: deduplicated, in Spark's Kafka source schema."""
    broker = stand_in(spark, output_folder)
    return topics.drop_resent_records(broker.read({}, broker.end_offsets()), {})[0]
