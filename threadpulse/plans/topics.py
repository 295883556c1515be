"""Queries over captured topic messages: decoding, watermarks and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.defaults import BATCH_BYTES
from threadpulse.functions.time import created_ts
from threadpulse.jobs.catch_up import CatchUpJob
from threadpulse.operators import clocks
from threadpulse.operators.relational import union
from threadpulse.sources import topics
from threadpulse.sources.brokers import FileBroker
from threadpulse.sources.feeds import Capture
from threadpulse.sources.records import EVENT_SCHEMAS
from threadpulse.sources.replay import replay
from threadpulse.sources.roster import infer_shard_set
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import materialize, new_scratch_folder
from threadpulse.storage.tables import VersionedTables
from threadpulse.streaming.ingest import TopicIngest
from threadpulse.streaming.post_stats import PostStats
from threadpulse.streaming.released import WatermarkedPostStats


def _read_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read_spread("topic_messages")


def _read_typed_events(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    columns = [
        created_ts().alias("ts") if name == "created_at" else name
        for name in EVENT_SCHEMAS[topic]
    ]
    return topics.decode_valid_events(
        _read_topic_messages(spark, folder), topic
    ).select("msg_id", *columns)


def decode_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid post messages into typed rows, including their tag lists."""
    return _read_typed_events(spark, folder, "posts")


def decode_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid comment messages into typed rows; invalid parent IDs become null."""
    return _read_typed_events(spark, folder, "comments")


def decode_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid like messages into typed rows."""
    return _read_typed_events(spark, folder, "likes")


def decode_rejects(
    spark: SparkSession, folder: str, output_folder: PathLike | None = None
) -> DataFrame:
    """Quarantine messages that are neither valid events nor watermarks, and return them with the rejection reason."""
    store = VersionedTables(spark, output_folder or new_scratch_folder(spark))
    store.replace(
        quarantine=topics.rejected(
            topics.classify_messages(_read_topic_messages(spark, folder))
        )
    )
    return store.read("quarantine").select("msg_id", "topic", "reason")


def watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's watermark after every watermark message, and whether that message was stale."""
    return clocks.shard_clocks(
        topics.extract_watermarks(Tables(spark, folder).read("topic_messages"))
    )


def joint_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each advance of the global watermark across topics and shards, which determines when reports may run."""
    messages = Tables(spark, folder).read("topic_messages")
    return clocks.global_frontier(
        materialize(topics.extract_watermarks(messages)), messages
    )


def reorder_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watermark message that flushes each valid event, and the event's rank by event time in that flush."""
    messages = _read_topic_messages(spark, folder)
    events = union(
        topics.decode_valid_events(messages, topic) for topic in EVENT_SCHEMAS
    ).withColumn("ts", created_ts())
    return clocks.reorder_events(
        events, topics.extract_watermarks(Tables(spark, folder).read("topic_messages"))
    )


def _create_capture_feed(archive: Tables, folder: PathLike) -> Capture:
    """Create the input folder for replaying the archive's messages and return a feed that reads from it."""
    Tables(archive.spark, folder).location("topic_messages").make_folder()
    return Capture(
        archive.spark, folder, infer_shard_set(archive.read("topic_messages"))
    )


def _run_ingestion(spark: SparkSession, folder: str) -> TopicIngest:
    work_dir = new_scratch_folder(spark)
    archive = Tables(spark, folder)
    feed = _create_capture_feed(archive, work_dir / "input")
    ingest_job = TopicIngest(spark, work_dir / "output", work_dir / "state")
    replay(archive, feed.tables, ["topic_messages"], lambda _: ingest_job.run(feed))
    return ingest_job


def ingest_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the messages into typed tables and side tables, and return message counts by shard and outcome."""
    return _run_ingestion(spark, folder).summary()


def shard_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the messages and return each shard's progress and watermark lag as of the last commit."""
    return _run_ingestion(spark, folder).shard_progress()


def post_stats_from_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both statistics reports from raw messages by chaining the ingestion and statistics streaming jobs."""
    work_dir = new_scratch_folder(spark)
    archive = Tables(spark, folder)
    feed = _create_capture_feed(archive, work_dir / "input")
    ingest_job = TopicIngest(spark, work_dir / "events", work_dir / "ingest-state")
    stats_job = PostStats(
        spark, work_dir / "events", work_dir / "output", work_dir / "stats-state"
    )

    def process_batch(is_last: bool) -> None:
        ingest_job.run(feed)
        stats_job.run(finish=is_last)

    replay(archive, feed.tables, ["topic_messages"], process_batch)
    return stats_job.reports()


def release_reports_on_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Emit the statistics reports as the global watermark advances, and return a summary of each emitted report."""
    work_dir = new_scratch_folder(spark)
    archive = Tables(spark, folder)
    feed = _create_capture_feed(archive, work_dir / "input")
    job = WatermarkedPostStats(spark, feed, work_dir / "output", work_dir / "state")
    replay(archive, feed.tables, ["topic_messages"], lambda _: job.run())
    return job.summary()


def missed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late events excluded from the emitted reports because they arrived behind the global watermark.

    The capture is streamed in place, in micro-batches of bounded size, regardless of file order.
    """
    work_dir = new_scratch_folder(spark)
    shards = infer_shard_set(Tables(spark, folder).read("topic_messages"))
    feed = Capture(spark, folder, shards, max_bytes=BATCH_BYTES)
    job = WatermarkedPostStats(spark, feed, work_dir / "output", work_dir / "state")
    job.run()
    return job.read("late").selectExpr(
        "msg_id",
        "topic",
        "shard",
        "unix_seconds(created_at) AS ts",
        "unix_seconds(arrived_at) AS arrived_ts",
    )


def catch_up_topics(spark: SparkSession, folder: str, n_steps: int = 4) -> DataFrame:
    """Consume the messages as a broker backlog in ``n_steps`` offset ranges, and return per-shard state after each."""
    work_dir = new_scratch_folder(spark)
    messages = Tables(spark, folder).read("topic_messages")
    broker = FileBroker(spark, work_dir / "broker", infer_shard_set(messages))
    broker.append(topics.to_kafka(messages))
    job = CatchUpJob(spark, broker, work_dir / "output", work_dir / "state")
    job.run(n_steps)
    return job.progress()
