"""Ingestion of raw topics into typed tables. The output folder serves as input for the other streaming jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadpulse.operators.clocks import SHARD
from threadpulse.operators.relational import union
from threadpulse.session import run_concurrently
from threadpulse.sources import topics
from threadpulse.sources.feeds import BatchMetadata, TopicFeed, get_ingestion_manifest
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.scratch import materialize, scratch_scope
from threadpulse.storage.tables import BatchLog
from threadpulse.streaming.clock import Clock

# Maps each output table to the outcome of the messages it stores.
OUTCOME_BY_TABLE = {
    **dict.fromkeys(EVENT_TABLES.values(), "loaded"),
    "late": "late",
    "marks": "mark",
    "quarantine": "rejected",
}

_SHARDS_SCHEMA = (
    "shards array<struct<topic: string, shard: int, arrival: bigint, mark: bigint>>"
)


class TopicIngest:
    """Routes each raw message to one of the tables in ``OUTCOME_BY_TABLE``, exactly once.

    After each batch, an entry in ``commits`` signals to downstream jobs that its folders are complete. The entry also
    records the feed's expected shards, their progress, and the feed's low watermark. Downstream jobs therefore lose no
    data if a rate limit makes ingestion read one shard, or one of several overlapping files, ahead of another.
    """

    def __init__(
        self, spark: SparkSession, output_folder: PathLike, state_folder: PathLike
    ):
        self.spark = spark
        self.output = Tables(spark, output_folder)
        self.commits = get_ingestion_manifest(self.output)
        self.checkpoint = Location(spark, state_folder) / "checkpoint"
        self._notes = BatchLog(spark, Location(spark, state_folder) / "notes")

    def table(self, name: str) -> BatchLog:
        return BatchLog(self.spark, self.output.location(name))

    def start(self, feed: TopicFeed, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that polls for new messages every ``interval`` until stopped."""
        return self._writer(feed).trigger(processingTime=interval).start()

    def run(self, feed: TopicFeed) -> None:
        """Process the messages available now and stop."""
        self._writer(feed).trigger(availableNow=True).start().awaitTermination()

    def summary(self) -> DataFrame:
        """Return message counts and ID ranges by topic, shard and outcome, computed from the output tables."""
        ingested_df = union(
            self.table(name)
            .read()
            .select(*topics.ENVELOPE_COLUMNS, lit(outcome).alias("outcome"))
            for name, outcome in OUTCOME_BY_TABLE.items()
        )
        return ingested_df.groupBy("topic", "shard", "outcome").agg(
            count("*").alias("n_messages"),
            F.min("msg_id").alias("first_msg_id"),
            F.max("msg_id").alias("last_msg_id"),
        )

    def shard_progress(self) -> DataFrame:
        """Return each expected shard's latest arrival time, watermark and lag behind the leading shard, as of the
        last commit. Reports are blocked by the shard with the highest lag, or by one without a watermark.
        """
        latest_commit_df = self.commits.table(_SHARDS_SCHEMA).where(
            col("number") == self.commits.count() - 1
        )
        return latest_commit_df.selectExpr(
            "inline(shards)", "array_max(shards.mark) AS lead"
        ).selectExpr(
            *SHARD, "arrival AS arrived_ts", "mark AS clock_ts", "lead - mark AS lag_s"
        )

    def _writer(self, feed: TopicFeed) -> DataStreamWriter:
        self.table("late").require_checkpoint(self.checkpoint)
        # Create the folder up front so downstream jobs started before the first batch completes expect commits.
        self.commits.folder.make_folder()
        writer = feed.stream().writeStream.foreachBatch(partial(self._on_batch, feed))
        return writer.option("checkpointLocation", self.checkpoint.path)

    def _on_batch(self, feed: TopicFeed, batch_df: DataFrame, batch_id: int) -> None:
        metadata_dir = self._notes.batch(batch_id)
        if not metadata_dir.exists():
            with scratch_scope(self.spark), metadata_dir.staged() as staging_dir:
                self._store(
                    feed,
                    batch_df,
                    batch_id,
                    BatchMetadata(
                        self._notes.batch(batch_id - 1) if batch_id else None,
                        staging_dir,
                    ),
                )
        # Commit last, since a commit guarantees that the batch has been written to every table.
        self.commits.add(batch_id, **BatchMetadata(None, metadata_dir).kept("commit"))

    def _store(
        self,
        feed: TopicFeed,
        batch_df: DataFrame,
        batch_id: int,
        metadata: BatchMetadata,
    ) -> None:
        messages_df = materialize(
            topics.clear_parsed_payloads(
                topics.classify_messages(feed.rows(batch_df, metadata))
            )
        )
        # Truncate arrival times to seconds like the decoded creation times, or downstream jobs would flag rows as late.
        arrival_ts = unix_seconds("arrived_at")
        loaded_df = messages_df.where("outcome = 'loaded'").withColumn(
            "arrived_at", timestamp_seconds(arrival_ts)
        )
        tables = {
            **topics.split_events_by_table(loaded_df),
            "late": topics.select_decoded_fields(messages_df.where("outcome = 'late'")),
            "marks": messages_df.where("outcome = 'mark'").select(
                *topics.ENVELOPE_COLUMNS, "mark_ts"
            ),
            "quarantine": topics.rejected(messages_df),
        }
        batch_progress, low_watermark, *_ = run_concurrently(
            self.spark,
            messages_df.groupBy(*SHARD)
            .agg(F.max(arrival_ts).alias("arrival"), F.max("mark_ts").alias("mark"))
            .collect,
            partial(feed.low_water, messages_df, metadata),
            *(
                partial(self.table(name).append, df, batch_id)
                for name, df in tables.items()
            ),
        )
        progress_rows = [
            *metadata.recall("commit", {"shards": []})["shards"],
            *batch_progress,
        ]
        progress = Clock().expecting(feed.roster())
        progress = progress.with_shards(
            ((row["topic"], row["shard"]), row["arrival"], row["mark"])
            for row in progress_rows
        )
        shards = [
            {
                "topic": topic,
                "shard": shard,
                "arrival": latest_arrival,
                "mark": progress.marks[topic, shard],
            }
            for (topic, shard), latest_arrival in progress.arrivals.items()
        ]
        metadata.keep("commit", {"shards": shards, "low_water": low_watermark})
