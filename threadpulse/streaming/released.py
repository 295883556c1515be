"""Post statistics computed directly from raw topics and emitted based solely on the watermarks of all shards."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from threadpulse.defaults import MAX_DELAY
from threadpulse.functions.time import created_ts
from threadpulse.operators import clocks
from threadpulse.operators.relational import lookup, union
from threadpulse.session import run_concurrently
from threadpulse.sources import topics
from threadpulse.sources.feeds import BatchMetadata, TopicFeed
from threadpulse.sources.roster import Shard, to_shard_set
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import create_literal_df, materialize
from threadpulse.streaming.arrival_order import MESSAGES, ArrivalOrderBuffer
from threadpulse.streaming.clock import Clock, summarize
from threadpulse.streaming.post_stats import PostStats
from threadpulse.streaming.settled import Step

# Sentinel arrival time for watermarks carried over from earlier micro-batches, so they sort before every message.
_MIN_TIMESTAMP_EXPR = "timestamp_micros(-4611686018427387904)"


class WatermarkedPostStats(PostStats):
    """Computes the :class:`PostStats` reports from a feed of raw ``messages``.

    The frontier is the minimum watermark across the feed's expected shards. A report at T is emitted once the frontier
    reaches ``T + MAX_DELAY``, even after the last event, and stays pending across restarts until then. An event is
    flagged as *missed*, and written in full to ``late``, only if the frontier was more than ``MAX_DELAY`` past it
    before it arrived. Rejected messages are written to ``quarantine``, and every frontier advance to ``frontier``.

    Messages are processed in arrival order (:mod:`threadpulse.streaming.arrival_order`), so micro-batch size limits do
    not affect results. A ``live`` input may be read mid-delivery, so its latest messages are buffered until every
    shard has sent a later one. Otherwise, the available input is assumed to be everything that has arrived so far.

    Retired shards are excluded from the frontier. Any resulting advance is timestamped with the latest arrival time
    processed so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: TopicFeed,
        output_folder: PathLike,
        state_folder: PathLike,
        live: bool = False,
    ):
        super().__init__(spark, state_folder, output_folder, state_folder)
        self.messages = messages
        self.shards = sorted(messages.roster())
        self.live = live
        self._order = ArrivalOrderBuffer(self._arrivals)

    def feed(self, max_files: int | None) -> TopicFeed:
        return self.messages

    def reached(self, progress: Clock) -> dict[Shard, int | None]:
        return {
            shard: progress.marks.get(shard)
            for shard in self.shards
            if shard not in progress.retired
        }

    def admit(
        self,
        feed: TopicFeed,
        batch_df: DataFrame,
        metadata: BatchMetadata,
        batch_id: int,
        previous_progress: Clock,
    ) -> DataFrame:
        classified_df = topics.clear_parsed_payloads(
            topics.classify_messages(batch_df)
        ).withColumn("event_type", topics.event_type())
        watermark_by_shard = self.reached(previous_progress)
        messages_df = classified_df.dropna(subset="topic")
        messages_df = self._order.pass_on(
            feed,
            messages_df,
            metadata,
            batch_id,
            to_shard_set(watermark_by_shard),
            complete=not self.live,
        )
        watermarks_df = messages_df.where("outcome = 'mark'")
        events_df = messages_df.where("outcome IN ('loaded', 'late')").withColumn(
            "ts", created_ts()
        )
        shard_rows = [
            (*shard, watermark) for shard, watermark in watermark_by_shard.items()
        ]
        shards_df = create_literal_df(
            self.spark, shard_rows, "topic string, shard int, mark_ts bigint"
        )
        previous_watermarks_df = shards_df.dropna().withColumn(
            "arrived_at", expr(_MIN_TIMESTAMP_EXPR)
        )
        active_watermarks_df = watermarks_df.select(
            *previous_watermarks_df.columns
        ).join(shards_df, list(clocks.SHARD), "semi")
        frontier_dir = metadata.current / "frontier"
        frontier_dir.write_table(
            clocks.frontier_steps(
                union([previous_watermarks_df, active_watermarks_df]), shards_df
            )
        )
        missed_df = clocks.find_late_events(
            events_df, frontier_dir.read_table(), MAX_DELAY
        ).withColumn("reason", lit("missed"))
        return union(
            [
                lookup(
                    events_df.drop("reason"),
                    materialize(missed_df),
                    ["arrived_at", "ts"],
                ),
                watermarks_df,
            ]
        )

    def advance(
        self,
        feed: TopicFeed,
        stored_df: DataFrame,
        metadata: BatchMetadata,
        previous_progress: Clock,
    ) -> Clock:
        progress = previous_progress.having_seen(
            summarize(stored_df, "topic"), anchor="posts"
        )
        watermarks = self.reached(progress).values()
        if watermarks and None not in watermarks:
            progress = progress.settling(min(watermarks) - MAX_DELAY)
        return (
            progress
            if progress.latest is None
            else replace(progress, latest=max(progress.latest, progress.settled_before))
        )

    def _new_frontier_steps(self, batch_id: int) -> DataFrame:
        frontier_df = (self._arrivals.batch(batch_id) / "frontier").read_table()
        previous_progress = self._clock(batch_id - 1)
        if (
            previous_progress.arrivals
            and previous_progress.retired != self._clock(batch_id).retired
        ):
            latest_arrival_expr = (
                f"timestamp_seconds({max(previous_progress.arrivals.values())})"
            )
            return frontier_df.withColumn(
                "reached_at",
                expr(
                    f"IF(reached_at > {_MIN_TIMESTAMP_EXPR}, reached_at, {latest_arrival_expr})"
                ),
            )
        return frontier_df.where(f"reached_at > {_MIN_TIMESTAMP_EXPR}")

    def review(self, step: Step) -> None:
        batch_dir = self._arrivals.batch(step.number)
        run_concurrently(
            self.spark,
            lambda: step.publish("frontier", self._new_frontier_steps(step.number)),
            lambda: step.publish(
                "quarantine", topics.rejected((batch_dir / MESSAGES).read_table())
            ),
        )

    def oldest_needed(self, batch_id: int) -> int:
        return min(
            super().oldest_needed(batch_id), self._order.oldest_holding(batch_id)
        )

    def summary(self) -> DataFrame:
        """Return the release time and totals of each emitted report that has active posts."""
        sum_exprs = [
            F.sum(f"n_{name}").alias(f"sum_{name}")
            for name in ("comments", "replies", "people")
        ]
        reports_df = (
            self.reports()
            .groupBy("report", "report_ts")
            .agg(count("*").alias("n_posts"), *sum_exprs)
        )
        released_df = clocks.with_frontier_reached_time(
            reports_df,
            "released_ts",
            self.read("frontier"),
            col("report_ts") + MAX_DELAY,
        )
        return released_df.select(
            "report", "report_ts", "released_ts", *reports_df.columns[2:]
        )
