"""Streams whose micro-batches are processed in event-time order.

Linking replies is recursive and clustering is iterative, so neither fits into a single streaming plan. The jobs
built on this module therefore run batch operators inside ``foreachBatch``, on *finalized* events only.

An on-time row arrives at most ``MAX_DELAY`` after it was created. Once every shard of every input has reached a given
time, and all earlier arrivals have been read, no on-time row created ``MAX_DELAY`` earlier can still arrive. The last
tick before that cutoff is the watermark: older events are finalized, and newer ones are buffered for a later
micro-batch. Buffered events stay in their original micro-batch, so each is written once, however long a shard lags.
Results for finalized events are never revised, so output and state are append-only.

Everything a step writes is determined by the stored micro-batches, and is written once per batch ID. A job can
therefore restart from any point without losing or duplicating rows.
"""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadpulse.defaults import MAX_DELAY, TICK_SECONDS
from threadpulse.functions.time import (
    DISTANT_FUTURE,
    MICROS_PER_SECOND,
    ReportCalendar,
    Schedule,
    created_ts,
    is_late,
)
from threadpulse.operators.relational import get_earliest_versions, union
from threadpulse.session import run_concurrently
from threadpulse.sources.feeds import (
    EventFileFeed,
    Feed,
    IngestedEventFeed,
    BatchMetadata,
    get_ingestion_manifest,
)
from threadpulse.sources.roster import ShardSet, Shard, to_shard_set
from threadpulse.sources.tables import Tables
from threadpulse.sources.topics import EVENT_TYPES
from threadpulse.storage.keyed import BATCHES_PER_ROLLUP, StateSpec, StateTable
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.manifest import Manifest
from threadpulse.storage.scratch import materialize, scratch_scope
from threadpulse.storage.tables import BatchLog, write_tables
from threadpulse.streaming.clock import Clock, EventTimeRange, summarize

END_OF_INPUT = "end"
PROGRESS_FILE = "_clock.json"

_INTERNAL_COLUMNS = ("ts", "file", "mark_ts", "payload", "outcome", "reason")


@dataclass(frozen=True)
class Step:
    """Processing context for one micro-batch: its finalized events, due reports, and access to state and output.

    Output is stored under ``number``, the batch ID, and state under ``serial``, the count of earlier steps.
    ``n_bytes`` is the size of the stored micro-batch.
    """

    job: SettledStream
    number: int
    serial: int
    settled: DataFrame
    held: Callable[[], DataFrame]
    calendar: ReportCalendar
    tentative: bool = False
    n_bytes: int = 0

    @property
    def last(self) -> bool:
        return self.calendar.until == DISTANT_FUTURE

    def events(self, event_type: str) -> DataFrame:
        return self.settled.where(col("event_type") == event_type)

    def recall(self, spec: StateSpec, template: DataFrame) -> DataFrame:
        """Read all state from earlier steps. On the first step, return no rows, with the schema of ``template``."""
        return (
            self.job.memory_table(spec).before(self.serial)
            if self.serial
            else template.limit(0)
        )

    def look_up(
        self, spec: StateSpec, template: DataFrame, lookup_keys: DataFrame
    ) -> DataFrame:
        """Like :meth:`recall`, but return all rows for the keys in ``lookup_keys``, and possibly for other keys."""
        if not self.serial:
            return template.limit(0)
        return self.job.memory_table(spec).look_up(
            self.serial, lookup_keys, self.n_bytes
        )

    def remember(self, spec: StateSpec, df: DataFrame) -> DataFrame:
        """Append rows to state and return a scan of them. Every step but the last must append to each state table."""
        return (
            materialize(df)
            if self.last
            else self.job.memory_table(spec).append(df, self.serial)
        )

    def leave(self, spec: StateSpec, df: DataFrame) -> None:
        """Like :meth:`remember`, for rows that only later steps read."""
        if not self.last:
            self.remember(spec, df)

    def recent(self, spec: StateSpec, window: int) -> StateSpec:
        """Return a copy of ``spec`` whose fold evicts rows with a ``last_ts`` too old for any open report's window."""
        is_recent = col("last_ts") > self.calendar.since - window
        return replace(spec, fold=lambda df: spec.fold(df.where(is_recent)))

    def recall_recent(
        self, spec: StateSpec, template: DataFrame, window: int
    ) -> DataFrame:
        return self.recent(spec, window).fold(self.recall(spec, template))

    def fix(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the stored value, or compute it. The first non-None result of a non-tentative step is persisted."""
        file = self.job.state / f"{name}.json"
        if file.exists():
            return file.read_json()
        value = compute()
        if value is not None and not self.tentative:
            file.write_json_once(value)
        return value

    def first_seen(self, spec: StateSpec, *columns: str) -> DataFrame:
        """Return the earliest version of each finalized event of type ``spec.name`` whose ID is not yet in state."""
        events = self.events(spec.name)
        earliest = get_earliest_versions(events, spec.key, *columns)
        return earliest.join(
            self.look_up(spec, earliest, events).select(spec.key), spec.key, "anti"
        )

    def is_due(self, schedule: Schedule) -> bool:
        """Whether to publish: a report is complete, or the step is tentative or the first, which creates the tables."""
        return self.number == 0 or self.tentative or bool(schedule.times())

    def publish(self, name: str, df: DataFrame) -> None:
        self.job.output_log(name).append(df, self.number)

    def look_ahead(self) -> Step:
        """Return the tentative step that would follow if the input ended now. It does not modify the job's state."""
        calendar = replace(
            self.calendar, since=self.calendar.until, until=DISTANT_FUTURE
        )
        return replace(
            self,
            serial=self.serial + 1,
            settled=self.held(),
            calendar=calendar,
            tentative=True,
        )


class SettledStream(ABC):
    """Base class for streaming jobs over the event tables in ``input_folder``, written per shard in arrival order.

    If the folder is written by ingestion, a backfill or deliveries, their commits list the new files, all shards and
    each shard's progress. Idle shards then do not block the watermark, while shards that have not reported yet do.
    Rejected rows are written in full to the output table ``late``, with the reason ``delay`` (they exceeded the maximum
    delay) or ``closed`` (their shard had already passed their tick or been retired, or the input had been ended).
    """

    # The event types that the job reads, mapped to the columns it needs besides the two timestamps. Ticks start
    # from the earliest event of the first type.
    inputs: Mapping[str, Sequence[str]]

    # Number of steps of a state table that are compacted into one folder.
    rollup_every = BATCHES_PER_ROLLUP

    # Seconds by which deliveries may be out of arrival order.
    delivery_slack = 0

    # For input without a shard list: the number of shards per table to wait for, even before their first row.
    n_shards = 0

    def __init__(
        self,
        spark: SparkSession,
        input_folder: PathLike,
        output_folder: PathLike,
        state_folder: PathLike,
    ):
        self.spark = spark
        self.tables = Tables(spark, input_folder)
        self.output = Location(spark, output_folder)
        self.state = Location(spark, state_folder)
        self._arrivals = BatchLog(spark, self.state / "arrivals")
        # The job's stream watches this folder, so a new entry triggers a micro-batch even if no event arrives.
        self._retirements = Manifest(self.state / "control")

    @abstractmethod
    def process(self, step: Step) -> None:
        """Process the events finalized by a micro-batch. Micro-batches that close no tick are skipped."""

    def prepare(self, events: DataFrame) -> DataFrame:
        """Add columns to incoming events, row by row, before they are stored."""
        return events

    def review(self, step: Step) -> None:
        """Hook called after every micro-batch, including skipped ones."""

    def close(self) -> None:
        """Hook called when the job's query terminates for any reason."""

    def output_log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, self.output / name)

    def memory_table(self, spec: StateSpec) -> StateTable:
        return StateTable(spec, self.state / "memory" / spec.name, self.rollup_every)

    def read(self, name: str) -> DataFrame:
        """Read all rows published so far to an output table."""
        return self.output_log(name).read()

    def shard_times(self) -> dict[Shard, int | None]:
        """Return the time each expected shard had reached by the last micro-batch. Reports wait for the slowest."""
        return self.reached(self._clock(max(self._arrivals.numbers(), default=-1)))

    def silent_shards(self) -> list[Shard]:
        """Return the shards that have reported no progress yet, and therefore block all reports."""
        return [shard for shard, ts in self.shard_times().items() if ts is None]

    def retired_shards(self) -> ShardSet:
        count = self._retirements.count()
        return to_shard_set(self._retirements[count - 1]["retired"] if count else [])

    def retire(self, shards: Iterable[Shard]) -> None:
        """Permanently stop waiting for a subset of the shards in :meth:`shard_times`. A running job needs no restart.

        There is no idle timeout, since results would then depend on when the job ran. If a retired shard resumes, its
        rows are accepted while their ticks are open, and go to ``late`` otherwise. Retiring a shard is idempotent.
        """
        retired = self.retired_shards()
        to_retire = to_shard_set(shards) - retired
        if not to_retire:
            return
        awaited = self.shard_times().keys() - retired
        if not to_retire < awaited:
            raise ValueError(
                f"name some, but not all, of the awaited shards {sorted(awaited, key=str)}"
            )
        self._retirements.add(
            self._retirements.count(), retired=list(retired | to_retire)
        )

    def obsolete_state(self) -> list[str]:
        """List the state folders that the job will never read again. Deleting them is left to a retention task."""
        # The latest micro-batch may be replayed, which requires the state of the one before it.
        recovery_batch_id = (self._arrivals.last_number() or 0) - 1
        oldest_batch_id = self.oldest_needed(recovery_batch_id)
        folders = [
            self._arrivals.batch(batch_id)
            for batch_id in self._arrivals.numbers()
            if batch_id < oldest_batch_id
        ]
        for name in (self.state / "memory").names():
            folders += self.memory_table(StateSpec(name)).obsolete(
                self._clock(recovery_batch_id).steps
            )
        return sorted(folder.path for folder in folders)

    def oldest_needed(self, batch_id: int) -> int:
        """Return the ID of the oldest stored micro-batch read by the batch after ``batch_id``."""
        return min(
            (span.batch for span in self._clock(batch_id).open_spans()),
            default=batch_id,
        )

    def start(
        self, interval: str = "1 minute", max_files: int | None = None
    ) -> StreamingQuery:
        """Start a query that polls for new files every ``interval`` until stopped."""
        query = self._writer(max_files).trigger(processingTime=interval).start()

        def close_on_termination() -> None:
            # Failures surface to the caller through the query itself.
            with suppress(StreamingQueryException):
                query.awaitTermination()
            self.close()

        threading.Thread(target=close_on_termination, daemon=True).start()
        return query

    def run(self, finish: bool = False, max_files: int | None = None) -> None:
        """Process all available files and stop. ``max_files`` limits the files per input, or ingestion commits, in each
        micro-batch. ``finish`` permanently marks the end of the input and also completes the open reports.
        """
        if finish and max_files is not None:
            self.run(max_files=max_files)
        if finish:
            self._end_marker.write_json_once(END_OF_INPUT)
        try:
            self._writer(max_files).trigger(
                availableNow=True
            ).start().awaitTermination()
        finally:
            self.close()

    def feed(self, max_files: int | None) -> Feed:
        is_ingested = get_ingestion_manifest(self.tables).folder.exists()
        return (IngestedEventFeed if is_ingested else EventFileFeed)(
            self.tables, self.inputs, max_files
        )

    def reached(self, progress: Clock) -> dict[Shard, int | None]:
        """Map each expected shard to the time it has reached according to ``progress``."""
        return progress.reached(self.inputs)

    def admit(
        self,
        feed: Feed,
        df: DataFrame,
        metadata: BatchMetadata,
        batch_id: int,
        previous: Clock,
    ) -> DataFrame:
        """Add the event time ``ts`` and a rejection ``reason``, which is null for valid rows."""
        reason = when(is_late(), "delay").when(previous.is_settled(), "closed")
        return df.withColumn("ts", created_ts()).withColumn("reason", reason)

    def advance(
        self, feed: Feed, stored_df: DataFrame, metadata: BatchMetadata, previous: Clock
    ) -> Clock:
        """Return the stream progress after the micro-batch in ``stored_df``."""
        summary, low_watermark = run_concurrently(
            self.spark,
            partial(summarize, stored_df, "event_type"),
            partial(feed.low_water, stored_df, metadata),
        )
        progress = previous.expecting(
            product(self.inputs, range(self.n_shards))
        ).with_shards(
            (
                (EVENT_TYPES[shard["topic"]], shard["shard"]),
                shard["arrival"],
                shard["mark"],
            )
            for shard in feed.progress(metadata)
            if shard["topic"] in EVENT_TYPES
        )
        progress = progress.having_seen(summary, anchor=next(iter(self.inputs)))
        if any(row.stream == END_OF_INPUT for row in summary):
            return replace(progress, settled_before=DISTANT_FUTURE)
        frontier = progress.frontier(self.inputs)
        if frontier is None or progress.latest is None:
            return progress
        if low_watermark is not None:
            frontier = min(frontier, low_watermark // MICROS_PER_SECOND)
        # Cap the watermark, because reports end at the first tick after the latest event.
        return progress.settling(
            min(
                frontier - MAX_DELAY - self.delivery_slack,
                progress.latest + TICK_SECONDS,
            )
        )

    @property
    def _end_marker(self) -> Location:
        """The end-of-input marker file. It is read as a stream row, so that a replayed micro-batch sees it again."""
        return self.state / "control" / END_OF_INPUT

    def _writer(self, max_files: int | None) -> DataStreamWriter:
        checkpoint = self.state / "checkpoint"
        self.output_log("late").require_checkpoint(checkpoint)
        # The end marker must not be processed before files deferred by the rate limit.
        feed = self.feed(None if self._end_marker.exists() else max_files)
        control = self.spark.readStream.text(
            (self.state / "control").make_folder().path
        )
        end_marker = control.where(col("value") == json.dumps(END_OF_INPUT))
        source = union(
            [feed.stream(), end_marker.selectExpr(f"'{END_OF_INPUT}' AS event_type")]
        )
        writer = source.writeStream.foreachBatch(partial(self._on_batch, feed))
        return writer.option("checkpointLocation", checkpoint.path)

    def _clock(self, batch_id: int) -> Clock:
        return (
            Clock.from_json(
                (self._arrivals.batch(batch_id) / PROGRESS_FILE).read_json()
            )
            if batch_id >= 0
            else Clock()
        )

    def _rows(self, batch_id: int) -> Location:
        return self._arrivals.batch(batch_id) / "rows"

    def _events(
        self, batch_id: int, spans: Sequence[EventTimeRange], progress: Clock
    ) -> DataFrame:
        """Read the valid events not yet finalized as of ``progress``, from this micro-batch and those in ``spans``."""
        folders = [
            self._rows(batch).path
            for batch in sorted({batch_id, *(span.batch for span in spans)})
        ]
        df = self.spark.read.schema(self._rows(batch_id).table_schema()).parquet(
            *folders
        )
        return df.where(isnull("reason") & ~progress.is_settled())

    def _store(
        self, feed: Feed, batch_df: DataFrame, batch_id: int, previous: Clock
    ) -> None:
        """Commit the micro-batch, the feed's metadata and the updated progress with a single rename.

        Unused columns are dropped, since even as nulls they would add per-row overhead.
        The few rejected rows are also stored in full, in a separate table.
        """
        with self._arrivals.batch(batch_id).staged() as staging:
            metadata = BatchMetadata(
                self._arrivals.batch(batch_id - 1) if batch_id else None, staging
            )
            df = self.admit(
                feed, feed.rows(batch_df, metadata), metadata, batch_id, previous
            )
            event_columns = [
                name for name in df.columns if name not in _INTERNAL_COLUMNS
            ]
            late_df = df.where("ts IS NOT NULL AND reason IS NOT NULL").select(
                *event_columns, "reason"
            )
            required_columns = {
                *_INTERNAL_COLUMNS,
                "event_type",
                "topic",
                "shard",
                "created_at",
                "arrived_at",
            }
            unused_columns = set(df.columns).difference(
                required_columns, *self.inputs.values()
            )
            write_tables(
                staging, rows=self.prepare(df).drop(*unused_columns), late=late_df
            )
            progress = self.advance(
                feed, (staging / "rows").read_table(), metadata, previous
            )
            is_step = not batch_id or progress.settled_before > previous.settled_before
            (staging / PROGRESS_FILE).write_json(
                replace(progress, steps=previous.steps + is_step).to_json()
            )

    def _take_step(self, batch_id: int, previous: Clock) -> None:
        progress = self._clock(batch_id)
        calendar = ReportCalendar(
            progress.origin,
            progress.latest,
            previous.settled_before,
            progress.settled_before,
        )
        finalized = self._events(batch_id, progress.settled_spans(), previous).where(
            progress.is_settled()
        )
        read_buffered = partial(self._events, batch_id, progress.open_spans(), progress)
        step = Step(
            self,
            batch_id,
            progress.steps - 1,
            finalized,
            read_buffered,
            calendar,
            n_bytes=self._rows(batch_id).size(),
        )
        if progress.steps > previous.steps:
            self.process(step)
        if not previous.finished:
            self.review(step)

    def _on_batch(self, feed: Feed, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._clock(batch_id - 1)
        batch_folder = self._arrivals.batch(batch_id)
        with scratch_scope(self.spark):
            if not batch_folder.exists():
                self._store(
                    feed,
                    batch_df,
                    batch_id,
                    replace(previous, retired=self.retired_shards()),
                )
            write_late_rows = partial(
                self.output_log("late").append,
                (batch_folder / "late").read_table(),
                batch_id,
            )
            run_concurrently(
                self.spark,
                write_late_rows,
                partial(self._take_step, batch_id, previous),
            )
