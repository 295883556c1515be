"""Process a broker's backlog in steps, advancing all shards together.

A *pass* snapshots every shard's end offset and splits the backlog into equal steps. A step reads each shard's next
offset range, so no shard runs ahead and each is read strictly in order. An event is *emitted* to the typed tables once
the watermarks of all shards are more than ``MAX_DELAY`` past it. Until then it is buffered, even across runs.

A step's output is determined by its offsets and is appended once, as batch ``step_no - 1``. Its state is committed
last, with a single rename, so a job interrupted at any point resumes without losing or duplicating events.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from threadpulse.defaults import MAX_DELAY
from threadpulse.functions.time import created_ts
from threadpulse.operators.clocks import SHARD
from threadpulse.operators.relational import union
from threadpulse.session import run_concurrently
from threadpulse.sources import topics
from threadpulse.sources.brokers import Broker, Offsets
from threadpulse.sources.feeds import (
    BatchMetadata,
    get_ingestion_manifest,
    deduplicate_messages,
)
from threadpulse.sources.roster import from_rows, to_rows
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.manifest import Manifest
from threadpulse.storage.scratch import create_literal_df, materialize, scratch_scope
from threadpulse.storage.tables import BatchLog

_POSITION_SCHEMA = "topic string, shard int, next_offset bigint, clock_ts bigint"
_COUNT_COLUMNS = ("n_passed", "n_held", "n_rejected")


@dataclass(frozen=True)
class CatchUpPass:
    """The numbered ``steps`` that advance all shards from their ``start`` offsets to their ``end`` offsets."""

    steps: range
    start: Offsets
    end: Offsets

    def offsets_after(self, step_no: int) -> Offsets:
        n_completed = step_no + 1 - self.steps.start
        return {
            shard: self.start.get(shard, 0)
            + (end - self.start.get(shard, 0)) * n_completed // len(self.steps)
            for shard, end in self.end.items()
        }


class CatchUpJob:
    """Appends a broker's events to ``post_events``, ``comment_events`` and ``like_events``, and its rejected messages
    to ``quarantine``. The ``progress`` table records the state of every shard after every step.

    Like ingestion, it commits each step together with the shard set and the global watermark. A streaming job can
    therefore consume the output folder while the backlog is still being processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        broker: Broker,
        output_folder: PathLike,
        state_folder: PathLike,
    ):
        self.spark = spark
        self.broker = broker
        self.output = Tables(spark, output_folder)
        self._passes = Manifest(Location(spark, state_folder) / "passes")
        self._steps = BatchLog(spark, Location(spark, state_folder) / "steps")

    def table(self, name: str) -> BatchLog:
        return BatchLog(self.spark, self.output.location(name))

    def run(self, n_steps: int) -> None:
        """Resume any interrupted pass, then process any new backlog in ``n_steps`` steps."""
        if n_steps < 1:
            raise ValueError("a pass needs at least one step")
        n_passes = self._passes.count()
        if not n_passes and self.table("progress").folder.exists():
            raise FileExistsError(
                f"{self.output.folder} was written by a job with another state folder"
            )
        get_ingestion_manifest(self.output).folder.make_folder()
        last_pass = (
            self._finish(n_passes - 1) if n_passes else CatchUpPass(range(1), {}, {})
        )
        end_offsets = {**last_pass.end, **self.broker.end_offsets()}
        if not n_passes or end_offsets != last_pass.end:
            step_bounds = last_pass.steps.stop, last_pass.steps.stop + n_steps
            self._passes.add(
                n_passes,
                steps=step_bounds,
                start=to_rows(last_pass.end),
                end=to_rows(end_offsets),
            )
            self._finish(n_passes)

    def progress(self) -> DataFrame:
        """Return one row per ``step_no`` and shard with its ``next_offset``, its watermark (``clock_ts``), the global
        watermark (``frontier_ts``), and the counts of messages emitted so far, still buffered, and rejected so far.
        """
        return self.table("progress").read()

    def held(self) -> DataFrame:
        """Return the events buffered for a later step or run."""
        return (self._steps.batch(self._steps.last_number()) / "held").read_table()

    def _finish(self, pass_no: int) -> CatchUpPass:
        entry = self._passes[pass_no]
        plan = CatchUpPass(
            range(*entry["steps"]), from_rows(entry["start"]), from_rows(entry["end"])
        )
        for step_no in plan.steps:
            if not self._steps.batch(step_no).exists():
                with scratch_scope(self.spark), self._steps.batch(
                    step_no
                ).staged() as staging_dir:
                    metadata = BatchMetadata(
                        self._steps.batch(step_no - 1) if step_no > 1 else None,
                        staging_dir,
                    )
                    self._step(
                        step_no,
                        plan.offsets_after(step_no - 1),
                        plan.offsets_after(step_no),
                        metadata,
                    )
        return plan

    def _step(
        self, step_no: int, start: Offsets, stop: Offsets, metadata: BatchMetadata
    ) -> None:
        classified = topics.classify_messages(
            deduplicate_messages(self.broker.read(start, stop), metadata)
        )
        messages = materialize(topics.clear_parsed_payloads(classified))
        shard_watermarks = from_rows(metadata.recall("clocks", []))
        for *shard, max_ts in (
            messages.where("outcome = 'mark'")
            .groupBy(*SHARD)
            .agg(F.max("mark_ts"))
            .collect()
        ):
            shard_watermarks[tuple(shard)] = max(
                max_ts, shard_watermarks.get(tuple(shard), max_ts)
            )
        metadata.keep("clocks", to_rows(shard_watermarks))
        watermark = (
            min(shard_watermarks.values(), default=None)
            if shard_watermarks.keys() >= stop.keys()
            else None
        )

        events = topics.select_decoded_fields(
            messages.where("outcome IN ('loaded', 'late')")
        )
        counts = [topics.rejected(messages).selectExpr(*SHARD, "1L AS n_rejected")]
        if metadata.previous:
            events = union([events, (metadata.previous / "held").read_table()])
            counts.append(
                self.table("progress")
                .batch(step_no - 2)
                .read_table()[[*SHARD, "n_passed", "n_rejected"]]
            )
        is_ready = (
            lit(False) if watermark is None else created_ts() + MAX_DELAY < watermark
        )
        n_emitted = is_ready.cast("bigint")
        counts.append(
            events.select(
                *SHARD, n_emitted.alias("n_passed"), (1 - n_emitted).alias("n_held")
            )
        )
        positions = [
            (*shard, offset, shard_watermarks.get(shard))
            for shard, offset in stop.items()
        ]
        progress = (
            union([create_literal_df(self.spark, positions, _POSITION_SCHEMA), *counts])
            .groupBy(lit(step_no).alias("step_no"), *SHARD)
            .agg(
                *(F.max(name).alias(name) for name in ("next_offset", "clock_ts")),
                lit(watermark).cast("bigint").alias("frontier_ts"),
                *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS),
            )
        )
        tables = {
            **topics.split_events_by_table(events.where(is_ready)),
            "quarantine": topics.rejected(messages),
        }
        run_concurrently(
            self.spark,
            partial((metadata.current / "held").write_table, events.where(~is_ready)),
            partial(self.table("progress").append, progress, step_no - 1),
            *(
                partial(self.table(name).append, df, step_no - 1)
                for name, df in tables.items()
            ),
        )
        # Events are buffered until the global watermark passes them, so readers see it as every shard's progress.
        shards = [
            {"topic": topic, "shard": shard, "arrival": watermark, "mark": watermark}
            for topic, shard in stop
        ]
        get_ingestion_manifest(self.output).add(
            step_no - 1, shards=shards, low_water=None
        )
