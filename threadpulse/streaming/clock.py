"""Event-time progress tracking for streaming jobs: per-shard watermarks and pending micro-batches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_seconds

from threadpulse.functions.time import DISTANT_FUTURE, DISTANT_PAST, tick_grid
from threadpulse.sources.roster import ShardSet, Shard, from_rows, to_shard_set, to_rows

_PER_SHARD_FIELDS = ("arrivals", "marks")


def _known(*values: int | None) -> list[int]:
    return [value for value in values if value is not None]


class EventTimeRange(NamedTuple):
    """The event times of the ``first`` and ``last`` valid events in a micro-batch."""

    batch: int
    first: int
    last: int


@dataclass(frozen=True)
class Clock:
    """A snapshot of stream progress after a micro-batch.

    An unsharded stream is represented by the single shard None.

    Attributes:
        arrivals: Latest arrival time per shard, or None for a shard that is expected but not yet seen.
        marks: Highest watermark per shard, or None if the shard has not sent one.
        origin: Event time of the earliest post.
        latest: Event time of the latest event.
        settled_before: The tick before which events are finalized.
        steps: Number of steps so far.
        batches: Number of micro-batches so far.
        spans: Event-time ranges of this micro-batch and of earlier ones that were not fully finalized when it began.
        retired: Shards that the job no longer waits for.
    """

    arrivals: Mapping[Shard, int | None] = field(default_factory=dict)
    marks: Mapping[Shard, int | None] = field(default_factory=dict)
    origin: int | None = None
    latest: int | None = None
    settled_before: int = DISTANT_PAST
    steps: int = 0
    batches: int = 0
    spans: Sequence[EventTimeRange] = ()
    retired: ShardSet = frozenset()

    def to_json(self) -> dict:
        per_shard = {name: to_rows(getattr(self, name)) for name in _PER_SHARD_FIELDS}
        return {**vars(self), **per_shard, "retired": list(self.retired)}

    @classmethod
    def from_json(cls, data: dict) -> Clock:
        per_shard = {name: from_rows(data[name]) for name in _PER_SHARD_FIELDS}
        spans = [EventTimeRange(*span) for span in data["spans"]]
        return cls(
            **{
                **data,
                **per_shard,
                "spans": spans,
                "retired": to_shard_set(data["retired"]),
            }
        )

    @property
    def finished(self) -> bool:
        return self.settled_before == DISTANT_FUTURE

    def is_settled(self) -> Column:
        return col("ts") < self.settled_before

    def settled_spans(self) -> list[EventTimeRange]:
        """Return the ranges of micro-batches that may contain events finalized by the current one."""
        return [span for span in self.spans if span.first < self.settled_before]

    def open_spans(self) -> list[EventTimeRange]:
        """Return the ranges of micro-batches that contain events not yet finalized."""
        return [span for span in self.spans if span.last >= self.settled_before]

    def with_shards(
        self, updates: Iterable[tuple[Shard, int | None, int | None]]
    ) -> Clock:
        """Merge ``(shard, arrival time, watermark)`` updates. Neither value ever decreases for a shard."""
        arrivals = dict(self.arrivals)
        watermarks = dict(self.marks)
        for shard, *timestamps in updates:
            for latest_by_shard, ts in zip((arrivals, watermarks), timestamps):
                latest_by_shard[shard] = max(
                    _known(ts, latest_by_shard.get(shard)), default=None
                )
        return replace(self, arrivals=arrivals, marks=watermarks)

    def expecting(self, shards: Iterable[Shard]) -> Clock:
        return self.with_shards((shard, None, None) for shard in shards)

    def having_seen(self, summary: Sequence[Row], anchor: str) -> Clock:
        """Apply the next micro-batch's :func:`summarize` result. Ticks start at the earliest ``anchor`` event."""
        event_times = _known(
            *(ts for row in summary for ts in (row.earliest, row.latest))
        )
        return replace(
            self.with_shards(
                ((row.stream, row.shard), row.arrival, row.mark) for row in summary
            ),
            origin=min(
                _known(
                    self.origin,
                    *(row.earliest for row in summary if row.stream == anchor),
                ),
                default=None,
            ),
            latest=max(
                _known(self.latest, *(row.latest for row in summary)), default=None
            ),
            batches=self.batches + 1,
            spans=self.open_spans()
            + (
                [EventTimeRange(self.batches, min(event_times), max(event_times))]
                if event_times
                else []
            ),
        )

    def reached(self, streams: Iterable[str]) -> dict[Shard, int | None]:
        """Return the time reached by each non-retired shard of the given streams, or None if unknown.

        Progress is measured by watermarks if the stream sends them, and by arrival times otherwise. A watermark is
        capped at the shard's latest arrival time, so no on-time row is dropped.
        """
        ts_by_shard = {}
        for stream in streams:
            shards = [shard for shard in self.arrivals if shard[0] == stream] or [
                (stream, None)
            ]
            progress = (
                self.marks if _known(*map(self.marks.get, shards)) else self.arrivals
            )
            for shard in shards:
                ts_by_shard[shard] = (
                    None
                    if progress.get(shard) is None
                    else min(progress[shard], self.arrivals[shard])
                )
        return {
            shard: ts for shard, ts in ts_by_shard.items() if shard not in self.retired
        }

    def frontier(self, streams: Iterable[str]) -> int | None:
        """Return the minimum time reached across non-retired shards, or None if any has no progress yet."""
        timestamps = self.reached(streams).values()
        return None if None in timestamps else min(timestamps, default=None)

    def settling(self, watermark: int | None) -> Clock:
        """Finalize ticks up to ``watermark``, the lower bound on the event time of future events.

        Ticks are only defined once no earlier post can arrive.
        """
        if watermark is None or self.origin is None or watermark < self.origin:
            return self
        return replace(
            self,
            settled_before=max(
                self.settled_before, tick_grid(self.origin).at_or_before(watermark)
            ),
        )


def summarize(arrivals: DataFrame, stream: str) -> list[Row]:
    """Collect the latest arrival time, highest watermark and valid event-time range per ``stream`` and shard."""
    valid_ts = expr("IF(reason IS NULL, ts, NULL)")
    return (
        arrivals.groupBy(col(stream).alias("stream"), "shard")
        .agg(
            F.max(unix_seconds("arrived_at")).alias("arrival"),
            F.max(
                "mark_ts" if "mark_ts" in arrivals.columns else lit(None).cast("bigint")
            ).alias("mark"),
            F.min(valid_ts).alias("earliest"),
            F.max(valid_ts).alias("latest"),
        )
        .collect()
    )
