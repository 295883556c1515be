"""Event time helpers in whole epoch seconds, and the time grids used to schedule ticks and reports.

Nothing here depends on the session's time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from threadpulse import defaults

DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Sentinel timestamps before and after any event, far enough from the bigint limits to avoid arithmetic overflow.
DISTANT_PAST = -(2**60)
DISTANT_FUTURE = 2**60

Seconds = TypeVar("Seconds", int, Column)


def created_ts() -> Column:
    """Return an event's ``created_at`` in whole epoch seconds."""
    return unix_seconds("created_at")


def utc_day(ts: Column) -> Column:
    return date_from_unix_date(floor(ts / DAY).cast("int"))


def is_late(max_delay: int = defaults.MAX_DELAY) -> Column:
    """Return whether an event arrived more than ``max_delay`` seconds after it was created."""
    return (
        unix_micros("arrived_at") - unix_micros("created_at")
        > max_delay * MICROS_PER_SECOND
    )


@dataclass(frozen=True)
class TimeGrid:
    """The timestamps ``origin + k * period`` for every integer k. Methods accept an int or a Column."""

    origin: int
    period: int

    def at_or_before(self, ts: Seconds) -> Seconds:
        if isinstance(ts, Column):
            return ts - pmod(ts - self.origin, self.period)
        return ts - (ts - self.origin) % self.period

    def before(self, ts: Seconds) -> Seconds:
        return self.at_or_before(ts - 1)

    def after(self, ts: Seconds) -> Seconds:
        """Return the first grid time strictly after ``ts``, which is when an event at ``ts`` becomes visible."""
        return self.at_or_before(ts) + self.period

    def at_or_after(self, ts: Seconds) -> Seconds:
        return self.after(ts - 1)


def tick_grid(origin: int | None) -> TimeGrid:
    """Return the tick grid anchored at the earliest post, or at the epoch if there is no post."""
    return TimeGrid(origin or 0, defaults.TICK_SECONDS)


@dataclass(frozen=True)
class Schedule:
    """Report times from ``first`` to ``last`` inclusive; empty if ``last < first``."""

    first: int
    last: int
    period: int

    @property
    def grid(self) -> TimeGrid:
        return TimeGrid(self.first, self.period)

    def times(self) -> range:
        return range(self.first, self.last + 1, self.period)

    def table(self, spark: SparkSession, column_name: str = "report_ts") -> DataFrame:
        return spark.range(
            self.first, max(self.first, self.last + 1), self.period
        ).toDF(column_name)

    def between(self, start: Column, stop: Column) -> Column:
        """Return the array of report times T with ``start <= T < stop``, or null if there are none."""
        lower_bound = greatest(self.grid.at_or_after(start), lit(self.first))
        upper_bound = least(stop - 1, lit(self.last))
        return when(
            lower_bound <= upper_bound,
            sequence(lower_bound, upper_bound, lit(self.period)),
        )


@dataclass(frozen=True)
class ReportCalendar:
    """Builds the tick grid and the report schedules.

    All times are anchored at ``origin``, the time of the earliest post; without a post every schedule is empty. Each
    schedule ends at its first time after ``latest``, the time of the latest event. A streaming job restricts the
    calendar to the reports that are due, those with ``since < T <= until``.
    """

    origin: int | None
    latest: int | None
    since: int = DISTANT_PAST
    until: int = DISTANT_FUTURE

    @property
    def ticks(self) -> TimeGrid:
        return tick_grid(self.origin)

    def reports(self, anchor: int | None, period: int) -> Schedule:
        """Return the schedule of reports at ``anchor + k * period`` for k >= 1."""
        if self.origin is None or anchor is None:
            return Schedule(period, 0, period)
        grid = TimeGrid(anchor, period)
        last = grid.after(max(anchor, self.latest))
        return Schedule(
            grid.after(max(anchor, self.since)),
            min(last, grid.at_or_before(self.until)),
            period,
        )

    def ticks_after(self, ts: int | None) -> Schedule:
        """Return a schedule of every tick after ``ts``."""
        return self.reports(
            None if ts is None else self.ticks.at_or_before(ts), defaults.TICK_SECONDS
        )

    def counts_reports(self) -> Schedule:
        return self.reports(
            self.ticks.origin + defaults.TICK_SECONDS, defaults.COUNTS_PERIOD
        )

    def engaged_reports(self, first_interaction: int | None) -> Schedule:
        anchor = (
            None if first_interaction is None else self.ticks.after(first_interaction)
        )
        return self.reports(anchor, defaults.ENGAGED_PERIOD)

    def follow_reports(self) -> Schedule:
        return self.reports(self.origin, defaults.FOLLOW_PERIOD)

    def model_reports(self) -> Schedule:
        return self.reports(self.origin, defaults.MODEL_PERIOD)
