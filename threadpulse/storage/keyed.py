"""State for incremental jobs, stored as plain Parquet tables that grow by one numbered batch at a time.

A keyed table is partitioned by key range. A lookup joins it with the ranges of the lookup keys, so Spark's dynamic
partition pruning skips all other files. IDs are assigned in ascending order and most activity is on recent ones, so
a batch reads and writes only a few ranges regardless of the size of the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, shiftright

from threadpulse.operators.relational import prefilter
from threadpulse.storage.location import Location

# A range holds 2 ** 20 consecutive IDs, so 4,096 ranges cover all 32-bit IDs. Other IDs wrap around to the same ranges.
RANGE_BITS = 20
N_RANGES = 4096

# Up to this table size, a full scan is faster than the two jobs needed to prune a lookup.
SMALL_BYTES = 8 << 20

# One day of batches, at one batch per tick.
BATCHES_PER_ROLLUP = 288

_KEY_RANGE_COLUMN = "key_range"


@dataclass(frozen=True)
class StateSpec:
    """Definition of a state table: its ``name``, an optional integer lookup ``key``, and a ``fold`` function that
    compacts the rows of consecutive batches into fewer, equivalent rows."""

    name: str
    key: str | None = None
    fold: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class StateTable:
    """Storage for one :class:`StateSpec`, laid out as ``<folder>/batch=N/key_range=R``. Each batch is written once.

    To limit small files, every ``rollup_every`` batches are compacted once into a ``batch=FIRST_LAST`` rollup. Unkeyed
    state is read in full and must fold to a bounded size, so each of its rollups also includes the previous one.
    Paths are derived from batch numbers, never from a listing, so ``rollup_every`` is fixed for the life of a table.
    """

    memory: StateSpec
    folder: Location
    rollup_every: int = BATCHES_PER_ROLLUP

    def append(self, rows: DataFrame, number: int) -> DataFrame:
        """Write a batch idempotently and return a DataFrame that reads the stored batch."""
        if number and number % self.rollup_every == 0:
            first_batch = number - self.rollup_every if self.memory.key else 0
            segments_to_merge = [
                segment
                for segment in self._parts(number)
                if segment.start >= first_batch
            ]
            self._write(
                range(first_batch, number),
                self.memory.fold(self._read(segments_to_merge)),
            )
        self._write(range(number, number + 1), rows)
        return self.batch(number)

    def batch(self, number: int) -> DataFrame:
        return self._read([range(number, number + 1)])

    def before(self, number: int, near: DataFrame | None = None) -> DataFrame:
        """Read the batches before ``number``, pruned to the key ranges in ``near`` if it is given."""
        if not self._location(range(number - 1, number)).exists():
            raise FileNotFoundError(f"{self.folder} has fewer than {number} batches")
        return self._read(self._parts(number), near)

    def look_up(
        self, number: int, lookup_keys: DataFrame, source_bytes: int = 0
    ) -> DataFrame:
        """Return all rows for ``lookup_keys``, and possibly all rows for other keys, from batches before ``number``.

        Pruning takes two passes over the keys, so the table is read in full if it is no larger than ``source_bytes``,
        the size of the keys' source.
        """
        cumulative_sizes = accumulate(
            self._location(segment).size() for segment in reversed(self._parts(number))
        )
        if all(size <= max(SMALL_BYTES, source_bytes) for size in cumulative_sizes):
            return self.before(number)
        return prefilter(self.before(number, lookup_keys), lookup_keys, self.memory.key)

    def obsolete(self, number: int) -> list[Location]:
        """Return the folders that batches from ``number`` onward do not need, even to read their preceding batch."""
        batch_bounds = (
            name.removeprefix("batch=").split("_")
            for name in self.folder.names("batch=*")
        )
        compacted = [
            range(int(bounds[0]), int(bounds[-1]) + 1)
            for bounds in batch_bounds
            if int(bounds[-1]) < self._rolled_up(number)
        ]
        active_rollups = {
            segment.start: segment
            for segment in sorted(compacted, key=len)
            if len(segment) >= self.rollup_every
        }
        return [
            self._location(segment)
            for segment in compacted
            if segment != active_rollups.get(segment.start)
        ]

    def _location(self, segment: range) -> Location:
        return self.folder / (
            f"batch={segment[0]}"
            if len(segment) == 1
            else f"batch={segment[0]}_{segment[-1]}"
        )

    def _rolled_up(self, number: int) -> int:
        """Return how many batches are covered by rollups once all batches before ``number`` are written."""
        return max(number - 1, 0) // self.rollup_every * self.rollup_every

    def _parts(self, number: int) -> list[range]:
        """Return the segments (rollups, then individual batches) that cover all batches before ``number``."""
        num_compacted = self._rolled_up(number)
        rollup_starts = range(0, num_compacted, self.rollup_every)
        bounds = [
            *(rollup_starts if self.memory.key else rollup_starts[:1]),
            *range(num_compacted, number + 1),
        ]
        return [range(start, stop) for start, stop in pairwise(bounds)]

    def _key_range(self) -> Column:
        return (
            pmod(shiftright(self.memory.key, RANGE_BITS), lit(N_RANGES))
            .cast("int")
            .alias(_KEY_RANGE_COLUMN)
        )

    def _write(self, segment: range, rows: DataFrame) -> None:
        if self._location(segment).exists():
            return
        with self._location(segment).staged() as staging:
            if self.memory.key:
                # Rebalancing writes a small range as one file and splits a large range across many tasks.
                staging.write_table(
                    rows.select("*", self._key_range()).hint(
                        "rebalance", _KEY_RANGE_COLUMN
                    ),
                    [_KEY_RANGE_COLUMN],
                )
            else:
                staging.write_table(rows)

    def _read(
        self, segments: Sequence[range], near: DataFrame | None = None
    ) -> DataFrame:
        folders = list(map(self._location, segments))
        schema = folders[-1].table_schema()
        df = (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*map(str, folders))
        )
        if near is not None:
            # The filter drops null keys. Dynamic partition pruning also requires a filter on this side of the join.
            key_ranges = (
                near.select(self._key_range())
                .where(col(_KEY_RANGE_COLUMN) >= 0)
                .distinct()
            )
            df = df.join(broadcast(key_ranges), _KEY_RANGE_COLUMN, "semi")
        return df.select(*(name for name in schema.names if name != _KEY_RANGE_COLUMN))
