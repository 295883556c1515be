"""The two write modes used by jobs: replace a set of tables, or idempotently append a numbered batch.

Both commit a staged folder with a single rename and never overwrite or delete anything, so a job can safely be
interrupted at any point. Each folder must have only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadpulse.session import run_concurrently
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.scratch import create_literal_df


class VersionedTables:
    """Tables that are replaced together, stored as ``<path>/version=N/<table>``. The highest N is current."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.folder = Location(spark, path)

    def _versions(self) -> list[Location]:
        return [
            self.folder / f"version={version}"
            for version in self.folder.numbers("version")
        ]

    def exists(self) -> bool:
        return bool(self._versions())

    def current(self) -> Location:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return versions[-1]

    def read(self, table_name: str) -> DataFrame:
        return (self.current() / table_name).read_table()

    @contextmanager
    def next_version(self) -> Iterator[Location]:
        """Yield a staging folder for new tables, which becomes the current version if the block succeeds."""
        version = max(self.folder.numbers("version"), default=0) + 1
        with (self.folder / f"version={version}").staged() as staging:
            yield staging

    def replace(self, **tables: DataFrame) -> None:
        with self.next_version() as staging:
            write_tables(staging, **tables)


def write_tables(folder: Location, **tables: DataFrame) -> None:
    """Write independent tables concurrently, each to a subfolder named after it."""
    run_concurrently(
        folder.spark,
        *(partial((folder / name).write_table, df) for name, df in tables.items()),
    )


class BatchLog:
    """An append-only table stored as ``<path>/batch=N``. Any Parquet reader can read it as a partitioned table."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.folder = Location(spark, path)

    def batch(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"

    def numbers(self) -> list[int]:
        return self.folder.numbers("batch")

    def last_number(self) -> int | None:
        return max(self.numbers(), default=None)

    def require_checkpoint(self, checkpoint: Location) -> None:
        """Reject a new stream on an existing log, since its batch IDs would restart and be mistaken for replays."""
        if self.folder.exists() and not (checkpoint / "offsets").exists():
            raise FileExistsError(
                f"{self.folder} was written by a stream whose checkpoint is not {checkpoint}"
            )

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> bool:
        """Write ``df`` as batch ``batch_id``. Skip the write and return False if the batch already exists."""
        target = self.batch(batch_id)
        if target.exists():
            return False
        with target.staged() as staging:
            staging.write_table(df, partition_by)
        return True

    def read_batches(self, batch_ids: Sequence[int], schema: str) -> DataFrame:
        """Read the columns in ``schema`` from the given batches, without listing any other folders."""
        if not batch_ids:
            return create_literal_df(self.folder.spark, [], schema)
        paths = (self.batch(batch_id).path for batch_id in batch_ids)
        return self.folder.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        last_batch_id = self.last_number()
        if last_batch_id is None:
            raise FileNotFoundError(f"nothing has been appended to {self.folder}")
        schema = self.batch(last_batch_id).table_schema()
        return (
            self.folder.spark.read.schema(schema)
            .parquet(self.folder.path)
            .select(*schema.names)
        )
