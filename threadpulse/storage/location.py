"""File and folder operations on any file system that Spark can access."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

SCHEMA_FILE = "_schema.json"


class Location:
    """A path resolved with a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def make_application_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        folder._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Create a uniquely named subfolder that is deleted when the block exits."""
        folder = (self / uuid.uuid4().hex).make_folder()
        try:
            yield folder
        finally:
            folder._file_system.delete(folder._hadoop_path, True)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def numbers(self, key: str) -> list[int]:
        """Return the sorted integer partition values of the subfolders named ``key=N``."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{key}=*"))

    def date_in_name_order(self, pattern: str) -> None:
        """Set the matching files' modification times in name order, since file streams read the oldest file first."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        min_mtime_ms = min(
            (status.getModificationTime() for status in statuses), default=0
        )
        paths = sorted(
            (status.getPath() for status in statuses), key=lambda path: path.getName()
        )
        for mtime_ms, path in enumerate(paths, min_mtime_ms):
            self._file_system.setTimes(path, mtime_ms, -1)

    def rename(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(
                f"{target} already exists; is another run writing to it?"
            )
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging path and rename it to this path if the block succeeds.

        Readers never see partial output. A failed attempt leaves only a staging entry, which Spark ignores.
        """
        parent = Location(self.spark, self._hadoop_path.getParent().toString() or ".")
        staging = parent / f"_draft-{uuid.uuid4().hex}"
        yield staging
        staging.rename(self)

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def write_json_once(self, value: Any) -> None:
        """Write a JSON file atomically, unless it already exists."""
        if not self.exists():
            with self.staged() as staging:
                staging.write_json(value)

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: Any
    ) -> None:
        """Write a new Parquet table with a sidecar schema file, so that even an empty table can be read."""
        rows.write.options(**options).partitionBy(*partition_by).parquet(self.path)
        (self / SCHEMA_FILE).write_json(rows.schema.jsonValue())

    def table_schema(self) -> StructType:
        return StructType.fromJson((self / SCHEMA_FILE).read_json())

    def read_table(self) -> DataFrame:
        return self.spark.read.schema(self.table_schema()).parquet(self.path)


PathLike = str | os.PathLike | Location


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach global aggregate metrics that are computed while ``rows`` is written, without an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
