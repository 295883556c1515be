"""Helpers for applying vectorized Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadpulse.llm.arrays import sizes_to_offsets, run_boundaries
from threadpulse.storage.scratch import get_application_folder

# Intermediate arrays use roughly 30x the memory of the input text. Prefer large slices for operations whose cost
# scales with the number of distinct words per slice.
SLICE_BYTES = 1 << 20
LARGE_SLICE_BYTES = 4 << 20

# Each batch is held twice in JVM off-heap memory and once in the Python worker. Spark's default limit is 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]

_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, whether or not it is installed on the executors."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(_PACKAGE_NAME), _PACKAGE_NAME
            ):
                archive.writestr(name, source)
        archive_file = get_application_folder(spark) / f"{_PACKAGE_NAME}-workers.zip"
        archive_file.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(archive_file.path)
        _shipped_app_ids.add(sc.applicationId)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to Arrow-convertible values."""
    ship_library(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            # Otherwise Arrow's allocator retains its peak memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``n_bytes`` in the given string or binary column."""
    for batch in batches:
        start_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(run_boundaries(start_offsets // n_bytes)):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices with about ``slice_bytes`` in the ``text`` column. Individual texts are never split.

    Sets the session's Arrow batch size limit to ``LARGE_SLICE_BYTES`` unless a limit is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, LARGE_SLICE_BYTES)
    sanitized = df.withColumn("text", make_valid_utf8("text"))
    return map_batches(
        sanitized,
        lambda batches: map(func, slice_batches(batches, "text", slice_bytes)),
        schema,
    )


def map_groups(
    spark: SparkSession, groups, func: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on grouped or cogrouped data with a function that yields name-to-column mappings."""
    ship_library(spark)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                pa.RecordBatch.from_pydict(columns, arrow_schema)
                for columns in func(*tables)
            ],
            arrow_schema,
        )

    # Spark selects the calling convention by the number of named parameters, so wrap with an explicit signature.
    wrapper = (
        (lambda table: process_group(table))
        if isinstance(groups, GroupedData)
        else (lambda left, right: process_group(left, right))
    )
    return groups.applyInArrow(wrapper, schema)


def passthrough_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return all columns except ``text``, optionally taking the rows at ``row_indices``, which may repeat."""
    passthrough = batch.drop_columns("text")
    passthrough = passthrough if row_indices is None else passthrough.take(row_indices)
    return dict(zip(passthrough.schema.names, passthrough.columns))
