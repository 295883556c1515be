"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Writing an intermediate result as Parquet cuts its lineage, keeps it safe from lost executors, and tells the
planner its true size, which is the check behind every automatic broadcast of such a table.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadpulse.storage.location import Location, observe_metrics

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A thread-local Spark property, so that actions submitted concurrently share their caller's scope.
_SCOPE_PROPERTY = "threadpulse.scratchScope"

_roots: dict[tuple[str, str | None], str] = {}
_roots_lock = threading.Lock()


def resolve_shared_folder(checkpoint_dir: str | None, master: str) -> str:
    """Return the configured folder, falling back to the system temporary folder only in local mode."""
    if checkpoint_dir:
        return checkpoint_dir
    if master == "local" or master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def get_application_folder(spark: SparkSession) -> Location:
    """Return this application's subfolder of the shared folder. It is deleted when the application exits."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    with _roots_lock:
        if cache_key not in _roots:
            shared_folder = Location(
                spark, resolve_shared_folder(checkpoint_dir, sc.master)
            )
            _roots[cache_key] = shared_folder.make_application_folder(
                "threadpulse"
            ).path
    return Location(spark, _roots[cache_key])


def _get_scratch_root(spark: SparkSession) -> Location:
    scope_path = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return Location(spark, scope_path) if scope_path else get_application_folder(spark)


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path that is cleaned up when the application or the enclosing :func:`scratch_scope` exits."""
    return _get_scratch_root(spark) / uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits, so they do not accumulate in long-running jobs."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with _get_scratch_root(spark).temporary_folder() as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads the stored result."""
    spark = rows.sparkSession
    path = new_scratch_folder(spark).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return global aggregate metrics computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or model values, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )
