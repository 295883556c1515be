"""Backfill a streaming job from archived events."""

from __future__ import annotations

from typing import Any, TypeVar

from pyspark.sql import SparkSession

from threadpulse.sources.deliveries import Deliveries
from threadpulse.sources.replay import deliver_archive
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import new_scratch_folder
from threadpulse.streaming.settled import SettledStream

Job = TypeVar("Job", bound=SettledStream)


def backfill(
    job_class: type[Job],
    spark: SparkSession,
    archive: PathLike,
    num_deliveries: int = 2,
    **options: Any,
) -> Job:
    """Replay archived tables through a new job in scratch storage, and return the finished job.

    Events are delivered in arrival order, and the job stops and resumes from its state between deliveries.
    """
    work_folder = new_scratch_folder(spark)
    job = job_class(
        spark,
        work_folder / "input",
        work_folder / "output",
        work_folder / "state",
        **options,
    )
    for delivery_id in deliver_archive(
        Tables(spark, archive),
        Deliveries(spark, work_folder / "input"),
        job.inputs,
        num_deliveries,
    ):
        job.run(finish=delivery_id == num_deliveries - 1)
    return job
