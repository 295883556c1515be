"""Save and load fitted models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from threadpulse.functions.time import Schedule
from threadpulse.operators.outliers import (
    Detector,
    OutlierModel,
    model_table,
    get_latest_model,
)
from threadpulse.storage.location import PathLike
from threadpulse.storage.tables import BatchLog, VersionedTables


def save_model(spark: SparkSession, model: OutlierModel, folder: PathLike) -> DataFrame:
    """Save ``model`` as the current version in ``folder`` and return its stored row."""
    store = VersionedTables(spark, folder)
    store.replace(model=model_table(spark, [model]))
    return store.read("model")


def load_model(spark: SparkSession, folder: PathLike) -> OutlierModel:
    return OutlierModel.from_row(VersionedTables(spark, folder).read("model").first())


def save_score_weights(weights: DataFrame, folder: PathLike) -> DataFrame:
    """Save fitted weights as the current version in ``folder`` and return their stored rows."""
    store = VersionedTables(weights.sparkSession, folder)
    store.replace(weights=weights)
    if not weights.first().converged:
        logging.getLogger(__name__).warning(
            "the follow score weights in %s have not converged", folder
        )
    return store.read("weights")


def load_score_weights(spark: SparkSession, folder: PathLike) -> dict[str, float]:
    """Load the current weight of each term. Raises ``ValueError`` if the fit did not converge."""
    rows = VersionedTables(spark, folder).read("weights").collect()
    if not all(row.converged for row in rows):
        raise ValueError(f"the weights in {folder} have not converged")
    return {row.term: row.weight for row in rows}


def refit_scheduled_models(
    batches: DataFrame,
    schedule: Schedule,
    folder: PathLike,
    detector: Detector = Detector(),
) -> DataFrame:
    """Fit and save a model for every scheduled report after the last stored one, and return all stored models.

    Fitting warm-starts from the stored centers, so a resumed run produces the same models as an uninterrupted one.
    """
    spark = batches.sparkSession
    model_log = BatchLog(spark, folder)
    last_batch_id = model_log.last_number()
    previous_model = (
        None
        if last_batch_id is None
        else get_latest_model(model_log.batch(last_batch_id).read_table())
    )
    start_ts = (
        schedule.first
        if previous_model is None
        else previous_model.report_ts + schedule.period
    )
    chunks = detector.fit_reports(
        batches, range(start_ts, schedule.last + 1, schedule.period), previous_model
    )
    for batch_id, models in enumerate(
        chunks, 0 if last_batch_id is None else last_batch_id + 1
    ):
        model_log.append(model_table(spark, models), batch_id)
    return (
        model_table(spark, []) if model_log.last_number() is None else model_log.read()
    )
