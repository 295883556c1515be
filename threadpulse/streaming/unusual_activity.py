"""Streaming feature extraction, clustering and outlier scoring of posts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from threadpulse.functions.time import DISTANT_PAST
from threadpulse.operators import outliers, richness
from threadpulse.operators.outliers import Detector, OutlierModel
from threadpulse.operators.relational import union
from threadpulse.session import run_concurrently
from threadpulse.storage.keyed import StateSpec
from threadpulse.storage.location import PathLike
from threadpulse.streaming.settled import SettledStream, Step
from threadpulse.streaming.threads import POSTS_STATE

# Point counts per window and cell, and the posts that the next report will score.
CELLS_STATE = StateSpec("cells")
UNSCORED_STATE = StateSpec("unjudged")


def _sum_cell_counts(cells: DataFrame, merged_until: int = DISTANT_PAST) -> DataFrame:
    report_ts = greatest("report_ts", lit(merged_until)).alias("report_ts")
    return cells.groupBy(report_ts, *richness.CELL).agg(
        F.sum("n_points").alias("n_points")
    )


class PointCounter(SettledStream):
    """Appends the point counts per grid cell of each closed 12-hour window to ``points``.

    Text is reduced to its grid cell on arrival, so it is never shuffled, and is stored only for late rows.
    """

    inputs = {"post": ("msg_id", "post_id", "person_id")}

    def prepare(self, events: DataFrame) -> DataFrame:
        return richness.with_cells(
            events.withColumn("measured", col("content")), "measured"
        )

    def new_posts(self, step: Step) -> DataFrame:
        """Return the earliest version of each new post, and save it to state to deduplicate later versions."""
        return step.remember(
            POSTS_STATE,
            step.first_seen(POSTS_STATE, "person_id", *richness.CELL).drop("msg_id"),
        )

    def count_points(self, step: Step, posts: DataFrame) -> DataFrame:
        """Aggregate a step's new ``posts`` into the state, and return the running counts per window and cell."""
        schedule = step.calendar.model_reports()
        # Only the total of already reported windows is needed, so merge them to bound the state size.
        spec = replace(
            CELLS_STATE,
            fold=partial(
                _sum_cell_counts, merged_until=schedule.first - schedule.period
            ),
        )
        cell_counts = step.remember(
            spec, richness.batch_cell_counts(posts, schedule.grid)
        )
        return _sum_cell_counts(union([step.recall(spec, cell_counts), cell_counts]))

    def process(self, step: Step) -> None:
        cell_counts = self.count_points(step, self.new_posts(step))
        schedule = step.calendar.model_reports()
        if step.is_due(schedule):
            step.publish(
                "points",
                cell_counts.where(
                    col("report_ts").between(schedule.first, schedule.last)
                ),
            )


class UnusualActivity(PointCounter):
    """Refits the model every 12 hours and appends each report to ``models``, ``plots`` and ``suspects``.

    Each fit is warm-started from the previous report's stored cluster centers, even after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: PathLike,
        output_folder: PathLike,
        state_folder: PathLike,
        detector: Detector = Detector(),
    ):
        super().__init__(spark, input_folder, output_folder, state_folder)
        self.detector = detector

    def _model_before(self, report_ts: int) -> OutlierModel | None:
        if self.output_log("models").last_number() is None:
            return None
        return outliers.get_latest_model(
            self.read("models").where(col("report_ts") < report_ts)
        )

    def process(self, step: Step) -> None:
        posts = richness.points(self.new_posts(step)).withColumn("last_ts", col("ts"))
        schedule = step.calendar.model_reports()
        cell_counts, previous_model, _ = run_concurrently(
            self.spark,
            partial(self.count_points, step, posts),
            lambda: (
                self._model_before(schedule.first) if step.is_due(schedule) else None
            ),
            partial(step.leave, step.recent(UNSCORED_STATE, schedule.period), posts),
        )
        if step.is_due(schedule):
            posts = union(
                [step.recall_recent(UNSCORED_STATE, posts, schedule.period), posts]
            )
            tables = self.detector.report_tables(
                posts, cell_counts, schedule, previous_model
            )
            run_concurrently(
                self.spark,
                *(partial(step.publish, name, df) for name, df in tables.items()),
            )
