"""Fit outlier detection models and score posts against them.

A model consists of a few cluster centers and a threshold. Models are stored as one row per report, so scoring is
a lookup join followed by an expression over an array of centers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    transform,
)

from threadpulse import defaults
from threadpulse.functions.time import TimeGrid, Schedule
from threadpulse.operators import kmeans
from threadpulse.operators.relational import with_column_evaluated_once, lookup, union
from threadpulse.operators.richness import (
    CELL,
    coordinates,
    cumulative_cell_counts,
    points,
)
from threadpulse.storage.scratch import create_literal_df

CENTER_SCHEMA = "center_no int, x double, y double, n_points bigint, sum_sq double"
MODEL_SCHEMA = (
    f"report_ts bigint, n_points bigint, fitted boolean, centers array<struct<{CENTER_SCHEMA}>>, "
    "n_outliers bigint, percentile_dist double, threshold double"
)

# Lattice summaries are collected for this many reports at a time, which limits each fetch to about half a million rows.
REPORTS_PER_FETCH = 128


@dataclass(frozen=True)
class OutlierModel:
    """The outlier model for one report. With too few points, ``fitted`` is false and the report's posts are not scored."""

    report_ts: int | None
    n_points: int
    fitted: bool
    centers: Sequence[tuple[int, float, float, int, float]] = ()
    n_outliers: int = 0
    percentile_dist: float | None = None
    threshold: float | None = None

    @classmethod
    def from_row(cls, row: Row) -> OutlierModel:
        return cls(
            **{**row.asDict(), "centers": [tuple(center) for center in row.centers]}
        )

    def positions(self) -> np.ndarray:
        return np.array([(x, y) for _, x, y, _, _ in self.centers]).reshape(-1, 2)


@dataclass(frozen=True)
class Detector:
    """Fits outlier models with the configured hyperparameters.

    Initial centers not supplied by a previous model use the defaults or, given a ``seed``, are sampled uniformly for
    each report. Sampling depends only on the seed and the report time, so reruns are reproducible.
    """

    clusters: int = defaults.NUM_CLUSTERS
    min_cluster_points: int = defaults.MIN_CLUSTER_POINTS
    min_points: int = defaults.MIN_MODEL_POINTS
    percentile: float = defaults.OUTLIER_PERCENTILE
    seed: int | None = None

    def _start(
        self, previous: OutlierModel | None, report_ts: int | None
    ) -> np.ndarray:
        if self.seed is None:
            initial_centers = kmeans.default_initial_centers(self.clusters)
        else:
            initial_centers = np.random.default_rng(
                [self.seed, abs(report_ts or 0)]
            ).random((self.clusters, 2))
        if previous is not None:
            previous_centers = previous.positions()[: self.clusters]
            initial_centers[: len(previous_centers)] = previous_centers
        return initial_centers

    def cluster(
        self,
        lattice: kmeans.Lattice,
        previous: OutlierModel | None = None,
        report_ts: int | None = None,
    ) -> kmeans.Clusters:
        """Run k-means, warm-started from the previous model, and drop clusters smaller than ``min_cluster_points``."""
        clusters = kmeans.fit(
            lattice.xy, lattice.weights, self._start(previous, report_ts)
        )
        return clusters.covering(self.min_cluster_points)

    def model(
        self,
        lattice: kmeans.Lattice,
        clusters: kmeans.Clusters,
        report_ts: int | None = None,
    ) -> OutlierModel:
        """Build a model from fitted clusters, deriving the outlier threshold from nearest-center distances."""
        if not len(clusters.centers):
            return OutlierModel(
                report_ts, lattice.n_points, fitted=True, n_outliers=lattice.n_points
            )
        distances = kmeans.squared_distances(lattice.xy, clusters.centers).min(axis=1)
        percentile_dist, threshold = kmeans.gap_threshold(
            distances, lattice.weights, self.percentile
        )
        n_outliers = (
            0
            if threshold is None
            else int(lattice.weights[distances >= threshold].sum())
        )
        return OutlierModel(
            report_ts,
            lattice.n_points,
            True,
            clusters.rows(),
            n_outliers,
            percentile_dist,
            threshold,
        )

    def fit(
        self,
        lattice: kmeans.Lattice,
        previous: OutlierModel | None = None,
        report_ts: int | None = None,
    ) -> OutlierModel:
        return self.model(
            lattice, self.cluster(lattice, previous, report_ts), report_ts
        )

    def fit_reports(
        self,
        batches: DataFrame,
        report_times: range,
        previous: OutlierModel | None = None,
    ) -> Iterator[list[OutlierModel]]:
        """Refit at each report time on all earlier points, warm-starting from the previous report's centers.

        ``batches`` holds incremental point counts per ``report_ts`` and cell for the full history. Yields models in chunks.
        """
        report_ts_col = col("report_ts")
        for offset in range(0, len(report_times), REPORTS_PER_FETCH):
            chunk = report_times[offset : offset + REPORTS_PER_FETCH]
            grouped = batches.where(report_ts_col <= chunk[-1]).groupBy(
                greatest(report_ts_col, lit(chunk[0])), *CELL
            )
            new_cells = defaultdict(list)
            for report_ts, *cell in grouped.sum("n_points").collect():
                new_cells[report_ts].append(cell)
            lattice, models = kmeans.Lattice(), []
            for report_ts in chunk:
                lattice = lattice.plus(new_cells[report_ts])
                if lattice.n_points > self.min_points:
                    previous = self.fit(lattice, previous, report_ts)
                else:
                    previous = OutlierModel(report_ts, lattice.n_points, fitted=False)
                models.append(previous)
            yield models

    def report_models(
        self,
        batches: DataFrame,
        schedule: Schedule,
        previous: OutlierModel | None = None,
    ) -> DataFrame:
        chunks = self.fit_reports(batches, schedule.times(), previous)
        return model_table(
            batches.sparkSession, (model for chunk in chunks for model in chunk)
        )

    def report_tables(
        self,
        posts: DataFrame,
        batches: DataFrame,
        schedule: Schedule,
        previous: OutlierModel | None = None,
    ) -> dict[str, DataFrame]:
        """Return the ``models``, ``plots`` and ``suspects`` tables for the scheduled reports."""
        models = self.report_models(batches, schedule, previous)
        cells = cumulative_cell_counts(batches, schedule).withColumnRenamed(
            "n_total", "n_points"
        )
        posts_to_score = posts.where(col("ts") >= schedule.first - schedule.period)
        return {
            "models": models,
            "plots": plot_data(score_by_report(cells, models), models, "report_ts"),
            "suspects": suspects(
                find_outlier_posts(posts_to_score, models, schedule.grid)
            ),
        }


def collect_lattice(cells: DataFrame) -> kmeans.Lattice:
    """Collect per-cell counts to the driver (at most 64 * 65 rows)."""
    return kmeans.Lattice().plus(cells.select(*CELL, "n_points").collect())


def model_table(spark: SparkSession, models: Iterable[OutlierModel]) -> DataFrame:
    return create_literal_df(
        spark, (vars(model).values() for model in models), MODEL_SCHEMA
    ).coalesce(1)


def get_latest_model(models: DataFrame) -> OutlierModel | None:
    row = models.orderBy(desc("report_ts")).first()
    return None if row is None else OutlierModel.from_row(row)


def centers_literal(centers: Iterable[Sequence[float]]) -> Column:
    """Convert (center_no, x, y, ...) tuples to the array literal that :func:`with_nearest_center` expects."""
    structs_sql = ", ".join(
        f"struct({center_no}, {x!r}D, {y!r}D)" for center_no, x, y, *_ in centers
    )
    return expr(f"array({structs_sql})").cast(
        "array<struct<center_no: int, x: double, y: double>>"
    )


def with_nearest_center(rows: DataFrame, centers: Column) -> DataFrame:
    """Add the ``center_no`` and ``sq_dist`` of each cell's nearest center; ties go to the lowest ``center_no``."""
    x, y = coordinates()

    def to_distance_struct(center: Column) -> Column:
        dx, dy = x - center["x"], y - center["y"]
        return struct(
            (dx * dx + dy * dy).alias("sq_dist"), center["center_no"].alias("center_no")
        )

    nearest = with_column_evaluated_once(
        rows, "_nearest", array_min(transform(centers, to_distance_struct))
    )
    return nearest.select(*rows.columns, "_nearest.center_no", "_nearest.sq_dist")


def recompute_centers(cells: DataFrame, centers: Column) -> DataFrame:
    """Return the mean and count of the points assigned to each center. Empty clusters are omitted."""
    n_points = F.sum("n_points")
    means = [
        (F.sum(value * col("n_points")) / n_points).alias(name)
        for name, value in zip("xy", coordinates())
    ]
    return (
        with_nearest_center(cells, centers)
        .groupBy("center_no")
        .agg(*means, n_points.alias("n_points"))
    )


def _flag_outliers(rows: DataFrame, centers: Column, threshold: Column) -> DataFrame:
    """Flag outliers in ``unusual``. With no centers every row is flagged; with centers but no threshold, none is."""
    is_outlier = isnull("sq_dist") | coalesce(col("sq_dist") >= threshold, lit(False))
    return with_nearest_center(rows, centers).withColumn("unusual", is_outlier)


def score(rows: DataFrame, model: OutlierModel) -> DataFrame:
    """Add ``center_no``, ``sq_dist`` and ``unusual`` using one model. Needs no join and supports streaming DataFrames."""
    return _flag_outliers(
        rows, centers_literal(model.centers), lit(model.threshold).cast("double")
    )


def score_by_report(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score each row with the model for its ``report_ts``, dropping rows whose report has no fitted model."""
    matched = lookup(
        rows,
        models.where("fitted").select("report_ts", "centers", "threshold"),
        "report_ts",
        "inner",
    )
    return _flag_outliers(matched, col("centers"), col("threshold")).drop(
        "centers", "threshold"
    )


def find_outlier_posts(
    posts: DataFrame, models: DataFrame, report_grid: TimeGrid
) -> DataFrame:
    """Return the posts flagged as outliers by the first report after them, with ``report_ts`` and ``sq_dist``."""
    batched = points(posts).withColumn("report_ts", report_grid.after(col("ts")))
    return (
        score_by_report(batched, models)
        .where("unusual")
        .select("report_ts", "post_id", "person_id", "sq_dist")
    )


def suspects(outlier_posts: DataFrame) -> DataFrame:
    """Aggregate outlier posts by report and author: post count, lowest post ID and maximum squared distance."""
    return outlier_posts.groupBy("report_ts", "person_id").agg(
        count("*").alias("n_posts"),
        F.min("post_id").alias("first_post_id"),
        F.max("sq_dist").alias("max_sq_dist"),
    )


def plot_data(scored_cells: DataFrame, models: DataFrame, *keys: str) -> DataFrame:
    """Return scatter plot data for each model: ``center``, ``normal`` and ``outlier`` points with their weights."""
    cells = scored_cells.select(
        *keys,
        expr("IF(unusual, 'outlier', 'normal') AS point_type"),
        *coordinates(),
        "n_points",
        "sq_dist",
    )
    centers = models.select(*keys, inline("centers")).selectExpr(
        *keys, "'center' AS point_type", "x", "y", "n_points", "0D AS sq_dist"
    )
    return union([cells, centers])
