"""Queries that cluster posts by lexical richness and detect outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode

from threadpulse import defaults
from threadpulse.jobs import models, reports
from threadpulse.operators import kmeans, outliers, richness, rollups
from threadpulse.operators.outliers import Detector, OutlierModel
from threadpulse.session import run_concurrently
from threadpulse.sources.replay import replay
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import (
    create_literal_df,
    materialize,
    new_scratch_folder,
)
from threadpulse.streaming import monitors
from threadpulse.streaming.backfill import backfill
from threadpulse.streaming.unusual_activity import PointCounter, UnusualActivity

CLUSTER_COUNTS = (2, 5, 10, 20)

Positions = Sequence[Sequence[float]]


def _read_post_events(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read_spread("post_events")


def _load_points(spark: SparkSession, folder: str) -> DataFrame:
    return richness.points(richness.post_features(_read_post_events(spark, folder)))


def _load_lattice(spark: SparkSession, folder: str) -> kmeans.Lattice:
    return outliers.collect_lattice(richness.cell_counts(_load_points(spark, folder)))


def _numbered_centers_literal(centers: Positions | None) -> Column:
    positions = kmeans.default_initial_centers() if centers is None else centers
    return outliers.centers_literal(
        (center_no, float(x), float(y)) for center_no, (x, y) in enumerate(positions)
    )


def _save_model_and_get_centers(
    spark: SparkSession, model: OutlierModel, output_folder: PathLike | None
) -> DataFrame:
    return models.save_model(
        spark, model, output_folder or new_scratch_folder(spark)
    ).select(inline("centers"))


def text_points(spark: SparkSession, folder: str) -> DataFrame:
    """Map each post of two or more words to a (unigram richness, bigram richness) point."""
    return _load_points(spark, folder).select(
        "post_id", "person_id", "ts", *richness.coordinates()
    )


def post_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each 12-hour batch of posts and whether enough points have accumulated for clustering."""
    return richness.post_batches(
        *reports.compute_post_features(_read_post_events(spark, folder))
    )


def lattice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative point counts per lattice cell used to fit each 12-hour model."""
    features_df, schedule = reports.compute_post_features(
        _read_post_events(spark, folder)
    )
    return richness.cumulative_cell_counts(
        richness.batch_cell_counts(features_df, schedule.grid), schedule
    )


def kmeans_assign(
    spark: SparkSession, folder: str, centers: Positions | None = None
) -> DataFrame:
    """Assign each point to its nearest (x, y) center, using the default initial centers if none are given."""
    assigned_df = outliers.with_nearest_center(
        _load_points(spark, folder), _numbered_centers_literal(centers)
    )
    return assigned_df.select("post_id", "center_no", "sq_dist")


def kmeans_step(
    spark: SparkSession, folder: str, centers: Positions | None = None
) -> DataFrame:
    """Return the centers after one k-means iteration, which shows how far posts have drifted from a model."""
    return outliers.recompute_centers(
        richness.cell_counts(_load_points(spark, folder)),
        _numbered_centers_literal(centers),
    )


def kmeans_centers(
    spark: SparkSession, folder: str, output_folder: PathLike | None = None
) -> DataFrame:
    """Fit and save a model on all points with default initialization; return the centers that have enough points."""
    return _save_model_and_get_centers(
        spark, Detector().fit(_load_lattice(spark, folder)), output_folder
    ).drop("sum_sq")


def kmeans_free_start(
    spark: SparkSession, folder: str, output_folder: PathLike | None = None
) -> DataFrame:
    """Fit and save the best k=10 model over several initializations. It is never worse than the default model."""
    lattice = _load_lattice(spark, folder)
    detector = Detector()
    best_fit = kmeans.fit_best(
        lattice, detector.clusters, baseline=detector.cluster(lattice)
    )
    centers_df = _save_model_and_get_centers(
        spark, detector.model(lattice, best_fit), output_folder
    )
    return centers_df.withColumn("kept", col("n_points") >= defaults.MIN_CLUSTER_POINTS)


def cluster_count_sweep(
    spark: SparkSession, folder: str, k_values: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Fit a model for each k. Each uses the previous fit as its baseline, so the error never increases."""
    lattice, best_fit, rows = _load_lattice(spark, folder), kmeans.EMPTY_CLUSTERS, []
    for k in sorted(k_values):
        best_fit = kmeans.fit_best(lattice, k, baseline=best_fit)
        rows += [(k, *center) for center in best_fit.rows()]
    return create_literal_df(spark, rows, f"k int, {outliers.CENTER_SCHEMA}")


def kmeans_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centers for each 12-hour report, warm-starting each fit from the previous fit's retained centers."""
    features_df, schedule = reports.compute_post_features(
        _read_post_events(spark, folder)
    )
    models_df = models.refit_scheduled_models(
        richness.batch_cell_counts(features_df, schedule.grid),
        schedule,
        new_scratch_folder(spark),
    )
    centers_df = models_df.select(
        "report_ts", posexplode("centers").alias("center_no", "center")
    )
    return centers_df.select(
        "report_ts", "center_no", "center.x", "center.y", "center.n_points"
    )


def outlier_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outlier distance threshold, set at the first sharp gap beyond the 99th percentile."""
    model = Detector().fit(_load_lattice(spark, folder))
    return outliers.model_table(spark, [model]).select(
        "n_points", "percentile_dist", "threshold", "n_outliers"
    )


def outlier_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return plot data (centers, inliers and outliers) for a model fitted on all posts."""
    cell_counts_df = materialize(richness.cell_counts(_load_points(spark, folder)))
    model = Detector().fit(outliers.collect_lattice(cell_counts_df))
    return outliers.plot_data(
        outliers.score(cell_counts_df, model), outliers.model_table(spark, [model])
    )


def suspicious_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return the authors of outlier posts in each 12-hour batch, with supporting metrics."""
    return outliers.suspects(
        reports.detect_outlier_posts(_read_post_events(spark, folder))
    )


def suspect_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the engagement on each flagged author's outlier posts."""
    interactions_df, outlier_posts_df = run_concurrently(
        spark,
        Tables(spark, folder).history().interactions,
        lambda: materialize(
            reports.detect_outlier_posts(_read_post_events(spark, folder))
        ),
    )
    return rollups.author_engagement(interactions_df, outlier_posts_df)


def stream_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts, and count the on-time points per cell in 12-hour tumbling windows."""
    return backfill(PointCounter, spark, folder).read("points")


def stream_score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model on all posts, then stream the posts and score each row on arrival."""
    scratch_folder = new_scratch_folder(spark)
    stream_reader = Tables(spark, scratch_folder / "input")
    models.save_model(
        spark, Detector().fit(_load_lattice(spark, folder)), scratch_folder / "model"
    )
    model = models.load_model(spark, scratch_folder / "model")

    def score_batch(_is_last: bool) -> DataFrame:
        return monitors.score_posts(
            stream_reader.stream("post_events"),
            model,
            scratch_folder / "scores",
            scratch_folder / "state",
        )

    return replay(Tables(spark, folder), stream_reader, ["post_events"], score_batch)


def unusual_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts through the unusual-activity job, and return each report's suspects."""
    return (
        backfill(UnusualActivity, spark, folder)
        .read("suspects")
        .select("report_ts", "person_id")
    )


def unusual_activity_random_start(
    spark: SparkSession, folder: str, seed: int = 1
) -> DataFrame:
    """The unusual-activity job with missing centers drawn at random for every report, so that new clusters can
    be found anywhere. Returns each report's suspects with the evidence."""
    return backfill(UnusualActivity, spark, folder, detector=Detector(seed=seed)).read(
        "suspects"
    )
