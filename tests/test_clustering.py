import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, to_multiset, run_duckdb_query
from threadpulse.functions.time import Schedule, is_late
from threadpulse.jobs import models, reports
from threadpulse.operators import kmeans, outliers, richness
from threadpulse.operators.outliers import Detector, OutlierModel
from threadpulse.plans import anomaly, anomaly_sql
from threadpulse.sources.tables import Tables
from threadpulse.storage.scratch import create_literal_df, materialize

TWO_SQUARES = np.array(
    [(0, 0), (1, 0), (0, 1), (1, 1), (5, 5), (5, 6), (6, 5), (6, 6)], dtype=float
)
EXPECTED_CENTROIDS = [[0.5, 0.5], [5.5, 5.5]]


def test_finds_two_centroids_and_applies_min_cluster_size():
    model = kmeans.fit(
        TWO_SQUARES, np.ones(8), np.array([(0.1, 0.1), (-50, -50), (0.9, 0.9)])
    )
    assert model.numbers.tolist() == [0, 2]
    assert model.covering(4).centers.tolist() == EXPECTED_CENTROIDS
    assert not model.covering(5).rows()


def test_gap_threshold_flags_only_point_beyond_large_gap():
    points = np.vstack([TWO_SQUARES, (7.5, 7.5), (-10, -2)])
    distances = kmeans.squared_distances(points, np.array(EXPECTED_CENTROIDS)).min(
        axis=1
    )
    assert kmeans.gap_threshold(distances, np.ones(10), percentile=0.8) == (8.0, 116.5)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.tuples(st.integers(0, 25), st.integers(1, 3)), min_size=1),
    st.sampled_from([0, 0.3, 0.8, 0.99]),
)
def test_weighted_gap_threshold_matches_unweighted_reference(cells, percentile):
    d = sorted(distance for distance, weight in cells for _ in range(weight))
    start = int(percentile * len(d))
    thresholds = (
        d[i + 1]
        for i in range(max(start, 1), len(d) - 1)
        if d[i + 1] - d[i] > 2 * (d[i] - d[i - 1])
    )
    assert kmeans.gap_threshold(*np.array(cells, dtype=float).T, percentile) == (
        d[start],
        next(thresholds, None),
    )


def test_fit_on_weighted_cells_matches_fit_on_individual_points():
    rng = random.Random(6)
    lattice = kmeans.Lattice().plus(
        (rng.randrange(1, 65), rng.randrange(65), rng.randrange(1, 9))
        for _ in range(300)
    )
    points = np.repeat(lattice.xy, lattice.weights, axis=0)
    cell_model = kmeans.fit(
        lattice.xy, lattice.weights, kmeans.default_initial_centers()
    )
    point_model = kmeans.fit(
        points, np.ones(len(points)), kmeans.default_initial_centers()
    )
    assert [row[:4] for row in cell_model.rows()] == [
        row[:4] for row in point_model.rows()
    ]


@pytest.mark.parametrize("n_cells", [0, 1, 3])
def test_fit_best_returns_one_centroid_per_cell_when_k_exceeds_cell_count(n_cells):
    model = kmeans.fit_best(
        kmeans.Lattice().plus((n + 1, n, 5) for n in range(n_cells)), k=10
    )
    assert model.sizes.tolist() == [5] * n_cells and not model.costs.any()


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def points(folder):
    return (
        run_duckdb_query(folder, anomaly_sql.TEXT_POINTS_SQL)
        .to_pandas()[["x", "y"]]
        .to_numpy()
    )


def squared_distances_to_centroids(points, model):
    return ((points[:, None] - model[["x", "y"]].to_numpy()) ** 2).sum(axis=2)


def assert_converged(model, points, k):
    model = model.sort_values("center_no")
    distances = squared_distances_to_centroids(points, model)
    cluster_masks = [distances.argmin(axis=1) == cluster_id for cluster_id in range(k)]
    assert model.center_no.tolist() == list(range(k))
    assert model.n_points.tolist() == [mask.sum() for mask in cluster_masks]
    assert model.sum_sq.tolist() == pytest.approx(
        [distances.min(axis=1)[mask].sum() for mask in cluster_masks]
    )
    assert (
        (
            [points[mask].mean(axis=0) for mask in cluster_masks]
            - model[["x", "y"]].to_numpy()
        )
        ** 2
    ).sum() < 1e-5


def test_free_start_inertia_is_no_worse_than_default_initialization(
    spark, folder, points
):
    model = anomaly.kmeans_free_start(spark, folder).toArrow().to_pandas()
    baseline_model = run_duckdb_query(
        folder, anomaly_sql.KMEANS_CENTERS_SQL
    ).to_pandas()
    assert_converged(model, points, k=10)
    assert (
        model.sum_sq.sum()
        <= squared_distances_to_centroids(points, baseline_model).min(axis=1).sum()
    )
    assert (model.kept == (model.n_points >= 30)).all()


def test_inertia_does_not_increase_with_k(spark, folder, points):
    sweep = anomaly.cluster_count_sweep(spark, folder).toArrow()
    models_by_k = sweep.to_pandas().groupby("k")
    assert list(models_by_k.groups) == [2, 5, 10, 20]
    for k, model in models_by_k:
        assert_converged(model, points, k)
    assert models_by_k.sum_sq.sum().is_monotonic_decreasing
    assert_rows_equal(anomaly.cluster_count_sweep(spark, folder), sweep)


def test_outlier_scoring_without_centroids_or_threshold(spark):
    cells_df = create_literal_df(spark, [(32, 32), (64, 0)], "x64 int, y64 int")
    centroids = [(3, 0.25, 0.5, 1, 0.0), (7, 0.75, 0.5, 1, 0.0)]
    assert_rows_equal(
        outliers.score(cells_df, OutlierModel(None, 0, True)),
        [(32, 32, None, None, True), (64, 0, None, None, True)],
    )
    scored_df = outliers.score(cells_df, OutlierModel(None, 2, True, centroids))
    assert_rows_equal(
        scored_df, [(32, 32, 3, 0.0625, False), (64, 0, 7, 0.3125, False)]
    )
    scored_df = outliers.score(
        cells_df, OutlierModel(None, 2, True, centroids, threshold=0.3125)
    )
    assert_rows_equal(scored_df.select("x64", "unusual"), [(32, False), (64, True)])


def test_model_save_load_round_trip(spark, tmp_path):
    model = Detector(min_cluster_points=1).fit(
        kmeans.Lattice().plus([(3, 1, 900), (4, 2, 7), (60, 9, 1), (9, 3, 1)])
    )
    models.save_model(spark, OutlierModel(None, 0, True), tmp_path)
    models.save_model(spark, model, tmp_path)
    assert models.load_model(spark, tmp_path) == model


def test_refit_resumes_from_last_saved_report(
    spark, sample_folder, tmp_path, monkeypatch
):
    posts_df, schedule = reports.compute_post_features(
        Tables(spark, sample_folder).read("post_events")
    )
    cell_counts_df = materialize(richness.batch_cell_counts(posts_df, schedule.grid))
    uninterrupted_models = sorted(
        Detector().report_models(cell_counts_df, schedule).collect()
    )
    monkeypatch.setattr(outliers, "REPORTS_PER_FETCH", 7)
    for last_report_ts in (
        schedule.times()[3],
        schedule.times()[20],
        schedule.last,
        schedule.last,
    ):
        saved_models_df = models.refit_scheduled_models(
            cell_counts_df,
            Schedule(schedule.first, last_report_ts, schedule.period),
            tmp_path,
        )
    assert sorted(saved_models_df.collect()) == uninterrupted_models


def test_seeded_initialization_is_reproducible_in_batch_and_streaming(
    spark, sample_folder
):
    posts_df = Tables(spark, sample_folder).read("post_events").where(~is_late())
    first_run, second_run = (
        reports.unusual_activity(posts_df, Detector(seed=seed)) for seed in (1, 2)
    )
    assert (
        to_multiset(first_run["suspects"])
        and first_run["models"].collect() != second_run["models"].collect()
    )
    assert_rows_equal(
        anomaly.unusual_activity_random_start(spark, sample_folder, seed=1),
        first_run["suspects"],
    )
