"""Test that queries persist their results to the output path given by the caller."""

import pytest

from tests.support import assert_rows_equal
from threadpulse import cli
from threadpulse.jobs import models
from threadpulse.plans import anomaly, files, follow, graph, topics
from threadpulse.storage.tables import VersionedTables


def test_rerun_overwrites_recommendations(spark, odd_folder, empty_folder, tmp_path):
    store = VersionedTables(spark, tmp_path)
    first_result = follow.recommendations_everyone(spark, odd_folder, tmp_path)
    assert first_result.count()
    assert_rows_equal(store.read("recommendations"), first_result)
    cli.main(
        ["recommend-everyone", f"--input={empty_folder}", f"--output={tmp_path}"], spark
    )
    assert_rows_equal(store.read("recommendations"), [])


def test_score_weights_round_trip(spark, sample_folder, tmp_path):
    fitted = graph.follow_score_fit(spark, sample_folder, tmp_path)
    assert models.load_score_weights(spark, tmp_path) == dict(
        fitted.select("term", "weight").collect()
    )


@pytest.mark.parametrize("query", [anomaly.kmeans_centers, anomaly.kmeans_free_start])
def test_kmeans_centers_round_trip(spark, odd_folder, tmp_path, query):
    centers = query(spark, odd_folder, tmp_path).select("center_no", "x", "y")
    assert_rows_equal(
        centers,
        [tuple(center[:3]) for center in models.load_model(spark, tmp_path).centers],
    )


@pytest.mark.parametrize(
    ("query", "text"),
    [(topics.decode_rejects, "payload"), (files.table_file_rejects, "line")],
)
def test_quarantine_retains_raw_rejected_input(
    spark, odd_folder, tmp_path, query, text
):
    rejects = query(spark, odd_folder, tmp_path)
    stored = VersionedTables(spark, tmp_path).read("quarantine")
    assert text in stored.columns and rejects.count()
    assert_rows_equal(stored.select(*rejects.columns), rejects)
