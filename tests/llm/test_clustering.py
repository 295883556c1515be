import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, run_duckdb_query
from threadpulse.llm import queries, queries_sql
from threadpulse.llm.clustering import cluster_embeddings, continue_clustering
from threadpulse.llm.gap_heaps import VectorBlock, accumulate_drift
from threadpulse.storage.scratch import create_literal_df


def table(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def squared_distances(vectors, centroids):
    return ((vectors[:, None].astype(object) - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans(rows, k, rounds):
    """Return k-means assignments and centroids, comparing every vector with every centroid in each iteration."""
    rows = sorted(
        rows, key=lambda row: (digest(f"2:{'' if row[0] is None else row[0]}"), row[1])
    )
    vectors = np.array(
        [[int(256 * x // 1) for x in vector] for _, vector in rows], object
    )
    centroids = vectors[:k].copy()
    for _ in range(rounds):
        nearest = squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = vectors[nearest == cluster].sum(axis=0) // int(
                sum(nearest == cluster)
            )
    final_distances = squared_distances(vectors, centroids)
    return [
        (row[0], int(dists.argmin()), dists.min())
        for row, dists in zip(rows, final_distances)
    ], centroids.tolist()


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.sampled_from([1, 2**40]))
def test_heap_assignments_and_tie_breaks_match_brute_force_after_centroid_updates(
    seed, k, scale
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-6, 7, (60, 2)) * scale
    centroids = rng.integers(-6, 7, (k, 2)) * scale
    block = VectorBlock.assigned(vectors, centroids)
    drift = np.zeros(k)
    for _ in range(8):
        new_centroids = (
            centroids + rng.integers(-1, 2, (k, 2)) * (rng.random((k, 1)) < 0.4) * scale
        )
        centroids, drift = new_centroids, accumulate_drift(
            drift, centroids, new_centroids
        )
        block.follow(centroids, drift)
        nearest = squared_distances(vectors, centroids).argmin(axis=1)
        assert block.clusters().tolist() == nearest.tolist()
        assert block.sums.tolist() == [
            vectors[nearest == cluster].sum(axis=0).tolist() for cluster in range(k)
        ]


def test_matches_lloyds_algorithm_without_rescanning_stable_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6, 3))[rng.integers(0, 6, 3000)] + rng.normal(
        scale=0.3, size=(3000, 3)
    )
    rows = list(enumerate(points.tolist()))
    result, (expected, centroids) = cluster_embeddings(
        table(spark, rows), 3, k=6, rounds=9, seed=2
    ), reference_kmeans(rows, 6, 9)
    assert_rows_equal(result.assignments, expected)
    assert [
        row.centroid for row in result.clusters.orderBy("cluster").collect()
    ] == centroids
    assert result.n_scanned[0] == 3000 and result.n_scanned[-1] < 600


@pytest.mark.parametrize(("k", "rounds"), [(1, 2), (4, 0), (4, 3), (40, 3)])
def test_handles_edge_case_rows(spark, k, rounds):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [(n, [0.5, -0.001]) for n in range(8)] + [
        (8, [0.0, -0.0]),
        (9, [3e6, 1.0]),
        (-(2**63), [200.0, 0.25]),
    ]
    valid_rows += [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (10, [-1.0, 2.0]),
        (None, [2.0, 2.0]),
    ]
    result = cluster_embeddings(
        add_conflicting_columns(
            table(spark, valid_rows + list(enumerate(invalid_vectors)))
        ),
        2,
        k,
        rounds,
        seed=2,
    )
    expected, centroids = reference_kmeans(valid_rows, k, rounds)
    assert_rows_equal(result.assignments, expected)
    assert result.inertia == sum(
        row[2] for row in expected
    ) and result.clusters.count() == len(centroids)


def test_distances_that_overflow_bigint_are_null(spark):
    result = cluster_embeddings(
        table(spark, [(1, [1e308]), (2, [-1e308]), (3, [0.0])]), 1, k=1, rounds=1
    )
    assert_rows_equal(result.assignments, [(1, 0, None), (2, 0, None), (3, 0, 0)])
    assert_rows_equal(result.clusters, [(0, (0,), 3, None)])
    assert result.inertia is None


def test_query_and_sql_match_reference_on_sample_data(spark, sample_folder):
    embeddings = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pylist()
    assignments, centroids = reference_kmeans(
        [(row["vec_id"], row["embedding"]) for row in embeddings], 40, 5
    )
    inertia = [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(40)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    ]
    assert_rows_equal(queries.embedding_clusters(spark, sample_folder), expected)
    assert_rows_equal(
        run_duckdb_query(sample_folder, queries_sql.EMBEDDING_CLUSTERS_SQL), expected
    )


def test_saved_model_resumes_training_exactly_and_assigns_new_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows, new_rows = (
        list(enumerate(rng.normal(size=(n, 3)).tolist())) for n in (200, 30)
    )
    cluster_embeddings(
        table(spark, rows), 3, k=5, rounds=1, seed=2
    ).clusters.write.parquet(f"{tmp_path}/model")
    model = spark.read.parquet(f"{tmp_path}/model")
    assert_rows_equal(
        continue_clustering(table(spark, rows), model, rounds=2).assignments,
        reference_kmeans(rows, 5, 3)[0],
    )

    centroids = reference_kmeans(rows, 5, 1)[1]
    distances = squared_distances(
        np.floor(256 * np.array([vector for _, vector in new_rows])).astype(int),
        np.array(centroids),
    )
    result = continue_clustering(
        table(spark, [*new_rows, (98, None), (99, [1.0])]), model
    )
    assert_rows_equal(
        result.assignments,
        [(n, int(row.argmin()), row.min()) for n, row in enumerate(distances)],
    )

    empty_result = continue_clustering(table(spark, []), model)
    assert_rows_equal(
        empty_result.clusters,
        [(n, tuple(centroid), 0, 0) for n, centroid in enumerate(centroids)],
    )
    assert_rows_equal(
        continue_clustering(table(spark, new_rows), model.limit(0)).assignments, []
    )
    with pytest.raises(ValueError, match="without gaps"):
        continue_clustering(table(spark, new_rows), model.where("cluster <> 2"))
