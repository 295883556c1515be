import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import add_conflicting_columns
from tests.llm.test_near_duplicates import reference_components
from tests.support import assert_rows_equal, run_duckdb_query
from threadpulse.llm import embedding_dedup, queries, queries_sql
from threadpulse.llm.binary_codes import (
    QuantizedVectors,
    compute_band_keys,
    normalize_rows,
)
from threadpulse.llm.embedding_dedup import SearchConfig, group_duplicate_embeddings
from threadpulse.llm.vector_cores import find_cores
from threadpulse.storage.scratch import create_literal_df

NAN, INF = float("nan"), float("inf")


def table(spark, rows, element_type="double"):
    return create_literal_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>, label int"
    ).repartition(3)


def random_vectors_at_cosine(unit_vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return unit_vectors * cosine + orthogonal * np.sqrt(1 - cosine**2)


def make_near_duplicate_rows(dimensions):
    """Generate vector chains on both sides of the threshold, exact duplicates, and a dense cluster of 1/3 of the rows."""
    rng = np.random.default_rng(dimensions)
    parts = [normalize_rows(rng.standard_normal((100, dimensions)))]
    for _ in range(3):
        parts.append(
            random_vectors_at_cosine(parts[-1], rng.uniform(0.975, 0.99, (100, 1)), rng)
        )
    parts += [
        parts[1][:30],
        parts[1][:10] * 7,
        random_vectors_at_cosine(
            parts[0][[0] * 220], rng.uniform(0.98, 1, (220, 1)), rng
        ),
    ]
    vectors = rng.permutation(np.concatenate(parts)).astype(np.float32)
    return [
        (vec_id, vector.tolist(), int(rng.random() < 0.1))
        for vec_id, vector in enumerate(vectors)
    ]


def brute_force(rows):
    vectors = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        range(len(rows)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), min(component), n == min(component))
        for n, component in components.items()
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_estimates_are_unbiased_over_rotations(cosine):
    pair = np.zeros((2, 48))
    pair[:, :2] = [[1, 0], [cosine, np.sqrt(1 - cosine**2)]]
    estimates = [
        QuantizedVectors.of(pair, seed).estimates(QuantizedVectors.of(pair, seed))[0, 1]
        for seed in range(1500)
    ]
    assert abs(np.mean(estimates) - cosine) < 4 * np.std(estimates) / np.sqrt(
        len(estimates)
    )


@pytest.mark.parametrize("dimensions", [2, 64, 200])
def test_bounds_keep_pairs_at_threshold_and_prune_distant_pairs(dimensions):
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(rng.standard_normal((2000, dimensions)))

    def candidate_rate(cosine):
        neighbors = QuantizedVectors.of(
            random_vectors_at_cosine(unit_vectors, cosine, rng), 0
        )
        return np.diag(
            QuantizedVectors.of(unit_vectors, 0).may_reach(
                neighbors, 0.98, SearchConfig().deviations
            )
        ).mean()

    assert (
        candidate_rate(0.98) == candidate_rate(1.0) == 1 and candidate_rate(0.5) < 0.001
    )


def test_miss_rate_is_stable_across_dataset_sizes():
    rng = np.random.default_rng(1)
    search = SearchConfig(miss_rate=0.01)
    unit_vectors = normalize_rows(rng.standard_normal((20_000, 64)))
    for n_vectors in (10**5, 10**7, 10**9):
        bands, bits = search.banding(n_vectors, 0.98)
        left_keys, right_keys = (
            compute_band_keys(vectors, bands, bits, 0)
            for vectors in (
                unit_vectors,
                random_vectors_at_cosine(unit_vectors, 0.98, rng),
            )
        )
        assert (
            n_vectors >> bits <= search.tile_size
            and 0.002 < np.mean((left_keys != right_keys).all(axis=1)) < 0.015
        )


@pytest.mark.parametrize(
    ("dimensions", "tile_size", "banded"),
    [(64, 2048, False), (64, 24, True), (5, 150, False)],
)
def test_neighbor_counts_and_components_match_brute_force(
    spark, dimensions, tile_size, banded
):
    rows = make_near_duplicate_rows(dimensions)
    search = SearchConfig(tile_size=tile_size)
    assert (search.banding(len(rows) * 8 // 10, 0.98)[0] > 1) == banded
    assert_rows_equal(
        group_duplicate_embeddings(
            table(spark, rows, "float"), within="label", search=search
        ),
        brute_force(rows),
    )


def test_fetches_only_vectors_in_candidate_pairs(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = embedding_dedup.materialize
    monkeypatch.setattr(
        embedding_dedup,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.standard_normal((3000, 64)))
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(
            [*unit_vectors, *random_vectors_at_cosine(unit_vectors[:10], 0.99, rng)]
        )
    ]
    assert (
        group_duplicate_embeddings(table(spark, rows)).where("NOT kept").count() == 10
    )
    assert [df.count() for df in materialized_dfs if "marks" in df.columns] == [20]


def make_dense_cluster_rows(cluster_size):
    """Generate two dense clusters with duplicates, border points matching part of the first, and unrelated vectors."""
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((300, 64)))
    border_points = random_vectors_at_cosine(
        base_vectors[[0] * 12], rng.uniform(0.975, 0.996, (12, 1)), rng
    )
    clusters = [
        random_vectors_at_cosine(base_vectors[[n] * (cluster_size >> n)], 0.999, rng)
        for n in (0, 1)
    ]
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                border_points,
                *clusters,
                clusters[0][:20],
                clusters[0][:5] * 3,
            ]
        )
    )
    return [
        (vec_id, vector.tolist(), int(vec_id % 50 == 0))
        for vec_id, vector in enumerate(vectors)
    ]


def test_dense_cluster_counts_are_exact_without_pairwise_comparison(spark, monkeypatch):
    compared_dfs = []
    original_compare = embedding_dedup._compare
    monkeypatch.setattr(
        embedding_dedup,
        "_compare",
        lambda *args: compared_dfs.append(args[1]) or original_compare(*args),
    )
    rows = make_dense_cluster_rows(900)
    assert_rows_equal(
        group_duplicate_embeddings(
            table(spark, rows), within="label", search=SearchConfig(tile_size=64)
        ),
        brute_force(rows),
    )
    pair_count_expr = (
        "count_if(tile = first_tile) * count_if(tile = second_tile) AS pairs"
    )
    pair_counts_df = (
        compared_dfs[0]
        .groupBy("scope", "band", "key", "first_tile", "second_tile")
        .agg(expr(pair_count_expr))
    )
    (pairs_per_band,) = pair_counts_df.selectExpr(
        "sum(pairs) / count(DISTINCT band)"
    ).first()
    assert pairs_per_band < 900**2 / 2 / 10


def test_core_includes_only_vectors_within_half_angle_regardless_of_norm(spark):
    half_angle = np.arccos(0.98) / 2
    # Two triangles around the same axis, just inside and just outside the half angle. All six vertices are connected.
    polar_angles = np.repeat([0.99, 1.01], 3) * half_angle
    azimuths = np.arange(6) * 2 * np.pi / 3
    vertices = np.stack(
        [
            np.cos(polar_angles),
            np.sin(polar_angles) * np.cos(azimuths),
            np.sin(polar_angles) * np.sin(azimuths),
        ],
        axis=1,
    )
    rows = [
        (n, (vertices[n] * norm).tolist(), n + 1)
        for n, norm in enumerate([1e300, 1e-300, 1, 1, 5, 0.2])
    ]
    nodes_df = create_literal_df(
        spark, rows, "node bigint, vector array<double>, copies bigint"
    )
    buckets_df = nodes_df.selectExpr("node", "0 AS key")
    assert_rows_equal(
        find_cores(nodes_df, buckets_df, ["key"], 0.98).members,
        [(0, 0, 5), (1, 0, 4), (2, 0, 3)],
    )
    assert_rows_equal(find_cores(nodes_df, buckets_df, ["key"], 1.0).members, [])


def test_single_core_input_needs_no_comparisons(spark):
    cluster = random_vectors_at_cosine(
        normalize_rows(np.ones((200, 16))), 0.9999, np.random.default_rng(4)
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(cluster)]
    result_df = group_duplicate_embeddings(
        table(spark, rows, "float"), search=SearchConfig(tile_size=32)
    )
    assert_rows_equal(
        result_df, [(vec_id, 199, 0, vec_id == 0) for vec_id in range(200)]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(rows))]
    cases = [
        ((20, [1.0, 1.0], None), (0, 20, True)),
        ((21, [1.0, 1.0], None), (0, 21, True)),
        ((22, [1.0, 1.0, 0.0], 1), (0, 22, True)),
        ((23, [1.0, 1.0], 2), (0, 23, True)),
        ((None, [1.0, 1.0], 1), (4, 24, False)),
        *[((24, [1.0, 1.0], 1), (4, 24, True))] * 2,
        ((25, [1e300, 1e300], 1), (4, 24, False)),
        ((26, [5e-324, 5e-324], 1), (4, 24, False)),
        ((26, [-1.0, -1.0], 1), (0, 26, True)),
        ((None, [1.0, -1.0], 1), (0, None, True)),
    ]
    result_df = group_duplicate_embeddings(
        add_conflicting_columns(table(spark, rows + [row for row, _ in cases])),
        within="label",
    )
    assert_rows_equal(
        result_df,
        expected + [(row[0], *expected_values) for row, expected_values in cases],
    )


def test_query_matches_reference_sql(spark, sample_folder, tmp_path):
    rows = [
        *make_near_duplicate_rows(64),
        (900, None, 0),
        (901, [0.0] * 64, 0),
        (902, [NAN] * 64, 0),
        (903, [1.0], None),
    ]
    table(spark, rows, "float").write.parquet(str(tmp_path / "embeddings.parquet"))
    for folder in (sample_folder, str(tmp_path)):
        assert_rows_equal(
            queries.embedding_duplicates(spark, folder),
            run_duckdb_query(folder, queries_sql.EMBEDDING_DUPLICATES_SQL),
        )
