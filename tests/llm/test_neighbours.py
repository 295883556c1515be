import numpy as np
import pytest

from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal
from threadpulse.llm import neighbours
from threadpulse.llm.batches import map_batches
from threadpulse.llm.neighbours import build_index, search_index
from threadpulse.storage.scratch import create_literal_df


def embeddings(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")


def vectors(shape: str) -> np.ndarray:
    rng = np.random.default_rng(10)
    points = rng.normal(size=(6000, 48))
    if shape == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (len(points), 1))
    if shape == "clusters":
        points = (
            rng.normal(size=(40, 48))[rng.integers(0, 40, len(points))] + 0.1 * points
        )
    if shape == "a crowd":
        points[::3] = points[0]
        points[1::6] = points[0] + 0.01 * points[1::6]
    return points


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "clusters", "a crowd"])
def test_recall_against_brute_force_across_shards(spark, configure, shape):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "170"})
    points = vectors(shape)
    embeddings_df = embeddings(spark, enumerate(points.tolist()))
    results = search_index(
        build_index(embeddings_df, shard_bytes=3000 * 512),
        embeddings_df.where("vec_id % 20 = 0"),
    )
    results = results.orderBy("query_id", "rank").toArrow()
    assert results["rank"].to_pylist() == list(range(1, 21)) * 300
    ids, scores = (
        results[name].to_numpy().reshape(300, 20) for name in ("vec_id", "score")
    )
    exact_scores = np.array([(points * query).sum(axis=1) for query in points[::20]])
    exact_scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    assert np.allclose(scores, np.take_along_axis(exact_scores, ids, 1), rtol=1e-12)
    assert np.all((np.diff(scores) < 0) | (np.diff(scores) == 0) & (np.diff(ids) > 0))
    expected_ids = np.argsort(-exact_scores, axis=1, kind="stable")[:, :20]
    assert (
        np.mean(
            [
                len(set(actual) & set(expected)) / 20
                for actual, expected in zip(ids, expected_ids)
            ]
        )
        >= 0.95
    )


def test_index_rows_are_sent_to_tasks_once_regardless_of_query_count(
    spark, monkeypatch
):
    embeddings_df = embeddings(spark, enumerate(vectors("even")[:900].tolist()))
    index_df = build_index(embeddings_df, shard_bytes=300 * 512)
    captured_inputs = []
    assert index_df.select("shard").distinct().count() == 3
    monkeypatch.setattr(
        neighbours,
        "map_batches",
        lambda df, *args: captured_inputs.append(df) or map_batches(df, *args),
    )
    for n_queries in (1, 900):
        assert (
            search_index(
                index_df, embeddings_df.where(f"vec_id < {n_queries}"), k=2
            ).count()
            == 2 * n_queries
        )
        assert_rows_equal(
            captured_inputs.pop().groupBy("is_query").count(),
            [(False, 900), (True, 3 * n_queries)],
        )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1e150, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (5, [0.5, 0.0]),
        (5, [7.0, 0.0]),
        (20, [1.0, 1.0, 1.0]),
        (21, [1.0, 2.0, 3.0]),
        (40, [1.0]),
    ]
    embeddings_df = add_conflicting_columns(
        embeddings(
            spark,
            rows + [(100 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)],
        )
    )
    build_index(embeddings_df, shard_bytes=400).write.parquet(str(tmp_path / "index"))
    result_df = search_index(
        spark.read.parquet(str(tmp_path / "index")),
        embeddings_df.where("vec_id % 20 = 0"),
    )
    assert_rows_equal(
        result_df,
        [
            (0, 1, 2, 2.0),
            (0, 2, 3, 2.0),
            (0, 3, 5, 0.5),
            (0, 4, 4, -1e150),
            (20, 1, 21, 6.0),
        ],
    )
