"""K-means clustering of embeddings, using exact integer arithmetic for bit-for-bit reproducibility.

Vectors are grouped into size-bounded blocks within their input partitions. Each block is one table row holding its
vectors in the narrowest integer type that fits, plus a heap of bounds per cluster (:mod:`threadpulse.llm.gap_heaps`).
Each iteration transforms that table without a shuffle, rescanning only vectors whose bounds are no longer valid. Only
per-cluster sums are shuffled, and only centroids are collected to the driver. Every iteration is checkpointed to
shared storage, so losing an executor recomputes only part of one iteration. At most two checkpoints exist at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode

from threadpulse.llm.arrays import sizes_to_offsets
from threadpulse.llm.batches import Columns, map_batches
from threadpulse.llm.gap_heaps import VectorBlock, accumulate_drift, paired_distances
from threadpulse.storage.location import observe_metrics
from threadpulse.storage.scratch import (
    create_literal_df,
    materialize,
    new_scratch_folder,
)

BLOCK_COMPONENTS = 1 << 20

# Each block is a large row, so Parquet must flush pages and row groups after only a few rows.
_BLOCK_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 2,
    "parquet.block.size": 16 << 20,
}

_BLOCK_SCHEMA = (
    "vec_ids array<bigint>, vectors binary, keys array<double>, rows array<int>, n_scanned bigint, "
    "totals array<struct<size: bigint, sums: array<decimal(38, 0)>>>"
)
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_CLUSTER_SCHEMA = "cluster int, centroid array<bigint>, size bigint, inertia bigint"

# The largest double that fits in a bigint.
_MAX_INT64_FLOAT = float(2**63 - 1024)


@dataclass(frozen=True)
class ClusteringResult:
    """The result of a k-means run. ``assignments`` holds each vector's ``vec_id``, ``cluster`` and squared
    ``distance``. ``clusters`` holds each ``cluster``'s ``centroid``, ``size`` and ``inertia`` (sum of squared
    distances). ``n_scanned`` is the number of vectors compared with the centroids in each assignment step.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int | None
    n_scanned: tuple[int, ...]


def _to_bigint_or_none(value) -> int | None:
    return int(value) if value is not None and value < 2**63 else None


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    quantized = np.floor(
        np.clip(vectors, -_MAX_INT64_FLOAT / scale, _MAX_INT64_FLOAT / scale) * scale
    ).astype(np.int64)
    return quantized.astype(
        np.min_scalar_type(min(quantized.min(), -1 - quantized.max()))
    )


def _serialize_block(vec_ids: pa.Array, block: VectorBlock, n_scanned: int) -> Columns:
    keys, rows = zip(*(entry for heap in block.heaps for entry in heap))
    return {
        "vec_ids": pa.ListArray.from_arrays([0, len(vec_ids)], vec_ids),
        "vectors": [block.vectors.tobytes()],
        "keys": [keys],
        "rows": [rows],
        "n_scanned": [n_scanned],
        "totals": [
            [
                {"size": len(heap), "sums": sums}
                for heap, sums in zip(block.heaps, block.sums.tolist())
            ]
        ],
    }


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, VectorBlock]]:
    """Yield the vector ids and block stored in each row. Inverse of :func:`_serialize_block`."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        vec_ids, data, totals = (
            row["vec_ids"].values,
            row["vectors"].as_buffer(),
            row["totals"].as_py(),
        )
        sums = np.array([list(map(int, total["sums"])) for total in totals], object)
        shape = len(vec_ids), sums.shape[1]
        vectors = np.frombuffer(data, f"i{data.size // (shape[0] * shape[1])}").reshape(
            shape
        )
        entries = list(
            zip(
                row["keys"].values.to_numpy().tolist(),
                row["rows"].values.to_numpy().tolist(),
            )
        )
        heaps = [
            entries[start:stop]
            for start, stop in pairwise(
                sizes_to_offsets([total["size"] for total in totals])
            )
        ]
        yield vec_ids, VectorBlock(vectors, heaps, sums)


def _assign_clusters(
    scale: int, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows_per_block = max(1, BLOCK_COMPONENTS // centroids.shape[1])
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            chunk = batch.slice(start, rows_per_block)
            vectors = _quantize(
                chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1), scale
            )
            yield _serialize_block(
                chunk["vec_id"], VectorBlock.assigned(vectors, centroids), len(chunk)
            )


def _reassign_clusters(
    centroids: np.ndarray, drift: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for vec_ids, block in _deserialize_blocks(batches):
        n_scanned = block.follow(centroids, drift)
        yield _serialize_block(vec_ids, block, n_scanned)


def _emit_assignments(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for vec_ids, block in _deserialize_blocks(batches):
        clusters = block.clusters()
        distances = paired_distances(block.vectors, centroids[clusters])
        distances = (
            list(map(_to_bigint_or_none, distances))
            if distances.dtype == object
            else distances.astype(np.int64)
        )
        yield {"vec_id": vec_ids, "cluster": clusters, "distance": distances}


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the floored mean of each cluster's vectors. Empty clusters keep their current centroid."""
    totals = (
        blocks.select(posexplode("totals").alias("cluster", "total"))
        .where("total.size > 0")
        .select("cluster", "total.size", posexplode("total.sums").alias("axis", "sum"))
        .groupBy("cluster", "axis")
        .agg(F.sum("size"), F.sum("sum"))
    )
    means = centroids.copy()
    for cluster, axis, size, total in totals.collect():
        means[cluster, axis] = int(total) // size
    return means


def _run_lloyd_iterations(
    vectors: DataFrame, centroids: np.ndarray, rounds: int, scale: int
) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Run Lloyd's algorithm. Return the final assignments, the centroids and the scan count per assignment step."""
    spark = vectors.sparkSession
    drift = np.zeros(len(centroids))
    n_scanned = []
    blocks = map_batches(
        vectors, partial(_assign_clusters, scale, centroids), _BLOCK_SCHEMA
    )
    with ExitStack() as current_checkpoint:
        for iteration in range(rounds + 1):
            with ExitStack() as pending_checkpoint:
                checkpoint_path = (
                    pending_checkpoint.enter_context(
                        new_scratch_folder(spark).temporary_folder()
                    )
                    / "blocks"
                )
                observed_blocks, observation = observe_metrics(
                    blocks, n_scanned=F.sum("n_scanned")
                )
                checkpoint_path.write_table(observed_blocks, **_BLOCK_PARQUET_OPTIONS)
                current_checkpoint.close()
                current_checkpoint.enter_context(pending_checkpoint.pop_all())
            n_scanned.append(observation.get["n_scanned"] or 0)
            blocks = checkpoint_path.read_table()
            new_centroids = (
                _update_centroids(blocks, centroids)
                if iteration < rounds
                else centroids
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids, drift = new_centroids, accumulate_drift(
                drift, centroids, new_centroids
            )
            blocks = map_batches(
                blocks, partial(_reassign_clusters, centroids, drift), _BLOCK_SCHEMA
            )
        assignments = materialize(
            map_batches(
                blocks, partial(_emit_assignments, centroids), _ASSIGNMENT_SCHEMA
            )
        )
    return assignments, centroids, n_scanned


def _filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    return vectors.where(
        f"size(vector) = {dimensions} AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _empty_clustering(spark: SparkSession) -> ClusteringResult:
    empty_dfs = (
        create_literal_df(spark, [], schema)
        for schema in (_ASSIGNMENT_SCHEMA, _CLUSTER_SCHEMA)
    )
    return ClusteringResult(*empty_dfs, inertia=0, n_scanned=())


def _fit(
    vectors: DataFrame, centroids: np.ndarray, rounds: int, scale: int
) -> ClusteringResult:
    spark = vectors.sparkSession
    assignments, centroids, n_scanned = _run_lloyd_iterations(
        vectors, centroids, rounds, scale
    )
    inertia = expr("IF(count(distance) = count(*), sum(distance::decimal(28)), NULL)")
    stats_rows = assignments.groupBy("cluster").agg(count("*"), inertia).collect()
    stats = {
        cluster: (size, _to_bigint_or_none(total))
        for cluster, size, total in stats_rows
    }
    clusters = [
        (cluster, centroid, *stats.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    inertias = [row[-1] for row in clusters]
    total_inertia = None if None in inertias else _to_bigint_or_none(sum(inertias))
    return ClusteringResult(
        assignments,
        create_literal_df(spark, clusters, _CLUSTER_SCHEMA),
        total_inertia,
        tuple(n_scanned),
    )


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int,
    k: int,
    rounds: int,
    seed: int = 0,
    scale: int = 256,
) -> ClusteringResult:
    """Cluster (``vec_id``, ``embedding``) rows with Lloyd's algorithm, quantizing components to ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order, or
    to all vectors if there are fewer. Each iteration assigns every vector to its nearest centroid (lowest index on
    ties) and updates each non-empty cluster's centroid to the floored mean. A final assignment step follows.

    Vectors are dropped if they are null, do not have length ``dimensions``, or contain a null or non-finite value.
    All other rows are used, including duplicates. A null id is hashed as an empty string, and rows with the same id
    are sorted by vector in ascending order. Components are clipped to the bigint range, and a distance or inertia
    that overflows it is null. Other columns are ignored. Empty input produces no assignments and no clusters.
    """
    vectors = _filter_valid_vectors(embeddings, dimensions)
    sample_key = expr(f"sha2(concat('{seed}:', coalesce(string(vec_id), '')), 256)")
    initial_centroids = [
        row.vector
        for row in vectors.withColumn("lot", sample_key)
        .orderBy("lot", "vector")
        .take(k)
    ]
    if not initial_centroids:
        return _empty_clustering(embeddings.sparkSession)
    return _fit(
        vectors,
        _quantize(np.array(initial_centroids), scale).astype(np.int64),
        rounds,
        scale,
    )


def continue_clustering(
    embeddings: DataFrame, clusters: DataFrame, rounds: int = 0, scale: int = 256
) -> ClusteringResult:
    """Warm-start from the ``clusters`` of a :class:`ClusteringResult` with the same ``scale``, on the same or new rows.

    With ``rounds=0``, this labels vectors using a stored model. On the same rows, the result is identical to a single
    run with the combined number of rounds. Rows are filtered as in :func:`cluster_embeddings`. If none are valid, the
    centroids are unchanged and every cluster has size 0. If ``clusters`` is empty, there are no assignments.
    """
    model = clusters.select("cluster", "centroid").orderBy("cluster").collect()
    if not model:
        return _empty_clustering(embeddings.sparkSession)
    if [row.cluster for row in model] != list(range(len(model))):
        raise ValueError(
            "the clusters must be numbered from 0, without gaps or repeats"
        )
    centroids = np.array([row.centroid for row in model], np.int64)
    return _fit(
        _filter_valid_vectors(embeddings, centroids.shape[1]), centroids, rounds, scale
    )
