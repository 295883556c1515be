"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Vectors are hash-partitioned by id into shards of a target size in bytes, so clusters of identical or similar vectors do
not cause skew. The index is a regular table with one row per node, so it can be written once and searched many times.
A search shuffles it once regardless of the number of queries: each task loads one shard and streams queries in batches.

Index and query rows are skipped if the id is null, or if the vector is null, empty, all zeros, or contains a null or
non-finite value. Vectors are only compared with others of the same dimension. Duplicate ids are resolved by keeping the
lexicographically smallest vector. Other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnull, lit, pmod, size, xxhash64

from threadpulse.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_boundaries,
)
from threadpulse.llm.batches import Columns, map_batches, map_groups
from threadpulse.llm.hnsw import BATCH_SIZE, HnswGraph, scale_to_float32
from threadpulse.operators.relational import repartition_for_fanout, top_k, union
from threadpulse.storage.scratch import materialize, materialize_with_metrics

# One node represents all ids with the same vector. `links` holds the node's adjacency list for each of its layers.
INDEX_SCHEMA = "shard int, node int, vec_ids array<bigint>, vector array<double>, links array<array<int>>"

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for valid rows, deduplicated by id."""
    return (
        rows.selectExpr(
            "CAST(vec_id AS bigint) AS vec_id",
            "CAST(embedding AS array<double>) AS vector",
        )
        .where(
            "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _build_shard(degree: int, beam: int, shard: pa.Table) -> Iterator[Columns]:
    shard = shard.sort_by("vec_id")
    unique_vectors, inverse = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    row_to_node = np.argsort(order)[inverse.ravel()]
    vectors = unique_vectors[order]
    layers = HnswGraph.build(vectors, degree, beam).layers
    source_nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
    links = pa.concat_arrays([matrix_to_list_array(layer) for layer in layers]).take(
        np.argsort(source_nodes, kind="stable")
    )
    vec_ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    yield {
        "shard": pa.repeat(shard["shard"][0], len(vectors)),
        "node": np.arange(len(vectors)),
        "vec_ids": to_list_array(vec_ids, sizes_to_offsets(np.bincount(row_to_node))),
        "vector": matrix_to_list_array(vectors),
        "links": to_list_array(links, sizes_to_offsets(np.bincount(source_nodes))),
    }


def build_index(
    embeddings: DataFrame, shard_bytes: int = 8 << 20, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build a sharded HNSW index over the valid rows of ``embeddings`` (``vec_id``, ``embedding``).

    ``shard_bytes`` is the approximate maximum size of a shard's vectors and links. Every query fans out to all shards,
    so larger shards make searches cheaper but need a wider beam for the same recall.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be at least 2 and at most the beam")
    node_bytes = 8 * size("vector") + 4 * 2 * degree
    vectors, metrics = materialize_with_metrics(
        _select_valid_vectors(embeddings), n_bytes=F.sum(node_bytes)
    )
    n_shards = math.ceil((metrics["n_bytes"] or 1) / shard_bytes)
    shard = pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
    partitioned = vectors.withColumns(
        {"shard": shard, "length": size("vector")}
    ).repartitionById(n_shards, "shard")
    build_fn = partial(_build_shard, degree, beam)
    return materialize(
        map_groups(
            embeddings.sparkSession,
            partitioned.groupBy("shard", "length"),
            build_fn,
            INDEX_SCHEMA,
        )
    )


def _unpack_layers(links: pa.ChunkedArray) -> list[np.ndarray]:
    layer_counts = pc.list_value_length(links).to_numpy()
    return [
        _to_matrix(pc.list_element(links[: np.sum(layer_counts > level)], level))
        for level in range(layer_counts.max())
    ]


class _ShardIndex:
    """In-memory HNSW index for one shard, loaded once and reused across top-``k`` queries."""

    def __init__(self, nodes: pa.Table, k: int) -> None:
        self.k = k
        self.vectors = _to_matrix(nodes["vector"])
        self.graph = HnswGraph(
            scale_to_float32(self.vectors), _unpack_layers(nodes["links"])
        )
        # Ties are broken by smallest id, so each node needs only k ids, plus one in case the query's own is among them.
        self.members = pc.list_slice(nodes["vec_ids"], 0, k + 1).combine_chunks()

    def search(self, queries: pa.RecordBatch, beam: int) -> Columns:
        """Return the top ``k`` neighbours, with exact scores, for at most ``BATCH_SIZE`` queries."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"])
        candidates = self.graph.search(query_vectors, beam)
        query_idx = np.nonzero(candidates >= 0)[0]
        node_idx = candidates[candidates >= 0]
        # Sum in a fixed order so that identical vectors get identical scores in every shard.
        scores = sum(
            query_dim[query_idx] * node_dim[node_idx]
            for query_dim, node_dim in zip(query_vectors.T, self.vectors.T)
        )
        ids = self.members.take(node_idx)
        hit_idx = offsets_to_parent_indices(ids.offsets.to_numpy())
        ids = ids.flatten().to_numpy()
        order = np.lexsort((ids, -scores[hit_idx], query_idx[hit_idx]))
        order = order[ids[order] != query_ids[query_idx[hit_idx[order]]]]
        sorted_query_idx = query_idx[hit_idx[order]]
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(sorted_query_idx, sorted_query_idx)
            < self.k
        ]
        return {
            "query_id": query_ids[query_idx[hit_idx[top_idx]]],
            "vec_id": ids[top_idx],
            "score": scores[hit_idx[top_idx]],
        }


def _split_batches_by_graph(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Split sorted batches by graph and row type (node or query), yielding ``((shard, length), is_query, rows)``."""
    for batch in batches:
        shard, length, is_query = (
            batch[c].to_numpy(zero_copy_only=False)
            for c in ("shard", "length", "is_query")
        )
        for start, stop in pairwise(run_boundaries(shard, length, is_query)):
            yield (shard[start], length[start]), is_query[start], batch.slice(
                start, stop - start
            )


def _search_shards(
    k: int, beam: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Load each graph from its node rows, then stream search results for the query rows that follow."""
    for _, runs in groupby(_split_batches_by_graph(batches), itemgetter(0)):
        node_batches, shard_index = [], None
        for _, is_query, rows in runs:
            if not is_query:
                node_batches.append(rows)
            elif node_batches:
                shard_index = shard_index or _ShardIndex(
                    pa.Table.from_batches(node_batches), k
                )
                yield from (
                    shard_index.search(rows.slice(start, BATCH_SIZE), beam)
                    for start in range(0, len(rows), BATCH_SIZE)
                )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours for each valid row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the exact inner product in double
    precision, and ties are broken by smallest id. A query's own id is excluded from its results. A wider ``beam``
    improves recall at a proportional cost.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    shard_queries = repartition_for_fanout(
        _select_valid_vectors(queries), "vec_id"
    ).withColumn("shard", expr(f"explode(sequence(0, {n_shards - 1}))"))
    nodes_and_queries = (
        union([index, shard_queries])
        .withColumns({"length": size("vector"), "is_query": isnull("node")})
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "length", "is_query", "node")
    )
    shard_results = map_batches(
        nodes_and_queries, partial(_search_shards, k, max(beam, k + 1)), _RESULT_SCHEMA
    )
    top_results = top_k(shard_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_results.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")
