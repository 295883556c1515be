"""Connected components by randomized contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, explode, lit, min_by, xxhash64

from threadpulse.llm.batches import Columns, map_batches
from threadpulse.operators.relational import lookup
from threadpulse.storage.scratch import materialize, materialize_with_metrics

# A graph with at most this many edges (16 bytes each) is solved in a single task.
LINKS_PER_TASK = 500_000


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_arrays = [np.stack([batch["left"], batch["right"]]) for batch in batches]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edge_arrays]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while np.any((roots := parent[endpoints])[0] != roots[1]):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while np.any(parent != parent[parent]):
            parent = parent[parent]
    yield {"node": nodes, "component": nodes[parent]}


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each ``node`` in ``edges`` (``left``, ``right``) with its ``component``, identified by a member node.

    Each round relabels every node with the first of its neighbours, itself included, in a new random order. This
    shrinks any graph, even a path, by a constant factor, using one aggregation and two joins that tolerate skew from
    high-degree nodes.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("left", "right"), count=count("*")
    )
    if metrics["count"] <= edges_per_task:
        return materialize(
            map_batches(edges.coalesce(1), _finish, "node bigint, component bigint")
        )
    labels = materialize(
        edges.select(explode(array("left", "right")).alias("node"), "left", "right")
        .select("node", explode(array("left", "right")).alias("near"))
        .groupBy("node")
        .agg(min_by("near", xxhash64(lit(seed), "near")).alias("name"))
    )
    relabeled = lookup(
        lookup(edges, labels.toDF("left", "a"), "left"),
        labels.toDF("right", "b"),
        "right",
    )
    contracted = (
        relabeled.where("a <> b")
        .selectExpr("least(a, b) AS left", "greatest(a, b) AS right")
        .distinct()
    )
    components = connected_components(
        contracted, edges_per_task, seed + 1
    ).withColumnRenamed("node", "name")
    return materialize(
        lookup(labels, components, "name").selectExpr(
            "node", "coalesce(component, name) AS component"
        )
    )
