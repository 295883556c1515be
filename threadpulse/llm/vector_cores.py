"""Find dense groups of vectors in which every pair is guaranteed to meet the cosine similarity threshold.

Angles obey the triangle inequality, so two vectors within half the threshold angle of the same centroid are within the
threshold angle of each other. Such vectors form a *core*, a clique whose links are counted from its size without
pairwise comparisons. Likewise, a vector more than 1.5 threshold angles from the centroid matches no core member.
Centroid placement only affects core size: a poor centroid costs time but does not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, posexplode, xxhash64

from threadpulse.operators.relational import with_column_evaluated_once, lookup
from threadpulse.storage.scratch import materialize

# Safety margin on the cosine similarity to a centroid, well above any floating-point rounding error.
MARGIN = 1e-9


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, product) -> total + product)"


def _l2_normalize(df: DataFrame, column: str) -> DataFrame:
    """Scale an array column to unit length, dividing by its largest absolute value first to avoid overflow."""
    for divisor in (
        f"array_max(transform({column}, x -> abs(double(x))))",
        f"sqrt({_dot(column, column)})",
    ):
        scaled = expr(f"transform({column}, x -> try_divide(double(x), divisor))")
        df = (
            with_column_evaluated_once(df, "divisor", expr(divisor))
            .withColumn(column, scaled)
            .drop("divisor")
        )
    return df


def _assign_leaders(
    unit_vectors: DataFrame,
    node_buckets: DataFrame,
    bucket_keys: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Assign nodes to clusters, each identified by its leader's id in the ``crowd`` column.

    A bucket's leader is its node with the lowest hash. Each node picks the lowest-hash leader among its buckets that
    meets the similarity threshold. A cluster therefore agrees on one leader, even though every LSH band misses some
    members and includes some false positives.
    """
    leaders = node_buckets.groupBy(*bucket_keys).agg(
        min_by("node", xxhash64("node")).alias("crowd")
    )
    candidates = (
        lookup(node_buckets, leaders, bucket_keys, "inner")
        .select("node", "crowd")
        .distinct()
    )
    leader_vectors = unit_vectors.selectExpr("node AS crowd", "vector AS leader").join(
        leaders, "crowd", "semi"
    )
    return (
        lookup(candidates.join(unit_vectors, "node"), leader_vectors, "crowd", "inner")
        .where(expr(_dot("vector", "leader")) >= threshold)
        .groupBy("node")
        .agg(min_by("crowd", xxhash64("crowd")).alias("crowd"))
    )


@dataclass(frozen=True)
class Cores:
    """``members`` maps each member ``node`` to its ``core``, identified by the minimum node id, with ``n_links`` to
    the other members and their duplicates. ``centers`` holds each core's centroid in ``center``.
    """

    members: DataFrame
    centers: DataFrame
    threshold: float

    def within_reach(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the distinct (``node``, ``core``) pairs where the node could match a member of the core."""
        vectors = _l2_normalize(
            pairs.distinct().join(nodes.select("node", "vector"), "node"), "vector"
        )
        is_near = (
            expr(_dot("vector", "center"))
            >= math.cos(1.5 * math.acos(self.threshold)) - MARGIN
        )
        return (
            lookup(vectors, self.centers, "core", "inner")
            .where(is_near)
            .select("node", "core")
        )


def find_cores(
    nodes: DataFrame,
    node_buckets: DataFrame,
    bucket_keys: Sequence[str],
    threshold: float,
) -> Cores:
    """Find the cores among ``nodes``, each of which has a ``vector`` and its number of occurrences, ``copies``.

    ``node_buckets`` has one row per node and oversized bucket, identified by ``bucket_keys``. Every node of a core
    shares a bucket with the same leader, so a core never spans groups that the bucketing separates.
    """
    node_buckets = materialize(node_buckets)
    unit_vectors = materialize(
        _l2_normalize(
            nodes.select("node", "vector", "copies").join(node_buckets, "node", "semi"),
            "vector",
        )
    )
    members = unit_vectors.join(
        materialize(
            _assign_leaders(unit_vectors, node_buckets, bucket_keys, threshold)
        ),
        "node",
    )
    vector_sums = (
        members.select("crowd", posexplode("vector").alias("axis", "x"))
        .groupBy("crowd", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("crowd")
        .agg(expr("sort_array(collect_list(struct(axis, x))).x AS center"))
    )
    centers = materialize(_l2_normalize(vector_sums, "center"))
    core_members = materialize(
        lookup(members, centers, "crowd", "inner")
        .where(
            expr(_dot("vector", "center")) >= math.sqrt((1 + threshold) / 2) + MARGIN
        )
        .select("crowd", "node", "copies")
    )
    cores = core_members.groupBy("crowd").agg(
        F.min("node").alias("core"), F.sum("copies").alias("size")
    )
    link_counts = lookup(core_members, cores, "crowd", "inner").selectExpr(
        "node", "core", "size - copies AS n_links"
    )
    return Cores(
        materialize(link_counts),
        centers.join(cores, "crowd").select("core", "center"),
        threshold,
    )
