"""Near-duplicate document clustering with ProbMinHash, LSH banding, exact verification and connected components.

Two texts are joined by an edge if their signatures share a band and their exact similarity meets the threshold. Every
step after banding is exact, and no pair is verified twice:

1. Deduplicate identical texts into a single node before bucketing.
2. Compare each bucket member with the bucket's pivot. This resolves most buckets with one edge per member.
3. Split the nodes of unresolved buckets into candidate groups (``family``) by their rarest shingles (prefix filtering).
   No edge crosses groups, and texts that only share boilerplate are not assigned to any group.
4. Filter and verify the remaining pairs of each bucket and group in tiles (:mod:`threadpulse.llm.bucket_tiles`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from threadpulse.llm.arrays import to_list_array, matrix_to_list_array
from threadpulse.llm.batches import Columns, passthrough_columns, map_batches, map_texts
from threadpulse.llm.bucket_tiles import class_links, find_candidate_pairs
from threadpulse.llm.components import connected_components
from threadpulse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    explode_copies,
    text_or_empty,
    join_document_attributes,
)
from threadpulse.llm.parity_bitmaps import parity_bitmaps
from threadpulse.llm.probminhash import (
    band_hashes,
    probability_jaccard,
    compute_signatures,
    weighted_sets,
)
from threadpulse.llm.words import count_shingles, split_words
from threadpulse.operators.relational import lookup, prefilter, top_k, union
from threadpulse.storage.scratch import materialize, materialize_with_metrics

# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for probability Jaccard similarity over lowercased word shingles, weighted by count.

    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** bands``. With the defaults, that
    is one pair in 17,000 at the threshold and one in 4 million at 0.85. ``tile_shingles`` is the approximate maximum
    number of shingles per tile; it bounds task memory and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    tile_shingles: int = 1 << 18


def _text_digest() -> Column:
    return unhex(md5(text_or_empty())).alias("digest")


def _has_multiple_components() -> Column:
    return expr("min(component) < max(component) AS mixed")


def _sketch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles = count_shingles(split_words(batch["text"]), similarity.shingle_words)
    buckets = band_hashes(
        compute_signatures(shingles, similarity.bands * similarity.band_size),
        similarity.bands,
    )
    return {
        **passthrough_columns(batch),
        "buckets": matrix_to_list_array(buckets.view(np.int64)),
    }


def _shingle_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    hashes, counts, offsets = shingles = count_shingles(
        split_words(batch["text"]), similarity.shingle_words
    )
    return {
        "node": batch["node"],
        "shingles": to_list_array(hashes.view(np.int64), offsets),
        "counts": to_list_array(counts, offsets),
        "size": np.diff(offsets),
        "total": np.add.reduceat(counts, offsets[:-1]),
        "bitmap": parity_bitmaps(shingles),
    }


def _verify_candidate_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        sides = (
            weighted_sets(batch[f"{side}_shingles"], batch[f"{side}_counts"])
            for side in ("left", "right")
        )
        is_match = (
            np.array([probability_jaccard(*a, *b) for a, b in zip(*sides)]) >= threshold
        )
        yield {side: batch[side].filter(is_match) for side in ("left", "right")}


def _links(pairs: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    pairs = pairs.distinct()
    profiles = profiles.select("node", "shingles", "counts")
    for side in ("left", "right"):
        pairs = lookup(
            pairs, profiles.toDF(side, f"{side}_shingles", f"{side}_counts"), side
        )
    return map_batches(
        pairs, partial(_verify_candidate_pairs, threshold), "left bigint, right bigint"
    )


def _build_shingle_profiles(
    documents: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute weighted shingles for the nodes in ``members``, without shuffling the texts of other nodes."""
    member_nodes = materialize(
        nodes.select("digest", "node").join(
            members.select("node").distinct(), "node", "semi"
        )
    )
    texts = prefilter(
        documents.select(_text_digest(), text_or_empty().alias("text")),
        member_nodes,
        "digest",
    ).distinct()
    schema = "node bigint, shingles array<bigint>, counts array<int>, size bigint, total bigint, bitmap binary"
    return materialize(
        map_texts(
            texts.join(member_nodes, "digest"),
            partial(_shingle_batch, similarity),
            schema,
        )
    )


def _with_component_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(members.drop("component"), labels, "node").withColumn(
        "component", coalesce("component", "node")
    )


def _prefix_filter_shingles(
    profiles: DataFrame, nodes: DataFrame, max_slack: float
) -> DataFrame:
    """Return, per node, each ``shingle`` that could be the rarest it shares with a match in another component.

    A node's *slack* relative to another is the weight of its unshared shingles divided by that of its shared ones.
    Their similarity is at most ``1 / (1 + slack + other slack)``. If a shingle is the rarest shared one, the weight of
    all rarer shingles (``lost``) gives a lower bound on ``slack``, and at most ``rest`` of the node's ``size`` shingles
    are shared.
    """
    weights = profiles.join(nodes, "node").select(
        "node",
        "component",
        "size",
        "total",
        inline(arrays_zip("shingles", "counts")).alias("shingle", "weight"),
    )
    shared_shingles = (
        weights.groupBy("shingle")
        .agg(count("*").alias("holders"), _has_multiple_components())
        .where("mixed")
    )
    prefix_window = (
        Window.partitionBy("node")
        .orderBy("holders", "shingle")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup(weights, shared_shingles, "shingle")
        .withColumn("lost", F.sum("weight").over(prefix_window) - col("weight"))
        .withColumn("rest", col("size") + 1 - count("*").over(prefix_window))
        .withColumn("slack", expr("lost / (total - lost)"))
        .where(col("mixed") & (col("slack") <= max_slack))
        .drop("weight", "holders", "mixed")
    )


def _candidate_group_edges(prefixes: DataFrame, max_slack: float) -> DataFrame:
    """Return edges connecting all nodes for which the same shingle may be the rarest shared with another component.

    A node is pruned if it would miss the threshold even against the best-case bounds over all nodes with that shingle.
    """
    best_case = expr(
        "struct(min(slack) AS slack, min(size) AS size, max(total - size) AS repeats) AS best"
    )
    shingle_bounds = (
        prefixes.groupBy("shingle")
        .agg(_has_multiple_components(), best_case)
        .where("mixed")
    )
    candidates = materialize(
        lookup(prefixes, shingle_bounds, "shingle", "inner")
        .where(
            expr(
                "slack + greatest(best.slack, (best.size - rest) / (rest + best.repeats))"
            )
            <= max_slack
        )
        .select("shingle", "node", "component")
    )
    representatives = (
        candidates.groupBy("shingle")
        .agg(_has_multiple_components(), F.min("node").alias("left"))
        .where("mixed")
    )
    return (
        lookup(candidates, representatives, "shingle", "inner")
        .selectExpr("left", "node AS right")
        .distinct()
    )


def _with_screening_features(
    candidate_groups: DataFrame,
    nodes: DataFrame,
    profiles: DataFrame,
    pivots: DataFrame,
) -> DataFrame:
    """Add the columns needed for candidate pair filtering to the nodes in ``candidate_groups``."""
    pivot_buckets = pivots.groupBy(col("pivot").alias("node")).agg(
        collect_list("bucket").alias("led")
    )
    return (
        candidate_groups.withColumnRenamed("component", "family")
        .join(
            prefilter(nodes.select("node", "buckets"), candidate_groups, "node"), "node"
        )
        .join(profiles.select("node", "size", "total", "bitmap"), "node")
        .join(pivot_buckets, "node", "left")
        .withColumn(
            "is_pivot",
            expr("transform(buckets, bucket -> array_contains(led, bucket) IS TRUE)"),
        )
        .drop("led")
    )


def _find_components(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one edge."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .where("size > 1")
    )
    pivots = materialize(pivots.drop("size"))
    members = materialize(
        lookup(prefilter(members, pivots, "bucket"), pivots, "bucket", "inner")
    )
    profiles = _build_shingle_profiles(documents, nodes, members, similarity)
    members = members.where("node <> pivot")
    threshold = similarity.threshold - TOLERANCE
    max_slack = 1 / (similarity.threshold - 2 * TOLERANCE) - 1
    labels = connected_components(
        _links(
            members.selectExpr("pivot AS left", "node AS right"), profiles, threshold
        )
    )

    members = _with_component_labels(members, labels)
    unresolved = lookup(
        members,
        members.groupBy("bucket").agg(_has_multiple_components()).where("mixed"),
        "bucket",
        "semi",
    )
    prefixes = materialize(
        _prefix_filter_shingles(
            profiles, unresolved.select("node", "component").distinct(), max_slack
        )
    )
    group_edges, metrics = materialize_with_metrics(
        _candidate_group_edges(prefixes, max_slack), count=count("*")
    )
    if not metrics["count"]:
        return labels

    candidates = materialize(
        _with_component_labels(
            _with_screening_features(
                connected_components(group_edges), nodes, profiles, pivots
            ),
            labels,
        )
    )
    edges = class_links(
        find_candidate_pairs(candidates, threshold, similarity.tile_shingles),
        profiles,
        threshold,
    )
    return connected_components(
        union([edges, labels.selectExpr("node AS left", "component AS right")])
    )


def _build_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct key with its row count (``copies``), the ``first`` key in its class, and ``class_size``."""
    schema = "doc_id bigint, text_hash bigint, digest binary, buckets array<bigint>"
    sketches = materialize(
        map_texts(
            select_keyed_texts(documents, _text_digest()),
            partial(_sketch, similarity),
            schema,
        )
    )
    nodes = sketches.groupBy("digest").agg(any_value("buckets").alias("buckets"))
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    labels = _with_component_labels(
        nodes.select("digest", "node"), _find_components(documents, nodes, similarity)
    )
    key_counts = sketches.groupBy(*DOCUMENT_KEY, "digest").agg(
        count("*").alias("copies")
    )
    key_counts = materialize(
        lookup(key_counts, labels, "digest").select(
            *DOCUMENT_KEY, "copies", "component"
        )
    )
    first_key = F.min(
        struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    ).dropFields("unnamed")
    classes = key_counts.groupBy("component").agg(
        first_key.alias("first"), F.sum("copies").alias("class_size")
    )
    return lookup(key_counts, classes, "component").drop("component")


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every input row to a near-duplicate class.

    Returns ``doc_id``, ``class_id`` (the smallest id in the class), ``class_size`` and ``keep``. ``keep`` is true for
    exactly one row per class, whose id is the ``class_id``.

    A text shorter than one shingle only matches texts with the same words; null, empty and blank texts form one class.
    Rows with duplicate ids are assigned by their own text. Null ids sort last, and the threshold is inclusive. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return explode_copies(_build_duplicate_classes(documents, similarity)).select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        ((struct(*DOCUMENT_KEY) == col("first")) & (col("copy") == 1)).alias("keep"),
    )


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class of :func:`near_duplicate_classes`, preserving all columns.

    Ties between rows with the same id and text are broken by keeping the row that sorts first when cast to a string.
    """
    classes = _build_duplicate_classes(documents, similarity).withColumn(
        "is_first", struct(*DOCUMENT_KEY) == col("first")
    )
    flagged = join_document_attributes(
        documents,
        classes.where("copies > 1 OR NOT is_first").select(*DOCUMENT_KEY, "is_first"),
    )
    deduplicated = (
        flagged.where("is_first")
        .groupBy("key")
        .agg(expr("min_by(row, string(row)) AS row"))
    )
    return union([flagged.where("is_first IS NULL"), deduplicated]).select("row.*")
