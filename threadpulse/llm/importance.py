"""Importance resampling of a corpus to match a target distribution (Xie et al., 2023).

The corpus and the target are each modelled as a distribution over hashed unigrams and bigrams. A document's weight is
the mean log ratio of the two over its features. Adding Gumbel noise and taking the top documents samples without
replacement. Weights are integer thousandths and the noise is a hash of the id, so samples are exactly reproducible.

Texts are read once and never shuffled. Their bucket ids are materialized, at two bytes per feature by default, and
reused for both the corpus counts and the document weights. Only two fixed-size histograms are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from threadpulse.llm.arrays import to_binary_array, sizes_to_offsets, to_byte_buffer
from threadpulse.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    passthrough_columns,
    map_batches,
    map_texts,
    slice_batches,
)
from threadpulse.llm.crc_features import HashedFeatures, hash_features_chunked
from threadpulse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    join_document_attributes,
)
from threadpulse.operators.relational import with_row_number, union
from threadpulse.session import run_concurrently
from threadpulse.storage.scratch import materialize, materialize_with_metrics

# Fixed-point scale factor for log ratios and noise.
SCALE = 1000

# Maximum number of features counted or weighted at once, regardless of text length.
FEATURES_PER_BATCH = 1 << 20


def _bucket_dtype(n_buckets: int) -> np.dtype:
    return np.min_scalar_type(n_buckets - 1).newbyteorder("<")


def _hash_batch(n_buckets: int, batch: pa.RecordBatch) -> Columns:
    buckets, offsets = hash_features_chunked(
        batch["text"], n_buckets, _bucket_dtype(n_buckets)
    )
    return {
        **passthrough_columns(batch),
        "features": to_binary_array(buckets.view(np.uint8), offsets * buckets.itemsize),
    }


def _deserialize_features(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, HashedFeatures]]:
    for batch in slice_batches(batches, "features", LARGE_SLICE_BYTES):
        data, offsets = to_byte_buffer(batch["features"])
        buckets = data.view(_bucket_dtype(n_buckets))
        yield batch, HashedFeatures(buckets, offsets // buckets.itemsize)


def _count(n_buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(n_buckets, np.int64)
    for _, (buckets, _) in _deserialize_features(n_buckets, batches):
        for start in range(0, len(buckets), FEATURES_PER_BATCH):
            counts += np.bincount(
                buckets[start : start + FEATURES_PER_BATCH], minlength=n_buckets
            )
    nonempty_buckets = np.flatnonzero(counts)
    yield {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}


def _compute_weights(
    gains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, (buckets, offsets) in _deserialize_features(len(gains), batches):
        n_features = np.diff(offsets)
        totals = np.zeros(len(batch), np.int64)
        for start in range(0, len(buckets), FEATURES_PER_BATCH):
            prefix_sums = sizes_to_offsets(
                gains[buckets[start : start + FEATURES_PER_BATCH]]
            )
            totals += np.diff(prefix_sums.take(offsets - start, mode="clip"))
        weight = totals // np.maximum(n_features, 1)
        yield {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_features": n_features,
            "weight": weight,
        }


def _count_bucket_features(hashed: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the features in each hash bucket."""
    partial_counts = map_batches(
        hashed.select("features"),
        partial(_count, n_buckets),
        "bucket bigint, count bigint",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    ratio = (
        (target + 1.0)
        * float(corpus.sum() + len(corpus))
        / ((corpus + 1.0) * float(target.sum() + len(target)))
    )
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def _gumbel_noise(seed: int) -> Column:
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))
    )
    uniform = (
        conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return floor(-SCALE * ln(-ln(uniform)))


def _resample_with_keys(
    documents: DataFrame,
    target: DataFrame,
    percent: int,
    seed: int,
    min_words: int,
    n_buckets: int,
) -> DataFrame:
    """Compute the result of :func:`importance_resample`, including each document's key."""
    hash_texts = partial(_hash_batch, n_buckets)
    target_texts = target.select(text_or_empty().alias("text"))
    schema = "doc_id bigint, text_hash bigint, features binary"
    hashed, target_counts = run_concurrently(
        documents.sparkSession,
        lambda: materialize(
            map_texts(select_keyed_texts(documents), hash_texts, schema)
        ),
        lambda: _count_bucket_features(
            map_texts(target_texts, hash_texts, "features binary"), n_buckets
        ),
    )
    weight_fn = partial(
        _compute_weights,
        compute_bucket_log_ratios(
            _count_bucket_features(hashed, n_buckets), target_counts
        ),
    )
    weighted = map_batches(
        hashed,
        weight_fn,
        "doc_id bigint, text_hash bigint, n_features bigint, weight bigint",
    )
    # A text of w words has w unigrams and w - 1 bigrams.
    is_eligible = col("n_features") >= 2 * min_words - 1
    scored, metrics = materialize_with_metrics(
        weighted.withColumn("score", col("weight") + _gumbel_noise(seed)),
        eligible=count_if(is_eligible),
    )
    candidates = scored.where(is_eligible).selectExpr(
        "*", "-score AS lack", "doc_id IS NULL AS unnamed"
    )
    ranked = with_row_number(
        candidates, "rank", keys=[], order=["lack", "unnamed", "doc_id", "text_hash"]
    )
    rank = when(
        col("rank") <= percent * metrics["eligible"] // 100, col("rank").cast("bigint")
    )
    return union([ranked, scored.where(~is_eligible)]).select(
        *scored.columns, rank.alias("rank")
    )


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    seed: int = 0,
    min_words: int = 20,
    n_buckets: int = 10_000,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down, to match ``target``.

    Returns one row per input row with ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus noise) and a
    1-based ``rank``, which is null if the row was not sampled. Ties are broken by ascending id, nulls last.

    A null or empty text has no features and weight 0, and an empty target is treated as a uniform distribution. Texts
    are processed a megabyte at a time and never truncated. Every row is counted and can be sampled, including
    duplicates; rows with the same id, or with null ids, get the same noise. Other columns are ignored, and empty input
    returns no rows.
    """
    ranked = _resample_with_keys(documents, target, percent, seed, min_words, n_buckets)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def filter_resampled(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    seed: int = 0,
    min_words: int = 20,
    n_buckets: int = 10_000,
) -> DataFrame:
    """Return the rows sampled by :func:`importance_resample`, preserving all columns regardless of their names.

    Only rows that may have been sampled are shuffled. If the cutoff falls within a group of duplicates (same id and
    text), only the sampled number of copies is kept.
    """
    ranked = _resample_with_keys(documents, target, percent, seed, min_words, n_buckets)
    key_counts = ranked.groupBy(*DOCUMENT_KEY).agg(
        count("rank").alias("n_drawn"), count("*").alias("copies")
    )
    is_partially_sampled = col("n_drawn") < col("copies")
    sampled, metrics = materialize_with_metrics(
        key_counts.where("n_drawn > 0"), split=count_if(is_partially_sampled)
    )
    rows = join_document_attributes(documents, sampled)
    parts = [rows.where(~is_partially_sampled)]
    if metrics["split"]:
        duplicates = materialize(
            rows.where(is_partially_sampled).withColumn(
                "place", monotonically_increasing_id()
            )
        )
        parts.append(
            with_row_number(duplicates, "copy", keys=[], order=["place"]).where(
                "copy <= n_drawn"
            )
        )
    return union(part.select("row") for part in parts).select("row.*")
