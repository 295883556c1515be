"""Document quality classifier with host and path priors estimated by hierarchical empirical Bayes.

A logistic model scores each text on surface features. Aggregating the scores over all documents gives each host a
beta-binomial posterior around the corpus-wide rate of good documents, and each path a posterior around its host's rate.
Shrinkage toward the parent level is estimated from the between-group variance. A document's final odds are its
classifier odds, with the corpus-wide prior replaced by the posterior for its path.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, regexp_extract, struct

from threadpulse.llm.arrays import (
    matrix_to_list_array,
    offsets_to_parent_indices,
    to_byte_buffer,
)
from threadpulse.llm.batches import Columns, passthrough_columns, map_texts
from threadpulse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    exclude_documents,
)
from threadpulse.llm.expressions import sigmoid, url_host, url_path
from threadpulse.llm.sampling import sample_by_hash
from threadpulse.llm.words import count_shingles, split_words
from threadpulse.operators.relational import lookup
from threadpulse.storage.scratch import materialize, materialize_with_metrics

# ASCII character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)

# Smoothing terms added to the byte and word count denominators, so that very short texts do not get extreme ratios.
PADDING_BYTES, PADDING_WORDS = 20, 5

# Bounds on the prior strength: the weight of the parent's rate, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e9

_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in char_class for char_class in CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute per-text character class ratios, byte entropy, word count, word length and four repetition metrics."""
    data, offsets = to_byte_buffer(texts)
    histogram = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets)
        ]
    )
    byte_freqs = histogram / (np.diff(offsets)[:, None] + PADDING_BYTES)
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_idx = offsets_to_parent_indices(words.offsets)
    unigrams = count_shingles(words, 1)
    trigrams = count_shingles(words, 3)
    is_consecutive_repeat = (words.codes[1:] == words.codes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    repetition_counts = [
        np.bincount(text_idx[1:][is_consecutive_repeat], minlength=len(texts)),
        np.maximum.reduceat(unigrams.counts - 1, unigrams.offsets[:-1]),
        np.add.reduceat(unigrams.counts - 1, unigrams.offsets[:-1]),
        np.add.reduceat(trigrams.counts - 1, trigrams.offsets[:-1]),
    ]
    return np.column_stack(
        [
            byte_freqs @ _CLASS_OF_BYTE,
            -(byte_freqs * np.log2(byte_freqs + (histogram == 0))).sum(axis=1),
            np.log1p(n_words),
            np.log1p(np.diff(offsets) / (n_words + 1)),
            *(count / (n_words + PADDING_WORDS) for count in repetition_counts),
        ]
    )


def _extract_features(batch: pa.RecordBatch) -> Columns:
    return {
        **passthrough_columns(batch),
        "features": matrix_to_list_array(
            text_features(batch["text"]).astype(np.float32)
        ),
    }


@dataclass(frozen=True)
class LogisticModel:
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> LogisticModel:
        """Fit L2-regularized logistic regression on standardized features using Newton's method with step halving."""
        if not len(labels):
            return cls()
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.01)
        design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])

        def loss(beta: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * (design @ beta)).sum()
                + l2_penalty * beta @ beta / 2
            )

        beta, improvement = np.zeros(design.shape[1]), np.inf
        while improvement > 1e-9:
            p = (1 + np.tanh(design @ beta / 2)) / 2
            hessian = (design.T * (p * (1 - p))) @ design + l2_penalty * np.eye(
                len(beta)
            )
            step = np.linalg.solve(hessian, design.T @ (labels - p) - l2_penalty * beta)
            while (improvement := loss(beta) - loss(beta + step)) < 0:
                step /= 2
            beta = beta + step
        weights = beta[1:] / scale
        return cls(float(beta[0] - weights @ mean), tuple(weights.tolist()))

    def log_odds(self, features: Column) -> Column:
        return sum(
            (weight * features[i] for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )


def _fit_classifier(
    features_df: DataFrame, labels: DataFrame, max_examples: int
) -> LogisticModel:
    mean_labels = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        avg("quality").alias("label")
    )
    labelled = lookup(
        features_df.select(*DOCUMENT_KEY, "features"),
        mean_labels.dropna(),
        "doc_id",
        "inner",
    ).distinct()
    labelled, metrics = materialize_with_metrics(labelled, count=F.count("*"))
    examples = sample_by_hash(
        labelled, metrics["count"], max_examples, *DOCUMENT_KEY
    ).collect()
    return LogisticModel.fit(
        np.array([row.features for row in examples]),
        np.array([row.label for row in examples]),
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the strength of the ``parent`` prior, as a pseudo-count of documents, by the method of moments.

    Each group has ``good`` successes out of ``n``. The expected squared deviation of ``good`` is
    ``n * v * (1 + (n - 1) / (strength + 1))``, where ``v`` is the variance of a single document. Groups are weighted
    by ``1 / n`` so that one very large site does not dominate the estimate.
    """
    excess_variance, scale = groups.selectExpr(
        "sum(pow(good - n * parent, 2) / n - parent * (1 - parent))",
        "sum((n - 1) * parent * (1 - parent))",
    ).first()
    return (
        min(max(scale / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH)
        if scale and excess_variance > 0
        else MAX_STRENGTH
    )


def _posterior_mean(
    successes: Column, n: Column, prior_mean: Column | float, prior_strength: float
) -> Column:
    return (successes + prior_strength * prior_mean) / (n + prior_strength)


def _logit(rate: Column) -> Column:
    return log((rate + 1e-12) / (1 - rate + 1e-12))


def pool_by_site(scores: DataFrame) -> DataFrame:
    """Add ``host_rate``, ``path_rate`` and the final ``quality`` to rows with ``host``, ``path`` and ``log_odds``.

    Host and path rates are leave-one-out estimates, so a document's own score is not counted twice. A null host or
    path is treated as a regular grouping key. Sites are aggregated before the shuffle, so it is safe for one site to
    hold most of the corpus. Existing columns with the three output names are replaced; all others are preserved.
    """
    doc_prob = sigmoid(col("log_odds"))
    input_df = scores.drop("host_rate", "path_rate", "quality")
    nested = input_df.select(
        struct("*").alias("row"), struct("host", "path").alias("site"), "log_odds"
    )
    path_stats = materialize(
        nested.groupBy("site").agg(
            F.count("*").alias("n"), F.sum(doc_prob).alias("good")
        )
    )
    global_rate = path_stats.selectExpr(
        "coalesce((sum(good) + 1) / (sum(n) + 2), 0.5D)"
    ).first()[0]
    path_stats = path_stats.withColumn("owner", struct("site.host"))
    host_stats = path_stats.groupBy("owner").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    host_strength = _estimate_prior_strength(
        host_stats.withColumn("parent", lit(global_rate))
    )
    site_stats = materialize(
        lookup(path_stats, host_stats.toDF("owner", "host_n", "host_good"), "owner")
    )
    host_posterior = _posterior_mean(
        col("host_good"), col("host_n"), global_rate, host_strength
    )
    path_strength = _estimate_prior_strength(
        site_stats.where("n < host_n").withColumn("parent", host_posterior)
    )
    return (
        lookup(nested, site_stats, "site")
        .withColumn(
            "host_rate",
            _posterior_mean(
                col("host_good") - doc_prob,
                col("host_n") - 1,
                global_rate,
                host_strength,
            ),
        )
        .withColumn(
            "path_rate",
            _posterior_mean(
                col("good") - doc_prob, col("n") - 1, col("host_rate"), path_strength
            ),
        )
        .withColumn(
            "quality",
            sigmoid(
                col("log_odds") + _logit(col("path_rate")) - _logit(lit(global_rate))
            ),
        )
        .select("row.*", "host_rate", "path_rate", "quality")
    )


def _site_columns(host: str, path: str, url: str | None) -> tuple[Column, Column]:
    if url is None:
        return col(host).cast("string").alias("host"), col(path).cast("string").alias(
            "path"
        )
    return url_host(col(url)).alias("host"), regexp_extract(
        url_path(col(url)), "^/[^/]*/", 0
    ).alias("path")


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str = "source",
    path: str = "lang",
    threshold: float = 0.5,
    max_examples: int = 50_000,
    url: str | None = None,
) -> DataFrame:
    """Score the quality of every input row.

    Returns the document key, ``keep``, ``quality``, ``text_quality`` (text-only score), ``host_rate`` and
    ``path_rate``.

    ``host`` and ``path`` name the columns holding a document's site and its section within that site. If a ``url``
    column is given, its host and top-level directory are used instead; null and malformed URLs are grouped as one site.

    The classifier is trained on a hash-based sample of at most ``max_examples`` documents from ``labels`` (``doc_id``,
    ``quality`` 0 or 1); site statistics cover all documents. Null labels are ignored and conflicting labels are
    averaged. With no labels, every text gets a neutral score.

    The threshold is inclusive. Null, empty and blank texts are rejected, and texts are never truncated. Rows with null
    or duplicate ids are scored individually. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(documents, *_site_columns(host, path, url)).withColumn(
        "has_text", col("text").rlike(r"(?U)\S")
    )
    schema = "doc_id bigint, text_hash bigint, host string, path string, has_text boolean, features array<float>"
    features_df = materialize(map_texts(texts, _extract_features, schema))
    model = _fit_classifier(features_df, labels, max_examples)
    return pool_by_site(
        features_df.withColumn("log_odds", model.log_odds(col("features"))).drop(
            "features"
        )
    ).select(
        *DOCUMENT_KEY,
        (col("has_text") & (col("quality") >= threshold)).alias("keep"),
        "quality",
        sigmoid(col("log_odds")).alias("text_quality"),
        "host_rate",
        "path_rate",
    )


def remove_low_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter out the rows that :func:`classify_quality` rejects with the given ``options``, preserving all columns."""
    return exclude_documents(
        documents, classify_quality(documents, labels, **options).where("NOT keep")
    )
