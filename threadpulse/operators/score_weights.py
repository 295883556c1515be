"""Fit a logistic regression that predicts friendship from shared forums and mutual friends.

The training examples are all pairs with nonzero overlap, but they have few distinct feature values. Spark aggregates
them into a histogram, which is a sufficient statistic, so the fit is exact and needs only one pass over the pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from threadpulse.storage.scratch import create_literal_df

TERMS = ("intercept", "n_forums", "n_friends")
WEIGHTS_SCHEMA = "term string, weight double, n_examples bigint, n_positive bigint, converged boolean"

# Newton's method needs about ten iterations. Fits with no finite optimum stop at the limit and report non-convergence.
MAX_STEPS = 100
STEP_TOLERANCE = 1e-12


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Estimate maximum likelihood weights with Newton's method, halving any step that would increase the loss.

    Also returns whether the fit converged to a unique optimum: a negligible final step and a positive definite Hessian.
    """

    def loss(weights: np.ndarray) -> float:
        return counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (labels - probabilities))
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.lstsq(hessian, gradient)[0]
        while loss(weights + step) > loss(weights) * (1 + STEP_TOLERANCE):
            step /= 2
        weights += step
        if np.abs(step).max() < STEP_TOLERANCE:
            break
    is_positive_definite = np.linalg.eigvalsh(hessian)[0] > STEP_TOLERANCE * max(
        np.trace(hessian), 1
    )
    return weights, bool(
        is_positive_definite and np.abs(step).max() < STEP_TOLERANCE**0.5
    )


def fit_score_weights(histogram: DataFrame) -> DataFrame:
    """Fit a logistic model of ``listed`` to the output of :meth:`Overlaps.histogram` and return one row per term.

    Weights are invalid unless ``converged`` is true. Non-convergence indicates too few examples or perfect separation.
    """
    bins = histogram.selectExpr(
        "1", "n_forums", "n_friends", "int(listed)", "n_pairs"
    ).collect()
    training_data = np.array(sorted(bins), dtype=np.int64).reshape(-1, 5)
    features = training_data[:, :3]
    labels = training_data[:, 3]
    counts = training_data[:, 4]
    weights, converged = _fit_logistic_regression(
        features.astype(float), labels, counts.astype(float)
    )
    fit_stats = int(counts.sum()), int(counts @ labels), converged
    rows = [(term, weight, *fit_stats) for term, weight in zip(TERMS, weights.tolist())]
    return create_literal_df(histogram.sparkSession, rows, WEIGHTS_SCHEMA)
