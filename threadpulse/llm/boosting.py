"""Gradient-boosted trees for binary classification, fitted on a bounded sample and scored as one SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


class Split(NamedTuple):
    """A tree node that routes rows with ``feature <= threshold`` to ``low``. Leaves are log-odds contributions."""

    feature: str
    threshold: float
    low: Split | float
    high: Split | float


def tree_from_json(node: list | float) -> Split | float:
    """Deserialize a tree from its JSON representation as nested lists."""
    return (
        Split(*node[:2], *map(tree_from_json, node[2:]))
        if isinstance(node, list)
        else node
    )


def _sql(node: Split | float) -> str:
    if not isinstance(node, Split):
        return f"{node!r}D"
    return f"IF(`{node.feature}` <= {node.threshold!r}D, {_sql(node.low)}, {_sql(node.high)})"


def log_odds(trees: Sequence[Split | float]) -> Column:
    """Return a column expression that evaluates the trees on their feature columns and sums the outputs."""
    return expr(" + ".join(map(_sql, [0.0, *trees])))


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss and histogram-based split finding over quantile bins."""

    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    ridge: float = 1.0
    min_gain: float = 0.5
    bins: int = 64

    def fit(
        self, feature_names: Sequence[str], features: np.ndarray, labels: np.ndarray
    ) -> list[Split | float]:
        """Fit trees to ``labels`` in [0, 1]. An empty training set yields no trees, i.e. a probability of 0.5."""
        if not len(labels):
            return []
        quantiles = np.linspace(0, 1, self.bins)
        bin_edges = [
            np.unique(np.quantile(values, quantiles, method="lower"))
            for values in features.T
        ]
        binned = [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, features.T)
        ]
        margin = np.zeros(len(labels))

        def build_tree(
            rows: np.ndarray, depth: int, residual: np.ndarray, hessian: np.ndarray
        ) -> Split | float:
            gains = (
                [
                    self._gains(bins[rows], residual[rows], hessian[rows])
                    for bins in binned
                ]
                if depth
                else [[0.0]]
            )
            best_feature = int(np.argmax([np.max(gain) for gain in gains]))
            if np.max(gains[best_feature]) <= self.min_gain:
                leaf_value = float(
                    self.learning_rate
                    * residual[rows].sum()
                    / (hessian[rows].sum() + self.ridge)
                )
                margin[rows] += leaf_value
                return leaf_value
            values = features[rows, best_feature]
            is_low = binned[best_feature][rows] <= np.argmax(gains[best_feature])
            threshold = float(values[is_low].max() + values[~is_low].min()) / 2
            low, high = (
                build_tree(rows[mask], depth - 1, residual, hessian)
                for mask in (is_low, ~is_low)
            )
            return Split(feature_names[best_feature], threshold, low, high)

        trees = []
        for _ in range(self.n_trees):
            p = (1 + np.tanh(margin / 2)) / 2
            trees.append(
                build_tree(np.arange(len(labels)), self.depth, labels - p, p * (1 - p))
            )
        return trees

    def _gains(
        self, bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Compute the loss reduction from splitting after each bin."""
        g = np.cumsum(np.bincount(bins, residual))
        h = np.cumsum(np.bincount(bins, hessian))
        split_scores = g**2 / (h + self.ridge) + (g[-1] - g) ** 2 / (
            h[-1] - h + self.ridge
        )
        return (split_scores - split_scores[-1]) / 2
