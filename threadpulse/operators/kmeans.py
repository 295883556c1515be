"""Weighted k-means and outlier thresholding on the lattice summary aggregated by Spark.

The summary has at most 64 * 65 cells regardless of the number of posts. Iterating on it gives the same centers
as iterating over all posts, but the posts are scanned once instead of once per iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from threadpulse import defaults

SIDE = defaults.MAX_DISTINCT_BIGRAMS


class Lattice:
    """The number of points in each cell, with the occupied cells as ``xy`` and their counts as ``weights``."""

    def __init__(self, counts: np.ndarray | None = None):
        self.counts = (
            np.zeros((SIDE + 1, SIDE + 1), dtype=np.int64) if counts is None else counts
        )
        self.xy = np.argwhere(self.counts) / SIDE
        self.weights = self.counts[self.counts > 0]
        self.n_points = int(self.weights.sum())

    def plus(self, cells: Iterable[Sequence[int]]) -> Lattice:
        """Return a copy of this lattice with the given (x64, y64, count) rows added."""
        x64, y64, increments = np.array(list(cells), dtype=np.int64).reshape(-1, 3).T
        counts = self.counts.copy()
        np.add.at(counts, (x64, y64), increments)
        return Lattice(counts)


@dataclass(frozen=True)
class Clusters:
    """Fitted clusters: their initial center indices, coordinates, point counts and sums of squared distances."""

    numbers: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    def covering(self, min_points: int) -> Clusters:
        mask = self.sizes >= min_points
        return Clusters(
            self.numbers[mask], self.centers[mask], self.sizes[mask], self.costs[mask]
        )

    def renumbered(self) -> Clusters:
        return Clusters(
            np.arange(len(self.numbers)), self.centers, self.sizes, self.costs
        )

    def rows(self) -> list[tuple[int, float, float, int, float]]:
        """Return a (center_no, x, y, n_points, sum_sq) tuple for each center."""
        return list(
            zip(
                *(
                    column.tolist()
                    for column in (
                        self.numbers,
                        *self.centers.T,
                        self.sizes,
                        self.costs,
                    )
                )
            )
        )


EMPTY_CLUSTERS = Clusters(
    np.empty(0, np.int64), np.empty((0, 2)), np.empty(0, np.int64), np.empty(0)
)


def default_initial_centers(k: int = defaults.NUM_CLUSTERS) -> np.ndarray:
    """Return deterministic initial centers spread over the unit square, so that fits are reproducible."""
    j = np.arange(k)
    return np.column_stack([(6 * j + 4) % SIDE, (25 * j + 6) % SIDE]) / SIDE


def squared_distances(xy: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(xy[:, None, :] - centers[None, :, :]).sum(axis=2)


def fit(xy: np.ndarray, weights: np.ndarray, initial_centers: np.ndarray) -> Clusters:
    """Run Lloyd's algorithm. Ties go to the lowest center index, and empty clusters are dropped permanently.

    Converges when no cluster is dropped and the center shift is below the tolerance. Returns the centers from before
    that final update.
    """
    if not len(xy):
        return EMPTY_CLUSTERS
    center_ids = np.arange(len(initial_centers))
    centers = initial_centers
    while True:
        distances = squared_distances(xy, centers)
        non_empty, labels = np.unique(distances.argmin(axis=1), return_inverse=True)
        sizes, sum_x, sum_y, costs = (
            np.bincount(labels, weights * value)
            for value in (1, *xy.T, distances.min(axis=1))
        )
        means = np.column_stack([sum_x / sizes, sum_y / sizes])
        if (
            len(non_empty) == len(centers)
            and np.square(means - centers).sum() < defaults.CONVERGENCE_TOLERANCE
        ):
            return Clusters(center_ids, centers, sizes.astype(np.int64), costs)
        center_ids, centers = center_ids[non_empty], means


def _fit_k_clusters(
    lattice: Lattice, k: int, centers: np.ndarray, rng: np.random.Generator
) -> Clusters:
    """Add centers by k-means++ sampling (Arthur and Vassilvitskii, 2007) and refit until ``k`` clusters are non-empty."""
    while True:
        while len(centers) < k:
            sampling_weights = lattice.weights * squared_distances(
                lattice.xy, centers
            ).min(axis=1, initial=2.0)
            centers = np.vstack(
                [
                    centers,
                    rng.choice(lattice.xy, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        clusters = fit(lattice.xy, lattice.weights, centers)
        if len(clusters.centers) == k:
            return clusters.renumbered()
        centers = clusters.centers


def fit_best(
    lattice: Lattice,
    k: int,
    baseline: Clusters = EMPTY_CLUSTERS,
    restarts: int = 8,
    seed: int = 0,
) -> Clusters:
    """Return the lowest-cost of several k-means fits, with ``k`` capped at the number of occupied cells.

    One fit is warm-started from the centers of ``baseline``, so the result is never worse than that model.
    """
    k, rng = min(k, len(lattice.xy)), np.random.default_rng(seed)
    initializations = [baseline.centers[:k]] + [EMPTY_CLUSTERS.centers] * restarts
    return min(
        (_fit_k_clusters(lattice, k, centers, rng) for centers in initializations),
        key=lambda clusters: clusters.costs.sum(),
    )


def gap_threshold(
    distances: np.ndarray, weights: np.ndarray, percentile: float
) -> tuple[float, float | None]:
    """Return the distance at the percentile, and the first distance above it that follows a large gap, if any.

    A gap between consecutive sorted distances of all points is large if it is more than twice the previous
    gap. Equal distances have a gap of zero, so only distinct distances and their weights are needed.
    """
    values, inverse_indices = np.unique(distances, return_inverse=True)
    counts = np.bincount(inverse_indices, weights).astype(np.int64)
    last_positions = counts.cumsum() - 1
    position = min(int(percentile * counts.sum()), last_positions[-1])
    gap_after = np.diff(values)
    gap_before = np.where(counts > 1, 0.0, np.diff(values, prepend=values[0]))[:-1]
    is_large_gap = (last_positions[:-1] >= max(position, 1)) & (
        gap_after > defaults.OUTLIER_GAP_FACTOR * gap_before
    )
    threshold = float(values[1:][is_large_gap][0]) if is_large_gap.any() else None
    return float(values[np.searchsorted(last_positions, position)]), threshold
