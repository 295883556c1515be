"""Incremental nearest-centroid assignment of integer vectors for k-means (Hamerly and Drake, 2015).

A vector's *gap* is a lower bound on its distance to every other centroid, minus an upper bound on the distance to its
own. When the centroids move, all gaps in a cluster shrink by at most the same amount: the shift of its own centroid
plus the largest shift of any other. Instead of updating each vector, a cluster adds that amount to its *drift* and
stores its vectors in a heap keyed by ``gap + drift`` as of their last scan. A vector whose key still exceeds the drift
cannot have changed cluster and is skipped. The others are popped, compared exactly with all centroids, and pushed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

# Bounds are widened by this relative margin, far larger than any rounding error, so possible ties are always rescanned.
FLOAT_TOLERANCE = 1e-9

# Number of vector-centroid distances computed per batch.
DISTANCES_PER_BATCH = 1 << 21


def _to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to float64 if it represents every squared distance exactly, otherwise to Python integers."""
    max_abs = max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    dtype = np.float64 if 4 * max_abs**2 * matrices[0].shape[1] < 2**53 else object
    return [matrix.astype(dtype) for matrix in matrices]


def paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact squared distances between corresponding rows of ``left`` and ``right``."""
    left, right = _to_exact_dtype(left, right)
    return ((left - right) ** 2).sum(axis=1)


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid and its gap, breaking ties by the lowest centroid index."""
    vectors, centroids = _to_exact_dtype(vectors, centroids)
    sq_distances = (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    nearest = sq_distances.argmin(axis=1)
    rows = np.arange(len(vectors))
    sq_distances = sq_distances.astype(np.float64)
    upper_bound = np.sqrt(sq_distances[rows, nearest]) * (1 + FLOAT_TOLERANCE)
    sq_distances[rows, nearest] = np.inf
    return (
        nearest,
        np.sqrt(sq_distances.min(axis=1)) * (1 - FLOAT_TOLERANCE) - upper_bound,
    )


def accumulate_drift(
    drift: np.ndarray, old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return each cluster's accumulated drift after a centroid update."""
    shifts = np.sqrt(paired_distances(old_centroids, new_centroids).astype(np.float64))
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return (drift + shifts + np.where(shifts == largest, second_largest, largest)) * (
        1 + FLOAT_TOLERANCE
    )


@dataclass
class VectorBlock:
    """A block of ``vectors`` with per-cluster ``heaps`` of ``(key, row)`` and element-wise vector ``sums``."""

    vectors: np.ndarray
    heaps: list[list[tuple[float, int]]]
    sums: np.ndarray

    @classmethod
    def assigned(cls, vectors: np.ndarray, centroids: np.ndarray) -> VectorBlock:
        block = cls(vectors, [[] for _ in centroids], np.zeros(centroids.shape, object))
        block._place(np.arange(len(vectors)), centroids, np.zeros(len(centroids)))
        return block

    def follow(self, centroids: np.ndarray, drift: np.ndarray) -> int:
        """Reassign the vectors after a centroid update and return the number rescanned."""
        stale_rows = []
        for cluster, (heap, cluster_drift) in enumerate(
            zip(self.heaps, drift.tolist())
        ):
            rows = []
            while heap and heap[0][0] <= cluster_drift:
                rows.append(heapq.heappop(heap)[1])
            self.sums[cluster] -= self._sum(rows)
            stale_rows += rows
        self._place(np.array(stale_rows, np.int64), centroids, drift)
        return len(stale_rows)

    def clusters(self) -> np.ndarray:
        """Return the cluster assignment of each vector."""
        clusters = np.empty(len(self.vectors), np.int32)
        for cluster, heap in enumerate(self.heaps):
            clusters[[row for _, row in heap]] = cluster
        return clusters

    def _sum(self, rows: np.ndarray | list[int]) -> np.ndarray:
        return (
            self.vectors[rows]
            .sum(axis=0, dtype=np.int64 if self.vectors.itemsize < 8 else object)
            .astype(object)
        )

    def _place(
        self, rows: np.ndarray, centroids: np.ndarray, drift: np.ndarray
    ) -> None:
        batch_size = max(1, DISTANCES_PER_BATCH // max(centroids.shape))
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            nearest, gaps = find_nearest_centroids(self.vectors[batch], centroids)
            for cluster, key, row in zip(
                nearest.tolist(), (gaps + drift[nearest]).tolist(), batch.tolist()
            ):
                heapq.heappush(self.heaps[cluster], (key, row))
            for cluster in np.unique(nearest):
                self.sums[cluster] += self._sum(batch[nearest == cluster])
