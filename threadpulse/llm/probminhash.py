"""ProbMinHash (Ertl, 2020): signatures whose per-position collision rate equals the probability Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from threadpulse.llm.arrays import offsets_to_parent_indices
from threadpulse.llm.words import GOLDEN_GAMMA, Shingles, mix64

# When few shingles remain active, each draws several arrivals per iteration, up to about this many in total.
ARRIVALS_PER_STEP = 1 << 14


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a signature of ``size`` shingle hashes for each text, weighting shingles by count.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Every arrival is assigned to a
    random register, which keeps the shingle with the earliest arrival. A shingle stops once its arrival time exceeds
    the maximum over its text's registers, so a text needs about ``n + size * log(size)`` draws instead of ``n * size``.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    hashes = shingles.hashes
    inverse_weights = 1 / shingles.counts
    text_idx = offsets_to_parent_indices(shingles.offsets)
    last_arrival, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(
            max(1, min(ARRIVALS_PER_STEP // len(hashes), size)), dtype=np.uint64
        ) + np.uint64(n_draws + 1)
        random_bits = mix64(hashes + (steps * GOLDEN_GAMMA)[:, None])
        times = (
            np.log(((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40))
            * -inverse_weights
        )
        times[0] += last_arrival
        times = times.cumsum(axis=0) if len(steps) > 1 else times
        registers = text_idx * size + (
            (random_bits.view(np.int64) & 0xFFFFFF) * size >> 24
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
        last_arrival = times[-1]
        n_draws = n_draws + len(steps)
        active = np.flatnonzero(
            last_arrival < min_times.reshape(n_texts, size).max(axis=1)[text_idx]
        )
        hashes = hashes[active]
        inverse_weights = inverse_weights[active]
        text_idx = text_idx[active]
        last_arrival = last_arrival[active]
    return signatures.reshape(n_texts, size)


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each of a signature's ``bands`` equal-sized LSH bands. Per-band seeds keep bands from sharing buckets."""
    hashes = np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA
    for registers in np.split(signatures, signatures.shape[1] // bands, axis=1):
        hashes = mix64(hashes + registers)
    return hashes


def weighted_sets(
    shingles: pa.Array, counts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row of two list columns as zero-copy ``(elements, weights)`` views for :func:`probability_jaccard`."""
    for elements, weights in zip(shingles, counts):
        yield elements.values.to_numpy().view(np.uint64), weights.values.to_numpy()


def probability_jaccard(
    left: np.ndarray, x: np.ndarray, right: np.ndarray, y: np.ndarray
) -> float:
    """Compute the exact probability Jaccard similarity of ``left`` and ``right``, weighted by ``x`` and ``y``.

    Both arrays must hold distinct elements in ascending order. The similarity is the sum over shared elements i of
    ``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang, 2018), which reduces to the standard Jaccard index when
    all weights are equal. Sorting by ``x / y`` lets each inner sum be computed from two prefix sums.
    """
    right_idx = np.minimum(np.searchsorted(right, left), len(right) - 1)
    is_shared = right[right_idx] == left
    shared_x = x[is_shared]
    shared_y = y[right_idx[is_shared]]
    order = np.argsort(shared_x / shared_y)
    shared_x = shared_x[order]
    shared_y = shared_y[order]
    x_suffix_sums = x.sum() - np.cumsum(shared_x)
    y_prefix_sums = y.sum() - shared_y.sum() + np.cumsum(shared_y)
    return float(np.sum(1 / (x_suffix_sums / shared_x + y_prefix_sums / shared_y)))
