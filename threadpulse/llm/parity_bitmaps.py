"""Bitmap filter (Sandes et al., 2020): a guaranteed upper bound on text similarity from a few bits per shingle.

Each distinct shingle flips one bit in its text's bitmap. Shared shingles cancel out under XOR, so the Hamming distance
between two bitmaps is at most the size of the symmetric difference of their shingle sets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from threadpulse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
)
from threadpulse.llm.words import Shingles

# Minimum bits per shingle. At this value, collisions mask about 5% of the difference at a similarity of 0.8.
BITS_PER_SHINGLE = 4
_WORD_BITS = 64


def parity_bitmaps(shingles: Shingles) -> pa.Array:
    """Build one binary bitmap per text. Widths are powers of two, so a bitmap can be XOR-folded to any narrower one."""
    min_widths = np.maximum(np.diff(shingles.offsets) * BITS_PER_SHINGLE, _WORD_BITS)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    bit_offsets = sizes_to_offsets(widths)
    text_idx = offsets_to_parent_indices(shingles.offsets)
    bit_positions = bit_offsets[text_idx] + (
        shingles.hashes.view(np.int64) & (widths[text_idx] - 1)
    )
    data = np.zeros(bit_offsets[-1] >> 3, np.uint8)
    np.bitwise_xor.at(
        data, bit_positions >> 3, (1 << (bit_positions & 7)).astype(np.uint8)
    )
    return to_binary_array(data, bit_offsets >> 3)


class ShingleSketches(NamedTuple):
    """Per-text bitmaps (as 64-bit ``words``), distinct shingle counts (``sizes``) and total weights (``totals``)."""

    words: np.ndarray
    sizes: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table) -> ShingleSketches:
        """Build sketches from the ``bitmap``, ``size`` and ``total`` columns, folding bitmaps to the smallest width."""
        data, offsets = to_byte_buffer(texts["bitmap"].combine_chunks())
        width = np.diff(offsets).min()
        folded = np.bitwise_xor.reduceat(data.reshape(-1, width), offsets[:-1] // width)
        return cls(
            folded.view(np.uint64), texts["size"].to_numpy(), texts["total"].to_numpy()
        )

    def take(self, indices: np.ndarray) -> ShingleSketches:
        return ShingleSketches(*(column[indices] for column in self))

    def upper_bounds(self, row: int, others: ShingleSketches) -> np.ndarray:
        """Return upper bounds on the probability Jaccard similarity of the text at ``row`` with each of ``others``."""
        hamming_distances = np.bitwise_count(self.words[row] ^ others.words).sum(
            axis=1, dtype=np.int64
        )
        size, total = self.sizes[row], self.totals[row]
        max_overlap = np.clip(
            (size + others.sizes - hamming_distances) // 2,
            1,
            np.minimum(size, others.sizes),
        )
        overlap_weight = total - size + max_overlap
        other_overlap_weight = others.totals - others.sizes + max_overlap
        return 1 / (total / overlap_weight + others.totals / other_overlap_weight - 1)
