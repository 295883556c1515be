"""Vectorized word tokenization and shingling, using flat arrays of 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from threadpulse.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_boundaries,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The word hashes of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class Shingles(NamedTuple):
    """Text ``i`` has the sorted, distinct ``hashes[offsets[i]:offsets[i + 1]]``, with frequencies in ``counts``."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them on whitespace. Each distinct word is hashed once."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return TokenizedTexts(
        word_hashes,
        codes[is_word],
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def count_shingles(words: TokenizedTexts, size: int) -> Shingles:
    """Count each text's shingles of ``size`` words. A shorter or empty text is padded to a single shingle."""
    lengths = np.diff(words.offsets)
    padded = np.insert(
        words.distinct[words.codes],
        np.repeat(words.offsets[1:], np.maximum(size - lengths, 0)),
        0,
    )
    offsets = sizes_to_offsets(np.maximum(lengths - size + 1, 1))
    text_indices = offsets_to_parent_indices(offsets)
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for position in range(size):
        hashes = mix64(hashes + padded[position : position + len(hashes)])
    hashes = hashes[np.arange(len(text_indices)) + text_indices * (size - 1)]
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    run_offsets = run_boundaries(text_indices, hashes)
    return Shingles(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )
