"""Vectorized feature hashing of word unigrams and bigrams.

CRC-32 is sequential within a string but independent across strings. The distinct features of a batch are therefore
grouped by length into byte matrices, and one table lookup per column updates all their checksums.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from threadpulse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    run_boundaries,
)

# Features longer than this are too rare to benefit from vectorization and are hashed one by one, with the same results.
MAX_COLUMNS = 128

# Texts longer than this are hashed in chunks of about this size, with the same results.
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")

# The reflected polynomial of CRC-32.
_POLYNOMIAL = np.uint32(0xEDB88320)


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * _POLYNOMIAL
    return table


def _build_normalization_table() -> np.ndarray:
    """Build a byte lookup table that lowercases A-Z and maps separators to spaces. Non-ASCII bytes are unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = _SPACE
    table[list((digits + ascii_lowercase + ascii_uppercase).encode())] = list(
        (digits + 2 * ascii_lowercase).encode()
    )
    return table


_CRC_TABLE = _build_crc_table()
_SPELLING = _build_normalization_table()

_WHOLE_WORD = re.compile(rb"(?<![0-9A-Za-z\x80-\xff])[0-9A-Za-z\x80-\xff]+")


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of ``data[start:start + length]`` for every span."""
    checksums = np.empty(len(starts), np.uint32)
    order = np.argsort(
        np.minimum(lengths, MAX_COLUMNS + 1).astype(np.uint16), kind="stable"
    )
    for first, stop in pairwise(run_boundaries(lengths[order])):
        spans = order[first:stop]
        length = lengths[spans[0]]
        if length > MAX_COLUMNS:
            checksums[spans] = [
                zlib.crc32(data[start : start + length]) for start in starts[spans]
            ]
            continue
        state = np.full(len(spans), 0xFFFFFFFF, np.uint32)
        for column in sliding_window_view(data, length)[starts[spans]].T:
            state = _CRC_TABLE.take(state.astype(np.uint8) ^ column) ^ state >> 8
        checksums[spans] = ~state
    return checksums


class HashedFeatures(NamedTuple):
    """Feature buckets for a batch of texts. Those of text ``i`` are ``buckets[offsets[i]:offsets[i + 1]]``."""

    buckets: np.ndarray
    offsets: np.ndarray


def _distinct(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning each value's code and the position of one occurrence of each code."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def hash_features(texts: pa.Array, n_buckets: int) -> HashedFeatures:
    """Return the CRC-32, modulo ``n_buckets``, of every word and every space-joined bigram.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters.
    """
    return _hash_ngrams(*to_byte_buffer(texts), n_buckets)


def _split_into_chunks(text: np.ndarray, chunk_bytes: int) -> Iterator[np.ndarray]:
    """Split a text at word boundaries into chunks that overlap by one word."""
    start = 0
    while word := _WHOLE_WORD.search(text.data, start + chunk_bytes):
        yield text[start : word.end()]
        start = word.start()
    yield text[start:]


def hash_features_chunked(
    texts: pa.Array, n_buckets: int, dtype: np.dtype, chunk_bytes: int = CHUNK_BYTES
) -> HashedFeatures:
    """Compute :func:`hash_features` in a narrow ``dtype``, hashing long texts in chunks to bound working memory. The
    word shared by two chunks contributes to a bigram in each, but counts as a unigram only in the first.
    """
    data, text_starts = to_byte_buffer(texts)
    long_indices = np.flatnonzero(np.diff(text_starts) > chunk_bytes)
    parts = [np.empty(0, dtype)]
    counts = np.zeros(len(texts), np.int64)
    for first, stop in pairwise(
        np.unique([0, *long_indices, *long_indices + 1, len(texts)])
    ):
        segment = data[text_starts[first] : text_starts[stop]]
        starts = text_starts[first:stop] - text_starts[first]
        for i, chunk in enumerate(
            _split_into_chunks(segment, chunk_bytes)
            if first in long_indices
            else [segment]
        ):
            (buckets, offsets), overlap = _hash_ngrams(
                chunk, np.append(starts, len(chunk)), n_buckets
            ), min(i, 1)
            parts.append(buckets[overlap:].astype(dtype))
            counts[first:stop] += np.diff(offsets) - overlap
    return HashedFeatures(np.concatenate(parts), sizes_to_offsets(counts))


def _hash_ngrams(
    data: np.ndarray, text_starts: np.ndarray, n_buckets: int
) -> HashedFeatures:
    """Hash unigrams and bigrams, placing each word's bucket just before that of the bigram it starts."""
    normalized = np.insert(_SPELLING[data], text_starts[1:], _SPACE)
    in_word = normalized != _SPACE
    ends_word = ~in_word & np.roll(in_word, 1)
    word_offsets = np.searchsorted(
        np.flatnonzero(ends_word), text_starts + np.arange(len(text_starts))
    )

    # Keep exactly one space after each word so that every bigram is a contiguous span of the same buffer.
    joined = normalized[in_word | ends_word]
    starts = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
    word_ids, word_positions = _distinct(to_binary_array(joined, starts))
    has_next = np.ones(len(word_ids), bool)
    has_next[word_offsets[word_offsets > 0] - 1] = False
    bigram_starts = np.flatnonzero(has_next)
    bigram_ids, bigram_positions = _distinct(
        pa.array(
            word_ids[bigram_starts].astype(np.int64) * len(word_positions)
            + word_ids[bigram_starts + 1]
        )
    )

    first_words = np.concatenate([word_positions, bigram_starts[bigram_positions]])
    next_words = np.concatenate(
        [word_positions + 1, bigram_starts[bigram_positions] + 2]
    )
    ngram_buckets = (
        crc32_of_spans(
            joined, starts[first_words], starts[next_words] - starts[first_words] - 1
        )
        % n_buckets
    )

    word_slots = sizes_to_offsets(has_next + 1)
    buckets = np.empty(word_slots[-1], np.uint32)
    buckets[word_slots[:-1]] = ngram_buckets[word_ids]
    buckets[word_slots[bigram_starts] + 1] = ngram_buckets[len(word_positions) :][
        bigram_ids
    ]
    return HashedFeatures(buckets, word_slots[word_offsets])
