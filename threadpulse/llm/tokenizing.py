"""Batch tokenization with a ``tokenizers`` file, caching results so that cost scales with distinct words.

Texts are split into chunks before each space or newline that precedes a word, and between a letter and punctuation.
GPT-2 and CLIP-style pre-tokenizers never merge across these boundaries, so concatenating the per-chunk results gives
the library's output for the full text, and repeated chunks can be served from a cache.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from threadpulse.llm.arrays import to_binary_array, to_list_array, to_byte_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Approximate size limit of a worker's chunk cache (chunks plus results), and the maximum size of a cached chunk.
CACHE_BYTES = 32 << 20
CACHED_CHUNK_BYTES = 40

# Possible first bytes of UTF-8 whitespace: control characters, space and four multi-byte lead bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Sample text used to detect tokenizers that merge across chunk boundaries.
_PROBE_TEXT = "It's one of the  tests:\n\n in 2 or 34 parts.\nA \t naïve (as it is) e-mail, self.name_of </b> x.com "

# Bit flags for the types of chunk boundary a byte can be adjacent to.
_AT_WORD, _AT_PUNCTUATION = 1, 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


class _ChunkCache:
    """Per-chunk result cache backed by Arrow arrays, which use a fifth of the memory of a dict."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute
        self._known = pa.schema(
            {"chunk": pa.binary(), "result": pa.binary()}
        ).empty_table()

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk, computing any cache misses. ``chunks`` must be distinct."""
        indices = pc.index_in(self._known["chunk"], chunks)
        cached_entries = self._known.filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        new_chunks = chunks.take(misses)
        results = [
            self._compute(chunk)
            for chunk in new_chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        ]
        new_entries = pa.table([new_chunks, results], self._known.schema)
        # When the cache is full, evict the newer half, since frequent chunks tend to be cached early.
        if self._known.get_total_buffer_size() > CACHE_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        is_cacheable = pc.less_equal(pc.binary_length(new_chunks), CACHED_CHUNK_BYTES)
        self._known = pa.concat_tables([self._known, new_entries.filter(is_cacheable)])
        return (
            pa.concat_tables([cached_entries, new_entries])["result"]
            .combine_chunks()
            .take(np.argsort(np.append(hits, misses)))
        )


class ChunkTokenizer:
    """Tokenizer that never truncates, pads or adds special tokens. Special tokens in the input are not split."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        # Cache these two properties because the library rebuilds them on every access.
        self._normalizer, self._pre_tokenizer = (
            self.library.normalizer,
            self.library.pre_tokenizer,
        )
        self._specials = {
            token.content for token in self.library.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._before = np.zeros(256, np.uint8)
        self._after = np.full(256, _AT_WORD, np.uint8)
        self._before[list(b" \n")], self._before[list(ascii_letters.encode())] = (
            _AT_WORD,
            _AT_PUNCTUATION,
        )
        self._after[
            _WHITESPACE_LEAD_BYTES + [special.encode()[0] for special in self._specials]
        ] = 0
        self._after[
            [ord(char) for char in set(punctuation).difference(*self._specials)]
        ] |= _AT_PUNCTUATION
        self._ids = _ChunkCache(self._chunk_ids)
        self._pre_tokens = _ChunkCache(self._chunk_pre_tokens)

    def _chunk_ids(self, chunk: str) -> bytes:
        ids = self.library.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _chunk_pre_tokens(self, chunk: str) -> bytes:
        """Serialize the chunk's pre-tokens, terminating each with 0xFF, which never occurs in UTF-8."""
        pre_tokens = []
        for part in self._special_pattern.split(chunk):
            if part in self._specials:
                pre_tokens.append(part)
            else:
                part = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return b"".join([pre_token.encode() + b"\xff" for pre_token in pre_tokens])

    def _by_chunk(
        self, texts: pa.Array, cache: _ChunkCache
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return the results for distinct chunks, each chunk's index into them, and per-text chunk offsets."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        boundary_types = self._before[data[:-1]] & self._after[data[1:]]
        is_boundary[:-2] = boundary_types == _AT_WORD
        is_boundary[1:-1] |= boundary_types == _AT_PUNCTUATION
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        return (
            cache(chunks.dictionary.cast(pa.binary())),
            chunks.indices,
            np.searchsorted(boundaries, offsets),
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts (little-endian uint32) and per-text offsets into them."""
        results, chunk_indices, text_offsets = self._by_chunk(texts, self._ids)
        data, offsets = to_byte_buffer(results.take(chunk_indices))
        return data.view("<u4"), offsets[text_offsets] // 4

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return dictionary-encoded pre-tokens: the distinct values, concatenated indices and per-text offsets."""
        results, chunk_indices, text_offsets = self._by_chunk(texts, self._pre_tokens)
        data, offsets = to_byte_buffer(results)
        ends = np.flatnonzero(data == 0xFF)
        encoded = to_binary_array(
            data[data != 0xFF], np.append(0, ends - np.arange(len(ends)))
        ).dictionary_encode()
        codes = to_list_array(
            encoded.indices.to_numpy(), np.searchsorted(ends, offsets)
        ).take(chunk_indices)
        return (
            encoded.dictionary.cast(pa.string()),
            codes.flatten().to_numpy(),
            codes.offsets.to_numpy()[text_offsets],
        )

    def count_pieces(self, pre_token: str) -> int:
        return (
            1
            if pre_token in self._specials
            else len(self.library.model.tokenize(pre_token))
        )


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> ChunkTokenizer:
    """Load the tokenizer once per process so that its chunk caches are reused across tasks."""
    return ChunkTokenizer(definition)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file after validating that it can be applied chunk by chunk."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = load_tokenizer(definition)
    reference = tokenizer.library
    added_tokens = reference.get_added_tokens_decoder().values()
    if (
        reference.pre_tokenizer is None
        or any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
        or tokenizer.ids(pa.array([_PROBE_TEXT]))[0].tolist()
        != reference.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{path} does not tokenize words and punctuation independently of each other"
        )
    return spark.sparkContext.broadcast(definition)
