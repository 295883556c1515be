"""Pack tokenized documents into fixed-capacity sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing for the whole corpus is planned from a length histogram of at
most ``capacity`` rows. Each piece is then assigned a slot by its rank among pieces of the same length. Planning
globally avoids a partially filled sequence at the end of each shard, and the result is independent of partitioning.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id, struct

from threadpulse.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from threadpulse.llm.batches import LARGE_SLICE_BYTES, Columns, map_texts
from threadpulse.llm.documents import select_keyed_texts
from threadpulse.llm.tokenizing import broadcast_tokenizer, load_tokenizer
from threadpulse.operators.relational import with_row_number
from threadpulse.storage.scratch import create_literal_df, materialize

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, n_pieces bigint, copies bigint, first_sequence bigint, base bigint"


def _tokenize_and_split(
    definition: Broadcast[str], capacity: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = load_tokenizer(definition.value).ids(batch["text"])
    ids, doc_lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
    first_piece = sizes_to_offsets(-(-doc_lengths // capacity))
    doc_idx = offsets_to_parent_indices(first_piece)
    piece_idx = np.arange(len(doc_idx)) - first_piece[doc_idx]
    piece_lengths = np.where(
        piece_idx == 0, (doc_lengths[doc_idx] - 1) % capacity + 1, capacity
    )
    piece_offsets = sizes_to_offsets(piece_lengths)
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": piece_offsets[:-1] - piece_offsets[first_piece[doc_idx]],
        "length": piece_lengths,
        "ids_crc32": [
            zlib.crc32(ids[start:stop]) for start, stop in pairwise(piece_offsets)
        ],
        "ids": to_list_array(ids.view("<i4"), piece_offsets),
    }


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``, plus ``ids`` if ``with_ids`` is true.

    Only documents longer than ``capacity`` are split; the first piece holds the remainder and the others are full. A
    null or empty text produces just the end token. Rows with null or duplicate ids are included. Other columns are
    ignored, and empty input returns no rows.
    """
    tokenize_fn = partial(
        _tokenize_and_split,
        broadcast_tokenizer(documents.sparkSession, tokenizer_file),
        capacity,
        end_id,
    )
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    return map_texts(
        select_keyed_texts(documents).select("doc_id", "text"),
        tokenize_fn,
        schema,
        LARGE_SLICE_BYTES // 2,
    )


def _best_fit_pair(available: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the lengths of the two available pieces that best fill ``gap``, preferring the most even pair on ties."""
    lengths = np.flatnonzero(available[:gap])
    shorter_idx = (
        np.searchsorted(
            lengths,
            np.minimum(gap - lengths, lengths - (available[lengths] < 2)),
            "right",
        )
        - 1
    )
    longer = lengths[shorter_idx >= 0]
    shorter = lengths[shorter_idx[shorter_idx >= 0]]
    if not len(longer):
        return ()
    best_idx = np.argmax(longer + shorter)
    return int(longer[best_idx]), int(shorter[best_idx])


def _fill_sequence(available: np.ndarray, capacity: int) -> tuple[Counter[int], int]:
    """Greedily pack the longest pieces that fit, then swap the shortest for two others while that improves the fill.

    Returns the layout (piece count by length) and the number of consecutive sequences that the same steps can fill.
    """
    available, layout, free_space = available.copy(), Counter(), capacity
    while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
        length = int(candidate_lengths[-1])
        layout[length] = min(int(available[length]), free_space // length)
        available[length] -= layout[length]
        free_space -= length * layout[length]
    min_available = available.copy()
    while free_space and layout.total() > 1:
        shortest = min(layout)
        pair = _best_fit_pair(available, free_space + shortest)
        if sum(pair) <= shortest:
            break
        np.subtract.at(available, list(pair), 1)
        min_available = np.minimum(min_available, available)
        available[shortest] += 1
        layout = layout - Counter([shortest]) + Counter(pair)
        free_space -= sum(pair) - shortest
    return layout, 1 + min(
        int(min_available[length]) // count for length, count in layout.items()
    )


def plan_sequences(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each layout (piece count by length) with the number of sequences that use it.

    A layout is repeated until one of its lengths has too few pieces left for another sequence. The size of the plan
    therefore depends on the capacity rather than the number of pieces.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    available = np.zeros(capacity + 1, np.int64)
    available[list(histogram)] = list(histogram.values())
    while available.any():
        layout, n_sequences = _fill_sequence(available, capacity)
        available[list(layout)] -= n_sequences * np.array(list(layout.values()))
        yield layout, n_sequences


def _generate_slots(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per layout and length, mapping a range of piece ranks to their sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for layout, n_sequences in plan_sequences(histogram, capacity):
        base_offset = 0
        for length, count in sorted(layout.items(), reverse=True):
            yield length, assigned_counts[
                length
            ] + 1, count * n_sequences, count, first_sequence, base_offset
            assigned_counts[length] += count * n_sequences
            base_offset += count * length
        first_sequence += n_sequences


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`token_pieces`. Both start at 0 and leave no gaps.

    Pieces of equal length are assigned in order of document id and piece number. Existing ``sequence_id`` and
    ``offset`` columns are replaced, other columns are preserved, and empty input returns no rows.
    """
    input_df = pieces.drop("sequence_id", "offset")
    sort_columns = ["doc_id", "piece", "ids_crc32"]
    nested = input_df.select(struct("*").alias("row"), "length", *sort_columns)
    materialized = materialize(
        nested.withColumn("serial", monotonically_increasing_id())
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    slots = create_literal_df(
        pieces.sparkSession, _generate_slots(histogram, capacity), _SLOT_SCHEMA
    )
    return (
        with_row_number(
            materialized, "rank", keys=["length"], order=[*sort_columns, "serial"]
        )
        .join(broadcast(slots), "length")
        .withColumn("turn", expr("rank - first_rank"))
        .where("turn >= 0 AND turn < n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + turn DIV copies AS sequence_id",
            "base + turn % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ids of packed pieces into training rows: ``sequence_id``, ``ids`` and piece ``offsets``."""
    sequences = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )
