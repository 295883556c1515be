"""Varint (LEB128) encoding for rows of non-negative integers, which cuts their shuffle size to a third."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threadpulse.llm.arrays import to_binary_array, sizes_to_offsets, to_byte_buffer


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ``values`` as varints, returning one binary value per row delimited by ``offsets``."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_continuation = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        pending = np.flatnonzero(has_continuation)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, starts[offsets])


def unpack(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and row offsets."""
    data, offsets = to_byte_buffer(rows)
    starts = np.append(0, np.flatnonzero(data <= 0x7F) + 1)
    current_bytes = data[starts[:-1]]
    values = (current_bytes & 0x7F).astype(np.int64)
    pending = np.flatnonzero(current_bytes > 0x7F)
    byte_index = 1
    while len(pending):
        current_bytes = data[starts[pending] + byte_index]
        values[pending] |= (current_bytes & 0x7F).astype(np.int64) << 7 * byte_index
        pending = pending[current_bytes > 0x7F]
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, offsets)
