"""Serialize numeric sequences into one cell per shuffle destination.

The more destinations there are, the less data a batch has for each. All cells of a batch are
therefore packed and unpacked together, so the cost scales with the number of values, not cells.
"""

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import RaggedArray, lengths_to_offsets

CELL_TYPE = "array<binary>"
# Hashes compress best when sorted ascending, and counts when small. Floats are stored bit for bit.
HASH = np.uint64
COUNT = np.int64
REAL = np.float64

# The low bytes of the delta between consecutive hashes are random and not worth compressing.
_LOW_BYTES = 5
_LOW_PART = np.dtype({"names": ["low"], "formats": [f"V{_LOW_BYTES}"], "itemsize": 8})


def pack(*columns: RaggedArray) -> pa.Array:
    """Pack sequence ``i`` of each column into cell ``i``. Sequences must be non-empty."""
    parts = []
    for column in columns:
        if column.values.dtype == HASH:
            deltas = steps(column).values
            parts.append(
                RaggedArray(deltas.view(_LOW_PART)["low"].copy(), column.offsets)
            )
            column = RaggedArray(deltas >> 8 * _LOW_BYTES, column.offsets)
        parts += [column] if column.values.dtype == REAL else _split_counts(column)
    flat = pa.concat_arrays([part.to_binary() for part in parts])
    by_cell = flat.take(np.arange(len(flat)).reshape(len(parts), -1).T.ravel())
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat) + 1, len(parts), np.int32), by_cell
    )


def unpack(cells: pa.Array, *dtypes: type) -> list[RaggedArray]:
    """Unpack one or more ``cells`` into columns, given the ``dtypes`` they were packed from."""
    flat, columns = cells.flatten(), []
    parts = map(flat.take, np.arange(len(flat)).reshape(len(cells), -1).T)
    for dtype in dtypes:
        low_bytes = (
            RaggedArray.from_binary(next(parts), _LOW_PART["low"])
            if dtype == HASH
            else None
        )
        column = RaggedArray.from_binary(
            next(parts), REAL if dtype == REAL else np.uint8
        )
        if dtype != REAL:
            column = _join_counts(
                column, RaggedArray.from_binary(next(parts), np.uint8)
            )
        if dtype == HASH:
            deltas = column.values.view(HASH) << 8 * _LOW_BYTES
            deltas.view(_LOW_PART)["low"] = low_bytes.values
            column = delta_decode(RaggedArray(deltas, column.offsets))
        columns.append(column)
    return columns


def steps(column: RaggedArray) -> RaggedArray:
    """Delta-encode each sequence as its first value followed by consecutive differences."""
    values = column.values.copy()
    starts = column.offsets[:-1]
    values[1:] -= column.values[:-1]
    values[starts] = column.values[starts]
    return RaggedArray(values, column.offsets)


def delta_decode(column: RaggedArray) -> RaggedArray:
    """Decode sequences that were delta-encoded by :func:`steps`."""
    values = column.values.copy()
    starts = column.offsets[:-1]
    values[starts[1:]] -= np.add.reduceat(values, starts)[:-1]
    return RaggedArray(values.cumsum(out=values), column.offsets)


def _split_counts(column: RaggedArray) -> list[RaggedArray]:
    """Varint-encode counts, separating first bytes from the rest. Most need only one byte."""
    values = column.values.view(np.uint64)
    has_more = values > 127
    multibyte_indices = np.flatnonzero(has_more)
    first_bytes = values.astype(np.uint8) | has_more.view(np.uint8) * 128
    high_bits = RaggedArray(
        values[multibyte_indices] >> 7,
        np.searchsorted(multibyte_indices, column.offsets),
    )
    return [RaggedArray(first_bytes, column.offsets), _encode_varints(high_bits)]


def _join_counts(first_bytes: RaggedArray, remaining_bytes: RaggedArray) -> RaggedArray:
    values = (first_bytes.values & 127).astype(COUNT)
    values[np.flatnonzero(first_bytes.values > 127)] |= (
        _decode_varints(remaining_bytes.values) << 7
    )
    return RaggedArray(values, first_bytes.offsets)


def _encode_varints(column: RaggedArray) -> RaggedArray:
    """Encode varints: seven bits per byte, least significant first, plus a continuation bit."""
    values = column.values
    bit_width = int(column.values.max(initial=0)).bit_length()
    if bit_width <= 7:
        return RaggedArray(values.astype(np.uint8), column.offsets)
    lengths = np.ones(len(values), np.uint8)
    for n_bits in range(7, bit_width, 7):
        lengths += values >= 1 << n_bits
    offsets = lengths_to_offsets(lengths)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = values.astype(np.uint8) | has_more.view(np.uint8) * 128
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return RaggedArray(encoded, offsets[column.offsets])


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    if encoded.max(initial=0) < 128:
        return encoded.astype(COUNT)
    end_positions = np.flatnonzero(encoded < 128)
    previous_bytes = np.roll(encoded, 1)
    values = encoded[end_positions].astype(COUNT)
    pending = np.flatnonzero(previous_bytes[end_positions] > 127)
    positions = end_positions[pending]
    while len(pending):
        values[pending] = values[pending] << 7 | previous_bytes[positions] & 127
        still_pending = np.flatnonzero(previous_bytes[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values
