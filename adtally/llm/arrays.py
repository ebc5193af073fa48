"""NumPy helpers for ragged arrays: many short sequences stored contiguously."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences stored in one flat array.

    Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: list[np.ndarray]) -> Self:
        """Concatenate one or more sequences into a ragged array."""
        return cls(
            np.concatenate(sequences),
            lengths_to_offsets([len(seq) for seq in sequences]),
        )

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike) -> Self:
        """View each value of a binary or string column without nulls as a ``dtype`` sequence."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary column holding the bytes of each sequence."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Return the sequences at ``indices``, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values in ascending order and their counts."""
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit integers, compared as unsigned.

    ``sort`` is much faster than ``argsort``, so each value's index is packed into its low bits. If
    packing truncates the values, a second sort over the nearly sorted result corrects the order.
    """
    values, n_index_bits = values.view(np.uint64), len(values).bit_length()
    n_dropped_bits = max(int(values.max(initial=0)).bit_length() + n_index_bits - 64, 0)
    packed = values >> n_dropped_bits
    packed <<= n_index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << n_index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(values[order], kind="stable")] if n_dropped_bits else order


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values in :func:`stable_argsort` order and each input's index into them."""
    order = stable_argsort(values)
    values, is_run_start = values[order], np.zeros(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    inverse = np.empty_like(order)
    inverse[order] = is_run_start.cumsum()
    is_run_start[:1] = True
    return values.compress(is_run_start), inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_int_windows(data: np.ndarray, dtype: DTypeLike) -> np.ndarray:
    """Return the ``dtype`` integer at each byte offset from 0 to ``len(data)``, zero-padded."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))
