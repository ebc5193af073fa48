"""Integer values keyed by (word, context) and sharded by word hash.

One Spark row per value would be several times the size of the corpus. Instead, each batch sends
one packed binary cell to each shard, and a shard is stored as a single compressed value of about
three bytes per entry.
"""

import struct
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import zstandard

from adtally.llm import cells
from adtally.llm.arrays import (
    RaggedArray,
    stable_argsort,
    lengths_to_offsets,
    unique_with_inverse,
    run_offsets,
)

_CELL_HEADER = struct.Struct("<QB")
_MIN_SHARDS = 32
# A shard gets one extra lane (task) for each multiple of _LANE_LOAD times the mean shard load.
_LANE_LOAD = 1.5
_ENTRIES_PER_MERGE = 2**20


class ShardEntries(NamedTuple):
    """Parallel arrays of word hashes, context ids and integer values."""

    words: np.ndarray
    contexts: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, cell: bytes) -> Self:
        n_words, byte_width = _CELL_HEADER.unpack_from(cell)
        planes = np.frombuffer(zstandard.decompress(cell[_CELL_HEADER.size :]), "u1")
        deltas, planes = np.split(planes, [8 * n_words])
        words = deltas.reshape(8, -1).T.copy().view("<u8").cumsum()
        integers = sum(
            plane.astype(np.int64) << 8 * byte_index
            for byte_index, plane in enumerate(planes.reshape(byte_width, -1))
        )
        return cls(words.repeat(integers[:n_words]), *integers[n_words:].reshape(2, -1))

    @classmethod
    def total(cls, parts: Iterable[Self]) -> Self:
        """Sum the values by (word, context), using about twice the memory of the result."""
        buffer, n_buffered, n_merged = [], 0, 0
        for part in parts:
            buffer.append(part)
            n_buffered += len(part.words)
            if n_buffered > 2 * n_merged + _ENTRIES_PER_MERGE:
                buffer = [cls._merge(buffer)]
                n_buffered = n_merged = len(buffer[0].words)
        return cls._merge(buffer)

    @classmethod
    def _merge(cls, parts: list[Self]) -> Self:
        words, contexts, values = cls(
            *map(np.concatenate, zip(*parts, strict=True))
        ).ordered()
        is_group_start = np.ones(len(words), bool)
        is_group_start[1:] = (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])
        group_starts = np.flatnonzero(is_group_start)
        sums = np.diff(lengths_to_offsets(values)[np.append(group_starts, len(values))])
        return cls(words[group_starts], contexts[group_starts], sums)

    def take(self, indexer: np.ndarray | slice) -> Self:
        return ShardEntries(*(column[indexer] for column in self))

    def ordered(self) -> Self:
        """Return the entries sorted by word, then by context."""
        runs = run_offsets(self.words)
        ranks = unique_with_inverse(self.words[runs[:-1]])[1].repeat(np.diff(runs))
        return self.take(
            stable_argsort(ranks * (self.contexts.max() + 1) + self.contexts)
        )

    def pack(self) -> bytes:
        """Serialise the entries as Zstandard-compressed byte planes.

        Word hashes are run-length and delta encoded. The deltas come first, followed by the run
        lengths, contexts and values.
        """
        runs = run_offsets(self.words)
        integers = np.concatenate(
            [np.diff(runs), self.contexts, self.values], dtype="<i8"
        )
        byte_width = (int(integers.view("<u8").max()).bit_length() + 7) // 8
        planes = integers.view(np.uint8).reshape(-1, 8).T[:byte_width].copy()
        header = _CELL_HEADER.pack(len(runs) - 1, byte_width)
        deltas = (
            np.diff(self.words[runs[:-1]], prepend=np.uint64(0))
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        )
        compressor = zstandard.ZstdCompressor(1).compressobj(deltas.size + planes.size)
        # Each block has one entropy coding table, so use a separate block per plane and column.
        column_ends = np.cumsum([len(runs) - 1, len(self.words)])
        parts = [
            *deltas,
            *(part for plane in planes for part in np.split(plane, column_ends)),
        ]
        blocks = [
            compressor.compress(part.tobytes())
            + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for part in parts
        ]
        return b"".join([header, *blocks, compressor.flush()])


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning of word hashes into shards, each served by one or more lanes (tasks).

    Shard ``i`` uses the lanes in ``[lanes[i], lanes[i + 1])``. A shard containing a very frequent
    word gets multiple lanes to mitigate skew.
    """

    lanes: np.ndarray

    @classmethod
    def balanced(
        cls,
        n_tokens: int,
        tokens_per_shard: int,
        frequent_words: np.ndarray,
        counts: np.ndarray,
    ) -> Self:
        n_shards = max(_MIN_SHARDS, -(-n_tokens // tokens_per_shard))
        shares = np.bincount(_assign_shards(frequent_words, n_shards), counts, n_shards)
        shares = shares / max(n_tokens, shares.sum(), 1)
        relative_loads = shares * n_shards + 1 - shares.sum()
        return cls(
            lengths_to_offsets(1 + (relative_loads / _LANE_LOAD).astype(np.int64))
        )

    @classmethod
    def even(cls, n_tokens: int, tokens_per_shard: int) -> Self:
        """Create a layout with one lane per shard, for data without hot keys."""
        return cls.balanced(
            n_tokens, tokens_per_shard, np.zeros(0, np.uint64), np.zeros(0)
        )

    @property
    def n_shards(self) -> int:
        return len(self.lanes) - 1

    @property
    def n_lanes(self) -> int:
        return int(self.lanes[-1])

    def shards_of(self, word_hashes: np.ndarray) -> np.ndarray:
        return _assign_shards(word_hashes, self.n_shards)

    def split(self, n_parts: int) -> list[range]:
        """Split the shards into at most ``n_parts`` ranges of roughly equal size."""
        bounds = sorted(
            {self.n_shards * part // n_parts for part in range(n_parts + 1)}
        )
        return [range(start, end) for start, end in pairwise(bounds)]

    def places_in(self, shards: range, word_hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``word_hashes`` that belong to any of the ``shards``."""
        bounds = shards.start, shards.stop
        start_hash, end_hash = (
            -(-bound * 2**32 // self.n_shards) << 32 for bound in bounds
        )
        return np.flatnonzero(
            (word_hashes >= start_hash) & (word_hashes <= end_hash - 1)
        )

    def deal(self, columns: Sequence[np.ndarray], sender_id: int) -> np.ndarray:
        """Partition ``columns`` by shard. The first column must hold ascending word hashes.

        Returns one (lane, length) row per slice. ``sender_id`` selects among a shard's lanes.
        """
        shards = self.shards_of(columns[0])
        offsets = run_offsets(shards)
        lane_starts, lane_ends = (
            self.lanes[shards[offsets[:-1]] + shift] for shift in (0, 1)
        )
        return np.column_stack(
            [lane_starts + sender_id % (lane_ends - lane_starts), np.diff(offsets)]
        )

    def packed(self, *columns: np.ndarray) -> list:
        """Return two columns: the first lane and the packed cell of each :meth:`deal` slice."""
        lanes, lengths = self.deal(columns, 0).T
        return [
            lanes,
            cells.pack(
                *(
                    RaggedArray(column, lengths_to_offsets(lengths))
                    for column in columns
                )
            ),
        ]


def _assign_shards(word_hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((word_hashes >> 32) * n_shards >> 32).view(np.int64)
