"""Task-local subtrees of a context tree. The full tree only exists as a distributed table."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright, shiftrightunsigned

from adtally.llm.arrays import (
    RaggedArray,
    stable_argsort,
    lengths_to_offsets,
    concat_ranges,
    unique_with_inverse,
    run_offsets,
)
from adtally.llm.cells import COUNT, HASH, pack, delta_decode, steps, unpack
from adtally.llm.word_shards import ShardEntries

# The hash of the empty context, and also its index in every subtree.
ROOT = 0

_BITS_PER_HASH = 32
_MOST_SLOT_BITS = 28
_ENTRIES_PER_MERGE = 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most 32 MB.

    It only reduces shuffle volume, so a saturated filter does not affect results.
    """

    bits: np.ndarray
    shift: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a filter that matches every ``hash`` in ``df``, with some false positives."""
        slot_bits = min(
            (_BITS_PER_HASH * (df.count() + 1)).bit_length(), _MOST_SLOT_BITS
        )
        slots_df = df.select(shiftrightunsigned("hash", 64 - slot_bits).alias("slot"))
        bitmasks_df = slots_df.groupBy(shiftright("slot", 6)).agg(
            expr("bit_or(shiftleft(1L, int(slot & 63)))")
        )
        indices, bitmasks = (
            column.to_numpy() for column in bitmasks_df.toArrow().columns
        )
        bits = np.zeros(2**slot_bits // 64, "<i8")
        bits[indices] = bitmasks
        return cls(bits.view(np.uint8), 64 - slot_bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> self.shift).view(np.int64)
        return (self.bits.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )


class NextWordCounts(NamedTuple):
    """Next-word ``counts`` per context, with contexts indexed by ascending hash in this subtree.

    A context's parent is that context without its first word, and is always in the same subtree.
    """

    counts: ShardEntries
    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    @classmethod
    def unpack(cls, counts: bytes, contexts: bytes) -> Self:
        return cls(ShardEntries.unpack(counts), *ShardEntries.unpack(contexts))

    @classmethod
    def from_cells(cls, cells: pa.Array) -> Self:
        """Deserialize and concatenate cells produced by :meth:`to_cells`.

        The result may contain duplicate contexts until it is aggregated with :meth:`total`.
        """
        dtypes = HASH, COUNT, COUNT, COUNT, HASH, COUNT, COUNT
        words, run_lengths, context_deltas, frequencies, hashes, parents, depths = (
            unpack(cells, *dtypes)
        )
        starts = hashes.offsets[:-1]
        context_indices = delta_decode(
            RaggedArray(context_deltas.values, lengths_to_offsets(run_lengths.values))
        ).values
        context_indices += starts.repeat(context_deltas.lengths)
        counts = ShardEntries(
            words.values.repeat(run_lengths.values), context_indices, frequencies.values
        )
        return cls(
            counts, hashes.values, parents.values + starts[hashes.owners], depths.values
        )

    @classmethod
    def total(cls, parts: Iterable[Self]) -> Self | None:
        """Sum the counts by word and context. Peak memory is a few times the result size."""
        buffered, n_buffered, n_merged = [], 0, 0
        for part in parts:
            buffered.append(part)
            n_buffered += len(part.counts.words)
            if n_buffered > 2 * n_merged + _ENTRIES_PER_MERGE:
                buffered = [cls._merge(buffered)]
                n_buffered = n_merged = len(buffered[0].counts.words)
        return cls._merge(buffered) if buffered else None

    @classmethod
    def _merge(cls, parts: list[Self]) -> Self:
        hashes, inverse = unique_with_inverse(
            np.concatenate([part.hashes for part in parts])
        )
        parents, depths = np.zeros((2, len(hashes)), np.int64)
        offsets = lengths_to_offsets([len(part.hashes) for part in parts])
        counts = []
        for part, index_map in zip(
            parts, np.split(inverse, offsets[1:-1]), strict=True
        ):
            parents[index_map], depths[index_map] = index_map[part.parents], part.depths
            counts.append(
                part.counts._replace(contexts=index_map[part.counts.contexts])
            )
        return cls(ShardEntries.total(counts), hashes, parents, depths)

    def pack(self) -> tuple[bytes, bytes]:
        return (
            self.counts.pack(),
            ShardEntries(self.hashes, self.parents, self.depths).pack(),
        )

    def to_cells(self, shards: np.ndarray) -> list:
        """Partition the counts by ``shards``, returning the distinct shards and one cell for each.

        A cell contains that shard's counts, plus only the contexts they use and their suffixes.
        """
        order = stable_argsort(shards)
        n_bits = len(self.hashes).bit_length()
        (words, contexts, frequencies), shards = self.counts.take(order), shards[order]
        shard_offsets = run_offsets(shards)
        context_mask = (1 << n_bits) - 1
        levels = [shards << n_bits | contexts]
        has_nonroot_parent = self.depths > 1
        while len(
            child_keys := levels[-1].compress(
                has_nonroot_parent[levels[-1] & context_mask]
            )
        ):
            levels.append(
                child_keys & ~context_mask | self.parents[child_keys & context_mask]
            )
        node_keys = np.concatenate(
            [*levels, shards[shard_offsets[:-1]] << n_bits | ROOT]
        )
        unique_keys, inverse = unique_with_inverse(node_keys)
        tree_offsets = run_offsets(unique_keys >> n_bits)
        parents = np.full_like(unique_keys, ROOT)
        context_indices, parent_indices = np.split(
            concat_ranges(0, np.diff(tree_offsets))[inverse], [len(words)]
        )
        children = inverse.compress(has_nonroot_parent[node_keys & context_mask])
        parents[children] = parent_indices[: len(children)]
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[run_offsets(words)] = is_boundary[shard_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_columns = words[word_offsets[:-1]], np.diff(word_offsets)
        context_columns = (
            self.hashes[unique_keys & context_mask],
            parents,
            self.depths[unique_keys & context_mask],
        )
        cells = pack(
            *(
                RaggedArray(column, np.searchsorted(word_offsets, shard_offsets))
                for column in word_columns
            ),
            *(
                RaggedArray(column, shard_offsets)
                for column in (
                    steps(RaggedArray(context_indices, word_offsets)).values,
                    frequencies,
                )
            ),
            *(RaggedArray(column, tree_offsets) for column in context_columns),
        )
        return [shards[shard_offsets[:-1]], cells]

    def with_suffixes(self) -> Self:
        """Roll up each context's counts into all of its suffixes."""

        def iter_levels(counts: ShardEntries) -> Iterator[ShardEntries]:
            while len(counts.words):
                yield counts
                counts = counts.take(counts.contexts != ROOT)
                counts = counts._replace(contexts=self.parents[counts.contexts])

        return self._replace(counts=ShardEntries.total(iter_levels(self.counts)))

    def newest_words(self) -> np.ndarray:
        """Return the hash of the last word of each entry's context, or ``ROOT`` if it is empty."""
        nodes = np.arange(len(self.hashes))
        while (has_nonroot_parent := self.depths[nodes] > 1).any():
            nodes = np.where(has_nonroot_parent, self.parents[nodes], nodes)
        return self.hashes[nodes][self.counts.contexts]

    def parent_places(self) -> np.ndarray:
        """For each entry, return the index of the same word's entry in the parent context.

        The counts must already be rolled up by :meth:`with_suffixes`.
        """
        word_offsets = run_offsets(self.counts.words)
        contexts = self.counts.contexts
        word_keys = np.repeat(
            word_offsets[:-1] * len(self.hashes), np.diff(word_offsets)
        )
        return np.searchsorted(word_keys + contexts, word_keys + self.parents[contexts])
