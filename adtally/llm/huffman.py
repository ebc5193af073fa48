"""Canonical, length-limited Huffman codes for token ids."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from adtally.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_int_windows,
)
from adtally.llm.vocabulary import ID_TYPE

# A codeword must fit in a 32-bit read starting at the byte that contains its first bit.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for the given symbol counts.

    Uses package-merge, from Larmore and Hirschberg, "A Fast Algorithm for Optimal
    Length-Limited Huffman Codes" (1990). Frequency ties are broken in favour of later symbols.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"Cannot code {len(counts)} different ids in at most {max_bits} bits"
        )
    frequency_order = np.argsort(counts, kind="stable")
    leaves = counts[frequency_order]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(counts) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[frequency_order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical code defined by ``symbols`` and their ``lengths``, sorted by length and then id.

    Every sequence is split into blocks of ``block_tokens`` ids. Each block can be decoded
    independently from its checkpoint, the offset of its first bit.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    block_tokens: int

    @classmethod
    def from_counts(
        cls, counts: dict[int, int], max_bits: int, block_tokens: int
    ) -> Self:
        symbols = np.array(sorted(counts), ID_TYPE)
        lengths = code_lengths(
            np.array([counts[id_] for id_ in symbols], np.int64), max_bits
        )
        order = np.argsort(lengths, kind="stable")
        return cls(symbols[order], lengths[order], block_tokens)

    def n_blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        return -(-n_tokens // self.block_tokens)

    def encode(self, ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Encode each sequence, returning its byte-padded payload and the checkpoints within it."""
        codewords, bit_lengths = (table[ids.values] for table in self._encoding_tables)
        unpadded_offsets = lengths_to_offsets(bit_lengths)
        sequence_bit_offsets = unpadded_offsets[ids.offsets]
        byte_offsets = lengths_to_offsets((np.diff(sequence_bit_offsets) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - sequence_bit_offsets)[:-1], ids.lengths
        )

        # Group codewords by the 32-bit word they start in. Overflow bits go into the next word.
        word_indices = bit_offsets >> 5
        run_starts = run_offsets(word_indices)[:-1]
        packed = np.bitwise_or.reduceat(
            codewords >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        stream = np.zeros(byte_offsets[-1] // 4 + 2, ">u4")
        stream[word_indices[run_starts]] = packed >> 32
        stream[word_indices[run_starts] + 1] |= packed.astype(np.uint32)

        n_blocks = self.n_blocks(ids.lengths)
        sequence_starts = np.repeat(ids.offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[
                sequence_starts + self.block_tokens * concat_ranges(0, n_blocks)
            ]
            - bit_offsets[sequence_starts]
        )
        payloads = RaggedArray(stream.view(np.uint8)[: byte_offsets[-1]], byte_offsets)
        return payloads, RaggedArray(checkpoints, lengths_to_offsets(n_blocks))

    def decode(
        self, payload: np.ndarray, checkpoints: np.ndarray, n_tokens: np.ndarray
    ) -> RaggedArray:
        """Decode sequences of ``n_tokens`` ids whose blocks start at bit offsets ``checkpoints``.

        Decoding is vectorised across blocks, with one table lookup per block per step. Blocks are
        sorted longest first, so the active ones always form a prefix.
        """
        n_blocks = self.n_blocks(n_tokens)
        n_remaining = np.repeat(n_tokens, n_blocks) - self.block_tokens * concat_ranges(
            0, n_blocks
        )
        block_sizes = np.minimum(n_remaining, self.block_tokens)
        order = np.argsort(-block_sizes, kind="stable")
        steps = np.arange(block_sizes.max(initial=0))
        symbols, bit_lengths = self._decoding_tables
        windows = sliding_int_windows(payload, ">u4")
        bit_offsets = checkpoints[order]
        decoded = np.empty((len(steps), len(block_sizes)), ID_TYPE)
        for step, n_active in enumerate(np.searchsorted(-block_sizes[order], -steps)):
            cursors = bit_offsets[:n_active]
            prefixes = (windows[cursors >> 3] << (cursors & 7) & 0xFFFFFFFF) >> (
                32 - self._longest
            )
            decoded[step, :n_active] = symbols[prefixes]
            cursors += bit_lengths[prefixes]
        blocks = decoded.T[np.argsort(order)]
        return RaggedArray(
            blocks[steps < block_sizes[:, None]], lengths_to_offsets(n_tokens)
        )

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @property
    def _spans(self) -> np.ndarray:
        """The number of maximum-length bit strings that have each codeword as a prefix."""
        return 1 << (self._longest - self.lengths.astype(np.int64))

    @cached_property
    def _encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from token id to codeword (left-aligned in 64 bits) and code length."""
        size = int(self.symbols.max(initial=0)) + 1
        codewords = np.zeros(size, np.uint64)
        bit_lengths = np.zeros(size, np.uint8)
        codewords[self.symbols] = lengths_to_offsets(self._spans)[:-1].view(
            np.uint64
        ) << (64 - self._longest)
        bit_lengths[self.symbols] = self.lengths
        return codewords, bit_lengths

    @cached_property
    def _decoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from lookahead bits to the next token id and its code length."""
        return np.repeat(self.symbols, self._spans), np.repeat(
            self.lengths, self._spans
        )
