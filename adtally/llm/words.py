"""Compute 64-bit word and shingle hashes for batches of text without creating Python strings."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sliding_int_windows,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio. It is odd, so multiplication modulo 2**64 is invertible.
_HASH_STEP = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ASCII_SYMBOLS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


class WordSpans(NamedTuple):
    """Byte spans of words in ``data``. Text ``i`` has the spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text."""
        return RaggedArray(
            hash_spans(self.data, self.starts, self.lengths), self.offsets
        )


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace, lowercase ASCII letters and hash each token."""
    return _split_words(texts, WHITE_SPACE).hashes()


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    non_ascii_symbols = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), non_ascii_symbols, " "
    )
    return _split_words(normalised, _ASCII_SYMBOLS)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every window of ``width`` consecutive words in each text.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = extend(hashes, padded[shift : shift - width])
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + width * np.arange(len(words))
    return RaggedArray(
        splitmix64(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend the polynomial hash of each word sequence by one word."""
    return prefix_hashes * _HASH_STEP + word_hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte chunks."""
    windows = sliding_int_windows(data, "<u8")
    hashes = splitmix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = windows[starts[span_indices] + chunk_offsets]
    tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    tail_chunks = splitmix64(
        extend(chunk_offsets.astype(np.uint64), splitmix64(tail_chunks))
    )
    hashes[long_spans] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return splitmix64(extend(lengths.astype(np.uint64), hashes))


def _split_words(texts: pa.Array, separators: str) -> WordSpans:
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    text_bytes = RaggedArray.from_binary(padded, np.uint8)
    data = np.frombuffer(
        text_bytes.values.tobytes().translate(translation_table), np.uint8
    )
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts = boundaries[::2].copy()
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, text_bytes.offsets),
    )
