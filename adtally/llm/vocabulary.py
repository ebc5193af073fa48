"""A ``tokenizers`` file as a task uses it: whole batches in and out, each word encoded once."""

import os
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import batched
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adtally.llm.arrays import RaggedArray
from adtally.llm.words import WHITE_SPACE, hash_spans

ID_TYPE = np.dtype("<u4")
MEMO_BYTES = 48 * 2**20

_MEMO_SLOTS = 2**22
_TEXTS_PER_CALL = 64
_MARKS = ".,;:!?"
_PROBE_WORDS = ("Of", "the", "It's", "42", "7", "(naïve),", "日本語", "!", "?")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Vocabulary:
    """A tokenizer without truncation and padding. Only the submitting machine needs its file.

    Each short cut is taken only if the tokenizer gives the same ids with it on a set of probes.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text.

        If the tokenizer drops white space, a text's ids are those of its words in a row. Most words
        have then been met before and are looked up.
        """
        if not self._drops_white_space:
            return self.encode_directly(texts.to_pylist())
        texts = (
            _normalize_words(texts) if self._ignores_form else texts.cast(pa.string())
        )
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self._memo.ids_of(words.dictionary, self).take(words.indices)
        ids = RaggedArray.from_binary(ids, ID_TYPE)
        return RaggedArray(ids.values, ids.offsets[split.offsets.to_numpy()])

    def encode_directly(self, texts: list[str]) -> RaggedArray:
        """The ids of each text, straight from the tokenizer."""
        return _encode(self._tokenizer, texts)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The binary ids of each word. Those of a to z alone need no normalising or splitting."""
        is_bare = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        words = words.to_numpy(zero_copy_only=False)
        others = _encode(self._tokenizer, words[~is_bare])
        bare = _encode(self._for_bare_words, words[is_bare])
        places = (
            np.where(is_bare, len(others) + is_bare.cumsum(), (~is_bare).cumsum()) - 1
        )
        return pa.concat_arrays([others.to_binary(), bare.to_binary()]).take(places)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """The text of each id sequence. Ids outside the vocabulary are left out."""
        if self._tokenizer.decoder is None and ids.values.max(initial=0) < len(
            self._tokens
        ):
            tokens = self._tokens.take(ids.values)
            if not tokens.null_count:
                return pc.binary_join(
                    pa.ListArray.from_arrays(ids.offsets, tokens), " "
                )
        texts = [
            self._tokenizer.decode(some.tolist(), skip_special_tokens=False)
            for some in ids
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def longest_special_token(self) -> int:
        return max(map(len, self._special_tokens), default=0)

    @cached_property
    def _memo(self) -> "_WordMemo":
        return _WordMemo()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _for_bare_words(self) -> Tokenizer:
        model = Tokenizer(self._tokenizer.model)
        probe = ["a", "the", ascii_lowercase * 9]
        both = (
            _encode(tokenizer, probe).values for tokenizer in (model, self._tokenizer)
        )
        return (
            model if self._ignores_form and np.array_equal(*both) else self._tokenizer
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        size = self._tokenizer.get_vocab_size()
        return pa.array(map(self._tokenizer.id_to_token, range(size)), pa.string())

    @property
    def _special_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _drops_white_space(self) -> bool:
        if set(WHITE_SPACE) & set("".join(self._special_tokens)):
            return False
        apart = self.encode_directly(list(_PROBE_WORDS)).values
        spaced = [
            space.join(["", *_PROBE_WORDS, ""]) for space in [*WHITE_SPACE, WHITE_SPACE]
        ]
        return all(np.array_equal(ids, apart) for ids in self.encode_directly(spaced))

    @cached_property
    def _ignores_form(self) -> bool:
        if any(
            token[0].isalpha() or set(token) & set(_MARKS)
            for token in self._special_tokens
        ):
            return False
        probe = pa.array(
            [f" {word}{mark} " for word in _PROBE_WORDS for mark in _MARKS]
        )
        both = (
            self.encode_directly(texts.to_pylist())
            for texts in (probe, _normalize_words(probe))
        )
        return np.array_equal(*(ids.values for ids in both))


def _encode(tokenizer: Tokenizer, texts: Iterable[str]) -> RaggedArray:
    ids, offsets = array("I"), array("q", [0])
    for some in batched(texts, _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(some, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
    return RaggedArray(np.array(ids, ID_TYPE), np.array(offsets))


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Lower the capital that starts a word, and set off the mark that follows one.

    "Word", "word," and "word." then cost the tokenizer one call instead of three.
    """
    closed = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    raw = RaggedArray.from_binary(closed, np.uint8)
    data = raw.values.copy()
    case_bit = ord("a") - ord("A")
    is_letter = (data | case_bit) - ord("a") < 26
    is_space = data == ord(" ")
    is_space |= data == ord("\n")
    data[1:-1] |= (is_space[:-2] & is_letter[1:-1] & is_letter[2:]).view(
        np.uint8
    ) * case_bit
    marks = 1 + np.flatnonzero(is_letter[:-2] & ~is_letter[1:-1] & is_space[2:])
    marks = marks[np.isin(data[marks], list(_MARKS.encode()))]
    offsets = raw.offsets + np.searchsorted(marks, raw.offsets)
    return (
        RaggedArray(np.insert(data, marks, ord(" ")), offsets)
        .to_binary()
        .view(pa.string())
    )


class _ByteArena:
    """Byte strings in a space of fixed size, which is filled in place. Entry 0 is empty."""

    def __init__(self, n_bytes: int):
        self._data = np.zeros(n_bytes, np.uint8)
        self._offsets = np.zeros(n_bytes // 8, np.int32)
        self.n_entries = 1

    def take(self, entries: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.n_entries, buffers).take(entries)

    def add(self, strings: pa.Array) -> bool:
        """Append ``strings`` if there is room for them."""
        new = RaggedArray.from_binary(strings, np.uint8)
        used = self._offsets[self.n_entries]
        data = self._data[used:]
        offsets = self._offsets[self.n_entries :]
        if len(new.values) > len(data) or len(new.offsets) > len(offsets):
            return False
        data[: len(new.values)], offsets[: len(new.offsets)] = (
            new.values,
            used + new.offsets,
        )
        self.n_entries += len(new)
        return True


class _WordMemo:
    """The ids of words met since it was last full. A hash finds an entry; its word confirms it."""

    def __init__(self):
        self._slots = np.zeros(_MEMO_SLOTS, np.int32)
        self._words = _ByteArena(MEMO_BYTES // 3)
        self._ids = _ByteArena(2 * MEMO_BYTES // 3)

    def ids_of(self, words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
        spans = RaggedArray.from_binary(words, np.uint8)
        slots = (
            hash_spans(spans.values, spans.offsets[:-1], spans.lengths) % _MEMO_SLOTS
        )
        entries = self._slots[slots]
        first_new = self._words.n_entries
        is_new = pc.not_equal(self._words.take(entries), words.view(pa.binary()))
        new = words.filter(is_new)
        new_ids = vocabulary.encode_words(new)
        ids = pc.replace_with_mask(self._ids.take(entries), is_new, new_ids)
        if self._words.add(new) and self._ids.add(new_ids):
            self._slots[slots[np.asarray(is_new)]] = first_new + np.arange(len(new))
        else:
            self._slots[:], self._words.n_entries, self._ids.n_entries = 0, 1, 1
        return ids
