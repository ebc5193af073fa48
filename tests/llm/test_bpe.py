"""Test that chunked encoding and word caching match the reference tokenizer on the full text."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm import bpe, vocabulary
from adtally.llm.vocabulary import Vocabulary, get_tokenizer_path
from adtally.sources.tables import local_table
from tests.llm.support import make_docs, in_order, random_text

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Synthetic fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = (
    *(" The", " I", " J\u030c", "\nÉ", ". ", ",\n", "... ", "<|ENDOFTEXT|>"),
    *(
        "a",
        "aaaaaaaaaaaaaaaaaaaaaaa",
        "the",
        "ing",
        "'",
        "'re",
        "s",
        "!",
        "?!",
        "7",
        "2024",
    ),
    *(
        " ",
        " " * 40,
        "\n",
        "\t",
        "\v",
        "\x1c",
        "\x85",
        "\xa0",
        "\0",
        "ΟΔΟΣ",
        "İ",
        "日本",
        "𝄞",
    ),
    *(
        "e",
        "\u0301",
        "\u0316" * 40,
        "\u1100",
        "\u1161",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
)
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join)


@cache
def loaded(name):
    return Tokenizer.from_file(get_tokenizer_path(name)), Vocabulary(
        get_tokenizer_path(name)
    )


def whole(name, text):
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def encode_by_tree_merge(name, text, leaf_size):
    leaves = bpe.halves(text, leaf_size)
    vocab = loaded(name)[1]
    chunks = list(map(bpe.EncodedChunk, leaves, vocab.encode_directly(leaves)))
    return bpe.merge_chunks(chunks, vocab).ids.tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=150)
@given(text=TEXTS, leaf_size=st.integers(3, 200))
def test_merged_chunks_match_full_text_encoding(name, text, leaf_size):
    assert encode_by_tree_merge(name, text, leaf_size) == whole(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "text",
    [
        "a" * 3001,
        "ab" * 999 + "a",
        "x" + " " * 2000 + "y",
        "a" + "\u0316" * 1500 + "\u0301",
    ],
    ids=["one letter", "two letters", "spaces", "combining marks"],
)
def test_merge_window_expands_for_long_repeated_sequences(name, text):
    assert encode_by_tree_merge(name, text, 300) == whole(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=50)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_word_cache_does_not_change_encoding(name, texts):
    ids = loaded(name)[1].encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in ids] == [
        whole(name, text) for text in texts
    ]


def test_word_cache_handles_collisions_and_overflow(monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_SLOTS", 7)
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 5000)
    vocab = Vocabulary(get_tokenizer_path(TOKENIZER_FILES[0]))
    for text in (random_text(100, seed, vocabulary=200) for seed in range(8)):
        assert vocab.encode(pa.array([text])).values.tolist() == whole(
            TOKENIZER_FILES[0], text
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    long_text = random_text(30_000, 1) + "<|endoftext|>" + "z" * 5000
    path = get_tokenizer_path(name)
    rows = [
        (1, None),
        (2, ""),
        (3, "It's 42°"),
        (3, "It's 42°"),
        (None, long_text[:9000]),
    ]
    rows += [(4, long_text), (4, long_text), (4, long_text[1:])]
    result = bpe.decode(bpe.encode(make_docs(spark, rows), path, leaf_size=4000), path)
    result = result.select("doc_id", "n_tokens", bpe.unpack_token_ids("ids"), "text")
    expected = [
        (doc_id, len(ids), ids, loaded(name)[0].decode(ids, skip_special_tokens=False))
        for doc_id, text in rows
        for ids in [whole(name, text)]
    ]
    assert in_order(result.collect()) == in_order(expected)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_with_unknown = np.array(
        [whole(TOKENIZER_FILES[0], "cat")[0], 999_999], "<u4"
    ).tobytes()
    encoded = local_table(spark, [(None,), (ids_with_unknown,)], "ids binary")
    texts = bpe.decode(encoded, get_tokenizer_path(TOKENIZER_FILES[0])).select("text")
    assert in_order(texts.collect()) == [("",), ("cat</w>",)]


def test_empty_input_returns_empty_output(spark):
    result = bpe.encode(make_docs(spark, []), get_tokenizer_path(TOKENIZER_FILES[0]))
    assert (result.columns, result.count()) == (["doc_id", "n_tokens", "ids"], 0)
