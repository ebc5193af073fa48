"""Tests that vectorised tokenization and hashing match a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.words import tokenize_alphanumeric, shingles, hash_whitespace_tokens
from tests.llm.support import words

TEXTS = st.lists(
    st.none() | st.text("aAbÄä\0 \t\n\v\x1c\xa0𝄞", max_size=60), min_size=1
)


def assert_one_to_one(hashes, expected):
    assert [len(row) for row in hashes] == [len(row) for row in expected]
    pairs = {pair for row_pair in zip(hashes, expected) for pair in zip(*row_pair)}
    assert (
        len(pairs)
        == len({hash_ for hash_, _ in pairs})
        == len({item for _, item in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_map_one_to_one_to_hashes(texts):
    sliced = pa.array(["not part of it", *texts], pa.string())[1:]
    assert_one_to_one(
        list(hash_whitespace_tokens(sliced)), [words(text) for text in texts]
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_short_text_has_one_shingle_and_blank_text_has_none(texts, width):
    expected = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in map(words, texts)
    ]
    hashes = shingles(hash_whitespace_tokens(pa.array(texts, pa.string())), width)
    assert_one_to_one(list(hashes), expected)


def test_long_tokens_are_hashed_without_truncation():
    variants = ["x" * 50_000 + "y" + "x" * 9, "x" * 50_008 + "y" + "x", "x" * 50_010]
    assert len(set(hash_whitespace_tokens(pa.array(variants)).values)) == 3


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    raw_hashes, normalised_hashes = tokenize_alphanumeric(
        pa.array(["«ÄRGER», don't—42!", "ärger don t 42"])
    ).hashes()
    assert raw_hashes.tolist() == normalised_hashes.tolist()
