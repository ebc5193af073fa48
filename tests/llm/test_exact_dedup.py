"""Tests that chunk-based exact deduplication groups documents if and only if their texts match."""

import hashlib

import pytest
from pyspark.sql.functions import col

from adtally.llm import exact_dedup
from adtally.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from adtally.operators import sizing
from tests.llm.support import make_docs, in_order, random_text, uses_python

LONG_TEXT = random_text(200_000, 0)
ROWS = [
    *[
        (1, "a b"),
        (2, " a\tb\n"),
        (3, "a\v\f\rb"),
        (None, "a   b"),
        (4, "a\xa0b"),
        (5, "A b"),
    ],
    *[
        (6, None),
        (7, ""),
        (8, " "),
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
        (None, "alone"),
    ],
    *[(10, LONG_TEXT), (11, LONG_TEXT + " "), (12, LONG_TEXT + ".")],
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    result = group_exact_duplicates(make_docs(spark, ROWS))
    assert not uses_python(result)
    rows = result.collect()
    assert in_order(row[:4] for row in rows) == in_order(
        [
            *[(1, 2, 4, False), (2, 2, 4, True), (3, 2, 4, False), (None, 2, 4, False)],
            *[(4, 4, 1, True), (5, 5, 1, True), (None, None, 1, True)],
            *[(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)],
            *[(9, 9, 2, True), (9, 9, 2, True), (9, 9, 1, True)],
            *[(10, 11, 2, False), (11, 11, 2, True), (12, 12, 1, True)],
        ]
    )
    digests = {row.doc_id: row.text_sha256 for row in rows}
    assert digests[3] == hashlib.sha256(b"ab").hexdigest()
    assert digests[6] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("broadcast_limit", [0, sizing.BROADCAST_LIMIT_BYTES])
def test_keeps_one_row_per_group_with_shuffle_or_broadcast_join(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    docs = make_docs(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [(doc_id,) for doc_id in (2, 4, 5, 8, 9, 9, None, 11, 12)]
    assert in_order(deduplicated_df.select("doc_id").collect()) == in_order(
        expected_ids
    )


def test_colliding_ids_are_widened(spark):
    docs = make_docs(spark, [(doc_id, f"text {doc_id}") for doc_id in range(2000)])
    assert group_exact_duplicates(docs, id_bytes=1).filter("group_size > 1").isEmpty()


@pytest.mark.parametrize("alphabet", ["0123456789", "一二三四五六七八九十"])
def test_chunks_cover_text_and_are_stable_after_insertion(spark, alphabet):
    text = random_text(10_000, 1).translate(str.maketrans("0123456789", alphabet))
    docs = make_docs(spark, [(1, text), (2, "inserted" + text)]).orderBy("doc_id")
    (chunks,), (shifted_chunks,) = docs.select(
        content_defined_chunks(col("text"))
    ).collect()
    assert "".join(chunks).encode("latin-1") == text.encode()
    valid_sizes = range(exact_dedup.MIN_CHUNK_BYTES, exact_dedup.MAX_CHUNK_BYTES + 1)
    assert all(len(chunk) in valid_sizes for chunk in chunks[:-1])
    assert len(chunks) > 20 and len(set(chunks) - set(shifted_chunks)) <= 3


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(make_docs(spark, [])).collect() == []
