"""Tests that length-limited Huffman codes are optimal and token files round-trip."""

from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from adtally.llm.arrays import RaggedArray
from adtally.llm.huffman import HuffmanCode, code_lengths
from adtally.llm.token_files import read_token_files, write_token_files
from adtally.sources.tables import local_table
from tests.llm.support import in_order


def make_encoded_df(spark, rows):
    packed = [
        (doc_id, None if ids is None else bytes(np.array(ids, "<u4")), 0)
        for doc_id, ids in rows
    ]
    return local_table(spark, packed, "doc_id bigint, ids binary, file int")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).tolist()
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**length for length in candidate) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert np.dot(lengths, counts) == np.dot(valid_lengths, counts).min()


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="9 different ids"):
        code_lengths(np.ones(9, np.int64), 3)


def test_code_words_are_canonical():
    code = HuffmanCode.from_counts(
        {7: 10, 3: 5, 9: 1, 4: 1}, max_bits=8, block_tokens=2
    )
    payloads, checkpoints = code.encode(RaggedArray.of([np.array([7, 3, 4, 9])]))
    bits = "".join(map(str, np.unpackbits(payloads.values)))
    assert bits == "0 10 110 111 0000000".replace(" ", "")
    assert checkpoints.values.tolist() == [0, 3]


@pytest.mark.parametrize("max_bits", [6, 25])
def test_blocks_decode_independently_from_checkpoints(max_bits):
    code = HuffmanCode.from_counts(
        {token_id: 2**token_id for token_id in range(40)}, max_bits, block_tokens=16
    )
    ids = np.random.default_rng(0).integers(40, size=160)
    payloads, checkpoints = code.encode(RaggedArray.of([ids]))
    assert code.lengths.max() == max_bits
    for checkpoint, block in zip(checkpoints.values, ids.reshape(-1, 16), strict=True):
        decoded = code.decode(payloads.values, np.array([checkpoint]), np.array([16]))
        assert decoded.values.tolist() == block.tolist()


def test_writes_all_rows_in_doc_id_order(spark, root):
    rng = np.random.default_rng(1)
    rows = [(None, [5]), (-(2**63), [6]), (-3, None), (0, []), (2, [8, 8]), (2, [8, 8])]
    rows += [
        (doc_id, (rng.zipf(1.3, doc_id * 7) % 70_000).tolist())
        for doc_id in range(3, 120)
    ]
    rows += [(2**63 - 1, (rng.zipf(1.3, 300_000) % 70_000).tolist())]
    write_token_files(
        make_encoded_df(spark, rows[::-1]), root, end_id=1, tokens_per_file=60_000
    )
    ids_with_eos = [[*(ids or []), 1] for _, ids in rows]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    stored_rows = read_token_files(spark, root).orderBy("start").collect()
    assert len(list(Path(root).glob("*.huff"))) > 3
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_with_eos)
    ]


def test_file_sizes_are_balanced_with_long_rows_skewed_ids_and_duplicates(spark, root):
    rows = [(None, [9] * 10)] * 1000 + [(0, [n] * 10) for n in range(1000)]
    rows += [
        (doc_id, [doc_id] * (200 if doc_id <= 50 else 2)) for doc_id in range(1, 3000)
    ]
    write_token_files(make_encoded_df(spark, rows), root, tokens_per_file=2000)
    token_counts = pq.read_table(Path(root, "_manifest"))["n_tokens"].to_pylist()
    assert max(token_counts) < 3200
    stored_rows = read_token_files(spark, root).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    actual = (
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert in_order(actual) == in_order(rows)


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [4, 4, 4]), (2, [])]])
def test_empty_and_single_symbol_inputs_round_trip(spark, root, rows):
    write_token_files(make_encoded_df(spark, rows), root)
    stored_rows = read_token_files(spark, root).collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == rows


def test_rejects_existing_output_and_detects_truncated_file(spark, root):
    write_token_files(make_encoded_df(spark, [(1, [1, 2, 3])]), root)
    with pytest.raises(FileExistsError):
        write_token_files(make_encoded_df(spark, []), root)
    (file,) = Path(root).glob("*.huff")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_token_files(spark, root).collect()
