"""Tests for the built-in corpus queries, run against the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from adtally.llm import queries, queries_sql, tables
from adtally.llm.vocabulary import get_tokenizer_path
from tests.llm.support import in_order


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return str(sample_tables / "sf0.01")


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return conn.execute(query).fetchall()


@pytest.mark.parametrize("name", ["exact_duplicates", "near_duplicates"])
def test_duplicate_queries_match_reference_sql(spark, data_dir, name):
    expected = run_duckdb_query(data_dir, getattr(queries_sql, name.upper()))
    assert in_order(getattr(queries, name)(spark, data_dir).collect()) == in_order(
        expected
    )


def test_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    doc_ids, texts = zip(
        *run_duckdb_query(
            data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    )
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    token_digests = [
        hashlib.sha256(np.array(ids, "<u4")).hexdigest() for ids in token_ids
    ]
    decoded = tokenizer.decode_batch(token_ids, skip_special_tokens=False)
    decoded = [hashlib.sha256(text.encode()).hexdigest() for text in decoded]
    result = queries.bpe_round_trip(spark, data_dir).collect()
    assert in_order(result) == in_order(
        zip(doc_ids, map(len, token_ids), token_digests, decoded)
    )

    ids_with_eos = [np.array([*ids, 1], "<u4") for ids in token_ids]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    result = queries.token_file_index(spark, data_dir).collect()
    assert in_order(result) == in_order(
        zip(doc_ids, offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos))
    )


def test_each_source_is_within_half_a_document_of_target(spark, data_dir):
    by_source = queries.source_mix(spark, data_dir).groupBy(
        "source", "source_size", "target"
    )
    rows = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("longest")
    ).collect()
    assert sum(row.target for row in rows) == pytest.approx(
        sum(row.source_size for row in rows)
    )
    assert all(abs(row.taken - row.target) <= row.longest / 2 for row in rows)
    first, second, third, fourth = (row.target for row in sorted(rows)[:4])
    assert (first, second, fourth) == pytest.approx((5 * third, 2 * third, 5 * third))


def test_every_page_is_archived(spark, data_dir):
    result = queries.archived_pages(spark, data_dir).select("page_id", "payload_bytes")
    expected = tables.pages(spark, data_dir).select("page_id", octet_length("html"))
    assert in_order(result.collect()) == in_order(expected.collect())


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = (
        queries.language_model_scores(spark, data_dir).filter("held_out").collect()
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_detects_held_out_toxic_documents(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(tables.read_labels(spark, data_dir), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.02
