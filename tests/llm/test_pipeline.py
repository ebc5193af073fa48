"""End-to-end tests on a synthetic corpus: each stage's output propagates to the token IDs."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adtally.llm import tables
from adtally.llm.queries import TOKENIZER
from adtally.llm.vocabulary import get_tokenizer_path
from adtally.sources.tables import local_table
from adtally.workspace import materialize
from tests.llm.support import make_docs, replace_words, in_order, random_text

CLEAN_DOCS = [
    (doc_id, random_text(100, doc_id), f"s{doc_id % 4}") for doc_id in range(120)
]
TOXIC_DOCS = [
    (doc_id, random_text(100, doc_id) + " grumbledork", "s0")
    for doc_id in range(200, 230)
]
EDGE_CASE_DOCS = [
    (300, None, None),
    (None, random_text(50, -1), None),
    (301, random_text(9000, -2), "s1"),
]
EXACT_DUPLICATES = [
    CLEAN_DOCS[5],
    (400, CLEAN_DOCS[1][1].replace(" ", "\n"), "s3"),
    (401, "", "s2"),
]
NEAR_COPIES = [
    (500, replace_words(CLEAN_DOCS[2][1], 1, 0), "s0"),
    (501, replace_words(EDGE_CASE_DOCS[2][1], 30, 0), "s0"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = make_docs(
        spark, CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS + EXACT_DUPLICATES + NEAR_COPIES
    )
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS[:25]]
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    local_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    outputs = {}
    docs = tables.read_documents(spark, data_dir)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    rows = {
        name: [row[:3] for row in output.collect()] for name, output in outputs.items()
    }
    assert in_order(rows["toxicity"]) == in_order(
        CLEAN_DOCS + EDGE_CASE_DOCS + EXACT_DUPLICATES + NEAR_COPIES
    )
    assert in_order(rows["exact_dedup"]) == in_order(
        CLEAN_DOCS + EDGE_CASE_DOCS + NEAR_COPIES
    )
    assert in_order(rows["near_dedup"]) == in_order(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert set(rows["mixing"]) < set(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert max(map(rows["mixing"].count, rows["mixing"])) == 3

    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = [
        (doc_id, position, len(token_ids), bytes(np.array(token_ids, "<u4")))
        for position, (doc_id, text, _) in enumerate(rows["mixing"])
        for token_ids in [tokenizer.encode(text, add_special_tokens=False).ids]
    ]
    assert in_order(outputs["bpe"].collect()) == in_order(expected)
    assert in_order(corpus_pipeline.run(spark, data_dir).collect()) == in_order(
        expected
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    docs = make_docs(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
    assert docs.collect() == []


def test_row_index_follows_write_order(spark):
    skewed_df = spark.range(0, 4000, numPartitions=5).filter("id > 1500 OR id % 10 = 0")
    for df in (skewed_df, materialize(skewed_df)):
        indexed_rows = tables.with_row_index(df, "number").orderBy("id").collect()
        assert [row.number for row in indexed_rows] == list(range(len(indexed_rows)))


def test_row_index_preserves_order_when_file_numbers_exceed_zero_padding(
    spark, tmp_path
):
    files = [(9, 999), (9, 1000), (10_001, 0), (99_999, 0), (100_000, 0)]
    for i, (task_id, file_index) in enumerate(files):
        pq.write_table(
            pa.table({"id": [i]}),
            tmp_path / f"part-{task_id:05}-c{file_index:03}.parquet",
        )
    indexed_df = tables.with_row_index(spark.read.parquet(str(tmp_path)), "number")
    assert in_order(indexed_df.collect()) == [(i, i) for i in range(len(files))]
