"""Pipeline that converts raw documents to token IDs in training order.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``docs``, whatever its schema. Null text is treated as
an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import bpe, tables
from adtally.llm.exact_dedup import drop_exact_duplicates
from adtally.llm.minhash import drop_near_duplicates
from adtally.llm.queries import TOKENIZER, curriculum_mix, toxicity_model
from adtally.llm.vocabulary import get_tokenizer_path
from adtally.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a text-only model trained on the labelled data in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts differing only in whitespace; keep the longest, then lowest ``doc_id``."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times per the curriculum, and sort into training order."""
    return curriculum_mix(docs).arrange(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``position`` in ``docs``, ``n_tokens`` and ``ids``.

    Token IDs use the binary format expected by :func:`adtally.llm.bpe.decode` and the token files.
    """
    indexed_docs = tables.with_row_index(docs, "position")
    return bpe.encode(
        indexed_docs, get_tokenizer_path(TOKENIZER), keep=("doc_id", "position")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
