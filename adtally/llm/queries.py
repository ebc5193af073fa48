"""Queries that run the corpus operators with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from adtally.llm import bpe, tables
from adtally.llm.exact_dedup import group_exact_duplicates
from adtally.llm.minhash import group_near_duplicates
from adtally.llm.mixing import MixPlan, plan_mix, schedule, assign_schedules_round_robin
from adtally.llm.suffix_tree import fit_suffix_tree
from adtally.llm.token_files import read_token_files, write_token_files
from adtally.llm.toxicity import ToxicityModel, fit_toxicity
from adtally.llm.vocabulary import get_tokenizer_path
from adtally.llm.warc import build_page_index, read_warc, write_warc
from adtally.workspace import new_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# (time, weight) knots for decaying, constant and ramp-up schedules, with mean weights 5, 2 and 1.
CURRICULUM = (
    ((0.0, 6.0), (0.5, 5.5), (1.0, 3.0)),
    ((0.0, 2.0), (1.0, 2.0)),
    ((0.0, 0.0), (0.5, 0.5), (1.0, 3.0)),
)


def curriculum_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the word count of ``docs``, assigning curriculum schedules round-robin."""
    return plan_mix(
        docs,
        assign_schedules_round_robin(docs, [schedule(*knots) for knots in CURRICULUM]),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out 25% for evaluation."""
    train_labels = tables.read_labels(spark, data_dir).filter(~_is_toxicity_holdout())
    return fit_toxicity(tables.read_documents(spark, data_dir), train_labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in the curriculum mix."""
    return curriculum_mix(tables.read_documents(spark, data_dir)).report()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(TOKENIZER)
    return bpe.decode(
        bpe.encode(tables.read_documents(spark, data_dir), tokenizer_path),
        tokenizer_path,
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return an index with per-document checksums."""
    output_dir = new_folder(spark, "tokens")
    encoded_docs = bpe.encode(
        tables.read_documents(spark, data_dir), get_tokenizer_path(TOKENIZER)
    )
    write_token_files(encoded_docs, output_dir, END_ID)
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return group_near_duplicates(tables.read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return an index of their response and revisit records."""
    output_dir = new_folder(spark, "warc")
    write_warc(tables.pages(spark, data_dir), output_dir)
    return build_page_index(read_warc(spark, output_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the id to keep."""
    return group_exact_duplicates(tables.read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained on 90% of the corpus."""
    docs = tables.read_documents(spark, data_dir)
    is_holdout = _assign_fold(10) == 0
    scores = (
        fit_suffix_tree(docs.filter(~is_holdout))
        .score(docs)
        .withColumn("held_out", is_holdout)
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    scores = toxicity_model(spark, data_dir).score(
        tables.read_documents(spark, data_dir)
    )
    is_holdout = _is_toxicity_holdout().alias("held_out")
    return scores.select("doc_id", is_holdout, "score", "predicted", "evidence")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(4) == 2
