"""Shared join helpers for corpus operators. They mitigate key skew and avoid shuffling text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from adtally.operators import sizing
from adtally.workspace import materialize

NUM_SALT_BUCKETS = 1024
KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key(*extra_columns: str) -> Column:
    """Build a key from id and content hash, so null and duplicate ids need no special handling.

    The key is never null, and rows with equal keys are duplicates. It is cast to the exact type it
    has when read from a table; otherwise a join would reshuffle rows that are already grouped.
    """
    return struct("doc_id", xxhash64(text_or_empty(), *extra_columns)).cast(KEY_TYPE)


def to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``key`` to avoid column name collisions."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def broadcast_if_small(df: DataFrame, *text_columns: str) -> DataFrame:
    """Materialize one side of a join, and broadcast it if its estimated size is within the limit.

    Larger inputs fall back to a shuffle join, with the same result.
    """
    df = materialize(df)
    n_bytes = df.agg(sizing.estimate_table_bytes(*text_columns)).first()[0]
    return sizing.with_join_hint(df, n_bytes <= sizing.BROADCAST_LIMIT_BYTES)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per ``join_key``, using salting to handle skew.

    The salt is a hash of ``spread_by``, and each lookup row is replicated only for the salts that
    occur with its key. ``df`` is read twice.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    replicated_df = (
        salted_df.select(join_key, "salt")
        .distinct()
        .join(materialize(lookup_df), join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")


def select_deduplicated_rows(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept``, deduplicated by row key.

    ``flags_df`` holds each row's :func:`row_key` in its ``key`` column. Only the keys of dropped or
    duplicate rows are joined to the documents.
    """
    key_counts_df = flags_df.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys_df = broadcast_if_small(
        key_counts_df.filter(~col("kept") | (col("n") > 1))
    )
    keyed_df = to_keyed_rows(docs, row_key())
    duplicate_keys_df = affected_keys_df.filter("kept")
    deduplicated_df = keyed_df.join(affected_keys_df, "key", "left_anti")
    if not duplicate_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            keyed_df.join(duplicate_keys_df, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")
