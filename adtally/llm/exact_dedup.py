"""Exact deduplication by recipes of content-defined chunks, in built-in functions alone.

A text is cut into chunks of about a kilobyte wherever its bytes show a certain pattern. The
different chunks of the corpus are shuffled once, to prove that no two of them share an identifier.
From then on a document is its recipe, the ordered list of those identifiers: equal recipes mean
equal bytes, and no shuffled row is ever as long as a long document.
"""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    explode_outer,
    length,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from adtally.llm.joins import (
    salted_left_join,
    select_deduplicated_rows,
    row_key,
    text_or_empty,
)
from adtally.llm.words import WHITE_SPACE
from adtally.workspace import materialize

MIN_CHUNK_BYTES = 768
MAX_CHUNK_BYTES = 4096

_BOUNDARY_BYTES = 8
_DIGEST_BYTES = 32
# Maps each byte to one character, so that a pattern can look at bytes.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def group_exact_duplicates(
    docs: DataFrame, ignored: str = WHITE_SPACE, id_bytes: int = 12
) -> DataFrame:
    """Group texts that are equal once the characters ``ignored`` are deleted.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text as
    compared) for every row. The longest original text of a group is kept; ties go to the smallest
    ``doc_id``, and a null id ranks last. Null, empty and blank texts form one group. Repeated rows
    all count and share their verdict. Chunk identifiers start at ``id_bytes`` and are widened if
    that is too few.
    """
    return _mark_duplicates(docs, ignored, id_bytes).drop("key")


def drop_exact_duplicates(
    docs: DataFrame, ignored: str = WHITE_SPACE, id_bytes: int = 12
) -> DataFrame:
    """One whole row of ``docs`` for each of the :func:`exact_groups`."""
    return select_deduplicated_rows(docs, _mark_duplicates(docs, ignored, id_bytes))


def content_defined_chunks(text: Column) -> Column:
    """Cut the UTF-8 bytes of ``text`` after each boundary, within the limits on a chunk's size.

    Eight bytes are a boundary if each lies in the pseudo-random half of all byte values that goes
    with its place. An edit therefore moves only the cuts next to it. A chunk has one character per
    byte.
    """
    boundary = "".join(_boundary_byte_class(place) for place in range(_BOUNDARY_BYTES))
    fewest = MIN_CHUNK_BYTES - _BOUNDARY_BYTES
    most = MAX_CHUNK_BYTES - _BOUNDARY_BYTES
    pattern = f"(?s).{{{fewest},{most}}}?{boundary}|.{{1,{MAX_CHUNK_BYTES}}}"
    return regexp_extract_all(
        decode(text.cast("binary"), _SINGLE_BYTE_CHARSET), lit(pattern), 0
    )


def _boundary_byte_class(place: int) -> str:
    shuffled = sorted(
        range(256), key=lambda value: hashlib.sha256(bytes([place, value])).digest()
    )
    return "[" + "".join(f"\\x{value:02X}" for value in shuffled[:128]) + "]"


def _mark_duplicates(docs: DataFrame, ignored: str, id_bytes: int) -> DataFrame:
    compared = reduce(
        lambda text, char: replace(text, lit(char)), ignored, text_or_empty()
    )
    texts = docs.select(
        row_key().alias("key"),
        length(text_or_empty()).alias("n_chars"),
        compared.alias("text"),
    )
    width = _find_collision_free_width(texts, id_bytes)
    recipes = materialize(
        texts.select(
            "key",
            "n_chars",
            sha2("text", 256).alias("text_sha256"),
            transform(
                content_defined_chunks(col("text")), lambda one: _hash_chunk(one, width)
            ).alias("recipe"),
        )
    )
    rank = struct(-col("n_chars"), col("key.doc_id").isNull(), "key")
    groups = recipes.groupBy("recipe").agg(
        F.min(rank)["key"].alias("winner"), count("*").alias("group_size")
    )
    winner = coalesce("winner", "key")
    return salted_left_join(
        recipes, groups.filter("group_size > 1"), "recipe", spread_by="key"
    ).select(
        "key",
        "key.doc_id",
        winner["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (winner == col("key")).alias("kept"),
        "text_sha256",
    )


def _find_collision_free_width(texts: DataFrame, width: int) -> int:
    """A number of bytes at which no two different chunks have the same identifier."""
    different = texts.select(
        explode_outer(content_defined_chunks(col("text"))).alias("chunk")
    ).distinct()
    digests = materialize(
        different.select(_hash_chunk(col("chunk"), _DIGEST_BYTES).alias("id"))
    )
    while (
        not digests.groupBy(substring("id", 1, width))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if width >= _DIGEST_BYTES:
            raise ValueError("Two different chunks have the same SHA-256 digest")
        width *= 2
    return width


def _hash_chunk(chunk: Column, width: int) -> Column:
    return unhex(substring(sha2(chunk, 256), 1, 2 * width))
