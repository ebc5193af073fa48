"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import string

from pyspark.sql.functions import lit

from adtally.sources.tables import local_table

DOC_SCHEMA = "doc_id bigint, text string, source string"
CLASHING_NAMES = (
    "key",
    "row",
    "kept",
    "salt",
    "size",
    "score",
    "ids",
    "position",
    "node",
    "a.b",
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(n_words, seed, vocabulary=5000):
    """Generate text from uniformly sampled synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def make_docs(spark, rows):
    """Build documents from (doc_id, text) or (doc_id, text, source), adding colliding columns."""
    return with_clashing_columns(
        local_table(spark, [(*row, "s")[:3] for row in rows], DOC_SCHEMA)
    )


def in_order(rows):
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def final_plan(df):
    """Return the final physical plan of ``df``, which must already have been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def uses_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
