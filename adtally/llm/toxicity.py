"""Toxicity classification with k-nearest neighbours (kNN) over labelled examples.

Texts are represented as TF-IDF vectors over words and word stems, and neighbours are retrieved by
exact cosine similarity from a block-max index. Toxic terms are typically a word or two among
hundreds, so similarity over all terms would mostly reflect the topic. The vocabulary is therefore
limited to terms that a likelihood-ratio test associates with the label, as in Yang and Pedersen,
"A Comparative Study on Feature Selection in Text Categorization" (1997). Votes are calibrated to
probabilities with Platt scaling, fitted on leave-one-out votes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    exp,
    log,
    size,
    struct,
    when,
    xxhash64,
)

from adtally.functions.measures import sum_columns
from adtally.llm.arrays import RaggedArray, distinct
from adtally.llm.block_max import BlockMaxIndex
from adtally.llm.joins import select_id_and_text, broadcast_if_small, text_or_empty
from adtally.llm.words import tokenize_alphanumeric, hash_spans
from adtally.llm.workers import map_batches, map_partitions, prepare_workers
from adtally.workspace import materialize

THRESHOLD = 0.3
STEM_BYTES = (4, 5, 6, 7, 8)

# Out-of-vocabulary text is modelled as one extra term that never matches and is weighted like a
# rare word. Without it, one occurrence of a term would normalise to the same vector as many.
_REST_WEIGHT = 5.0
# Non-toxic prior added to every vote, so that a few distant neighbours cannot decide the result.
_PRIOR_WEIGHT = 1.0
_NEWTON_STEPS = 50
_RIDGE = 1e-3
_PREDICTION_TYPE = "struct<vote: double, evidence: array<struct<doc_id: bigint, toxic: boolean, cosine: double>>>"


@dataclass(frozen=True)
class TermWeights:
    """Vocabulary term hashes and their inverse document frequencies (IDF)."""

    hashes: np.ndarray
    idf: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct term ids of each text and their term frequencies."""
        keys = []
        for text_indices, hashes in _extract_terms(texts):
            vocab_indices = self._index.get_indexer(hashes)
            keys.append(
                text_indices[vocab_indices >= 0] * len(self.hashes)
                + vocab_indices[vocab_indices >= 0]
            )
        keys, counts = distinct(np.concatenate(keys))
        text_indices, term_ids = np.divmod(keys, len(self.hashes))
        return (
            RaggedArray(
                term_ids, np.searchsorted(text_indices, np.arange(len(texts) + 1))
            ),
            counts,
        )

    def vectors(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return each text's term ids and L2-normalised TF-IDF weights.

        The out-of-vocabulary term contributes to the norm but is not returned.
        """
        term_ids, counts = self.counts(texts)
        weights = (1 + np.log(counts)) * self.idf[term_ids.values]
        text_indices = term_ids.owners
        weights /= np.sqrt(np.bincount(text_indices, weights**2) + _REST_WEIGHT**2)[
            text_indices
        ]
        return term_ids, RaggedArray(weights, term_ids.offsets)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


@dataclass(frozen=True)
class KnnIndex:
    """Index of labelled examples that scores a text by its ``k`` nearest neighbours."""

    terms: TermWeights
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    k: int

    def verdicts(self, texts: pa.Array, query_ids: pa.Array | None = None) -> pa.Array:
        """Return the weighted ``vote`` and nearest neighbours (``evidence``) for each text.

        If ``query_ids`` is given, an example with the same id as the query text is excluded.
        """
        neighbours, cosines = [], []
        for row, vector in enumerate(zip(*self.terms.vectors(texts), strict=True)):
            candidates, similarities = (
                self.index.nearest(*vector, self.k + 1) if len(vector[0]) else vector
            )
            if query_ids is not None:
                is_other_doc = self.doc_ids[candidates] != query_ids[row].as_py()
                candidates = candidates[is_other_doc]
                similarities = similarities[is_other_doc]
            neighbours.append(candidates[: self.k])
            cosines.append(similarities[: self.k])
        neighbours, cosines = RaggedArray.of(neighbours), np.concatenate(cosines)
        toxic = self.toxic[neighbours.values]
        weights = cosines**2
        toxic_weight, total_weight = (
            np.bincount(neighbours.owners, w, len(texts))
            for w in (weights * toxic, weights)
        )
        neighbour_structs = pa.StructArray.from_arrays(
            [self.doc_ids[neighbours.values], toxic, cosines],
            ["doc_id", "toxic", "cosine"],
        )
        evidence = pa.ListArray.from_arrays(neighbours.offsets, neighbour_structs)
        return pa.StructArray.from_arrays(
            [toxic_weight / (total_weight + _PRIOR_WEIGHT), evidence],
            ["vote", "evidence"],
        )

    def as_udf(self, spark: SparkSession) -> Callable[..., Column]:
        """Broadcast the index and return :meth:`verdicts` as an Arrow UDF."""
        prepare_workers(spark)
        broadcast_index = spark.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_TYPE)
        def predict(*columns: pa.Array) -> pa.Array:
            return broadcast_index.value.verdicts(*columns)

        return predict


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated kNN classifier. The log odds of toxicity are ``intercept + slope * vote``."""

    voters: KnnIndex
    slope: float
    intercept: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` (0 or 1) and ``evidence`` for every row.

        The score depends only on the row's full text. ``evidence`` lists each neighbour's
        ``doc_id``, ``toxic`` and ``cosine``, nearest first. A text with no vocabulary terms, such
        as a null or empty one, has no neighbours and scores the same as examples with no terms.
        """
        scored_df = self._judged(docs.select("doc_id", "text"))
        predicted = (col("score") >= threshold).cast("int").alias("predicted")
        return scored_df.select("row.doc_id", "score", predicted, "verdict.evidence")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return rows that score below ``threshold``, with all columns and without a shuffle."""
        return self._judged(docs).where(col("score") < threshold).select("row.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        prediction = self.voters.as_udf(docs.sparkSession)(text_or_empty()).alias(
            "verdict"
        )
        log_odds = self.intercept + self.slope * col("verdict.vote")
        predictions_df = docs.select(struct("*").alias("row"), prediction)
        return predictions_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    min_significance: float = 20.0,
    max_examples: int = 50_000,
    max_terms: int = 100_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a hash-based sample of at most ``max_examples`` labelled rows, indexed up to
    ``max_postings`` postings. Together with ``max_terms``, this bounds the size of the broadcast
    model. A term is selected if its G statistic is at least ``min_significance``, whichever label
    it is associated with. Document frequencies are computed over all ``docs``.

    Label rows containing a null are ignored. Identical texts are deduplicated into one example,
    which is toxic if any of its labels is. If there are no toxic examples, every score is 0.
    """
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.select(col("doc_id").cast("bigint"), col("toxic").cast("boolean"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    examples = materialize(
        texts.join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    term_weights = _compute_idf(
        _select_terms(examples, min_significance, max_terms), texts
    )
    knn_index = _index_examples(examples, term_weights, max_postings, k)
    vote = knn_index.as_udf(docs.sparkSession)("text", "doc_id")["vote"]
    vote_counts = examples.groupBy(F.round(vote, 3), "toxic").count().collect()
    return ToxicityModel(
        knn_index,
        *fit_platt_scaling(*np.array(sorted(vote_counts), float).reshape(-1, 3).T),
    )


def fit_platt_scaling(
    votes: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of label on vote and return its slope and intercept.

    Each (vote, label) pair is weighted by ``counts``. Labels are smoothed as in Platt,
    "Probabilistic Outputs for Support Vector Machines" (1999), so that perfectly separable data
    still gives a finite slope.
    """
    n_toxic = counts @ toxic
    n_clean = counts @ (1 - toxic)
    if not n_toxic:
        return 0.0, -np.inf
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones_like(votes)])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (counts * (probs - targets)) + _RIDGE * coefs
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max() / 2)
    return float(coefs[0]), float(coefs[1])


def _extract_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, term hashes) for whole words, then for each stem length."""
    words = tokenize_alphanumeric(texts)
    word_hashes = words.hashes()
    text_indices = word_hashes.owners
    starts = words.starts
    lengths = words.lengths
    yield text_indices, word_hashes.values
    for n_bytes in STEM_BYTES:
        is_longer = lengths > n_bytes
        text_indices = text_indices[is_longer]
        starts = starts[is_longer]
        lengths = lengths[is_longer]
        yield text_indices, hash_spans(
            words.data, starts, np.full_like(lengths, n_bytes)
        )


def _select_terms(
    examples: DataFrame, min_significance: float, max_terms: int
) -> np.ndarray:
    """Select terms whose label distribution differs from the overall one, using a G-test."""
    schema = "term bigint, in_toxic bigint, in_clean bigint"
    sum_exprs = sum_columns("in_toxic", "in_clean")
    weights = materialize(
        map_batches(examples, _compute_label_weights, schema)
        .groupBy("term")
        .agg(*sum_exprs)
    )
    total_toxic, total_clean = (total or 0 for total in weights.agg(*sum_exprs).first())
    toxic_share = total_toxic / max(total_toxic + total_clean, 1)
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / (share * (in_toxic + in_clean)))
        ).otherwise(0)
        for observed, share in ((in_toxic, toxic_share), (in_clean, 1 - toxic_share))
    )
    significant_terms = weights.where(g_statistic >= min_significance).orderBy(
        g_statistic.desc(), "term"
    )
    term_hashes = [row.term for row in significant_terms.limit(max_terms).collect()]
    return np.array(term_hashes, np.int64).view(np.uint64)


def _compute_label_weights(batch: pa.RecordBatch) -> list:
    """Sum each term's weight by label.

    A term's weight in an example is the bit length of its count, so no single text dominates.
    """
    text_indices, hashes = map(
        np.concatenate, zip(*_extract_terms(batch["text"]), strict=True)
    )
    term_ids, hashes = pd.factorize(hashes)
    pair_keys, counts = distinct(term_ids * len(batch) + text_indices)
    (term_ids, text_indices), (_, weights) = np.divmod(pair_keys, len(batch)), np.frexp(
        counts
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
    weights_by_label = (
        np.bincount(term_ids, weights * mask) for mask in (is_toxic, ~is_toxic)
    )
    return [hashes.view(np.int64), *weights_by_label]


def _compute_idf(hashes: np.ndarray, texts: DataFrame) -> TermWeights:
    """Compute each term's smoothed inverse document frequency over all ``texts``."""
    unweighted_terms = TermWeights(hashes, np.ones(len(hashes)))

    def count_docs_per_term(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(len(hashes), np.int64)
        for batch in batches:
            counts += np.bincount(
                unweighted_terms.counts(batch["text"])[0].values, minlength=len(hashes)
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    doc_frequencies = np.zeros(len(hashes))
    partition_counts = map_partitions(
        texts.select("text"), count_docs_per_term, "term int, n bigint"
    )
    for term_id, n_docs in partition_counts.groupBy("term").sum("n").collect():
        doc_frequencies[term_id] = n_docs
    return replace(
        unweighted_terms, idf=1 + np.log((1 + texts.count()) / (1 + doc_frequencies))
    )


def _index_examples(
    examples: DataFrame, term_weights: TermWeights, max_postings: int, k: int
) -> KnnIndex:
    """Build the kNN index, sorting examples by top-weighted term so similar ones share a block."""

    def vectorise(batch: pa.RecordBatch) -> list:
        components = term_weights.vectors(batch["text"])
        list_arrays = (
            pa.ListArray.from_arrays(part.offsets, part.values) for part in components
        )
        return [batch["doc_id"], batch["toxic"], *list_arrays]

    schema = "doc_id bigint, toxic boolean, terms array<bigint>, weights array<double>"
    sample_key = xxhash64("doc_id")
    table = (
        map_batches(examples, vectorise, schema)
        .where(size("terms") > 0)
        .withColumn("n_postings", F.sum(size("terms")).over(Window.orderBy(sample_key)))
        .where(col("n_postings") <= max_postings)
        .orderBy(
            array_max(arrays_zip("weights", "terms"))["terms"],
            sample_key,
            "terms",
            "weights",
        )
        .toArrow()
    )
    doc_ids, toxic, term_ids, weights, _ = (
        column.combine_chunks() for column in table.columns
    )
    postings = RaggedArray(term_ids.flatten().to_numpy(), term_ids.offsets.to_numpy())
    index = BlockMaxIndex(
        postings, weights.flatten().to_numpy(), len(term_weights.hashes)
    )
    return KnnIndex(
        term_weights, index, doc_ids.to_numpy(), toxic.to_numpy(zero_copy_only=False), k
    )
