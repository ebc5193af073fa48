"""A word-level language model based on a probabilistic suffix tree.

See Ron, Singer and Tishby, "The Power of Amnesia" (1996). A context is the last few words before a
token. It is retained if it is frequent and its next-word distribution diverges from that of its
parent (its next shorter suffix). Each token is scored in the longest retained context, whose counts
are smoothed towards those of its suffixes.

The frequency threshold is a fixed minimum count, so the tree grows with the corpus and is stored in
tables. A token's log probability is a sum: each retained context before it contributes its log
backoff weight, plus a bonus if the token followed that context in training. The model is therefore
one weight per n-gram, sharded by n-gram hash, and scoring joins each text's n-grams to the weights.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each text.
Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log, sequence, when

from adtally.functions.measures import sum_columns
from adtally.llm.arrays import (
    RaggedArray,
    stable_argsort,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    unique_with_inverse,
    run_offsets,
)
from adtally.llm.cells import (
    CELL_TYPE,
    COUNT,
    HASH,
    REAL,
    pack,
    delta_decode,
    steps,
    unpack,
)
from adtally.llm.contexts import ROOT, NextWordCounts, BloomFilter
from adtally.llm.joins import salted_left_join, select_id_and_text, text_or_empty
from adtally.llm.word_shards import ShardEntries, ShardLayout
from adtally.llm.words import extend, hash_whitespace_tokens
from adtally.llm.workers import map_batches, map_partitions
from adtally.workspace import materialize, scratch_tables

SMOOTHING_PSEUDOCOUNT = 0.1

# Sentinel hashes for the padding before a text and for the end of a text.
_START_TOKEN = 0x6A09E667F3BCC909
_END_TOKEN = 0xFFFFFFFFFFFFFFFF
# Larger batches contain more repeated words, so less data is shuffled.
_BATCHES_PER_STEP = 4
# Bytes of text to hash and filter at a time, sized to fit in the CPU cache.
_SLICE_BYTES = 2**18
# A word or n-gram with this share of a shard's tokens is a hot key and is split across tasks.
_HOT_SHARE = 1 / 16
# Shards are processed in multiple passes, with only one pass's shuffle files on disk at a time.
_COUNTING_PASSES = 2
_WEIGHTING_PASSES = 3
_SCORING_PASSES = 4
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STATISTICS = ("n", "n_followers", "n_once", "n_twice", "log_ratio")
_SCORES = ("n_tokens", "n_known", "base_score", "score")
_SHARD_CELL_SCHEMA = f"shard int, cell {CELL_TYPE}"
_DOCUMENT_CELL_SCHEMA = f"block bigint, ids array<bigint>, cell {CELL_TYPE}"

type _Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: one row per retained context, and n-gram ``weights`` in ``weight_layout``.

    ``layout`` is the shard layout used to count the tokens. ``unknown_score`` is the log
    probability of an out-of-vocabulary word with no context.
    """

    contexts: DataFrame
    weights: DataFrame
    layout: ShardLayout
    weight_layout: ShardLayout
    sieve: Broadcast
    max_depth: int
    n_tokens: int
    unknown_score: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability of the full text of each ``doc_id``.

        Returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` and
        ``base_score`` (the unigram score). A null or empty text has only the end token. Rows with
        the same ``doc_id``, including null, are treated as one document and summed.
        """
        texts = select_id_and_text(docs)
        passes = self.weight_layout.split(_SCORING_PASSES)
        partial_scores = [
            _materialize_and_free_shuffles(self._sums(texts, shards))
            for shards in passes
        ]
        return (
            reduce(DataFrame.union, partial_scores)
            .groupBy("doc_id")
            .agg(*sum_columns(*_SCORES))
            .withColumn("train_tokens", lit(self.n_tokens).cast("bigint"))
        )

    def _sums(self, texts: DataFrame, shards: range) -> DataFrame:
        """Compute each document's partial scores from the n-grams in ``shards``.

        A text has a partial sum in nearly every shard. These stay packed until they are grouped by
        block of texts, so the row count does not grow with the number of shards.
        """
        build_requests = partial(
            _build_score_requests,
            self.sieve,
            self.weight_layout,
            shards,
            self.max_depth,
        )
        requests = map_partitions(
            texts,
            build_requests,
            f"lane int, {_DOCUMENT_CELL_SCHEMA}",
            _BATCHES_PER_STEP,
        )
        start_lane, stop_lane = self.weight_layout.lanes[
            [shards.start, shards.stop]
        ].tolist()
        weights = self.weights.select(
            explode(sequence("first", "last")).alias("lane"), "cell"
        )
        cells = (
            weights.where(col("lane").between(start_lane, stop_lane - 1))
            .unionByName(requests, allowMissingColumns=True)
            .repartitionById(stop_lane - start_lane, col("lane") - start_lane)
            .sortWithinPartitions(col("ids").isNotNull())
        )
        score_partition = partial(_score_requests, unknown_score=self.unknown_score)
        responses = map_partitions(cells, score_partition, _DOCUMENT_CELL_SCHEMA)
        responses = responses.repartition("block").sortWithinPartitions("block")
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        return map_batches(
            responses, _sum_scores_by_document, schema, _BATCHES_PER_STEP
        )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 20,
    penalty: float = 1.0,
    tokens_per_shard: int = 2**22,
) -> SuffixTreeModel:
    """Fit a model on the full ``text`` of every row in ``docs``, including duplicate rows.

    A context has up to ``max_depth`` words and must precede at least ``min_count`` tokens,
    regardless of corpus size. Its count times its Kullback-Leibler divergence from its parent must
    exceed ``penalty`` times the Bayesian information criterion penalty for its distinct next words.
    Suffixes of a retained context are also retained. If ``docs`` is empty, every token is unknown.

    A task holds each token once per context depth, including the root, and every copy counts
    towards ``tokens_per_shard``. During scoring, each weight and each token counts once.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(text_or_empty().alias("text"))
    text_lengths = map_batches(texts, _count_tokens_per_text, "n bigint")
    n_texts, n_tokens = (
        total or 0 for total in text_lengths.agg(count("n"), F.sum("n")).first()
    )
    n_entries = (max_depth + 1) * n_tokens
    count_layout = ShardLayout.even(n_entries, tokens_per_shard)
    hot_threshold = max(min_count, _HOT_SHARE * n_tokens / count_layout.n_shards)

    context_layout = ShardLayout.even(max_depth * n_tokens, tokens_per_shard)
    frequent_contexts = _materialize_and_free_shuffles(
        _find_frequent_contexts(texts, max_depth, min_count, context_layout)
    )
    hot_contexts = frequent_contexts.where(col("n") >= hot_threshold)
    words, n = _to_hash_count_arrays(hot_contexts.where("is_word"))
    hot_words = pd.Series(
        n, np.where(words == _START_TOKEN, np.uint64(_END_TOKEN), words)
    )
    with scratch_tables(docs.sparkSession) as scratch:
        counts = _count_next_words(
            texts,
            broadcast(BloomFilter.of(frequent_contexts)),
            max_depth,
            hot_words,
            count_layout,
            scratch,
        )
        candidates = _materialize_and_free_shuffles(
            _compute_context_stats(counts, hot_words, min_count, context_layout),
            scratch,
        )
        contexts = _materialize_and_free_shuffles(
            _prune_contexts(candidates.drop("holders"), max_depth, penalty)
        )

        root_vocab_size = F.sum(when(col("hash") == ROOT, col("n_followers")))
        totals = contexts.agg(root_vocab_size, F.sum(col("n_followers") + 1)).first()
        n_words, n_weights = (len(hot_words) + int(total or 0) for total in totals)
        unknown_score = float(
            np.log10(
                SMOOTHING_PSEUDOCOUNT
                / (n_tokens + SMOOTHING_PSEUDOCOUNT * (n_words + 1))
            )
        )
        hot_ngrams = hot_contexts.select("hash", "n").union(
            _find_max_order_ngrams(counts, max_depth, hot_threshold)
        )
        ngrams, n = _to_hash_count_arrays(hot_ngrams)
        hot_key_loads = np.insert(ngrams, 0, ROOT), np.insert(
            np.minimum(n, n_texts), 0, n_texts
        )
        weight_layout = ShardLayout.balanced(
            n_weights + n_tokens, tokens_per_shard, *hot_key_loads
        )
        context_shards = candidates.where(col("hash") != ROOT).select("hash", "holders")
        non_root_contexts = _materialize_and_free_shuffles(
            contexts.join(context_shards, "hash"), scratch
        )
        weights = _compute_weights(
            counts,
            non_root_contexts,
            hot_words,
            unknown_score,
            count_layout,
            weight_layout,
        )
    bloom_filter = broadcast(BloomFilter.of(contexts))
    return SuffixTreeModel(
        contexts,
        weights,
        count_layout,
        weight_layout,
        bloom_filter,
        max_depth,
        n_tokens,
        unknown_score,
    )


def _materialize_and_free_shuffles(
    df: DataFrame, store: _Store = materialize
) -> DataFrame:
    """Materialize ``df`` and have Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return store(df)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def _to_hash_count_arrays(ngrams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    hashes, n = (
        column.to_numpy() for column in ngrams.select("hash", "n").toArrow().columns
    )
    return hashes.view(np.uint64), n


def _tokens(texts: pa.Array) -> RaggedArray:
    words = hash_whitespace_tokens(texts)
    with_end_tokens = np.insert(words.values, words.offsets[1:], _END_TOKEN)
    return RaggedArray(with_end_tokens, words.offsets + np.arange(len(words) + 1))


def _tokenize_in_slices(texts: pa.Array) -> Iterator[RaggedArray]:
    """Tokenize ``texts`` in small slices, never splitting a text across slices."""
    byte_offsets = RaggedArray.from_binary(texts, np.uint8).offsets[:-1]
    for start, stop in pairwise(run_offsets(byte_offsets // _SLICE_BYTES)):
        yield _tokens(texts[start:stop])


def _count_tokens_per_text(batch: pa.RecordBatch) -> list:
    return [
        np.concatenate(
            [tokens.lengths for tokens in _tokenize_in_slices(batch["text"])]
        )
    ]


def _concat_columns(parts: Iterable[Iterable[np.ndarray]]) -> list[np.ndarray]:
    return list(map(np.concatenate, zip(*parts, strict=True)))


def _iter_context_hashes(tokens: RaggedArray, max_depth: int) -> Iterator[np.ndarray]:
    """Yield the hash of every token's context for each depth from 1 to ``max_depth``."""
    hashes = np.zeros_like(tokens.values)
    previous_tokens = tokens.values
    for _ in range(max_depth):
        previous_tokens = np.roll(previous_tokens, 1)
        previous_tokens[tokens.offsets[:-1]] = _START_TOKEN
        hashes = extend(hashes, previous_tokens)
        yield hashes


def _hash_ngrams(
    contexts: np.ndarray, depths: np.ndarray | int, words: np.ndarray
) -> np.ndarray:
    """Hash each context followed by its word, matching the next token's context hash."""
    factors = [np.ones(1, np.uint64)]
    for _ in range(np.max(depths, initial=0)):
        factors.append(extend(factors[-1], np.uint64(0)))
    return words * np.concatenate(factors)[depths] + contexts


def _sum_by_hash(hashes: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct ``hashes`` in ascending order, and each column summed by hash."""
    order = stable_argsort(hashes)
    group_starts = run_offsets(hashes[order])[:-1]
    return [
        hashes[order[group_starts]],
        *(np.add.reduceat(column[order], group_starts) for column in columns),
    ]


def _concat_cells(cells: Iterable[pa.Array], *dtypes: type) -> list[np.ndarray]:
    """Unpack ``cells`` and concatenate their columns. Return an empty list if there are none."""
    return _concat_columns(
        [column.values for column in unpack(chunk, *dtypes)]
        for chunk in cells
        if len(chunk)
    )


def _unpack_next_word_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[NextWordCounts]:
    for batch in batches:
        for counts, contexts in zip(batch["counts"], batch["contexts"], strict=True):
            yield NextWordCounts.unpack(counts.as_py(), contexts.as_py())


def _find_frequent_contexts(
    texts: DataFrame, max_depth: int, min_count: int, layout: ShardLayout
) -> DataFrame:
    """Return contexts that precede at least ``min_count`` tokens, with their exact count ``n``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            parts = (
                list(_iter_context_hashes(tokens, max_depth))
                for tokens in _tokenize_in_slices(batch["text"])
            )
            for depth, history in enumerate(_concat_columns(parts), start=1):
                hashes, n = distinct(history)
                yield layout.packed(hashes, np.full_like(n, depth == 1), n)

    def merge_shard_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        if partial_counts := _concat_cells(
            (batch["cell"] for batch in batches), HASH, COUNT, COUNT
        ):
            hashes, unigram_flags, n = _sum_by_hash(*partial_counts)
            is_frequent = n >= min_count
            yield [
                hashes[is_frequent].view(np.int64),
                unigram_flags[is_frequent] > 0,
                n[is_frequent],
            ]

    cells = map_partitions(
        texts, count_partition, _SHARD_CELL_SCHEMA, _BATCHES_PER_STEP
    )
    cells = cells.repartitionById(layout.n_shards, "shard")
    return map_partitions(
        cells, merge_shard_counts, "hash bigint, is_word boolean, n bigint"
    )


def _count_in_longest_contexts(
    words: np.ndarray, histories: list[np.ndarray], bloom_filter: BloomFilter
) -> NextWordCounts:
    """Count each word in its longest context that passes ``bloom_filter`` with all its suffixes."""
    context_ids = np.zeros(len(words), np.int64)
    indices = np.arange(len(words))
    levels = [(np.zeros(1, np.uint64), [ROOT], [0])]
    n_contexts = 1
    for depth, history in enumerate(histories, start=1):
        indices = indices.compress(bloom_filter.passes(history[indices]))
        hashes, inverse = unique_with_inverse(history[indices])
        parents = np.zeros(len(hashes), np.int64)
        parents[inverse] = context_ids[indices]
        context_ids[indices] = n_contexts + inverse
        levels.append((hashes, parents, np.full_like(parents, depth)))
        n_contexts += len(hashes)
    occurrences = ShardEntries(words, context_ids, np.ones_like(context_ids))
    return NextWordCounts.total(
        [NextWordCounts(occurrences, *map(np.concatenate, zip(*levels, strict=True)))]
    )


def _count_next_words(
    texts: DataFrame,
    bloom_filter: Broadcast,
    max_depth: int,
    hot_words: pd.Series,
    layout: ShardLayout,
    store: _Store,
) -> DataFrame:
    """Return one :class:`NextWordCounts` row per word shard, salting hot words by the previous word.

    Salted or not, a word's counts in a context and all its non-root suffixes are in the same shard.
    """

    def compute_shard_keys(words: np.ndarray, previous_words: np.ndarray) -> np.ndarray:
        return np.where(
            hot_words.index.get_indexer(words) >= 0,
            extend(words, previous_words),
            words,
        )

    def select_shard_tokens(chosen: range, tokens: RaggedArray) -> list[np.ndarray]:
        previous_words = next(_iter_context_hashes(tokens, 1))
        indices = layout.places_in(
            chosen,
            compute_shard_keys(
                tokens.values,
                previous_words * bloom_filter.value.passes(previous_words),
            ),
        )
        return [
            column[indices]
            for column in (tokens.values, *_iter_context_hashes(tokens, max_depth))
        ]

    def count_batch(chosen: range, batch: pa.RecordBatch) -> list:
        words, *histories = _concat_columns(
            select_shard_tokens(chosen, tokens)
            for tokens in _tokenize_in_slices(batch["text"])
        )
        if not len(words):
            return [[], []]
        next_words = _count_in_longest_contexts(words, histories, bloom_filter.value)
        shard_keys = compute_shard_keys(
            next_words.counts.words, next_words.newest_words()
        )
        return next_words.to_cells(layout.shards_of(shard_keys))

    def merge_shard_counts(
        first_shard: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list]:
        if next_words := NextWordCounts.total(
            NextWordCounts.from_cells(batch["cell"]) for batch in batches
        ):
            row = (
                first_shard + TaskContext.get().partitionId(),
                *next_words.with_suffixes().pack(),
            )
            yield [[value] for value in row]

    def run_counting_pass(chosen: range) -> DataFrame:
        schema = "shard int, counts binary, contexts binary"
        cells = map_batches(
            texts, partial(count_batch, chosen), _SHARD_CELL_SCHEMA, _BATCHES_PER_STEP
        )
        cells = cells.repartitionById(len(chosen), col("shard") - chosen.start)
        return _materialize_and_free_shuffles(
            map_partitions(cells, partial(merge_shard_counts, chosen.start), schema),
            store,
        )

    return reduce(
        DataFrame.union, map(run_counting_pass, layout.split(_COUNTING_PASSES))
    )


def _merge_hot_word_totals(
    counts: ShardEntries, hot_words: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's counts with global totals for hot words at the root, and their indices."""
    root_indices = np.flatnonzero(counts.contexts == ROOT)
    matches = hot_words.index.get_indexer(counts.words[root_indices])
    merged_counts = counts.values.copy()
    hot_indices = root_indices[matches >= 0]
    merged_counts[hot_indices] = hot_words.to_numpy()[matches[matches >= 0]]
    return merged_counts, hot_indices


def _compute_context_stats(
    counts: DataFrame, hot_words: pd.Series, min_count: int, context_layout: ShardLayout
) -> DataFrame:
    """Aggregate statistics for each frequent context and for the root.

    The root's ``n_followers`` excludes hot words. The ``holders`` cell lists the shards of
    ``counts`` that contain next-word counts for the context.
    """

    def compute_shard_stats(shard: int, next_words: NextWordCounts) -> list:
        (_, contexts, n), hashes = next_words.counts, next_words.hashes
        merged_counts, hot_indices = _merge_hot_word_totals(
            next_words.counts, hot_words
        )
        stats = [
            np.bincount(contexts, term).astype(COUNT)
            for term in (n, None, n == 1, n == 2)
        ]
        stats[_STATISTICS.index("n_followers")][ROOT] -= len(hot_indices)
        stats.append(
            np.bincount(
                contexts, n * np.log(n / merged_counts[next_words.parent_places()])
            )
        )
        parents = hashes[next_words.parents].view(REAL)
        return context_layout.packed(
            hashes, parents, np.full(len(hashes), shard), *stats
        )

    def compute_partial_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from map(
                compute_shard_stats,
                batch["shard"].tolist(),
                _unpack_next_word_counts([batch]),
            )

    def merge_partial_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        dtypes = HASH, REAL, *[COUNT] * 5, REAL
        if partial_stats := _concat_cells(
            (batch["cell"] for batch in batches), *dtypes
        ):
            hashes, parents, shards, *terms = partial_stats
            order = stable_argsort(hashes)
            context_shards = RaggedArray(shards[order], run_offsets(hashes[order]))
            first_indices = order[context_shards.offsets[:-1]]
            stats = [
                np.add.reduceat(term[order], context_shards.offsets[:-1])
                for term in terms
            ]
            indices = np.flatnonzero(
                (stats[0] >= min_count) | (hashes[first_indices] == ROOT)
            )
            keys = (
                column[first_indices[indices]].view(np.int64)
                for column in (hashes, parents)
            )
            yield [
                *keys,
                pack(context_shards.take(indices)),
                *(column[indices].astype(REAL) for column in stats),
            ]

    cells = map_partitions(counts, compute_partial_stats, _SHARD_CELL_SCHEMA)
    cells = cells.repartitionById(context_layout.n_shards, "shard")
    stats_schema = ", ".join(f"{name} double" for name in _STATISTICS)
    schema = f"hash bigint, parent bigint, holders {CELL_TYPE}, {stats_schema}"
    return map_partitions(cells, merge_partial_stats, schema)


def _prune_contexts(candidates: DataFrame, max_depth: int, penalty: float) -> DataFrame:
    """Apply the divergence test and estimate discounts following Ney, Essen and Kneser (1994)."""
    n, n_followers, n_once, n_twice, log_ratio = map(col, _STATISTICS)
    parents = candidates.select(col("hash").alias("parent"), n.alias("in_parent"))
    gain = log_ratio + n * (log("in_parent") - log(n))
    retained = level = materialize(
        salted_left_join(candidates, parents, "parent", spread_by="hash")
        .where((gain > penalty * n_followers * log(n) / 2) | (col("hash") == ROOT))
        .select(*candidates.columns)
    )
    for _ in range(max_depth - 1):
        level = candidates.join(
            level.select(col("parent").alias("hash")).distinct(), "hash"
        )
        retained = retained.unionByName(level)
    discount = (n_once + 1) / (n_once + 2 * n_twice + 2)
    return retained.select(
        "hash", n, n_followers, discount.alias("discount")
    ).distinct()


def _find_max_order_ngrams(
    counts: DataFrame, max_depth: int, min_count: float
) -> DataFrame:
    """Return the n-grams of order ``max_depth + 1`` that occur at least ``min_count`` times."""

    def filter_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for entries, hashes, _, depths in _unpack_next_word_counts(batches):
            mask = (entries.values >= min_count) & (
                depths[entries.contexts] == max_depth
            )
            words, contexts, n = entries.take(mask)
            yield [_hash_ngrams(hashes[contexts], max_depth, words).view(np.int64), n]

    return map_partitions(counts, filter_ngrams, "hash bigint, n bigint")


def _pack_contexts_by_shard(chosen: range, contexts: pa.RecordBatch) -> list:
    """Pack one cell per shard in ``chosen`` with the ``contexts`` that have counts in it."""
    (context_shards,) = unpack(contexts["holders"], COUNT)
    indices = np.flatnonzero(
        (context_shards.values >= chosen.start) & (context_shards.values < chosen.stop)
    )
    if not len(indices):
        return [[], []]
    indices = indices[stable_argsort(context_shards.values[indices])]
    shards = context_shards.values[indices]
    rows = context_shards.owners[indices]
    hashes, n, n_followers, discounts = (
        column.to_numpy()[rows] for column in contexts.columns[:-1]
    )
    columns = hashes.view(HASH), n.astype(COUNT), n_followers.astype(COUNT), discounts
    shard_offsets = run_offsets(shards)
    return [
        shards[shard_offsets[:-1]],
        pack(*(RaggedArray(column, shard_offsets) for column in columns)),
    ]


def _compute_weights(
    counts: DataFrame,
    contexts: DataFrame,
    hot_words: pd.Series,
    unknown_score: float,
    count_layout: ShardLayout,
    weight_layout: ShardLayout,
) -> DataFrame:
    """Join each shard of ``counts`` to its retained ``contexts`` and shard the resulting weights.

    Each cell covers lanes ``first`` through ``last``. It contains n-gram hashes, counts (for
    unigrams only) and weights.
    """

    def pack_weights(ngrams: np.ndarray, n: np.ndarray, weights: np.ndarray) -> list:
        entries = ShardEntries(ngrams, n, weights).take(stable_argsort(ngrams))
        return [*weight_layout.packed(*entries), weight_layout.deal(entries, -1)[:, 0]]

    def compute_backoff_weights(batch: pa.RecordBatch) -> list:
        hashes, n, n_followers, discounts = (
            column.to_numpy() for column in batch.columns
        )
        backoff_weights = np.log10(discounts * n_followers / n)
        return pack_weights(
            hashes.view(np.uint64), np.zeros_like(hashes), backoff_weights
        )

    def compute_bonus_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        count_batches, cells = [], []
        for batch in batches:
            count_batches.append(batch.select(["counts", "contexts"]).drop_null())
            cells.append(batch["cell"].drop_null())
        dtypes = HASH, COUNT, COUNT, REAL
        retained = _concat_cells(cells, *dtypes) or [
            np.zeros(0, dtype) for dtype in dtypes
        ]
        for next_words in _unpack_next_word_counts(count_batches):
            yield pack_weights(
                *_compute_ngram_bonuses(next_words, retained, hot_words, unknown_score)
            )

    schema = f"first int, cell {CELL_TYPE}, last int"
    weight_dfs = [
        map_batches(
            contexts.drop("holders"), compute_backoff_weights, schema, _BATCHES_PER_STEP
        )
    ]
    for shards in count_layout.split(_WEIGHTING_PASSES):
        context_cells = map_batches(
            contexts, partial(_pack_contexts_by_shard, shards), _SHARD_CELL_SCHEMA
        )
        pass_df = counts.where(col("shard").between(shards[0], shards[-1]))
        pass_df = pass_df.unionByName(context_cells, allowMissingColumns=True)
        pass_df = pass_df.repartitionById(len(shards), col("shard") - shards[0])
        weight_dfs.append(map_partitions(pass_df, compute_bonus_weights, schema))
    return reduce(DataFrame.union, map(_materialize_and_free_shuffles, weight_dfs))


def _compute_ngram_bonuses(
    next_words: NextWordCounts,
    retained: list[np.ndarray],
    hot_words: pd.Series,
    unknown_score: float,
) -> tuple[np.ndarray, ...]:
    """Return n-gram hash, unigram count and bonus per word after the root or a retained context.

    The root uses additive smoothing over all words, including the unknown word. Longer contexts use
    absolute discounting and redistribute the discounted mass by the parent's distribution. The
    bonus is the log ratio of a word's probability to its share of that backoff mass.
    """
    words, contexts, counts = next_words.counts
    hashes, n, n_followers, discounts = retained
    rows = pd.Index(hashes).get_indexer(next_words.hashes)[contexts]
    depths = next_words.depths[contexts]
    parent_indices = next_words.parent_places()
    probs = (
        _merge_hot_word_totals(next_words.counts, hot_words)[0] / SMOOTHING_PSEUDOCOUNT
        + 1
    ) * 10**unknown_score
    bonuses = np.zeros(len(words))
    for depth in range(1, depths.max() + 1):
        indices = np.flatnonzero((depths == depth) & (rows >= 0))
        discounted_counts = counts[indices] - discounts[rows[indices]]
        backoff_mass = (discounts * n_followers)[rows[indices]] * probs[
            parent_indices[indices]
        ]
        probs[indices] = (discounted_counts + backoff_mass) / n[rows[indices]]
        bonuses[indices] = np.log10(1 + discounted_counts / backoff_mass)
    indices = np.flatnonzero((depths == 0) | (rows >= 0))
    ngrams = _hash_ngrams(
        next_words.hashes[contexts[indices]], depths[indices], words[indices]
    )
    return ngrams, counts[indices] * (depths[indices] == 0), bonuses[indices]


def _iter_candidate_ngrams(
    tokens: RaggedArray,
    bloom_filter: BloomFilter,
    layout: ShardLayout,
    shards: range,
    max_depth: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram occurrences in ``shards`` that may have a weight, with their text index."""

    def filter_to_shards(
        ngrams: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = layout.places_in(shards, ngrams)
        return ngrams[indices], text_indices[indices]

    words = tokens.values
    token_to_text = tokens.owners
    text_indices = np.arange(len(tokens))
    yield filter_to_shards(np.full(len(text_indices), ROOT, np.uint64), text_indices)
    yield filter_to_shards(words, token_to_text)
    for depth, history in enumerate(_iter_context_hashes(tokens, max_depth), start=1):
        ngrams = _hash_ngrams(history, depth, words)
        indices = layout.places_in(shards, ngrams)
        is_candidate = bloom_filter.passes(history[indices])
        if depth < max_depth:
            is_candidate |= bloom_filter.passes(ngrams[indices])
        indices = indices.compress(is_candidate)
        yield ngrams[indices], token_to_text[indices]
        yield filter_to_shards(history[tokens.offsets[:-1]], text_indices)


def _build_score_requests(
    bloom_filter: Broadcast,
    layout: ShardLayout,
    shards: range,
    max_depth: int,
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[list]:
    """Yield a request (document ids and a cell) per block of texts and lane of ``shards``.

    The cell contains the distinct n-grams and, for each text, its number of distinct n-grams, their
    indices and their counts. The count of the root n-gram is the text's token count.
    """
    partition_id = TaskContext.get().partitionId()
    for block_id, block in enumerate(blocks, start=partition_id << 32):
        parts, n_tokens, n_texts = [], [], 0
        for tokens in _tokenize_in_slices(block["text"]):
            ngrams, ngram_to_text = _concat_columns(
                _iter_candidate_ngrams(
                    tokens, bloom_filter.value, layout, shards, max_depth
                )
            )
            parts.append((ngrams, n_texts + ngram_to_text))
            n_tokens.append(tokens.lengths)
            n_texts += len(tokens)
        ngrams, ngram_to_text = _concat_columns(parts)
        if not len(ngrams):
            continue
        ngrams, inverse = unique_with_inverse(ngrams)
        lanes, lengths = layout.deal([ngrams], partition_id).T
        ngrams_by_lane = RaggedArray(ngrams, lengths_to_offsets(lengths))
        n_bits = int(lengths.max()).bit_length()
        keys = ngrams_by_lane.owners * n_texts << n_bits | concat_ranges(0, lengths)
        keys, n = distinct(keys[inverse] + (ngram_to_text << n_bits))
        ngram_indices = RaggedArray(
            keys & (1 << n_bits) - 1, run_offsets(keys >> n_bits)
        )
        lane_indices, text_indices = np.divmod(
            keys[ngram_indices.offsets[:-1]] >> n_bits, n_texts
        )
        if ngrams[0] == ROOT:
            n[ngram_indices.offsets[:n_texts]] = np.concatenate(n_tokens)
        lane_offsets = run_offsets(lane_indices)
        doc_ids = pa.ListArray.from_arrays(
            lane_offsets.astype(np.int32), block["doc_id"].take(text_indices)
        )
        occurrence_columns = (
            RaggedArray(column, ngram_indices.offsets[lane_offsets])
            for column in (steps(ngram_indices).values, n)
        )
        cells = pack(
            ngrams_by_lane,
            RaggedArray(ngram_indices.lengths, lane_offsets),
            *occurrence_columns,
        )
        yield [lanes, np.full(len(lanes), block_id), doc_ids, cells]


def _load_score_terms(
    cells: list[pa.Array], unknown_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root and the n-grams in a lane's ``cells``, with the score terms of each.

    A trailing row of zeros is the default for all other n-grams.
    """
    root = np.full(1, ROOT, HASH), np.zeros(1, COUNT), np.zeros(1, REAL)
    columns = (
        _concat_columns([root, _concat_cells(cells, HASH, COUNT, REAL)])
        if cells
        else root
    )
    ngrams, counts, weights = _sum_by_hash(*columns)
    base_scores = np.where(
        ngrams == ROOT, unknown_score, np.log10(1 + counts / SMOOTHING_PSEUDOCOUNT)
    )
    terms = np.zeros((len(ngrams) + 1, len(_SCORES)))
    np.stack(
        [ngrams == ROOT, counts > 0, base_scores, base_scores + weights],
        axis=1,
        out=terms[:-1],
    )
    return ngrams, terms


def _score_requests(
    batches: Iterable[pa.RecordBatch], unknown_score: float
) -> Iterator[list]:
    """Load the lane's weights, which must come first, then yield each request's per-text scores."""
    weights, ngrams = [], None
    for batch in batches:
        if n_weights := batch["ids"].null_count:
            weights.append(batch["cell"][:n_weights])
        if not len(requests := batch[n_weights:]):
            continue
        if ngrams is None:
            ngrams, terms = _load_score_terms(weights, unknown_score)
            weights.clear()
        requested_ngrams, lengths, index_deltas, n = unpack(
            requests["cell"], HASH, COUNT, COUNT, COUNT
        )
        indices = np.searchsorted(ngrams, requested_ngrams.values, side="right") - 1
        matched_terms = terms.take(
            np.where(ngrams[indices] == requested_ngrams.values, indices, len(ngrams)),
            axis=0,
        )
        ngram_indices = delta_decode(
            RaggedArray(index_deltas.values, lengths_to_offsets(lengths.values))
        )
        contributions = matched_terms.take(
            ngram_indices.values
            + requested_ngrams.offsets[:-1].repeat(index_deltas.lengths),
            axis=0,
        )
        contributions *= n.values.astype(REAL)[:, None]
        sums = np.add.reduceat(contributions, ngram_indices.offsets[:-1]).T.copy()
        columns = (
            RaggedArray(column, lengths.offsets)
            for column in (*sums[:2].astype(COUNT), *sums[2:])
        )
        yield [requests["block"], requests["ids"], pack(*columns)]


def _sum_scores_by_document(responses: pa.RecordBatch) -> list:
    doc_ids = responses["ids"].flatten().dictionary_encode("encode")
    rows = doc_ids.indices.to_numpy()
    terms = _concat_cells([responses["cell"]], COUNT, COUNT, REAL, REAL)
    return [
        doc_ids.dictionary,
        *(np.bincount(rows, term).astype(term.dtype) for term in terms),
    ]
