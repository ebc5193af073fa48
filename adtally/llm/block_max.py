"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Vectors are
grouped into blocks, and each term's posting list stores its maximum weight per block. These give an
upper bound on each block's scores, so blocks are scored highest bound first and most are pruned.
"""

import numpy as np

from adtally.llm.arrays import RaggedArray, concat_ranges, run_offsets

_FIRST_WAVE_BLOCKS = 4


class BlockMaxIndex:
    """A block-max inverted index over sparse vectors.

    Vector ``i`` consists of the ``i``-th sequence of ``terms``, each with a positive weight.
    """

    def __init__(
        self,
        terms: RaggedArray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ):
        order = np.argsort(terms.values, kind="stable")
        self._vectors = terms.owners[order]
        self._weights = weights[order]
        self._block_size = block_size
        self._n_blocks = len(terms) // block_size + 1
        # A run is the postings of one term in one block.
        run_keys = terms.values[order] * self._n_blocks + self._vectors // block_size
        self._run_offsets = run_offsets(run_keys)
        run_terms, self._run_blocks = np.divmod(
            run_keys[self._run_offsets[:-1]], self._n_blocks
        )
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_offsets[:-1])
        self._term_offsets = np.searchsorted(run_terms, np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of up to ``k`` vectors with the highest positive dot products.

        Results are sorted by descending score, with ties broken by lowest vector ID.
        """
        n_runs = self._term_offsets[terms + 1] - self._term_offsets[terms]
        runs = concat_ranges(self._term_offsets[terms], n_runs)
        query_weights = weights.repeat(n_runs)
        upper_bounds = np.bincount(
            self._run_blocks[runs], query_weights * self._run_maxima[runs]
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size = _FIRST_WAVE_BLOCKS
        while len(pending_blocks):
            ids, scores = self._score_blocks(
                pending_blocks[:batch_size], runs, query_weights
            )
            top_ids = np.concatenate([top_ids, ids])
            top_scores = np.concatenate([top_scores, scores])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score_blocks(
        self, blocks: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_slots = np.full(self._n_blocks, -1)
        block_slots[blocks] = np.arange(len(blocks))
        is_selected = block_slots[self._run_blocks[runs]] >= 0
        runs = runs[is_selected]
        query_weights = query_weights[is_selected]
        n_postings = self._run_offsets[runs + 1] - self._run_offsets[runs]
        postings = concat_ranges(self._run_offsets[runs], n_postings)
        block_ids, local_offsets = np.divmod(self._vectors[postings], self._block_size)
        partial_scores = self._weights[postings] * query_weights.repeat(n_postings)
        scores = np.bincount(
            block_slots[block_ids] * self._block_size + local_offsets, partial_scores
        )
        hits = np.flatnonzero(scores)
        hit_slots, local_offsets = np.divmod(hits, self._block_size)
        return blocks[hit_slots] * self._block_size + local_offsets, scores[hits]
