"""Exact top-k dot product search over a block-max inverted index."""

from __future__ import annotations

import numpy as np

from riskloom.llm.text import concat_ranges, run_starts

_DECIMALS = 9


class BlockMaxIndex:
    """Inverted index of sparse non-negative vectors, built from parallel arrays of vector id, term and weight.

    A block is a range of ``block_size`` consecutive vector ids. Each term's posting list is split at block
    boundaries, and each resulting segment stores its maximum weight (Ding and Suel, 2011).
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 64,
    ) -> None:
        order = np.lexsort((vector_ids, terms))
        self._vectors = vector_ids[order]
        self._weights = weights[order]
        terms = terms[order].astype(np.int64)
        self._starts = run_starts(terms << 32 | self._vectors // block_size)
        self._lengths = np.diff(self._starts, append=len(order))
        self._terms = terms[self._starts]
        self._blocks = self._vectors[self._starts] // block_size
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive dot product, breaking ties by lowest id.

        Blocks are scanned in descending order of their score upper bound, until none can reach the k-th best score.
        """
        first_segments = np.searchsorted(self._terms, terms)
        segment_counts = (
            np.searchsorted(self._terms, terms, side="right") - first_segments
        )
        segments = concat_ranges(first_segments, segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        upper_bounds = np.bincount(
            self._blocks[segments], query_weights * self._maxima[segments]
        ).round(_DECIMALS)
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[self._blocks[segments]]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        n_scanned = 0
        while n_scanned < len(block_order) and (
            len(top_ids) < k or upper_bounds[block_order[n_scanned]] >= scores[-1]
        ):
            batch_end = 4 * n_scanned + 4
            in_batch = (n_scanned <= block_ranks) & (block_ranks < batch_end)
            batch_ids, batch_scores = self._score(
                segments[in_batch], query_weights[in_batch]
            )
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            n_scanned = batch_end
        return top_ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[segments]
        postings = concat_ranges(self._starts[segments], lengths)
        ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return ids, np.bincount(
            inverse, np.repeat(query_weights, lengths) * self._weights[postings]
        ).round(_DECIMALS)
