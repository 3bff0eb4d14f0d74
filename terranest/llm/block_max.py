"""Exact top-k inner product search over sparse vectors with non-negative weights."""

import numpy as np

from terranest.llm.batches import find_run_starts
from terranest.runtime.arrays import concat_ranges


class BlockMaxIndex:
    """A block-max inverted index: posting lists are split every ``block_rows`` rows, with a max weight per segment.

    These maxima give an upper bound on the score of any row in a block. Blocks are scored in descending
    order of upper bound, and the rest are pruned once they cannot beat the k-th best score.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_rows: int = 64,
    ):
        order = np.lexsort((rows, terms))
        terms = terms[order]
        blocks = rows[order] // block_rows
        starts = find_run_starts(terms, blocks)
        self._block_rows = block_rows
        self._places = rows[order] % block_rows
        self._weights = weights[order]
        self._cut_terms = terms[starts]
        self._cut_blocks = blocks[starts]
        self._cut_starts = starts
        self._cut_sizes = np.diff(starts, append=len(order))
        self._cut_maxima = np.maximum.reduceat(self._weights, starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product with a query, and their scores. Lower rows win ties."""
        term_starts = np.searchsorted(self._cut_terms, terms)
        segment_counts = np.searchsorted(self._cut_terms, terms, "right") - term_starts
        segments = concat_ranges(term_starts, segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        upper_bounds = np.bincount(
            self._cut_blocks[segments], query_weights * self._cut_maxima[segments]
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[self._cut_blocks[segments]]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        num_scored = 0
        num_candidates = np.count_nonzero(upper_bounds)
        while num_scored < num_candidates:
            end = min(4 * num_scored + 4, num_candidates)
            in_batch = (block_ranks >= num_scored) & (block_ranks < end)
            sizes = self._cut_sizes[segments[in_batch]]
            postings = concat_ranges(self._cut_starts[segments[in_batch]], sizes)
            slots = (
                np.repeat(block_ranks[in_batch] - num_scored, sizes) * self._block_rows
                + self._places[postings]
            )
            batch_scores = np.bincount(
                slots,
                np.repeat(query_weights[in_batch], sizes) * self._weights[postings],
            )
            rank_offsets, row_offsets = np.divmod(
                np.flatnonzero(batch_scores), self._block_rows
            )
            rows = np.append(
                rows,
                block_order[num_scored + rank_offsets] * self._block_rows + row_offsets,
            )
            scores = np.append(scores, batch_scores[batch_scores > 0])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            num_scored = end
            if len(rows) == k:
                num_candidates = np.count_nonzero(upper_bounds >= scores[-1])
        return rows, scores
