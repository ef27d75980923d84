"""Exact top-k cosine search over sparse vectors with a block-max inverted index (Ding and Suel, SIGIR 2011).

Indexed vectors are assigned IDs and partitioned into blocks. Each term's postings are stored by block, along
with the block's maximum weight. These maxima give an upper bound on the score of any vector in a block, so search
scans blocks in descending bound order and stops once no remaining block can reach the k-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mirrorline.llm.arrays import offsets_to_parent_indices, concat_ranges

# Round similarities to this many decimals so ties do not depend on floating-point summation order.
_DECIMALS = 10


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: ``terms`` (ascending within each row), positive ``weights`` and ``offsets``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of the vector at ``index``."""
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[span], self.weights[span]


class BlockMaxIndex:
    """Block-max inverted index of sparse vectors over a vocabulary of ``n_terms`` terms."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 32) -> None:
        rows = offsets_to_parent_indices(vectors.offsets)
        n_rows = len(vectors.offsets) - 1
        # Cluster vectors by their highest-weighted term to tighten the upper bounds of the other blocks.
        weight_order = np.argsort(vectors.weights, kind="stable")
        sort_keys = np.zeros((2, n_rows))
        sort_keys[:, rows[weight_order]] = (
            vectors.weights[weight_order],
            vectors.terms[weight_order],
        )
        self._rows = np.lexsort(sort_keys)
        self._block_size = block_size
        self._n_blocks = n_rows // block_size + 1

        positions = np.argsort(self._rows)[rows]
        order = np.lexsort((positions, vectors.terms))
        self._places = positions[order] % block_size
        self._weights = vectors.weights[order]
        run_keys = (
            vectors.terms[order].astype(np.int64) * self._n_blocks
            + positions[order] // block_size
        )
        runs, self._run_starts, self._run_lengths = np.unique(
            run_keys, return_index=True, return_counts=True
        )
        self._run_blocks = runs % self._n_blocks
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._term_runs = np.searchsorted(
            runs // self._n_blocks, np.arange(n_terms + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product and their scores, breaking ties by lowest row index."""
        n_runs = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = concat_ranges(self._term_runs[terms], n_runs)
        query_weights = weights.repeat(n_runs)
        upper_bounds = np.bincount(
            self._run_blocks[runs],
            query_weights * self._run_maxima[runs],
            self._n_blocks,
        )
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[self._run_blocks[runs]]

        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_read = 0
        n_candidate_blocks = np.count_nonzero(upper_bounds)
        while n_read < n_candidate_blocks:
            batch_end = min(4 * n_read + 4, n_candidate_blocks)
            batch = np.flatnonzero((n_read <= block_ranks) & (block_ranks < batch_end))
            lengths = self._run_lengths[runs[batch]]
            postings = concat_ranges(self._run_starts[runs[batch]], lengths)
            score_indices = ((block_ranks[batch] - n_read) * self._block_size).repeat(
                lengths
            ) + self._places[postings]
            batch_scores = np.bincount(
                score_indices,
                query_weights[batch].repeat(lengths) * self._weights[postings],
            ).round(_DECIMALS)
            hits = np.flatnonzero(
                batch_scores >= scores[-1] if len(scores) == k else batch_scores
            )
            rows = self._rows[
                block_order[n_read + hits // self._block_size] * self._block_size
                + hits % self._block_size
            ]
            top_rows = np.append(top_rows, rows)
            scores = np.append(scores, batch_scores[hits])
            top_indices = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[top_indices]
            scores = scores[top_indices]
            n_read = batch_end
            if len(scores) == k:
                n_candidate_blocks = min(
                    n_candidate_blocks,
                    np.count_nonzero(upper_bounds >= scores[-1] - 10.0**-_DECIMALS),
                )
        return top_rows, scores
