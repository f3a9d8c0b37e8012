"""Exact cosine nearest-neighbour search over sparse vectors, using a block-max inverted index."""

from __future__ import annotations

import numpy as np

from leadlens.llm.arrays import CsrMatrix

BLOCK_ROWS = 128
# A term is common if it occurs in more than 1 in this many rows and is among the `MAX_COMMON_TERMS` most frequent.
COMMON_TERM_DIVISOR = 16
MAX_COMMON_TERMS = 512
# Approximate total number of postings and partial scores per query batch.
MAX_BATCH_WORK = 1 << 21
# Scores are rounded so that identical vectors tie regardless of floating-point summation order.
DECIMALS = 12


class BlockMaxIndex:
    """An index of L2-normalised, non-negative vectors for block-max MaxScore search.

    The short posting lists of a query's rare terms are scanned in full. The long lists of common terms are
    split into row-aligned blocks, each storing its maximum weight. These maxima plus the rare-term scores
    give an upper bound on the cosine similarity of any row in a block. A query scores the block with the
    highest bound first, then prunes blocks whose bound is below its k-th best score. The choice of common
    terms affects only performance.
    """

    def __init__(self, vectors: CsrMatrix, n_terms: int) -> None:
        self._n_blocks = max(-(-len(vectors) // BLOCK_ROWS), 1)
        doc_freq = np.bincount(vectors.columns, minlength=n_terms)
        common_terms = np.argsort(-doc_freq, kind="stable")[
            : min(
                (doc_freq * COMMON_TERM_DIVISOR > len(vectors)).sum(), MAX_COMMON_TERMS
            )
        ]
        self._n_common = len(common_terms)
        self._common_place = np.full(n_terms, -1)
        self._common_place[common_terms] = np.arange(len(common_terms))
        weights = self._common_weights(vectors, self._n_blocks * BLOCK_ROWS)
        self._blocks = weights.reshape(self._n_blocks, BLOCK_ROWS, len(common_terms))
        self._maxima = self._blocks.max(axis=1)

        rare_entries = vectors.where(self._common_place[vectors.columns] < 0)
        order = np.argsort(rare_entries.columns, kind="stable")
        offsets = np.searchsorted(rare_entries.columns[order], np.arange(n_terms + 1))
        self._postings = CsrMatrix(
            offsets,
            rare_entries.rows[order].astype(np.int32),
            rare_entries.values[order],
        )

    def _common_weights(self, vectors: CsrMatrix, n_rows: int) -> np.ndarray:
        weights = np.zeros((n_rows, self._n_common))
        positions = self._common_place[vectors.columns]
        weights[vectors.rows[positions >= 0], positions[positions >= 0]] = (
            vectors.values[positions >= 0]
        )
        return weights

    def _rare_sums(self, queries: CsrMatrix) -> np.ndarray:
        """Return the rare terms' contribution to each cosine similarity, indexed by (query, block, row)."""
        postings = self._postings.take(queries.columns)
        n_padded_rows = self._n_blocks * BLOCK_ROWS
        lengths = np.diff(postings.bounds)
        flat_indices = (
            np.repeat(queries.rows * n_padded_rows, lengths) + postings.columns
        )
        sums = np.bincount(
            flat_indices,
            np.repeat(queries.values, lengths) * postings.values,
            len(queries) * n_padded_rows,
        )
        return sums.reshape(len(queries), self._n_blocks, BLOCK_ROWS)

    def _search(self, queries: CsrMatrix, k: int) -> tuple[np.ndarray, np.ndarray]:
        rare_scores = self._rare_sums(queries)
        common_weights = self._common_weights(queries, len(queries))
        upper_bounds = (
            rare_scores.max(axis=2) + common_weights @ self._maxima.T
        ).round(DECIMALS)
        upper_bounds = np.where(upper_bounds > 0, upper_bounds + 10.0**-DECIMALS, -1)
        is_best_block = upper_bounds.argmax(axis=1)[:, None] == np.arange(
            self._n_blocks
        )
        top_rows = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        for block_mask in (is_best_block, ~is_best_block):
            for block in np.flatnonzero(
                (block_mask & (upper_bounds >= top_scores[:, -1:])).any(axis=0)
            ):
                query_ids = np.flatnonzero(
                    block_mask[:, block] & (upper_bounds[:, block] >= top_scores[:, -1])
                )
                block_scores = (
                    rare_scores[query_ids, block]
                    + common_weights[query_ids] @ self._blocks[block].T
                ).round(DECIMALS)
                meets_threshold = block_scores.max(axis=1) >= top_scores[query_ids, -1]
                query_ids = query_ids[meets_threshold]
                block_scores = block_scores[meets_threshold]
                block_rows = np.broadcast_to(
                    block * BLOCK_ROWS + np.arange(BLOCK_ROWS), block_scores.shape
                )
                candidate_rows, candidate_scores = np.hstack(
                    [top_rows[query_ids], block_rows]
                ), np.hstack([top_scores[query_ids], block_scores])
                top_k = np.lexsort((candidate_rows, -candidate_scores))[:, :k]
                top_rows[query_ids], top_scores[query_ids] = (
                    np.take_along_axis(values, top_k, 1)
                    for values in (candidate_rows, candidate_scores)
                )
        return top_rows, top_scores

    def nearest(self, queries: CsrMatrix, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `k` nearest rows and their cosine similarities, breaking ties by lowest row index.

        Rows that share no term with the query are excluded. Results are padded to `k` with row -1 and score 0.
        """
        offsets = self._postings.bounds
        query_costs = (
            queries.row_sums(offsets[queries.columns + 1] - offsets[queries.columns])
            + self._n_blocks * BLOCK_ROWS
        )
        batches = np.split(
            np.arange(len(queries)),
            np.flatnonzero(np.diff(np.cumsum(query_costs) // MAX_BATCH_WORK)) + 1,
        )
        rows, scores = zip(*[self._search(queries.take(batch), k) for batch in batches])
        return np.vstack(rows), np.vstack(scores)
