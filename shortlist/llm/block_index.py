"""Per-task index over one segment of vectors, for top-k search with block-max pruning.

Each dimension is a term. Documents are sorted by id and split into blocks, and each block stores
the maximum and minimum weight of every term. Summed over a query's terms, these give an upper bound
on any score in the block. A query visits blocks in descending order of bound, scores each using its
forward index, and stops when the bounds fall below its kth best score.

Pruning is more effective when adjacent ids have similar vectors, but the results are the same.
"""

from typing import NamedTuple

import numpy as np

from shortlist.llm.ragged import lengths_to_offsets

NO_SCORE = np.iinfo(np.int64).min
_MAX_BLOCKS_PER_STEP = 16


class TopKResult(NamedTuple):
    """Ranked top-k scores, their ids and the number of blocks scored, with one row per query."""

    scores: np.ndarray
    ids: np.ndarray
    blocks_scored: np.ndarray

    def admit(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top k in place. `query_idx` holds each candidate's query."""
        k = self.scores.shape[1]
        rows, n_candidates = np.unique(query_idx, return_counts=True)
        scores = np.concatenate([self.scores[rows].ravel(), scores])
        ids = np.concatenate([self.ids[rows].ravel(), ids])
        order = np.lexsort(
            (ids, ~scores, np.concatenate([np.repeat(rows, k), query_idx]))
        )
        top_k_idx = order[
            lengths_to_offsets(n_candidates + k)[:-1, None] + np.arange(k)
        ]
        self.scores[rows], self.ids[rows] = scores[top_k_idx], ids[top_k_idx]


class BlockIndex:
    """Blocks of consecutive ids, each with a forward index and per-term min and max weights."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.argsort(ids, kind="stable")
        starts = np.arange(0, len(ids), block_rows)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._block_rows = block_rows
        self._highest = np.maximum.reduceat(self._vectors, starts)
        self._lowest = np.minimum.reduceat(self._vectors, starts)

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> TopKResult:
        """Return the top `k` documents per query, skipping that query's id in `exclude_ids`.

        All queries advance by a few blocks per step, so one matrix product scores a block for
        every query that visits it in that step.
        """
        n_terms = min(queries.shape[1], self._vectors.shape[1])
        queries, vectors = queries[:, :n_terms], self._vectors[:, :n_terms]
        # Doubles are much faster than Python integers, and exact if no sum can reach 2**53.
        max_abs_score = (
            n_terms
            * int(np.abs(queries).max(initial=0))
            * int(np.abs(vectors).max(initial=0))
        )
        dtype = np.float64 if max_abs_score < 2**53 else object
        queries, vectors = queries.astype(dtype), vectors.astype(dtype)
        bounds = np.maximum(queries, 0) @ self._highest[:, :n_terms].T.astype(dtype)
        bounds += np.minimum(queries, 0) @ self._lowest[:, :n_terms].T.astype(dtype)
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)

        shape = (len(queries), k)
        top_k = TopKResult(
            np.full(shape, NO_SCORE), np.zeros(shape, np.int64), np.zeros(shape[0], int)
        )

        def find_candidates(
            block: int, query_idx: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            rows = slice(block * self._block_rows, (block + 1) * self._block_rows)
            ids = self._ids[rows]
            scores = (queries[query_idx] @ vectors[rows].T).astype(np.int64)
            kth_score = top_k.scores[query_idx, -1:]
            kth_id = top_k.ids[query_idx, -1:]
            is_candidate = (scores > kth_score) | (
                (scores == kth_score) & (ids < kth_id)
            )
            if exclude_ids is not None:
                is_candidate &= ids != exclude_ids[query_idx, None]
            query_pos, doc_pos = np.divmod(np.flatnonzero(is_candidate), len(ids))
            return query_idx[query_pos], scores[query_pos, doc_pos], ids[doc_pos]

        offset = 0
        while offset < order.shape[1]:
            step = slice(offset, offset + min(offset + 1, _MAX_BLOCKS_PER_STEP))
            # A block whose bound equals the kth score may still contain a tie with a smaller id.
            should_score = bounds[:, step] >= top_k.scores[:, -1:]
            if not should_score.any():
                break
            query_idx, blocks = (
                np.nonzero(should_score)[0],
                order[:, step][should_score],
            )
            candidates = [
                find_candidates(block, query_idx[blocks == block])
                for block in np.unique(blocks)
            ]
            top_k.admit(*map(np.concatenate, zip(*candidates)))
            top_k.blocks_scored[:] += should_score.sum(axis=1)
            offset = step.stop
        return top_k
