"""A KD-tree for maximum inner product search over integer vectors.

Distance is the negated inner product with the query. The best corner of a node's bounding box gives
an upper bound on its scores, so nodes whose bound is below the k-th best score are pruned.
"""

from __future__ import annotations

import io
from copy import copy
from typing import NamedTuple

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max
LEAF_SIZE = 256


class TopKResults:
    """Running top-k scores and ids per query, ordered by descending score, then ascending id."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids = query_ids
        self.scores = np.full((len(query_ids), k), NO_SCORE)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    def __getitem__(self, query_slice: slice) -> TopKResults:
        """Return a view of a slice of queries. Updates to the view also modify this object."""
        view = copy(self)
        view.query_ids = self.query_ids[query_slice]
        view.scores, view.ids = self.scores[query_slice], self.ids[query_slice]
        return view

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge one row of candidates into each query's top k, excluding self-matches."""
        scores[ids == self.query_ids[query_idx, None]] = NO_SCORE
        row, column = np.nonzero(
            (scores >= self.scores[query_idx, -1:]) & (scores > NO_SCORE)
        )
        updated_idx = np.unique(query_idx[row])
        k = self.scores.shape[1]
        group_keys = np.concatenate([updated_idx.repeat(k), query_idx[row]])
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores[row, column]])
        ids = np.concatenate([self.ids[updated_idx].ravel(), ids[row, column]])
        order = np.lexsort((ids, -scores, group_keys))
        top_k_idx = order[
            group_keys[order].searchsorted(updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )


class KdTree(NamedTuple):
    """An array-backed complete binary tree where node ``n`` has children ``2n`` and ``2n + 1``.

    Node 1 is the root. ``starts`` and ``ends`` hold each node's row range, and ``lows`` and
    ``highs`` hold the minimum bounding box of those rows.
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> KdTree:
        """Split at the widest dimension's median until no leaf exceeds ``leaf_size`` (>= 2)."""
        ids, vectors = ids.copy(), vectors.copy()
        num_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
        starts = np.zeros(2 * num_leaves, int)
        ends = np.full(2 * num_leaves, len(ids))
        lows, highs = np.zeros((2, 2 * num_leaves, vectors.shape[1]), np.int64)
        for node in range(1, 2 * num_leaves):
            rows = slice(starts[node], ends[node])
            lows[node], highs[node] = vectors[rows].min(axis=0), vectors[rows].max(
                axis=0
            )
            if node < num_leaves:
                mid = (rows.stop - rows.start) // 2
                order = vectors[rows, (highs[node] - lows[node]).argmax()].argpartition(
                    mid
                )
                ids[rows], vectors[rows] = ids[rows][order], vectors[rows][order]
                starts[2 * node : 2 * node + 2] = rows.start, rows.start + mid
                ends[2 * node : 2 * node + 2] = rows.start + mid, rows.stop
        return cls(ids, vectors, starts, ends, lows, highs)

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(
            *(array.astype(np.int64) for array in np.load(io.BytesIO(data)).values())
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting the vectors to the smallest dtype that fits."""
        downcast = self.vectors.astype(
            np.min_scalar_type(-np.abs(self.vectors).max() - 1)
        )
        buffer = io.BytesIO()
        np.savez(buffer, *self._replace(vectors=downcast))
        return buffer.getvalue()

    def search(self, queries: np.ndarray, top_k: TopKResults) -> int:
        """Update ``top_k`` with matches from this tree and return the number of leaf visits.

        Uses best-first search with a frontier of nodes and upper bounds per query. Each iteration
        expands every query's best node, until that node's bound falls below the k-th best score.
        """
        max_product = float(np.abs(queries).max()) * float(np.abs(self.vectors).max())
        # float64 multiplication is much faster, and exact as long as no sum can exceed 2^53.
        dtype = float if max_product * queries.shape[1] < 2**53 else np.int64
        queries = queries.astype(dtype)
        vectors = self.vectors.astype(dtype)
        first_leaf, leaf_visits = len(self.starts) // 2, 0
        frontier = np.full((len(queries), 2 * first_leaf), NO_SCORE)
        frontier[:, 1] = self._bounds(queries, np.ones(len(queries), int))
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            can_improve = (bounds > NO_SCORE) & (bounds >= top_k.scores[active, -1])
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = NO_SCORE
            is_internal = nodes < first_leaf
            for children in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                frontier[active[is_internal], children] = self._bounds(
                    queries[active[is_internal]], children
                )
            at_leaf = active[~is_internal]
            top_k.offer(
                at_leaf,
                *self._score_leaves(queries[at_leaf], nodes[~is_internal], vectors),
            )
            leaf_visits += len(at_leaf)
        return leaf_visits

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            queries * np.where(queries > 0, self.highs[nodes], self.lows[nodes])
        ).sum(axis=1)

    def _score_leaves(
        self, queries: np.ndarray, leaves: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate ids and scores per query, using one matrix product per distinct leaf."""
        shape = (len(queries), (self.ends - self.starts)[leaves].max(initial=0))
        ids = np.zeros(shape, np.int64)
        scores = np.full(shape, NO_SCORE)
        for leaf in np.unique(leaves):
            query_idx = np.flatnonzero(leaves == leaf)
            start = self.starts[leaf]
            end = self.ends[leaf]
            ids[query_idx, : end - start] = self.ids[start:end]
            scores[query_idx, : end - start] = queries[query_idx] @ vectors[start:end].T
        return ids, scores
