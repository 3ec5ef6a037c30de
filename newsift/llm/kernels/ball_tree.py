"""Exact maximum inner product search over integer vectors, using branch and bound on a ball tree.

For a query ``q``, the score of any vector in a ball is at most ``q . centre + |q| radius`` (Ram and
Gray, "Maximum inner-product search using cone trees", 2012).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 64
NO_SCORE = np.iinfo(np.int64).min

# Integer dot products are exact in float64 below this limit; the tolerance absorbs bound rounding.
_EXACT_BELOW = 2.0**52
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple[int, ...]


class BallTree:
    """A ball tree over the rows of an integer-valued matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.longest = np.linalg.norm(vectors, axis=1).max()
        self.balls: list[_Ball] = []
        self.root = self._grow(np.arange(len(ids)))
        self.products = 0

    def _grow(self, rows: np.ndarray) -> int:
        """Build a subtree by splitting at the median along the axis between two distant points."""
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > LEAF_SIZE:
            pivot = points[distances.argmax()]
            axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
            halves = np.array_split(rows[np.argsort(points @ axis)], 2)
            children = tuple(self._grow(half) for half in halves)
        self.balls.append(
            _Ball(
                rows,
                centre,
                distances.max() + _BOUND_TOLERANCE * self.longest,
                children,
            )
        )
        return len(self.balls) - 1

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores for each query.

        Self-matches and scores below the query's ``min_scores`` entry are excluded. Ties go to the
        smaller id, and missing results are padded with ``NO_SCORE``. Queries traverse the tree as
        a batch, visiting the ball with the highest upper bound first. A query skips any ball whose
        bound is below its current k-th best score.
        """
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), NO_SCORE)
        norms = np.linalg.norm(queries, axis=1)
        query_indices = np.arange(len(queries))
        is_exact = norms.max() * self.longest < _EXACT_BELOW
        frontier = [(0.0, self.root, query_indices, np.full(len(queries), np.inf))]
        while frontier:
            _, ball_index, active, bounds = heapq.heappop(frontier)
            cutoffs = np.maximum(min_scores[active], scores[active, -1])
            is_viable = np.maximum(bounds, NO_SCORE) >= cutoffs
            ball = self.balls[ball_index]
            active = active[is_viable]
            cutoffs = cutoffs[is_viable]
            if not len(active):
                continue
            batch = queries[active]
            for child in ball.children:
                bounds = (
                    batch @ self.balls[child].centre
                    + norms[active] * self.balls[child].radius
                )
                heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
            if ball.children:
                continue

            leaf_scores = _inner_products(batch, self.vectors[ball.rows], is_exact)
            self.products += leaf_scores.size
            is_self = query_ids[active, None] == self.ids[ball.rows]
            leaf_scores[is_self | (leaf_scores < cutoffs[:, None])] = NO_SCORE
            has_candidates = (leaf_scores > NO_SCORE).any(axis=1)
            active = active[has_candidates]
            all_scores = np.hstack([scores[active], leaf_scores[has_candidates]])
            all_ids = np.hstack(
                [ids[active], np.tile(self.ids[ball.rows], (len(active), 1))]
            )
            top_k = np.lexsort((all_ids, ~all_scores))[:, :k]
            scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
            ids[active] = np.take_along_axis(all_ids, top_k, axis=1)
        return ids, scores


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, is_exact: bool
) -> np.ndarray:
    """Compute exact inner products, clipped to fit in int64."""
    if is_exact:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return (
        (to_int(queries) @ to_int(vectors).T)
        .clip(NO_SCORE + 1, ~NO_SCORE)
        .astype(np.int64)
    )
