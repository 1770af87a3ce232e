"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search over one shard.

Inner products don't satisfy the triangle inequality, so vectors are scaled into the unit ball and mapped onto the unit
sphere with an extra coordinate. A larger inner product then corresponds to a smaller distance to the normalized query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Rounding error tolerances for distances and cosines on the unit sphere. Candidates within tolerance are never pruned.
_DISTANCE_SLACK, _COSINE_SLACK = 1e-6, 1e-12


@dataclass(frozen=True)
class _Split:
    """An internal node that splits its points at the median distance from ``vantage``.

    Points in ``inner`` are at most ``inner_reach`` away, and points in ``outer`` are at least ``outer_start`` away.
    """

    vantage: np.ndarray
    inner_reach: float
    outer_start: float
    inner: _Split | np.ndarray
    outer: _Split | np.ndarray

    def distances(self, directions: np.ndarray) -> np.ndarray:
        return _cosine_to_euclidean(directions @ self.vantage[:-1])


class VantageTree:
    """A balanced tree whose leaves are arrays of row indices. All vectors must be nonzero."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        order = ids.argsort(kind="stable")
        self.ids = ids[order]
        self.vectors = vectors[order]
        norms = np.linalg.norm(self.vectors, axis=1)
        self.radius = norms.max()
        self.points = np.column_stack(
            [self.vectors / self.radius, np.sqrt(1 - (norms / self.radius) ** 2)]
        )
        self.root = self._grow(np.arange(len(ids)), leaf_size)

    def _grow(self, rows: np.ndarray, leaf_size: int) -> _Split | np.ndarray:
        """Build a subtree. Its vantage point is the farthest from the parent's, since peripheral points split best."""
        if len(rows) <= leaf_size:
            return rows
        vantage = self.points[rows[-1]]
        distances = _cosine_to_euclidean(self.points[rows] @ vantage)
        inner, outer = np.array_split(distances.argsort(kind="stable"), 2)
        children = self._grow(rows[inner], leaf_size), self._grow(
            rows[outer], leaf_size
        )
        return _Split(vantage, distances[inner[-1]], distances[outer[0]], *children)


class KnnSearch:
    """The top ``k`` ``ids`` and ``scores`` for each query, by descending score. Unfilled slots score ``-inf``.

    A subtree is pruned when ``relaxation`` times its distance lower bound exceeds the distance to the query's current
    ``k``-th nearest neighbor. With ``relaxation=1`` the search is exact. ``n_compared`` counts the vectors that each
    query was compared with.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        norms = np.linalg.norm(queries, axis=1)
        self._directions = queries / norms[:, None]
        self._scale = norms * tree.radius
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.n_compared = np.zeros(len(queries), np.int64)
        self._visit(tree.root, np.arange(len(queries)), at_home=True)

    def _visit(
        self, node: _Split | np.ndarray, queries: np.ndarray, at_home: bool
    ) -> None:
        """Search the subtree rooted at ``node``.

        ``at_home`` means the queries fall within this node's region. They visit the child that contains them first,
        which tightens the pruning bound for the other child.
        """
        if not len(queries):
            return
        if not isinstance(node, _Split):
            self._compare(node, queries)
            return
        distances = node.distances(self._directions[queries])
        is_inner = distances <= node.inner_reach
        children = (
            (node.inner, distances - node.inner_reach, is_inner & at_home),
            (node.outer, node.outer_start - distances, ~is_inner & at_home),
        )
        for child, _, in_child in children:
            self._visit(child, queries[in_child], at_home=True)
        for child, lower_bound, in_child in children:
            in_range = self._relaxation * (
                lower_bound - _DISTANCE_SLACK
            ) <= _cosine_to_euclidean(self._worst_cosines(queries))
            self._visit(child, queries[in_range & ~in_child], at_home=False)

    def _worst_cosines(self, queries: np.ndarray) -> np.ndarray:
        return self.scores[queries, -1] / self._scale[queries]

    def _compare(self, leaf: np.ndarray, queries: np.ndarray) -> None:
        """Score a leaf's vectors and update each query's top ``k``.

        A matrix product selects the candidates. Their scores are summed in a fixed order so identical vectors tie.
        """
        tree = self._tree
        self.n_compared[queries] += len(leaf)
        cosines = self._directions[queries] @ tree.points[leaf, :-1].T
        query_indices, rows = np.nonzero(
            cosines >= self._worst_cosines(queries)[:, None] - _COSINE_SLACK
        )
        query_indices = queries[query_indices]
        rows = leaf[rows]
        not_self_match = tree.ids[rows] != self._query_ids[query_indices]
        query_indices = query_indices[not_self_match]
        rows = rows[not_self_match]
        scores = np.zeros(len(rows))
        for query_values, row_values in zip(self._queries.T, tree.vectors.T):
            scores += query_values[query_indices] * row_values[rows]

        affected_queries = np.unique(query_indices)
        candidate_queries = np.concatenate(
            [affected_queries.repeat(self._k), query_indices]
        )
        ids = np.concatenate([self.ids[affected_queries].ravel(), tree.ids[rows]])
        scores = np.concatenate([self.scores[affected_queries].ravel(), scores])
        order = np.lexsort((ids, -scores, candidate_queries))
        top_k = order[
            candidate_queries[order].searchsorted(affected_queries)[:, None]
            + np.arange(self._k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
