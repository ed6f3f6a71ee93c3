"""A vantage-point tree (Yianilos 1993) for maximum inner product search within one shard.

The inner product is not a metric, so the problem is reduced to nearest-neighbor search (Bachrach
et al. 2014). Vectors are scaled into the unit ball and lifted onto the unit sphere with one extra
dimension, and queries are normalized and padded with 0 in that dimension. The closer a point is
to a query, the larger their original inner product.

Each node splits its points at the median distance from its vantage point. By the triangle
inequality, the gap between a query's distance to the vantage point and a subtree's distance range
is a lower bound on the query's distance to any point in that subtree. All queries in a batch
traverse the tree together, so scoring a leaf takes one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256

# Floating-point tolerances for inner products of unit vectors and for distances.
_PRODUCT_MARGIN = 1e-12
DISTANCE_MARGIN = 1e-5
# Buffered candidates are rescored exactly and pruned to the top k once they exceed this limit.
_MAX_CONTENDERS = 1 << 20


class SearchResult(NamedTuple):
    """Query and vector row indices with their scores, and the number of pairs ``compared``."""

    queries: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray
    compared: int


class _Node(NamedTuple):
    """An internal node. Each half is a child (node or leaf points) with its min and max distance."""

    vantage: np.ndarray
    halves: list[tuple[_Node | np.ndarray, float, float]]


class VantagePointTree:
    """An index of non-zero ``vectors``. Duplicates share one point, so they add no comparisons."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> None:
        row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        _, first_rows, self._point_of = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        self._vectors = vectors[first_rows].astype(float)
        self._first_rows = first_rows
        norms = np.linalg.norm(self._vectors, axis=1)
        extra_dim = np.sqrt(1 - (norms / norms.max()) ** 2)
        self._points = np.column_stack([self._vectors / norms.max(), extra_dim])
        self._root = self._build(np.arange(len(first_rows)), leaf_size)

    def search(
        self, queries: np.ndarray, count: int, relaxation: float = 1.0
    ) -> SearchResult:
        """Return the top ``count`` vectors for each non-zero query, breaking ties by lowest row.

        A subtree is pruned if ``relaxation`` times its lower bound exceeds the distance to the
        query's current k-th best result. At 1 the search is exact. Above 1, each result is at most
        ``relaxation`` times as far from the query, on the sphere, as the true result of that rank.
        """
        queries = queries.astype(float)
        unit_queries = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), [(0, 0), (0, 1)]
        )
        candidates = _TopKCandidates(queries, self._vectors, self._first_rows, count)
        query_ids = np.arange(len(queries))
        initial_leaf = np.zeros(len(queries), np.int64)

        def is_nearer_child(
            active: np.ndarray, lower_bounds: np.ndarray, side: int
        ) -> np.ndarray:
            return lower_bounds.argmin(axis=0) == side

        def is_within_radius(
            active: np.ndarray, lower_bounds: np.ndarray, side: int
        ) -> np.ndarray:
            radii = unit_distance(candidates.bar[active])
            return relaxation * (lower_bounds[side] - DISTANCE_MARGIN) <= radii

        # Search each query's own leaf first to get the initial radius for pruning the others.
        for leaf, active in _iter_leaves(
            self._root, unit_queries, query_ids, is_nearer_child
        ):
            initial_leaf[active] = leaf[0]
            candidates.offer(active, leaf, unit_queries[active] @ self._points[leaf].T)
        for leaf, active in _iter_leaves(
            self._root, unit_queries, query_ids, is_within_radius
        ):
            unscored = active[initial_leaf[active] != leaf[0]]
            candidates.offer(
                unscored, leaf, unit_queries[unscored] @ self._points[leaf].T
            )
        return SearchResult(
            *self._rows_at(*candidates.settle(), count), candidates.compared
        )

    def _build(self, point_ids: np.ndarray, leaf_size: int) -> _Node | np.ndarray:
        """Build a subtree. Its vantage point is the farthest from the parent's, so it is extremal."""
        if len(point_ids) <= leaf_size:
            return point_ids
        vantage = self._points[point_ids[-1]]
        distances = unit_distance(self._points[point_ids] @ vantage)
        children = [
            (
                self._build(point_ids[half], leaf_size),
                distances[half[0]],
                distances[half[-1]],
            )
            for half in np.array_split(np.argsort(distances, kind="stable"), 2)
        ]
        return _Node(vantage, children)

    def _rows_at(
        self,
        query_ids: np.ndarray,
        point_ids: np.ndarray,
        scores: np.ndarray,
        count: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map points back to input rows. Only a point's first ``count`` rows can reach the top k."""
        row_counts = np.bincount(self._point_of)
        result_idx = np.repeat(
            np.arange(len(point_ids)), np.minimum(row_counts, count)[point_ids]
        )
        positions = (np.cumsum(row_counts) - row_counts)[
            point_ids[result_idx]
        ] + _rank_within_runs(result_idx)
        rows = np.argsort(self._point_of, kind="stable")[positions]
        top_k = _top_k_indices(query_ids[result_idx], scores[result_idx], rows, count)
        return query_ids[result_idx[top_k]], rows[top_k], scores[result_idx[top_k]]


class _TopKCandidates:
    """Tracks each query's top-k candidates and the threshold (``bar``) a new one must reach.

    Rounding in a matrix product depends on a row's position, so it is only used to select
    candidates. They are ranked by scores summed in dimension order, which are identical across
    shards.
    """

    def __init__(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        tie_order: np.ndarray,
        count: int,
    ) -> None:
        self._queries = queries
        self._vectors = vectors
        self._tie_order = tie_order
        self._count = count
        self._pairs = []
        self._unsettled = 0
        self._highest = np.full((len(queries), count), -np.inf)
        self.bar, self.compared = self._highest[:, 0], 0

    def offer(
        self, query_ids: np.ndarray, point_ids: np.ndarray, products: np.ndarray
    ) -> None:
        merged = np.hstack([self._highest[query_ids], products])
        merged.partition(-self._count, axis=1)
        self._highest[query_ids] = merged[:, -self._count :]
        rows, columns = np.nonzero(
            products >= self.bar[query_ids, None] - _PRODUCT_MARGIN
        )
        self._pairs.append(
            (query_ids[rows], point_ids[columns], products[rows, columns])
        )
        self.compared += products.size
        self._unsettled += len(rows)
        if self._unsettled > _MAX_CONTENDERS:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune the candidates to the top k per query and return those pairs with their scores."""
        query_ids, point_ids, products = map(np.concatenate, zip(*self._pairs))
        keep = products >= self.bar[query_ids] - _PRODUCT_MARGIN
        query_ids = query_ids[keep]
        point_ids = point_ids[keep]
        products = products[keep]
        scores = np.zeros(len(query_ids))
        for query_component, vector_component in zip(self._queries.T, self._vectors.T):
            scores += query_component[query_ids] * vector_component[point_ids]
        top_k = _top_k_indices(
            query_ids, scores, self._tie_order[point_ids], self._count
        )
        self._pairs, self._unsettled = [
            (query_ids[top_k], point_ids[top_k], products[top_k])
        ], 0
        return query_ids[top_k], point_ids[top_k], scores[top_k]


def _iter_leaves(
    node: _Node | np.ndarray,
    unit_queries: np.ndarray,
    active: np.ndarray,
    should_visit: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf with the queries that reach it. ``should_visit`` runs lazily per child."""
    if not isinstance(node, _Node):
        yield node, active
        return
    distances = unit_distance(unit_queries[active] @ node.vantage)
    lower_bounds = np.stack(
        [np.maximum(low - distances, distances - high) for _, low, high in node.halves]
    )
    for side, (child, _, _) in enumerate(node.halves):
        if len(child_active := active[should_visit(active, lower_bounds, side)]):
            yield from _iter_leaves(child, unit_queries, child_active, should_visit)


def unit_distance(products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * products, 0))


def _top_k_indices(
    query_ids: np.ndarray, scores: np.ndarray, tie_order: np.ndarray, count: int
) -> np.ndarray:
    order = np.lexsort((tie_order, -scores, query_ids))
    return order[_rank_within_runs(query_ids[order]) < count]


def _rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
