"""Find candidates whose scores fall within score windows, reusing work across similar anchors.

The anchors are connected in a minimum spanning tree. By the Cauchy-Schwarz inequality, a
candidate's scores for an anchor and its parent differ by at most the edge length times the
candidate's norm. Each anchor uses this to derive per-candidate score bounds from its parent, and
rescores only the candidates whose bounds overlap one of its windows. Their bounds are tightened to
the exact score, while the rest propagate to the children unchanged. The pruning never produces
false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Each edge is padded by this fraction of the largest anchor norm to absorb all rounding error.
_ROUNDING_MARGIN = 1e-9

# Dtypes from cheapest to costliest, each with the limit below which it represents integers exactly.
_EXACT_INTEGER_LIMITS = {np.float32: 2.0**24, np.float64: 2.0**53, np.int64: 2.0**63}

# Number of vector components gathered and scored per batch, sized to fit in the CPU cache.
_SLICE_COMPONENTS = 1 << 15

ScoreWindow = tuple[int, int]


def rescore_candidates(
    anchors: np.ndarray,
    candidates: np.ndarray,
    windows: Sequence[Sequence[ScoreWindow]],
    get_eligible_mask: Callable[[int], np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor, the candidates that may fall in its ``windows``, and their exact scores.

    Vectors must be integer-valued. ``get_eligible_mask`` returns a boolean mask of the candidates
    to consider for a given anchor.
    """
    norms = np.linalg.norm(candidates, axis=1)
    max_anchor_norm = np.linalg.norm(anchors, axis=1).max()
    exact_dtype = _select_exact_dtype(max_anchor_norm * norms.max())
    children, edge_lengths = build_spanning_tree(anchors.astype(float))
    anchors = anchors.astype(exact_dtype)
    candidates = candidates.astype(exact_dtype)

    stack = [(0, np.full(len(norms), -np.inf), np.full(len(norms), np.inf))]
    while stack:
        anchor, lower_bounds, upper_bounds = stack.pop()
        max_delta = (edge_lengths[anchor] + _ROUNDING_MARGIN * max_anchor_norm) * norms
        lower_bounds, upper_bounds = lower_bounds - max_delta, upper_bounds + max_delta
        overlaps = np.zeros(len(norms), bool)
        for low, high in windows[anchor]:
            if low <= high:
                overlaps |= (upper_bounds >= low) & (lower_bounds <= high)
        indices = np.flatnonzero(overlaps & get_eligible_mask(anchor))
        scores = _compute_scores(candidates, indices, anchors[anchor])
        lower_bounds[indices] = upper_bounds[indices] = scores
        stack += [(child, lower_bounds, upper_bounds) for child in children[anchor]]
        yield anchor, indices, scores


def build_spanning_tree(points: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Build a minimum spanning tree rooted at point 0 using Prim's algorithm.

    Returns each point's children and its distance to its parent. Children are sorted by descending
    subtree size, so a stack-based traversal visits the largest subtree last. This keeps the number
    of parents with pending children logarithmic, regardless of tree depth.
    """
    num_points = len(points)
    squared_norms = (points**2).sum(axis=1)
    parents = np.zeros(num_points, np.int64)
    min_distances = np.full(num_points, np.inf)
    visit_order = []
    is_unvisited = np.ones(num_points, bool)
    for _ in range(num_points):
        current = min_distances.argmin().item()
        visit_order.append(current)
        is_unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = is_unvisited & (distances < min_distances)
        parents[is_closer], min_distances[is_closer] = current, distances[is_closer]
    subtree_sizes = np.ones(num_points, np.int64)
    children = [[] for _ in range(num_points)]
    for point in reversed(visit_order[1:]):
        subtree_sizes[parents[point]] += subtree_sizes[point]
    for point in sorted(visit_order[1:], key=lambda point: -subtree_sizes[point]):
        children[parents[point]].append(point)
    return children, np.linalg.norm(points - points[parents], axis=1)


def _compute_scores(
    candidates: np.ndarray, indices: np.ndarray, anchor: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(indices), np.int64)
    step = _SLICE_COMPONENTS // (len(anchor) + 1) + 1
    for start in range(0, len(indices), step):
        scores[start : start + step] = (
            candidates.take(indices[start : start + step], 0) @ anchor
        )
    return scores


def _select_exact_dtype(max_score: float) -> type:
    """Return the cheapest dtype that represents scores up to ``max_score`` exactly.

    No partial sum of a dot product exceeds the product of the norms, so none is rounded.
    """
    for dtype, limit in _EXACT_INTEGER_LIMITS.items():
        if max_score * (1 + _ROUNDING_MARGIN) < limit:
            return dtype
    raise ValueError("scores would not fit into 64 bits; use a smaller scale")
