"""An M-tree for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that places it on
a sphere of squared radius ``max_squared_norm``. The squared distance to an unaugmented query is
then ``|q|^2 + max_squared_norm - 2 q.x``, so its nearest neighbours have the highest scores.

Scores are exact integers. Distances are floats and are only used for conservative pruning.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_INT64_MAX = np.iinfo(np.int64).max
_MISSING_SCORE = np.iinfo(np.int64).min
# Pruning tolerance relative to the maximum distance, well above floating-point rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node with one entry per row of ``vectors``.

    In a leaf, ``links`` holds vector ids. In an internal node it holds child page ids, and every
    vector in a child's subtree lies within that entry's covering radius.
    ``parent_distances`` holds each entry's distance to this page's routing vector.
    """

    is_leaf: bool
    links: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows, clipped to the int64 range."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    max_abs = (
        np.abs(left_float).max(initial=0)
        * np.abs(right_float).max(initial=0)
        * left.shape[1]
    )
    if max_abs < 2**53:
        return (left_float @ right_float.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -_INT64_MAX, _INT64_MAX).astype(np.int64)


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int, fanout: int
) -> tuple[dict[int, Page], float]:
    """Bulk-load one or more vectors. Return the pages (0 is the root) and the max squared norm."""
    squared_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages: dict[int, Page] = {}

    def distances_to(indices: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[indices] - point, axis=1)

    def select_pivot(indices: np.ndarray) -> int:
        return indices[distances_to(indices, points[indices].mean(0)).argmin()]

    def split_at_median(indices: np.ndarray) -> list[np.ndarray]:
        """Split at the median along the axis between two distant points, even for duplicates."""
        point_a = points[indices[distances_to(indices, points[indices[0]]).argmax()]]
        point_b = points[indices[distances_to(indices, point_a).argmax()]]
        return np.array_split(
            indices[np.argsort(points[indices] @ (point_a - point_b))], 2
        )

    def add_page(indices: np.ndarray, pivot: int) -> int:
        page_id = len(pages)
        if len(indices) <= leaf_size:
            pivot_dists = distances_to(indices, points[pivot])
            pages[page_id] = Page(
                True, ids[indices], vectors[indices], 0 * pivot_dists, pivot_dists
            )
            return page_id
        groups = [indices]
        while len(groups) < fanout and len(groups[0]) > leaf_size:
            groups += split_at_median(groups.pop(0))
        pivots = np.array([select_pivot(group) for group in groups])
        radii = np.array(
            [distances_to(group, points[p]).max() for group, p in zip(groups, pivots)]
        )
        links = np.zeros(len(groups), np.int64)
        pivot_dists = distances_to(pivots, points[pivot])
        pages[page_id] = Page(False, links, vectors[pivots], radii, pivot_dists)
        links[:] = list(map(add_page, groups, pivots))
        return page_id

    add_page(np.arange(len(ids)), 0)
    return pages, float(squared_norms.max())


class Search:
    """A batched best-first top-k search, in which queries share page visits.

    Pages are visited in order of their distance lower bound, and only for the queries whose current
    top ``k`` they could improve. ``computed`` counts the inner products evaluated.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids, self.queries = query_ids, queries
        self.scores = np.full((len(queries), k), _MISSING_SCORE)
        self.ids = np.full((len(queries), k), _INT64_MAX)
        self.computed = 0

    def run(self, pages: Mapping[int, Page], max_squared_norm: float) -> "Search":
        """Search one tree and update the top-k results, excluding each query's own id."""
        norm_sums = _squared_norms(self.queries) + max_squared_norm
        # The root has no routing vector. Comparisons with NaN are false, so nothing is pruned.
        queue = [
            (0.0, 0, np.arange(len(norm_sums)), np.full(len(norm_sums), np.nan), 0.0)
        ]
        while queue:
            _, page_id, active, pivot_dists, radius = heapq.heappop(queue)
            page = pages[page_id]
            max_dists = self._reach(active, norm_sums)
            min_dists = (
                np.abs(pivot_dists[:, None] - page.parent_distances) - page.radii
            )
            pruned = (min_dists > max_dists[:, None]) | (
                pivot_dists - radius > max_dists
            )[:, None]
            query_mask = ~pruned.all(1)
            entries = np.flatnonzero(~pruned.all(0))
            active = active[query_mask]
            max_dists = max_dists[query_mask]
            scores = inner_products(self.queries[active], page.vectors[entries])
            self.computed += scores.size
            if page.is_leaf:
                self._offer(active, page.links[entries], scores)
                continue
            for entry, distance in zip(
                entries, _scores_to_distances(norm_sums[active], scores.T)
            ):
                lower_bound = np.fmax(distance - page.radii[entry], 0)
                if (in_range := lower_bound <= max_dists).any():
                    child = (
                        page.links[entry],
                        active[in_range],
                        distance[in_range],
                        page.radii[entry],
                    )
                    heapq.heappush(queue, (lower_bound[in_range].min(), *child))
        return self

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and scores, ordered by descending score per query."""
        rows, ranks = np.nonzero(self.scores != _MISSING_SCORE)
        return self.query_ids[rows], self.ids[rows, ranks], self.scores[rows, ranks]

    def _reach(self, active: np.ndarray, norm_sums: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the largest distance that can tie its k-th match."""
        max_dists = _scores_to_distances(
            norm_sums[active], self.scores[active, -1]
        ) + _TOLERANCE * np.sqrt(norm_sums[active])
        return np.where(np.isnan(max_dists), np.inf, max_dists)

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        rows, entries = np.nonzero(is_better & (ids != self.query_ids[active, None]))
        changed = active[np.unique(rows)]
        k = self.scores.shape[1]
        query_indices = np.concatenate([np.repeat(changed, k), active[rows]])
        all_scores = np.concatenate(
            [self.scores[changed].ravel(), scores[rows, entries]]
        )
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[entries]])
        order = np.lexsort((all_ids, ~all_scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = all_scores[top_k], all_ids[top_k]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(1)


def _scores_to_distances(norm_sums: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Convert scores to distances, returning NaN for missing or clipped scores."""
    is_valid = (scores > -_INT64_MAX) & (scores < _INT64_MAX)
    return np.where(is_valid, np.sqrt(np.maximum(norm_sums - 2.0 * scores, 0)), np.nan)
