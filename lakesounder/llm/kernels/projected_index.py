"""Maximum inner-product search using random projections, based on Sun et al., "SRS: Solving c-Approximate Nearest
Neighbor Queries in High Dimensional Euclidean Space with a Tiny Index" (2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller distance. Gaussian
projections are 2-stable: a squared distance after projecting to m dimensions is the true one times a chi-square
variable with m degrees of freedom. A kd-tree yields candidates in expanding rings of projected distance, and each is
verified against its original vector. The search stops once a point closer than the current k-th best would already
have been retrieved, at the given confidence level.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 512
_RING_GROWTH = 2.0
# Upper bound on the rounding error of a squared distance or inner product on the unit sphere.
_EPSILON = 1e-9
_SCORE_BATCH_SIZE = 4096


@functools.cache
def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(x: float) -> float:
        exponents = np.arange(int(x) + 200) + degrees / 2
        return sum(
            math.exp(exponent * math.log(x / 2) - x / 2 - math.lgamma(exponent + 1))
            for exponent in exponents
        )

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class _KdNode(NamedTuple):
    """The bounding box of a contiguous range of points in tree order."""

    points: slice
    low: np.ndarray
    high: np.ndarray
    children: tuple[_KdNode, ...]


class KdTree:
    """A kd-tree that splits at the median of the widest dimension. ``order`` holds point indices in leaf order."""

    def __init__(self, points: np.ndarray, leaf_points: int = _LEAF_SIZE) -> None:
        self.order = np.arange(len(points))
        self.leaves: list[_KdNode] = []
        self.root = self._split(points, 0, len(points), leaf_points)

    def _split(
        self, points: np.ndarray, start: int, end: int, leaf_points: int
    ) -> _KdNode:
        subset = points[self.order[start:end]]
        low, high = subset.min(axis=0), subset.max(axis=0)
        if end - start <= leaf_points:
            self.leaves.append(_KdNode(slice(start, end), low, high, ()))
            return self.leaves[-1]
        half = (end - start) // 2
        self.order[start:end] = self.order[start:end][
            np.argpartition(subset[:, (high - low).argmax()], half)
        ]
        halves = (start, start + half), (start + half, end)
        return _KdNode(
            slice(start, end),
            low,
            high,
            tuple(self._split(points, *span, leaf_points) for span in halves),
        )

    def leaves_near(
        self, queries: np.ndarray, sq_radii: np.ndarray, active: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each leaf's point range with the indices of the ``active`` queries near it.

        A query is near a leaf if its squared distance to the bounding box is at most its entry in ``sq_radii``.
        """
        stack = [(self.root, active)]
        while stack:
            node, active = stack.pop()
            coords = queries[active]
            active = active[
                ((coords - np.clip(coords, node.low, node.high)) ** 2).sum(axis=1)
                <= sq_radii[active]
            ]
            if len(active) and node.children:
                stack += [(child, active) for child in node.children]
            elif len(active):
                yield node.points, active


class Matches(NamedTuple):
    query: np.ndarray
    vector_id: np.ndarray
    score: np.ndarray


class ProjectedIndex:
    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, dimensions: int, seed: int
    ) -> None:
        self._radius = _stable_norms(vectors).max()
        scaled = vectors / self._radius
        extra_coord = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        projection = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, dimensions)
        )
        points = scaled @ projection[:-1] + extra_coord[:, None] * projection[-1]
        self._directions = projection[:-1]
        self._tree = KdTree(points)
        self._ids, self._vectors, self._points = (
            column[self._tree.order] for column in (ids, vectors, points)
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> Matches:
        """Return each query's approximate top-k matches by inner product, excluding vectors with the query's id."""
        quantile = chi_square_quantile(confidence, self._points.shape[1])
        norms = _stable_norms(queries)
        normed = queries / norms[:, None]
        projected = normed @ self._directions
        root = self._tree.root
        max_sq_dists = (
            np.maximum(projected - root.low, root.high - projected) ** 2
        ).sum(axis=1) + _EPSILON
        leaf_sq_diagonal = np.median(
            [((leaf.high - leaf.low) ** 2).sum() for leaf in self._tree.leaves]
        )

        top_k = _TopK(
            self._ids, self._vectors, query_ids, queries, k, norms * self._radius
        )
        inner_bounds = np.full(len(queries), -1.0)
        outer_bounds = np.maximum(leaf_sq_diagonal / 64, max_sq_dists / 1024)
        active = np.arange(len(queries))
        while len(active):
            for leaf, nearby in self._tree.leaves_near(projected, outer_bounds, active):
                points = self._points[leaf]
                query_points = projected[nearby]
                sq_dists = (
                    (query_points**2).sum(axis=1)[:, None]
                    + (points**2).sum(axis=1)
                    - 2 * query_points @ points.T
                )
                in_ring = (sq_dists > inner_bounds[nearby, None]) & (
                    sq_dists <= outer_bounds[nearby, None]
                )
                has_hits = in_ring.any(axis=1)
                self._verify(
                    top_k,
                    leaf,
                    nearby[has_hits],
                    normed[nearby[has_hits]],
                    in_ring[has_hits],
                )
            top_k.merge()
            stop_bounds = np.minimum(
                quantile * (2 - 2 * top_k.cosine_to_beat + _EPSILON), max_sq_dists
            )
            active = active[outer_bounds[active] < stop_bounds[active]]
            inner_bounds = outer_bounds
            outer_bounds = np.minimum(outer_bounds * _RING_GROWTH, stop_bounds)
        return top_k.matches

    def _verify(
        self,
        top_k: _TopK,
        leaf: slice,
        active: np.ndarray,
        normed: np.ndarray,
        in_ring: np.ndarray,
    ) -> None:
        cosines = normed / self._radius @ self._vectors[leaf].T
        query_idx, point_idx = np.nonzero(
            in_ring & (cosines >= top_k.cosine_to_beat[active, None] - _EPSILON)
        )
        top_k.offer(active[query_idx], leaf.start + point_idx)


def _stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, rescaling to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


class _TopK:
    """Tracks each query's top-k matches, breaking ties by smallest id. A score divided by its scale is a cosine."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        scales: np.ndarray,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._query_ids = query_ids
        self._queries = queries
        self._k, self._scales = k, scales
        self._offered: list[Matches] = []
        self._unmerged = 0
        self.matches = Matches(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        )
        self.cosine_to_beat = np.full(len(queries), -np.inf)

    def offer(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        non_self_pairs = np.flatnonzero(
            self._query_ids[query_idx] != self._ids[point_idx]
        )
        for batch in np.array_split(
            non_self_pairs, len(non_self_pairs) // _SCORE_BATCH_SIZE + 1
        ):
            # Row-wise sums give identical vectors identical scores, which a matrix product does not guarantee.
            scores = (
                self._queries[query_idx[batch]] * self._vectors[point_idx[batch]]
            ).sum(axis=1)
            self._offered.append(
                Matches(query_idx[batch], self._ids[point_idx[batch]], scores)
            )
        self._unmerged += len(non_self_pairs)
        if self._unmerged > self._k * len(self._queries):
            self.merge()

    def merge(self) -> None:
        query, vector_id, score = map(np.concatenate, zip(self.matches, *self._offered))
        self._offered, self._unmerged = [], 0
        order = np.lexsort((vector_id, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_idx = order[rank < self._k]
        kth_idx = order[rank == self._k - 1]
        self.matches = Matches(query[top_idx], vector_id[top_idx], score[top_idx])
        self.cosine_to_beat[query[kth_idx]] = (
            score[kth_idx] / self._scales[query[kth_idx]]
        )
