"""A cover tree for exact top-k inner product search within a score range.

An extra coordinate gives all candidates the same norm without changing their inner products with a
query (Bachrach et al., 2014). They then lie on a sphere, where a normalized inner product is the
cosine of an angle. On each level of the tree (Beygelzimer, Kakade and Langford, 2006) the centres
cover their points within that level's radius and are separated by more than that radius, and a
node's centre is also the centre of one child. A query's angle to a centre, plus and minus the
node's radius, bounds its inner products with all points in the subtree.

Nodes are visited in best-first order, for a batch of queries at a time. A query prunes a node whose
bounds fall outside its score range or below its current k-th best score. Points in the remaining
nodes are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from coppice.llm import arrays

NO_SCORE = np.iinfo(np.int64).min

# The radius shrinks by this factor per level. Distances concentrate in high dimensions, so the
# usual base of 2 would split a node into single points in one step.
_BASE = 1.2
# Scoring a few points is cheaper than computing their bounds, so small cells stay in their parent.
_MAX_LEAF_POINTS, _MIN_CHILD_POINTS = 512, 32
_CENTRES_AT_ONCE = 64
_POINTS_AT_ONCE = 128
_QUERIES_AT_ONCE = 4096
# Well above the floating-point error of any angle.
_TOLERANCE = 1e-5


class QueryBatch(NamedTuple):
    """A batch of queries, each with a row id, a label, a vector and an inclusive score range."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool


class TopKResults:
    """The running top-k results of each query, ordered by descending score, then ascending id."""

    def __init__(self, n_queries: int, size: int) -> None:
        self.scores = np.full((n_queries, size), NO_SCORE)
        self.ids = np.zeros((n_queries, size), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_scores = self.scores[query_idx, -1]
        size = self.scores.shape[1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_idx, -1])
        )
        updated = np.unique(query_idx[is_better])
        query_idx = np.append(updated.repeat(size), query_idx[is_better])
        ids = np.append(self.ids[updated], ids[is_better])
        scores = np.append(self.scores[updated], scores[is_better])
        order = np.lexsort([ids, ~scores, query_idx])
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(size)
        ]
        self.ids[updated], self.scores[updated] = ids[top_k_idx], scores[top_k_idx]


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree, with points grouped by node and nodes in breadth-first order.

    Attributes:
        norm: The maximum norm of the points.
        centres: Each node's centre vector, divided by ``norm``.
        angles: Each node's angular covering radius on the sphere.
        first_points, first_children: The start offsets of each node's points and children,
            followed by the end offset of the last node.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float
    centres: np.ndarray
    angles: np.ndarray
    first_points: np.ndarray
    first_children: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        """Build a tree from one or more integer vectors."""
        sq_norms = np.square(vectors, dtype=float).sum(axis=1)
        max_sq_norm = max(sq_norms.max(), 1)
        unit_vectors = np.column_stack(
            [vectors, np.sqrt(max_sq_norm - sq_norms)]
        ) / math.sqrt(max_sq_norm)
        # Each node is an array of point indices, centre first. The list also acts as the BFS queue.
        nodes, node_points, radii, n_children = [np.arange(len(ids))], [], [], []
        for members in nodes:
            points = unit_vectors[members]
            radii.append(math.sqrt(max(2 - 2 * (points @ points[0]).min(), 0)))
            cells, children = [members], []
            if len(members) > _MAX_LEAF_POINTS and radii[-1] > _TOLERANCE:
                level = math.ceil(math.log(radii[-1], _BASE) - 0.01) - 1
                cells = [members[cell] for cell in _build_cover(points, _BASE**level)]
                children = [cell for cell in cells if len(cell) >= _MIN_CHILD_POINTS]
                cells = [
                    members[:0],
                    *(cell for cell in cells if len(cell) < _MIN_CHILD_POINTS),
                ]
            node_points.append(np.concatenate(cells))
            n_children.append(len(children))
            nodes += children
        order = np.concatenate(node_points)
        centres = unit_vectors[[members[0] for members in nodes], :-1]
        angles = 2 * np.arcsin(np.minimum(radii, 2) / 2) + _TOLERANCE
        downcast = vectors[order].astype(
            np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        )
        offsets = arrays.counts_to_offsets(
            list(map(len, node_points))
        ), 1 + arrays.counts_to_offsets(n_children)
        return cls(
            ids[order],
            labels[order],
            downcast,
            math.sqrt(max_sq_norm),
            centres,
            angles,
            *offsets,
        )

    def search(self, queries: QueryBatch, top_k: TopKResults) -> int:
        """Update ``top_k`` from this tree and return the number of inner products computed."""
        norms = np.linalg.norm(queries.vectors.astype(float), axis=1)
        # Doubles multiply much faster, and are exact as long as no partial sum reaches 2**53.
        dtype = float if norms.max(initial=0) * self.norm < 2**52 else np.int64
        queries = queries._replace(vectors=queries.vectors.astype(dtype))
        chunks = np.array_split(
            np.arange(len(norms)), len(norms) // _QUERIES_AT_ONCE + 1
        )
        return sum(self._descend(queries, norms, chunk, top_k) for chunk in chunks)

    def _descend(
        self,
        queries: QueryBatch,
        norms: np.ndarray,
        active: np.ndarray,
        top_k: TopKResults,
    ) -> int:
        heap, n_products = [], 0

        def enqueue_nodes(nodes: range, active: np.ndarray) -> None:
            cosines = (
                self.centres[nodes]
                @ queries.vectors[active].T
                / np.maximum(norms[active], 1)
            )
            centre_angles = np.arccos(np.clip(cosines, -1, 1))
            radii = self.angles[nodes, None]
            min_angles = np.maximum(centre_angles - radii, 0)
            max_scores = norms[active] * self.norm
            upper_bounds = max_scores * (np.cos(min_angles) + _TOLERANCE)
            lower_bounds = max_scores * (
                np.cos(np.minimum(centre_angles + radii, np.pi)) - _TOLERANCE
            )
            in_range = (upper_bounds >= queries.lows[active]) & (
                lower_bounds <= queries.highs[active]
            )
            for node, mask, angles, upper_bound in zip(
                nodes, in_range, min_angles, upper_bounds
            ):
                if mask.any():
                    heapq.heappush(
                        heap,
                        (angles[mask].min(), node, active[mask], upper_bound[mask]),
                    )

        enqueue_nodes(range(1), active)
        while heap:
            _, node, active, upper_bound = heapq.heappop(heap)
            if not len(active := active[upper_bound >= top_k.scores[active, -1]]):
                continue
            start, end = self.first_points[node : node + 2]
            self._verify(queries, active, start, end, top_k)
            n_products += len(active) * int(end - start)
            if children := range(*self.first_children[node : node + 2]):
                enqueue_nodes(children, active)
        return n_products

    def _verify(
        self,
        queries: QueryBatch,
        active: np.ndarray,
        start: int,
        end: int,
        top_k: TopKResults,
    ) -> None:
        vectors = queries.vectors[active]
        highs = queries.highs[active, None].astype(vectors.dtype)
        for offset in range(start, end, _POINTS_AT_ONCE):
            points = self.vectors[offset : min(offset + _POINTS_AT_ONCE, end)]
            scores = vectors @ points.T.astype(vectors.dtype)
            lows = np.maximum(queries.lows[active], top_k.scores[active, -1]).astype(
                vectors.dtype
            )
            hits = np.flatnonzero((scores >= lows[:, None]) & (scores <= highs))
            query_idx = active[hits // len(points)]
            point_idx = offset + hits % len(points)
            valid = (
                queries.labels[query_idx] == self.labels[point_idx]
            ) == queries.same_label
            valid &= queries.ids[query_idx] != self.ids[point_idx]
            top_k.offer(
                query_idx[valid],
                self.ids[point_idx[valid]],
                scores.take(hits[valid]).astype(np.int64),
            )


def _build_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Partition unit vectors into cells of ``radius``, centre first, with centres further apart."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.zeros(len(points), int)
    uncovered = np.flatnonzero(points @ points[0] < min_cosine)
    while len(uncovered):
        candidates = uncovered[:_CENTRES_AT_ONCE]
        selected = []
        for index, cosines in enumerate(points[candidates] @ points[candidates].T):
            if (cosines[selected] < min_cosine).all():
                selected.append(index)
        cosines = points[uncovered] @ points[candidates[selected]].T
        assignments[uncovered] = candidates[selected][cosines.argmax(axis=1)]
        uncovered = uncovered[cosines.max(axis=1) < min_cosine]
    order = np.lexsort([np.arange(len(points)) != assignments, assignments])
    return np.split(order, np.flatnonzero(np.diff(assignments[order])) + 1)
