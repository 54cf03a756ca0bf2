"""Exact maximum inner product search within one shard of integer vectors (Ram and Gray, 2012).

For a query q, scores in a ball with centre c and radius r are bounded above by q.c + |q| r. A batch of queries
traverses the tree best-first, always visiting the node with the highest bound, and each query prunes subtrees that
cannot improve on its current k-th result. Each leaf is scored with a single matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

LEAF_POINTS = 256

# Sentinel (score, id) that ranks below every real result.
NO_RESULT = (-np.iinfo(np.int64).max, np.iinfo(np.int64).max)

# Safety margin added to bounds, relative to the size of their terms. Far larger than any rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """Ball tree with points in tree order. Node n covers `starts[n]:ends[n]`; its children are 2n + 1 and 2n + 2."""

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> BallTree:
        """Build a tree by median splits along the line between two distant points. Requires at least one point."""
        num_nodes = (2 << ((len(ids) - 1) // LEAF_POINTS).bit_length()) - 1
        order = np.arange(len(ids))
        starts = np.zeros(num_nodes, np.int64)
        ends = np.full(num_nodes, len(ids))
        centres = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        for node in range(num_nodes):
            indices = order[starts[node] : ends[node]]
            node_points = points[indices].astype(float)
            centres[node] = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centres[node], axis=1)
            radii[node] = distances.max()
            if (left := 2 * node + 1) < num_nodes:
                offsets = node_points - node_points[distances.argmax()]
                indices[:] = indices[
                    np.argsort(
                        offsets @ offsets[(offsets**2).sum(axis=1).argmax()],
                        kind="stable",
                    )
                ]
                middle = (starts[node] + ends[node]) // 2
                starts[left : left + 2], ends[left : left + 2] = (
                    starts[node],
                    middle,
                ), (middle, ends[node])
        return cls(ids[order], points[order], starts, ends, centres, radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Find each query's top k points that rank above its (score, id) in `thresholds`, excluding its own id.

        Returns rows of (query id, point id, score) and the number of query-point inner products computed.
        """
        best_scores, best_ids = (
            np.repeat(column[:, None], k, axis=1) for column in thresholds
        )
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        norm_bounds = np.linalg.norm(self.centres, axis=1) + self.radii
        padded_radii = self.radii + _BOUND_TOLERANCE * norm_bounds
        # Multiplication is much faster in float64, and exact as long as no sum exceeds 2^53.
        query_matrix = (
            float_queries if norms.max(initial=0) * norm_bounds[0] < 2**52 else queries
        )
        heap: list[tuple[float, int, np.ndarray, np.ndarray]] = []
        num_products = 0

        def enqueue(node: int, active: np.ndarray) -> None:
            bounds = (
                float_queries[active] @ self.centres[node]
                + norms[active] * padded_radii[node]
            )
            heappush(heap, (-bounds.max(initial=-np.inf), node, active, bounds))

        enqueue(0, np.arange(len(queries)))
        while heap:
            _, node, active, bounds = heappop(heap)
            if not len(active := active[bounds >= best_scores[active, -1]]):
                continue
            if 2 * node + 1 < len(self.radii):
                enqueue(2 * node + 1, active)
                enqueue(2 * node + 2, active)
                continue
            leaf = slice(self.starts[node], self.ends[node])
            scores = (
                query_matrix[active] @ self.points[leaf].T.astype(query_matrix.dtype)
            ).astype(np.int64)
            _update_top_k(
                best_scores, best_ids, active, scores, self.ids[leaf], query_ids[active]
            )
            num_products += scores.size

        query_idx, rank = np.nonzero(
            (best_scores != thresholds[0][:, None])
            | (best_ids != thresholds[1][:, None])
        )
        return (
            np.stack(
                [
                    query_ids[query_idx],
                    best_ids[query_idx, rank],
                    best_scores[query_idx, rank],
                ]
            ),
            num_products,
        )


def _update_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    active: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
    query_ids: np.ndarray,
) -> None:
    """Merge a leaf's scores into the sorted top-k results of the active queries, in place."""
    k = best_scores.shape[1]
    kth_score = best_scores[active, -1:]
    kth_id = best_ids[active, -1:]
    row_idx, point_idx = np.nonzero(
        (scores + (ids < kth_id) > kth_score) & (ids != query_ids[:, None])
    )
    changed = np.unique(active[row_idx])
    query_idx = np.append(np.repeat(changed, k), active[row_idx])
    candidate_scores = np.append(best_scores[changed], scores[row_idx, point_idx])
    candidate_ids = np.append(best_ids[changed], ids[point_idx])
    order = np.lexsort((candidate_ids, -candidate_scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)
    ]
    best_scores[changed], best_ids[changed] = (
        candidate_scores[top_k_idx],
        candidate_ids[top_k_idx],
    )
