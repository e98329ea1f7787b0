"""A KD-tree for exact maximum inner product search, vectorized over a batch of queries.

Nodes split at the median of their widest dimension and store the bounding box of their points. The
box corner furthest in the query's direction gives an upper bound on the score of any point in the
box. Each query visits nodes best-first by that bound, and stops when the best remaining bound is
below its current k-th best score.
"""

import numpy as np

_MAX_EXACT_DOUBLE_INT = 2**53


def _max_abs_value(values: np.ndarray) -> int:
    return max(int(values.max(initial=1)), -int(values.min(initial=0)))


class KdTree:
    """A complete binary tree over integer points; node n has the children 2n + 1 and 2n + 2."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self._points = points
        members, boxes = [np.arange(len(points))], []
        depth = ((len(points) - 1) // max(leaf_rows, 2)).bit_length()
        self._first_leaf = 2**depth - 1
        for node in range(2 * self._first_leaf + 1):
            node_points = points[members[node]]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append((low, high))
            if node < self._first_leaf:
                middle = len(node_points) // 2
                split_dim = np.argmax(high.astype(float) - low)
                order = np.argpartition(node_points[:, split_dim], middle)
                members += np.split(members[node][order], [middle])
        self._members = members
        self._lows, self._highs = (np.array(corners) for corners in zip(*boxes))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_points: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, point indices and scores of each query's top k points.

        Ties go to the lower point index. Each query skips points that score below its entry in
        `min_scores`, as well as the point indexed by its entry in `excluded_points`.
        """
        point_count, dims = self._points.shape
        # A sort key packs a score and its tie-breaker into one number; large keys need Python ints.
        max_key = (
            _max_abs_value(self._points) * _max_abs_value(queries) * dims + 1
        ) * point_count
        dtype = float if max_key < _MAX_EXACT_DOUBLE_INT else object
        points = self._points.astype(dtype)
        queries = queries.astype(dtype) * point_count
        positive = np.maximum(queries, 0)
        negative = np.minimum(queries, 0)
        corner_scores = (
            positive @ self._highs.astype(dtype).T
            + negative @ self._lows.astype(dtype).T
        )
        bounds = corner_scores - np.array(
            [rows.min() for rows in self._members]
        ).astype(dtype)

        top_keys = np.full((len(queries), k), -np.inf, dtype)
        cutoffs = (min_scores.astype(dtype) - 1) * point_count
        frontier = np.full(bounds.shape, -np.inf, dtype)
        frontier[:, 0] = bounds[:, 0]
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] > cutoffs[active]
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = -np.inf

            is_inner = nodes < self._first_leaf
            inner_queries = active[is_inner, None]
            children = 2 * nodes[is_inner, None] + [1, 2]
            frontier[inner_queries, children] = bounds[inner_queries, children]
            for leaf in np.unique(nodes[~is_inner]):
                leaf_queries, rows = active[nodes == leaf], self._members[leaf]
                keys = queries[leaf_queries] @ points[rows].T - rows.astype(dtype)
                is_rejected = (keys <= cutoffs[leaf_queries, None]) | (
                    rows == excluded_points[leaf_queries, None]
                )
                keys[is_rejected] = -np.inf
                top_keys[leaf_queries] = np.sort(
                    np.hstack([top_keys[leaf_queries], keys])
                )[:, -k:]
                cutoffs[leaf_queries] = np.maximum(
                    cutoffs[leaf_queries], top_keys[leaf_queries, 0]
                )

        query_indices, slots = np.nonzero(top_keys > -np.inf)
        point_indices = -top_keys[query_indices, slots] % point_count
        scores = (top_keys[query_indices, slots] + point_indices) // point_count
        return query_indices, point_indices.astype(np.int64), scores.astype(np.int64)
