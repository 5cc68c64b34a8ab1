"""R-tree over count vectors for generating candidates in set similarity search.

Each set's shingles are hashed into buckets, and the bucket counts form a point. The overlap of two sets is at most
the sum of their element-wise minima. Computing that sum against a bounding box's upper corner gives an upper bound
on the overlap with every point in the box (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.llm.shingles import Similarity, assign_hash_groups

FANOUT = 16
_MIN_DIMENSIONS, _MAX_DIMENSIONS = 16, 512


class _BoundingBoxes(NamedTuple):
    """One level of the tree. Box ``i`` encloses up to ``FANOUT`` child boxes, starting at index ``i * FANOUT``."""

    upper_corners: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray

    def parents(self) -> _BoundingBoxes:
        start_indices = np.arange(0, len(self.min_sizes), FANOUT)
        return _BoundingBoxes(
            np.maximum.reduceat(self.upper_corners, start_indices),
            np.minimum.reduceat(self.min_sizes, start_indices),
            np.maximum.reduceat(self.max_sizes, start_indices),
        )


class CountTree:
    """A bulk-loaded R-tree over non-empty shingle sets, identified by their index in the input."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: Similarity) -> None:
        self._similarity = similarity
        self._sizes = np.array([len(shingles) for shingles in sets])
        n_dims = min(max(int(self._sizes.mean()), _MIN_DIMENSIONS), _MAX_DIMENSIONS)
        counts = np.array(
            [
                np.bincount(assign_hash_groups(shingles, n_dims), minlength=n_dims)
                for shingles in sets
            ]
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self._order = _bulk_load_order(
            np.column_stack([self._sizes, counts]), np.arange(len(sets))
        )
        self._levels = [
            _BoundingBoxes(
                self._points[self._order],
                self._sizes[self._order],
                self._sizes[self._order],
            )
        ]
        while len(self._levels[0].min_sizes) > FANOUT:
            self._levels.insert(0, self._levels[0].parents())

    def candidates(self, query_index: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the sets in ``mask`` that may meet the similarity threshold with the query set."""
        boxes = np.arange(len(self._levels[0].min_sizes))
        for level, child_level in zip(self._levels, self._levels[1:], strict=False):
            children = (
                self._promising(query_index, level, boxes)[:, None] * FANOUT
                + np.arange(FANOUT)
            ).ravel()
            boxes = children[children < len(child_level.min_sizes)]
        return self._order[
            self._promising(
                query_index, self._levels[-1], boxes[mask[self._order[boxes]]]
            )
        ]

    def _promising(
        self, query_index: int, level: _BoundingBoxes, boxes: np.ndarray
    ) -> np.ndarray:
        minima_sum = np.minimum(
            level.upper_corners[boxes], self._points[query_index]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(minima_sum, level.max_sizes[boxes])
        best_case_size = np.maximum(max_overlap, level.min_sizes[boxes])
        return boxes[
            self._similarity.reached(
                max_overlap, self._sizes[query_index] + best_case_size
            )
        ]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points into compact, full boxes by recursively bisecting the widest axis at a subtree boundary."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    axis = np.ptp(points[indices], axis=0).argmax()
    ordered = indices[np.argsort(points[indices, axis], kind="stable")]
    middle = subtree_size * max(len(indices) // (2 * subtree_size), 1)
    return np.concatenate(
        [
            _bulk_load_order(points, ordered[:middle]),
            _bulk_load_order(points, ordered[middle:]),
        ]
    )
