"""An R-tree over the count vectors of the sets in one tile.

Tokens are hashed into buckets and each set is represented by its vector of bucket counts. The overlap of two sets
is at most the sum of their element-wise minima, and a bounding box's upper corner bounds that sum for all its points.
"""

from collections.abc import Sequence

import numpy as np

FANOUT = 8
# About two buckets per token keeps the count vectors sparse, which allows entire bounding boxes to be pruned.
_GROUPS_PER_TOKEN = 2
_MIN_GROUPS = 32
_MAX_GROUPS = 16_384


class CountTree:
    """Index for finding all sets with Jaccard similarity of at least ``percent`` to a query. Sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        unique_tokens, codes = np.unique(tokens, return_inverse=True)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(unique_tokens), bool)

        num_buckets = min(
            max(_GROUPS_PER_TOKEN * len(tokens) // len(sets), _MIN_GROUPS), _MAX_GROUPS
        )
        flat_indices = (
            np.repeat(np.arange(len(sets)) * num_buckets, self.sizes)
            + tokens % num_buckets
        )
        counts = np.bincount(flat_indices, minlength=len(sets) * num_buckets)
        self.points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            len(sets), num_buckets
        )

        self.order = self._packed(np.arange(len(sets)))
        self.levels = [
            (self.points[self.order], self.sizes[self.order], self.sizes[self.order])
        ]
        while len(self.levels[-1][0]) > FANOUT:
            corners, min_sizes, max_sizes = self.levels[-1]
            starts = np.arange(0, len(corners), FANOUT)
            group_max = np.maximum.reduceat
            group_min = np.minimum.reduceat
            self.levels.append(
                (
                    group_max(corners, starts),
                    group_min(min_sizes, starts),
                    group_max(max_sizes, starts),
                )
            )

    def similar(self, query: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of sets selected by ``mask`` that pass both the bound and the exact Jaccard check."""
        candidates = self.candidates(query, mask)
        if not len(candidates):
            return candidates
        self.marks[self.codes[query]] = True
        is_shared = self.marks[
            np.concatenate([self.codes[candidate] for candidate in candidates])
        ]
        self.marks[self.codes[query]] = False
        sizes = self.sizes[candidates]
        overlaps = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[self._enough(overlaps, self.sizes[query], sizes)]

    def candidates(self, query: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of sets selected by ``mask`` that are not pruned at any level, including the leaves."""
        prefix_counts = np.concatenate([[0], np.cumsum(mask[self.order])])
        boxes = np.zeros(1, np.int64)
        for height, (corners, min_sizes, max_sizes) in reversed(
            list(enumerate(self.levels))
        ):
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            start, stop = (
                prefix_counts.take(edge * FANOUT**height, mode="clip")
                for edge in (boxes, boxes + 1)
            )
            boxes = boxes[stop > start]
            bound = np.minimum(corners[boxes], self.points[query]).sum(
                axis=1, dtype=np.int64
            )
            boxes = boxes[
                self._enough(
                    np.minimum(bound, max_sizes[boxes]),
                    self.sizes[query],
                    min_sizes[boxes],
                )
            ]
        return self.order[boxes]

    def _enough(
        self, overlap: np.ndarray, size: int, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _packed(self, indices: np.ndarray) -> np.ndarray:
        """Compute the leaf order by recursively splitting on the widest dimension, treating set size as a dimension."""
        if len(indices) <= FANOUT:
            return indices
        points = self.points[indices]
        sizes = self.sizes[indices]
        widths = np.ptp(points, axis=0)
        sort_key = sizes if np.ptp(sizes) > widths.max() else points[:, widths.argmax()]
        indices = indices[np.argsort(sort_key, kind="stable")]
        split_pos = 1 << ((len(indices) - 1).bit_length() - 1)
        return np.concatenate(
            [self._packed(indices[:split_pos]), self._packed(indices[split_pos:])]
        )
