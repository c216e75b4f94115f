"""A hierarchical k-means tree with best-bin-first traversal for maximum inner product search."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_ITERATIONS = 12


class KMeansTree:
    """Tree that splits nodes above ``leaf_size`` into at most ``branching`` children. Leaf ids are depth-first."""

    def __init__(
        self,
        points: np.ndarray,
        branching: int,
        leaf_size: int,
        seed: int = 0,
        max_depth: int = 12,
    ):
        rng = np.random.default_rng(seed)
        self.children: list[range] = [range(0)]
        self.leaf_numbers: dict[int, int] = {}
        centroids = [points.mean(axis=0)]
        max_projections = [_expected_max_projection(points)]
        stack = [(0, np.arange(len(points)), 0)]
        while stack:
            node, rows, depth = stack.pop()
            k = min(branching, math.ceil(2 * len(rows) / leaf_size))
            clusters = (
                _k_means(points[rows], k, rng)
                if len(rows) > leaf_size and depth < max_depth
                else []
            )
            if len(clusters) < 2:
                self.leaf_numbers[node] = len(self.leaf_numbers)
                continue
            self.children[node] = range(len(centroids), len(centroids) + len(clusters))
            for centroid, member_mask in clusters:
                stack.append((len(centroids), rows[member_mask], depth + 1))
                self.children.append(range(0))
                centroids.append(centroid)
                max_projections.append(
                    _expected_max_projection(points[rows[member_mask]])
                )
        self.centres = np.array(centroids)
        self.reaches = np.array(max_projections)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centroid at each level."""
        leaves = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                labels = _assign_to_centroids(points[rows], self.centres[children])
                stack += [
                    (children[cluster], rows[labels == cluster])
                    for cluster in np.unique(labels)
                ]
            else:
                leaves[rows] = self.leaf_numbers[node]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, using a priority queue of unexplored branches ordered by expected maximum score."""
        direction = query / np.abs(query).max()
        direction /= np.linalg.norm(direction)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                span = slice(children.start, children.stop)
                for entry in zip(
                    (-(self.centres[span] @ direction) - self.reaches[span]).tolist(),
                    children,
                ):
                    heapq.heappush(queue, entry)
            else:
                yield self.leaf_numbers[node]


def _expected_max_projection(points: np.ndarray) -> float:
    """Estimate the points' maximum offset from their centroid along an arbitrary direction."""
    return math.sqrt(2 * math.log(len(points)) * points.var(axis=0).mean())


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each cluster's centroid and membership mask. k-means++ initialization never picks duplicate points."""
    seeds = [points[rng.integers(len(points))]]
    distances = np.inf
    while len(seeds) < k:
        distances = np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        if not 0 < distances.sum() < np.inf:
            break
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
    centroids = np.array(seeds)
    for _ in range(_ITERATIONS):
        labels = _assign_to_centroids(points, centroids)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    labels = _assign_to_centroids(points, centroids)
    return [(centroids[cluster], labels == cluster) for cluster in np.unique(labels)]
