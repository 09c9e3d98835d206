"""Hierarchical k-means tree for inner product search with best-bin-first traversal (Muja and Lowe 2009)."""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

_ITERATIONS = 12
# Nodes are ranked by their estimated best score: this many standard deviations above the centroid's score.
_OPTIMISM_FACTOR = 2.0


class KMeansTree:
    """Recursively splits points into up to ``branching`` clusters, until leaves hold about ``leaf_points`` each.

    Leaves are numbered depth first, so leaves with nearby IDs are close in vector space.
    """

    def __init__(
        self, points: np.ndarray, branching: int, leaf_points: int, seed: int
    ) -> None:
        self._branching = branching
        self._leaf_points = leaf_points
        self._children: list[list[int]] = []
        self._leaf_numbers: dict[int, int] = {}
        node_stats: list[tuple[np.ndarray, float]] = []
        self._grow(points, np.random.default_rng(seed), node_stats)
        self._centres, self._spreads = map(np.array, zip(*node_stats))
        self.leaves = len(self._leaf_numbers)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self._leaf_numbers:
                leaf_ids[rows] = self._leaf_numbers[node]
            else:
                labels = _find_nearest_centroids(
                    vectors[rows], self._centres[self._children[node]]
                )
                stack += [
                    (self._children[node][label], rows[labels == label])
                    for label in np.unique(labels)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, using a priority queue of unexplored branches."""
        priorities = (
            -self._centres @ query
            - _OPTIMISM_FACTOR * np.linalg.norm(query) * self._spreads
        ).tolist()
        queue = [(priorities[0], 0)]
        while queue:
            _, node = heappop(queue)
            if node in self._leaf_numbers:
                yield self._leaf_numbers[node]
            for child in self._children[node]:
                heappush(queue, (priorities[child], child))

    def _grow(
        self, points: np.ndarray, rng: np.random.Generator, node_stats: list
    ) -> int:
        node = len(node_stats)
        centroid = points.mean(axis=0)
        spread = np.sqrt(points.var(axis=0).mean())
        node_stats.append((centroid, spread))
        self._children.append([])
        clusters = _run_kmeans(
            points, min(self._branching, len(points) // self._leaf_points), rng
        )
        if len(clusters) < 2:
            self._leaf_numbers[node] = len(self._leaf_numbers)
            return node
        self._children[node] = [
            self._grow(cluster, rng, node_stats) for cluster in clusters
        ]
        # A parent's estimated score must roughly match its best child's, or that child would be visited too late.
        centroids, spreads = map(
            np.array, zip(*(node_stats[child] for child in self._children[node]))
        )
        node_stats[node] = centroid, spreads.max() + np.sqrt(
            np.square(centroids - centroid).mean(axis=1).max()
        )
        return node


def _run_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm, initialized from distinct points, and return the non-empty clusters."""
    _, unique_indices = np.unique(
        (points * rng.normal(size=points.shape[1])).sum(axis=1), return_index=True
    )
    if min(n_clusters, len(unique_indices)) < 2:
        return [points]
    centroids = points[rng.permutation(unique_indices)[:n_clusters]]
    for _ in range(_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)
