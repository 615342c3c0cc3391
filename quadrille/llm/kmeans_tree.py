"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 10


class KMeansTree:
    """A k-means tree rooted at node 0. Leaves are numbered depth-first, so nearby IDs map to nearby regions."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        self._children: list[list[int]] = []
        self._centres: list[np.ndarray] = []
        self._leaf_numbers: dict[int, int] = {}
        rng = np.random.default_rng(seed)
        stack = [(None, sample)]
        while stack:
            parent, points = stack.pop()
            node = len(self._children)
            if parent is not None:
                self._children[parent].append(node)
            centroids = _fit_kmeans(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            labels = _nearest(points, centroids)
            non_empty_clusters = np.unique(labels)
            self._children.append([])
            self._centres.append(centroids[non_empty_clusters])
            if len(non_empty_clusters) == 1:
                self._leaf_numbers[node] = len(self._leaf_numbers)
            else:
                stack += [
                    (node, points[labels == label])
                    for label in non_empty_clusters[::-1]
                ]

    @property
    def leaves(self) -> int:
        """The number of leaves."""
        return len(self._leaf_numbers)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each point by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node in self._leaf_numbers:
                leaf_ids[indices] = self._leaf_numbers[node]
            elif len(indices):
                labels = _nearest(points[indices], self._centres[node])
                stack += [
                    (child, indices[labels == label])
                    for label, child in enumerate(self._children[node])
                ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order for ``query``.

        Each descent follows the nearest centroids and pushes the other branches onto a priority queue. The next
        descent starts from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node not in self._leaf_numbers:
                distances = np.square(self._centres[node] - query).sum(axis=1).tolist()
                (_, node), *siblings = sorted(
                    zip(distances, self._children[node], strict=True)
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield self._leaf_numbers[node]


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    points = points - centroids[0]
    centroids = centroids - centroids[0]
    return (np.square(centroids).sum(axis=1) - points @ (2 * centroids.T)).argmin(
        axis=1
    )


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most ``k`` centroids using k-means++ initialisation (Arthur and Vassilvitskii, 2007)."""
    seeds = [points[rng.integers(len(points))]]
    sq_distances = np.square(points - seeds[0]).sum(axis=1)
    while len(seeds) < k and 0 < sq_distances.sum() < math.inf:
        seeds.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(points - seeds[-1]).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS if len(seeds) > 1 else 0):
        labels = _nearest(points, centroids)
        membership = np.unique(labels)[:, None] == labels
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids
