"""Codebooks and cell traversal for the inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantised by its own codebook, and the pair of centroids is the vector's cell. A query's
distance to a cell is the sum of its squared distances to the two centroids, so a heap can enumerate the cells from
nearest to farthest without scanning all of them.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ others.T
        + (others**2).sum(axis=1)
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // 2048 + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids to shuffled vectors with Lloyd's algorithm. Empty clusters keep their previous centroid."""
    centroids = vectors[np.arange(n_centroids) % len(vectors)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, vectors)
        cluster_sizes = np.bincount(labels, minlength=n_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Two codebooks with the same number of centroids, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Run k-means independently on each half of the vectors in a shuffled sample."""
        return cls(
            *(_kmeans(half, n_centroids) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def n_cells(self) -> int:
        """The number of cells, one per pair of centroids."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in order of increasing distance from the query, using the multi-sequence algorithm."""
        halves = zip(np.array_split(query, 2), (self.first, self.second), strict=True)
        distances = [
            ((centroids - half) ** 2).sum(axis=1) for half, centroids in halves
        ]
        first_ids, second_ids = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        first_dists, second_dists = (np.sort(dists).tolist() for dists in distances)
        n_centroids = len(second_ids)
        frontier = [(first_dists[0] + second_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield first_ids[i] * n_centroids + second_ids[j]
            if j + 1 < n_centroids:
                heapq.heappush(
                    frontier, (first_dists[i] + second_dists[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < n_centroids:
                heapq.heappush(
                    frontier, (first_dists[i + 1] + second_dists[0], i + 1, 0)
                )

    def visit(
        self, query: np.ndarray, cell_sizes: list[int], entries: int
    ) -> list[int]:
        """Return the nearest non-empty cells that total at least ``entries`` vectors, or all if there are too few."""
        visited = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                visited.append(cell)
                entries -= cell_sizes[cell]
                if entries <= 0:
                    break
        return visited

    def share_for_recall(
        self, sample: np.ndarray, n_neighbours: int, recall: float, n_queries: int = 200
    ) -> float:
        """Estimate the fraction of a sample that nearest-neighbour searches within it must scan to reach ``recall``."""
        cells = self.cells_of(sample)
        cell_sizes = np.bincount(cells, minlength=self.n_cells)
        scan_depths = []
        for query in sample[:n_queries]:
            order = np.fromiter(self.traverse(query), dtype=np.int64)
            cum_sizes = np.empty_like(cell_sizes)
            cum_sizes[order] = np.cumsum(cell_sizes[order])
            nearest = np.argsort(_squared_distances(query[None], sample)[0])[
                1 : n_neighbours + 1
            ]
            scan_depths.extend(
                cum_sizes[cells[nearest]] - cell_sizes[cells[nearest]] + 1
            )
        return (
            float(np.quantile(scan_depths, recall)) / len(sample)
            if scan_depths
            else 1.0
        )
