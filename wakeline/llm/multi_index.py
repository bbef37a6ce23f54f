"""An inverted multi-index: a grid of cells from two codebooks, one for each half of a vector.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 2048
# Rounding coordinates to multiples of this makes unit-vector distances exact in floating point.
# Every task then ranks a vector's cells identically, regardless of summation order.
_RESOLUTION = 2.0**-20


@dataclass(frozen=True)
class MultiIndex:
    """Cell ``i * size + j`` has centroid ``i`` of the first codebook and ``j`` of the second."""

    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, seed: int) -> "MultiIndex":
        """Run k-means on each half of the sample vectors, which must have an even dimension."""
        rng = np.random.default_rng(seed)
        codebooks = [_k_means(half, size, rng) for half in np.hsplit(sample, 2)]
        return cls(_round_coordinates(np.stack(codebooks)))

    @property
    def size(self) -> int:
        return self.codebooks.shape[1]

    @property
    def width(self) -> int:
        return 2 * self.codebooks.shape[2]

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells in order, starting with its home cell."""
        batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
        return np.concatenate([self._traverse(batch, n_probes) for batch in batches])

    def visits(
        self, vectors: np.ndarray, last_cells: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return a ``[vector, cell]`` mask of the cells probed through each vector's last cell.

        Cells are probed in order of distance, then first-half distance, then cell id, so the last
        cell determines the whole probe list.
        """
        points = _round_coordinates(vectors)
        centroids = self._centres(cells)
        last_centroids = self._centres(last_cells)
        distances = _distances(points, centroids)
        max_distances = _paired_distances(points, last_centroids)[:, None]
        is_probed, (row, column) = distances < max_distances, np.nonzero(
            distances == max_distances
        )
        first_half = slice(self.width // 2)
        first_distances = _paired_distances(
            points[row, first_half], centroids[column, first_half]
        )
        margin = (
            _paired_distances(points[row, first_half], last_centroids[row, first_half])
            - first_distances
        )
        is_probed[row, column] = np.where(
            margin == 0, cells[column] <= last_cells[row], margin > 0
        )
        return is_probed

    def visit_numbers(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes needed to reach each of ``cells`` from ``vector``."""
        first_distances, second_distances = (
            distances[0] for distances in self._distances(vector[None])
        )
        max_distances = (
            first_distances[cells // self.size]
            + second_distances[cells % self.size]
            + 1e-12
        )
        return np.searchsorted(
            np.sort(second_distances), max_distances - first_distances[:, None]
        ).sum(axis=0)

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over the batch.

        With both codebooks sorted by distance, the probed cells form a prefix of each grid row. The
        next cell is the nearest among the first unprobed cells of the rows.
        """
        distances = np.stack(self._distances(vectors))
        ranked_centroids = np.argsort(distances, axis=2, kind="stable")[:, :, :n_probes]
        first_distances, second_distances = np.take_along_axis(
            distances, ranked_centroids, axis=2
        )
        second_distances = np.pad(
            second_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        vector_indices = np.arange(len(vectors))
        next_columns = np.zeros(first_distances.shape, np.int64)
        frontier = first_distances + second_distances[:, :1]
        cells = np.empty((len(vectors), n_probes), np.int32)
        for step in range(n_probes):
            row = frontier.argmin(axis=1)
            column = next_columns[vector_indices, row]
            cells[:, step] = (
                ranked_centroids[0, vector_indices, row] * self.size
                + ranked_centroids[1, vector_indices, column]
            )
            next_columns[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                first_distances[vector_indices, row]
                + second_distances[vector_indices, column + 1]
            )
        return cells

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_distances, np.hsplit(_round_coordinates(vectors), 2), self.codebooks)
        )

    def _centres(self, cells: np.ndarray) -> np.ndarray:
        first_codes, second_codes = np.divmod(cells, self.size)
        return np.hstack(
            [self.codebooks[0, first_codes], self.codebooks[1, second_codes]]
        )


def _round_coordinates(coordinates: np.ndarray) -> np.ndarray:
    return np.round(coordinates / _RESOLUTION) * _RESOLUTION


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _paired_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute ``_distances`` between each point and the centroid in the same row."""
    return (centroids * (centroids - 2 * points)).sum(axis=1)


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_clusters)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
