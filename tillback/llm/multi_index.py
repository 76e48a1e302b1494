"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own k-means codebook. Two codebooks of k codewords define a grid of
k * k cells, so a fine-grained partition costs only 2k distance computations per vector. Cell
``i * k + j`` is at row ``i``, column ``j``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

_KMEANS_ITERATIONS = 10
_CALIBRATION_PAIRS = 2000
_DISTANCE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """A pair of codebooks and the number of cells to probe per vector."""

    codebooks: tuple[np.ndarray, np.ndarray]
    probes: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codebook_size: int,
        threshold: float,
        target_recall: float,
    ) -> MultiIndex:
        """Train the codebooks, then increase the probe count until ``target_recall`` is reached.

        Recall is measured on worst-case pairs: sample vectors paired with copies rotated to a
        cosine similarity of exactly ``threshold``. A pair is recalled when either vector probes
        the other's cell.
        """
        rng = np.random.default_rng(0)
        deduplicated = _deduplicate_sample(
            rng.permutation(sample), 4 * codebook_size, threshold
        )
        codebook_size = min(codebook_size, len(deduplicated))
        index = cls(
            tuple(
                _fit_kmeans(half, codebook_size, rng)
                for half in _split_subvectors(deduplicated)
            )
        )
        vectors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        traversal = index.traverse(
            np.concatenate([vectors, _rotate_to_cosine(vectors, threshold, rng)])
        )
        assigned_cells = next(traversal).reshape(2, -1)
        recalled = assigned_cells[0] == assigned_cells[1]
        probes = 1
        while recalled.mean() < target_recall:
            recalled |= (next(traversal).reshape(2, -1) == assigned_cells[::-1]).any(
                axis=0
            )
            probes += 1
        return replace(index, probes=probes)

    @property
    def words(self) -> int:
        """The number of codewords in each codebook."""
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with its assigned cell."""
        batches = np.array_split(
            vectors, len(vectors) * self.words // _DISTANCE_BATCH_SIZE + 1
        )
        traversals = (islice(self.traverse(batch), self.probes) for batch in batches)
        return np.concatenate(
            [np.column_stack(list(traversal)) for traversal in traversals]
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's next nearest cell, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each row, so the
        next cell is the lowest-cost one among the rows' first unvisited cells.
        """
        distances = list(
            map(_relative_squared_distances, _split_subvectors(vectors), self.codebooks)
        )
        row_order, column_order = (
            np.argsort(d, axis=1).astype(np.int32) for d in distances
        )
        row_cost, column_cost = (np.sort(d, axis=1) for d in distances)
        column_cost = np.pad(column_cost, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_cost + column_cost[:, :1]
        next_column = np.zeros_like(row_order)
        vector_idx = np.arange(len(vectors))
        for step in range(self.words**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            yield row_order[vector_idx, row] * self.words + column_order[
                vector_idx, column
            ]
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_cost[vector_idx, row] + column_cost[vector_idx, column + 1]
            )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero, finite rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float32), 2, axis=1)


def _relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _deduplicate_sample(
    shuffled: np.ndarray, n_references: int, threshold: float
) -> np.ndarray:
    """Drop vectors that are near-duplicates of an earlier vector among the first ``n_references``.

    A large duplicate cluster would otherwise attract a proportional share of the codewords and be
    split across the square of that many cells. Covering them all would raise the probe count for
    every vector.
    """
    references = shuffled[:n_references]
    n_vectors = len(shuffled)
    kept_indices = []
    for indices in np.array_split(
        np.arange(n_vectors), n_vectors * n_references // _DISTANCE_BATCH_SIZE + 1
    ):
        is_earlier = np.arange(len(references)) < indices[:, None]
        kept_indices.append(
            indices[
                ~(is_earlier & (shuffled[indices] @ references.T >= threshold)).any(
                    axis=1
                )
            ]
        )
    return shuffled[np.concatenate(kept_indices)]


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    batches = np.array_split(
        points, len(points) * n_clusters // _DISTANCE_BATCH_SIZE + 1
    )
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [
                _relative_squared_distances(batch, centres).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(nearest, minlength=n_clusters)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to the given cosine similarity, along a direction in which the data varies."""
    direction = rng.permutation(vectors) - rng.permutation(vectors)
    direction += 1e-6 * rng.standard_normal(vectors.shape)
    direction -= vectors * (direction * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_rows(direction)
