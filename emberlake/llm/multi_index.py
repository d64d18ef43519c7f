"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the two codes identify a cell in the
product grid. Two small codebooks can therefore partition the space into a large number of cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

NO_FAMILY = -1

_LLOYD_ITERATIONS = 12
_SAMPLE_ROWS_PER_CODE = 8
_BLOCK_ROWS = 512
_MIN_SAMPLED_FAMILY_SIZE = 4


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale by powers of two so squares do not overflow or underflow."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. Zero rows are left unchanged."""
    scaled = rescale_rows(vectors)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-30)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's constant squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=k)[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Two equally sized codebooks, one for each half of a vector."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: float, rng: np.random.Generator
    ) -> "MultiIndex":
        """Train codebooks for approximately ``n_cells`` cells, limited by the sample size."""
        n_codes = max(min(round(n_cells**0.5), len(sample) // _SAMPLE_ROWS_PER_CODE), 1)
        return cls(
            tuple(
                _k_means(half, n_codes, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using the multi-sequence algorithm.

        With both halves' codes sorted by distance, the next cell is always the first unvisited one
        in some row of the grid. ``frontier`` holds the distance to that cell for each row.
        """
        n_codes = len(self.codebooks[0])
        indices = np.arange(len(vectors))
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _distances(half, codebook) for half, codebook in zip(halves, self.codebooks)
        ]
        row_codes, column_codes = (
            np.argsort(d, axis=1, kind="stable") for d in distances
        )
        row_dists, column_dists = (np.sort(d, axis=1) for d in distances)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        visited = np.zeros_like(row_codes)
        for step in range(n_codes * n_codes):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[indices, row]
            yield row_codes[indices, row] * n_codes + column_codes[indices, column]
            visited[indices, row] += 1
            frontier[indices, row] = (
                row_dists[indices, row] + column_dists[indices, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells for each vector, starting with its own."""
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        return np.vstack(
            [np.column_stack(list(islice(self.traverse(b), count))) for b in blocks]
        )

    def probes_for(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        """Return the probe count at which a ``recall`` fraction of queries find their neighbour."""
        target_cells = self.nearest_cells(neighbours, 1)[:, 0]
        found = np.zeros(len(queries), bool)
        for probes, cells in enumerate(self.traverse(queries), start=1):
            found |= cells == target_cells
            if found.sum() >= recall * len(queries):
                break
        return probes


def _weakest_earlier_links(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of rows that match an earlier row, and each one's least similar such match."""
    rows = []
    neighbours = []
    vectors = sample.astype(np.float32)
    for start in range(0, len(vectors), _BLOCK_ROWS):
        cosines = (
            vectors[start : start + _BLOCK_ROWS] @ vectors[: start + _BLOCK_ROWS].T
        )
        is_match = np.tril(cosines >= threshold, start - 1)
        matched = np.flatnonzero(is_match.any(axis=1))
        rows.append(start + matched)
        neighbours.append(
            np.where(is_match[matched], cosines[matched], np.inf).argmin(axis=1)
        )
    return np.concatenate(rows), np.concatenate(neighbours)


def _family_centres(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Cluster greedily by cosine; return a zero row, then the unit centroids of large clusters."""
    centroids = [np.zeros(vectors.shape[1])]
    while len(vectors):
        in_cluster = vectors @ vectors[0] >= min_cosine
        if in_cluster.sum() >= _MIN_SAMPLED_FAMILY_SIZE:
            centroids.append(vectors[in_cluster].mean(axis=0))
        vectors = vectors[1:][~in_cluster[1:]]
    return l2_normalize(np.array(centroids))


@dataclass(frozen=True)
class TunedIndex:
    """An index, its probe count, and the centroids of large near-duplicate clusters (families).

    By the triangle inequality, vectors within half the threshold angle of the same centroid all
    match each other and need not be compared.
    """

    grid: MultiIndex
    probes: int
    centres: np.ndarray
    family_cosine: float

    def family_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's nearest centroid index, or ``NO_FAMILY`` if out of range."""
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        nearest = np.concatenate(
            [(block @ self.centres.T).argmax(axis=1) for block in blocks]
        )
        in_cluster = (vectors * self.centres[nearest]).sum(axis=1) >= self.family_cosine
        return np.where(in_cluster, nearest, NO_FAMILY)


def tune_index(
    sample: np.ndarray, n_cells: float, threshold: float, recall: float, seed: int
) -> TunedIndex:
    """Fit an index to unit vectors and tune its probe count to reach ``recall``.

    The codebooks are trained on half of the sample, with near-duplicates removed so that a large
    cluster is not split across many cells. Training vectors are closer to their centroids than
    unseen vectors, so recall is measured on the held-out half. The target must be met both for
    matching pairs within that half and for the worst case: synthetic neighbours made by rotating
    each vector until its similarity is exactly at the threshold.
    """
    rng = np.random.default_rng(seed)
    training, held_out = np.array_split(rng.permutation(sample), 2)
    training_duplicates, _ = _weakest_earlier_links(training, threshold)
    index = MultiIndex.fit(
        np.delete(training, training_duplicates, axis=0), n_cells, rng
    )
    half_angle_cosine = np.sqrt((1 + threshold) / 2) + 1e-9
    centroids = _family_centres(training[training_duplicates], half_angle_cosine)
    if not len(held_out):
        return TunedIndex(index, 1, centroids, half_angle_cosine)

    duplicates, originals = _weakest_earlier_links(held_out, threshold)
    deduped = np.delete(held_out, duplicates, axis=0)
    tangents = np.roll(deduped, 1, axis=0) - np.roll(deduped, 2, axis=0)
    tangents = l2_normalize(
        tangents - deduped * (tangents * deduped).sum(axis=1, keepdims=True)
    )
    rotated = threshold * deduped + np.sqrt(1 - threshold**2) * tangents
    pairs = [(rotated, deduped), (held_out[duplicates], held_out[originals])]
    probes = max(
        index.probes_for(queries, neighbours, recall) for queries, neighbours in pairs
    )
    return TunedIndex(index, probes, centroids, half_angle_cosine)
