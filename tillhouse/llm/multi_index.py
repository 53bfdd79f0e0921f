"""The inverted multi-index of Babenko and Lempitsky (2012), tuned for a cosine threshold.

Each half of a unit vector has its own k-means codebook, and a cell is a pair of codewords, so two
small codebooks give a fine grid. A vector is assigned to its nearest cell and also probes the next
nearest ones. Two vectors are a candidate pair if either probes the other's assigned cell.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_KMEANS_PASSES = 12
_TUNING_QUERIES = 1000
_QUERIES_PER_STEP = 100


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    for norm_fn in (
        lambda: np.abs(vectors).max(axis=1),
        lambda: np.linalg.norm(vectors, axis=1),
    ):
        norms = norm_fn()[:, None]
        np.divide(vectors, norms, out=vectors, where=norms > 0)
    return vectors


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the number of cells probed per vector (`visits`), and the measured recall."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int = 1
    recall: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, codewords: int, threshold: float, target_recall: float
    ) -> Self:
        """Train the codebooks on unit vectors, then add probes until the target recall is reached.

        Recall is measured on two sets of pairs, and both must reach the target. The first pairs
        sampled vectors with their farthest true neighbours in the sample, found by brute force.
        Because a sample contains few of a large table's pairs, the second pairs them with
        synthetic neighbours exactly at the threshold.
        """
        rng = np.random.default_rng(0)
        index = cls(
            tuple(_kmeans(half, codewords, rng) for half in _split_halves(sample))
        )
        queries = sample[:_TUNING_QUERIES]
        real = _find_farthest_neighbours(queries, sample, threshold)
        synthetic = queries, _rotate_queries(queries, sample, threshold, rng)
        pairs = [np.vstack(side) for side in zip(real, synthetic)]
        for n_probes, matched in enumerate(index._meetings(*pairs), start=1):
            recall = min(
                part.mean() for part in np.split(matched, [len(real[0])]) if len(part)
            )
            if recall >= target_recall:
                break
        return replace(index, visits=n_probes, recall=float(recall))

    def visited_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells probed by each unit vector, starting with its assigned cell."""
        return np.column_stack(
            list(itertools.islice(self.traverse(vectors), self.visits))
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using the multi-sequence algorithm.

        Each half's codewords are sorted by distance. The frontier holds the nearest unvisited cell
        for each codeword of the first half, and the nearest of these is yielded next.
        """
        distances = [
            _distances(*pair) for pair in zip(_split_halves(vectors), self.codebooks)
        ]
        first_codes, second_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        indices = np.arange(len(vectors))
        size = first_dists.shape[1]
        cursors = np.zeros(first_dists.shape, np.int32)
        frontier = first_dists + second_dists[:, :1]
        for _ in range(size * size):
            row = frontier.argmin(axis=1)
            column = cursors[indices, row]
            yield first_codes[indices, row] * size + second_codes[indices, column]
            cursors[indices, row] = column + 1
            frontier[indices, row] = (
                first_dists[indices, row] + second_dists[indices, column + 1]
            )

    def _meetings(self, left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
        """After each probe, yield a mask of the pairs that have become candidates so far."""
        left_assigned = next(self.traverse(left))
        right_assigned = next(self.traverse(right))
        matched = np.zeros(len(left), bool)
        for left_cells, right_cells in zip(self.traverse(left), self.traverse(right)):
            matched |= (left_cells == right_assigned) | (right_cells == left_assigned)
            yield matched


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords for ranking, omitting each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), n_clusters, replace=False)]
    chunks = np.array_split(points, len(points) // 2048 + 1)
    for _ in range(_KMEANS_PASSES):
        codes = np.concatenate(
            [_distances(chunk, codebook).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(codebook)
        sizes = np.bincount(codes, minlength=n_clusters)[:, None]
        np.add.at(sums, codes, points)
        np.divide(sums, sizes, out=codebook, where=sizes > 0)
    return codebook


def _find_farthest_neighbours(
    queries: np.ndarray, sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries that have a neighbour in `sample`, and the farthest neighbour of each.

    `queries` must be the first rows of `sample`, so that self-matches can be excluded.
    """
    farthest = []
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        cosines = queries[start : start + _QUERIES_PER_STEP] @ sample.T
        cosines[cosines < threshold] = np.inf
        np.fill_diagonal(cosines[:, start:], np.inf)
        farthest.append(
            np.where(cosines.min(axis=1) < np.inf, cosines.argmin(axis=1), -1)
        )
    neighbour_indices = np.concatenate(farthest)
    return (
        queries[neighbour_indices >= 0],
        sample[neighbour_indices[neighbour_indices >= 0]],
    )


def _rotate_queries(
    queries: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each query by arccos(`cosine`) in a random direction along which the data varies."""
    pair_indices = rng.integers(len(sample), size=(2, len(queries)))
    directions = sample[pair_indices[0]] - sample[pair_indices[1]]
    directions -= queries * (directions * queries).sum(axis=1, keepdims=True)
    return unit_rows(cosine * queries + (1 - cosine**2) ** 0.5 * unit_rows(directions))
