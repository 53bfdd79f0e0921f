"""Word shingle sets and their parity sketches.

Each shingle flips the sketch bit indexed by its hash. Shared shingles cancel out, so the Hamming
distance between two sketches is a lower bound on the size of the sets' symmetric difference.
The full sketch has one bit per hash value and is used in two compact forms: partitioned, with each
partition represented by the XOR of its set bit positions, and XOR-folded to about one bit per
shingle.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.support.arrays import (
    chain,
    distinct,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_starts,
    bucket_hashes,
)
from tillhouse.llm.support.texts import Texts

_MAX_SET_SIZE = 1 << 31
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for two texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100"
            )

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band. Matching sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.floor(upper_bounds[-1] * max(1.5, 100 / self.percent)) + 1
            )
        return np.array(upper_bounds)

    def allows(self, symmetric_diff: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold given each pair's symmetric difference and sum of sizes."""
        return (100 + self.percent) * symmetric_diff <= (100 - self.percent) * size_sums


class Signatures(NamedTuple):
    """Hashed sketch partitions. Each set may omit `spare` signatures per band from the join."""

    owner: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    signature: np.ndarray


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, words_per_shingle: int) -> Self:
        """Build shingle sets from ASCII-lowercased words.

        A text with at least one word but fewer than `words_per_shingle` yields a single shingle.
        """
        words = texts.ascii_lower().words()
        word_counts = np.diff(words.offsets)
        padding = words_per_shingle - 1
        starts = words.offsets[:-1] + padding * np.arange(len(word_counts))
        padded = np.zeros(words.offsets[-1] + padding * len(word_counts), np.uint64)
        padded[ranges(starts, word_counts)] = words.hashes()
        window_hashes = padded
        for shift in range(1, words_per_shingle):
            window_hashes = chain(window_hashes[:-1], padded[shift:])

        sizes = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        hashes = window_hashes[ranges(starts, sizes)]
        offsets = lengths_to_offsets(sizes)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(
            hashes[is_first[:-1]], lengths_to_offsets(list_sums(is_first[:-1], offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[ranges(self.offsets[indices], sizes)], lengths_to_offsets(sizes)
        )

    def signatures(self, config: SimilarityConfig) -> Signatures:
        """Compute each set's signatures for its size band and that of its smallest possible match.

        Matching sets are joined in the smaller set's band, and their sizes bound the number of
        sketch partitions that can differ. By the pigeonhole principle, they agree on at least one
        of any `prefix_lengths` partitions, and their prefixes of that length overlap under any
        global ordering (prefix filtering). Empty partitions are the least selective, so they sort
        last and are emitted only when needed to complete the prefix.
        """
        upper_bounds = config.band_tops
        percent = config.percent
        own_bands = np.searchsorted(upper_bounds, self.sizes)
        min_bands = np.searchsorted(upper_bounds, -(-self.sizes * percent // 100))
        set_indices = np.concatenate(
            [np.flatnonzero(self.sizes), np.flatnonzero(min_bands < own_bands)]
        )
        bands = np.concatenate(
            [own_bands[self.sizes > 0], min_bands[min_bands < own_bands]]
        )
        max_prefix = upper_bounds[bands] * (100 - percent) // percent + 1
        num_partitions = (
            max_prefix + max_prefix // 4 + 2 * np.sqrt(max_prefix).astype(np.int64) + 3
        )
        prefix_lengths = (
            np.minimum(self.sizes[set_indices], upper_bounds[bands])
            * (100 - percent)
            // percent
            + 1
        )

        sets = self.take(set_indices)
        sketch_offsets = lengths_to_offsets(num_partitions)
        partition_ids = bucket_hashes(
            sets.hashes, np.repeat(num_partitions, sets.sizes)
        )
        partition_ids += np.repeat(sketch_offsets[:-1], sets.sizes)
        partition_starts = run_starts(partition_ids)
        parities = np.zeros(sketch_offsets[-1], np.uint64)
        parities[partition_ids[partition_starts]] = np.bitwise_xor.reduceat(
            sets.hashes, partition_starts
        )

        sketch_ids = offsets_to_parent_indices(sketch_offsets)
        empty_cumsum = lengths_to_offsets(parities == 0)
        surplus = (
            num_partitions - np.diff(empty_cumsum[sketch_offsets]) - prefix_lengths
        )
        fills_prefix = (
            empty_cumsum[:-1]
            < (empty_cumsum[sketch_offsets[:-1]] - surplus)[sketch_ids]
        )
        selected = np.flatnonzero((parities != 0) | fills_prefix)
        sketch_ids = sketch_ids[selected]
        partition_keys = bands[sketch_ids] << 40 | selected - sketch_offsets[sketch_ids]
        hashes = chain(parities[selected], partition_keys).view(np.int64)
        return Signatures(
            set_indices[sketch_ids],
            bands[sketch_ids],
            surplus.clip(0)[sketch_ids],
            hashes,
        )

    def folded(self, width: int) -> np.ndarray:
        """XOR-fold the sketches to `width` bits and return them as the rows of a binary matrix."""
        bit_indices = offsets_to_parent_indices(self.offsets) * width + bucket_hashes(
            self.hashes, width
        )
        flip_counts = np.bincount(bit_indices, minlength=len(self.sizes) * width)
        return (flip_counts & 1).astype(np.float32).reshape(-1, width)


def find_similar_pairs(
    left: ShingleSets,
    right: ShingleSets,
    candidate_mask: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return a mask of matching candidate pairs, prefiltered by sketch and verified exactly."""
    size_sums = left.sizes[:, None] + right.sizes
    width = min(int(size_sums.max()), _MATRIX_CELLS // max(size_sums.shape))
    left_bits = left.folded(width)
    right_bits = right.folded(width)
    hamming = (
        left_bits.sum(axis=1)[:, None]
        + right_bits.sum(axis=1)
        - 2 * (left_bits @ right_bits.T)
    )
    is_match = candidate_mask & config.allows(hamming.astype(np.int64), size_sums)
    rows = np.flatnonzero(is_match.any(axis=1))
    columns = np.flatnonzero(is_match.any(axis=0))
    if len(rows):
        to_verify = np.ix_(rows, columns)
        overlaps = _intersection_sizes(left.take(rows), right.take(columns))
        is_match[to_verify] &= config.allows(
            size_sums[to_verify] - 2 * overlaps, size_sums[to_verify]
        )
    return is_match


def _intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in column blocks."""
    codes, unique_indices = distinct(np.concatenate([left.hashes, right.hashes]))
    num_left = len(left.sizes)
    rows = np.concatenate(
        [
            offsets_to_parent_indices(left.offsets),
            num_left + offsets_to_parent_indices(right.offsets),
        ]
    )
    num_sets = num_left + len(right.sizes)
    block_width = min(len(unique_indices), _MATRIX_CELLS // num_sets)
    block_ids, columns = np.divmod(codes, block_width)
    overlaps = np.zeros((num_left, len(right.sizes)), np.int64)
    for block_id in range(block_ids.max() + 1):
        in_block = np.flatnonzero(block_ids == block_id)
        incidence = np.zeros((num_sets, block_width), np.float32)
        incidence[rows[in_block], columns[in_block]] = 1
        overlaps += (incidence[:num_left] @ incidence[num_left:].T).astype(np.int64)
    return overlaps
