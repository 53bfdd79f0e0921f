"""A sorted hash array with a bucket directory, for vectorized lookups."""

from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.support.arrays import lengths_to_offsets, bucket_hashes

_HASHES_PER_BUCKET = 4


class HashIndex(NamedTuple):
    """Sorted `hashes` bucketed by their leading bits, with the bucket offsets in `directory`.

    The bucket implies the leading bits, so an index may store only the low 32 bits of each hash.
    The false positive rate is then about one in a billion.
    """

    directory: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of_sorted(cls, hashes: np.ndarray, hash_dtype: type = np.uint64) -> Self:
        """Build an index from distinct 64-bit hashes sorted in ascending order."""
        num_buckets = len(hashes) // _HASHES_PER_BUCKET + 1
        bucket_sizes = np.bincount(
            bucket_hashes(hashes, num_buckets), minlength=num_buckets
        )
        return cls(
            lengths_to_offsets(bucket_sizes).astype(np.uint32),
            hashes.astype(hash_dtype),
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or -1 if it is not found."""
        buckets = bucket_hashes(hashes, len(self.directory) - 1)
        query_hashes = hashes.astype(self.hashes.dtype, copy=False)
        starts = self.directory[buckets]
        stops = self.directory[buckets + 1]
        match_positions = np.full(len(hashes), -1)
        pending = np.flatnonzero(starts < stops)
        positions = starts[pending].astype(np.int64)
        while len(pending):
            is_hit = self.hashes[positions] == query_hashes[pending]
            hits = np.flatnonzero(is_hit)
            match_positions[pending[hits]] = positions[hits]
            positions += 1
            remaining = np.flatnonzero(~is_hit & (positions < stops[pending]))
            pending = pending[remaining]
            positions = positions[remaining]
        return match_positions
