"""Sharded lookup tables from hashes to rows of counts, stored as memory-mapped sorted arrays."""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from tillhouse.llm.support.arrays import (
    chain,
    distinct,
    mix64,
    lengths_to_offsets,
    bucket_hashes,
)
from tillhouse.llm.support.hash_index import HashIndex
from tillhouse.llm.support.task_files import mmap_arrays, save_arrays


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Return one hash per column of an integer matrix."""
    return reduce(chain, matrix[1:], mix64(matrix[0]))


@dataclass(frozen=True)
class HashTable:
    """A stored table, described by its location, number of shards and number of counts per row."""

    folder: str
    shards: int
    width: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard of each hash, which is independent of its position within the shard."""
        return bucket_hashes(mix64(hashes), self.shards)

    def write(
        self, shard: int, hashes: np.ndarray, counts: np.ndarray, hash_dtype: type
    ) -> None:
        """Write a shard of distinct hashes, where `counts` has one column per hash.

        Most columns are duplicates, so they are dictionary-encoded.
        """
        order = np.argsort(hashes)
        codes, unique_indices = distinct(hash_columns(counts)[order])
        rows = counts.T[order[unique_indices]]
        arrays = HashIndex.of_sorted(hashes[order], hash_dtype)._asdict()
        arrays["codes"] = codes.astype(np.min_scalar_type(len(rows)))
        arrays["rows"] = rows.astype(np.min_scalar_type(rows.max(initial=0))).ravel()
        save_arrays(self._path(shard), arrays)

    def map_shard(self, shard: int) -> tuple[HashIndex, np.ndarray, np.ndarray]:
        """Memory-map a shard and return its index, the code per hash and the row per code."""
        arrays = mmap_arrays(self._path(shard))
        index = HashIndex(arrays["directory"], arrays["hashes"])
        return index, arrays["codes"], arrays["rows"].reshape(-1, self.width)

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard:06d}.arrow"


class MemoryMappedTable:
    """Per-task table reader. Shards are memory-mapped lazily and never read in full."""

    def __init__(self, table: HashTable) -> None:
        self._table = table
        self._shards: dict[int, tuple[HashIndex, np.ndarray, np.ndarray]] = {}

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, with all zeros for a missing hash."""
        inverse_indices, unique_indices = distinct(hashes)
        hashes = hashes[unique_indices]
        shards = self._table.shard_of(hashes).astype(
            np.min_scalar_type(self._table.shards)
        )
        order = np.argsort(shards, kind="stable")
        sizes = np.bincount(shards)
        offsets = lengths_to_offsets(sizes)
        counts = np.zeros((len(hashes), self._table.width), np.int64)
        for shard in np.flatnonzero(sizes).tolist():
            if shard not in self._shards:
                self._shards[shard] = self._table.map_shard(shard)
            index, codes, rows = self._shards[shard]
            query_indices = order[offsets[shard] : offsets[shard + 1]]
            positions = index.find(hashes[query_indices])
            hits = np.flatnonzero(positions >= 0)
            counts[query_indices[hits]] = rows.take(codes[positions[hits]], axis=0)
        return counts.take(inverse_indices, axis=0)
