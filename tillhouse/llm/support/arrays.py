"""Hashing and ragged lists in numpy, for the work inside one task.

A ragged list is one flat array and its `offsets`: list `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread 64-bit hashes. Different values stay different."""
    hashes = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def chain(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """The hashes of sequences that are each one value longer."""
    return mix64(
        hashes * _GOLDEN_GAMMA + np.asarray(values).astype(np.uint64, copy=False)
    )


def bucket_hashes(hashes: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    """Which of `parts` equal ranges each hash lies in, so that sorted hashes give sorted parts."""
    return ((hashes >> 32) * np.asarray(parts).astype(np.uint64) >> 32).view(np.int64)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A dense code for each hash, and for each code one position that holds it."""
    codes, values = pd.factorize(hashes)
    examples = np.empty(len(values), np.int64)
    examples[codes] = np.arange(len(codes))
    return codes, examples


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the list that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions from each start over its length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, along the first axis. An empty list sums to zero."""
    filled = offsets[1:] > offsets[:-1]
    partial = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros((len(filled), *values.shape[1:]), partial.dtype)
    sums[filled] = partial
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of whole lists with at most `limit` elements. A longer list makes a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
            first + 1,
        )
        yield slice(first, stop)
        first = stop


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the offsets of an Arrow list array without nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A ragged list as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged list as an Arrow array that holds the bytes of each list."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, bounds, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrow vectors as the rows of a matrix, each cut or padded with zeros to `width`."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[ranges(offsets[:-1], lengths)]
    return matrix
