"""Exact top-k inner product search, pruned with multi-resolution segment statistics.

Split two vectors into segments of length l, each with mean m and standard deviation s. Then

    |q - x|^2  >=  l * sum((m_q - m_x)^2 + (s_q - s_x)^2).

The statistics preserve each vector's norm, so this lower bound on the distance gives an upper bound
on the inner product, l * sum(m_q * m_x + s_q * s_x). Shorter segments give a tighter but more
expensive bound. Each pair is checked from coarse to fine against the query's current k-th best
score, and is scored exactly only if it passes every level. The pruning rate depends on how smooth
the vectors are; the result does not.

Queries and candidates are both hash-partitioned into blocks by id. Each task searches one pair of
blocks, so neither side is broadcast and duplicate vectors do not cause skew.
"""

from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.llm.support.arrays import to_matrix
from tillhouse.llm.support.frames import (
    hash_partition_id,
    is_finite_vector,
    deduplicate_by_id,
    get_num_partitions,
)
from tillhouse.llm.support.workers import map_groups
from tillhouse.runtime.scratch import Scratch

COMPONENTS_PER_BLOCK = 1 << 21

_QUERIES_PER_STEP = 256
_CANDIDATES_PER_STEP = 2048
_COMPONENTS_PER_GATHER = 1 << 16
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
_DENSE_SHARE = 1 / 16
_LONG = np.iinfo(np.int64)


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Ties are broken by ascending id. If both inputs hold integers, the score is an exact long,
    clamped to that type's range; otherwise it is a double. Shorter vectors are zero-padded.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the minimum vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    scratch = Scratch(spark)
    inputs = [scratch.save(_clean_vectors(df)) for df in (queries, candidates)]
    element_types = [df.schema["embedding"].dataType.elementType for df in inputs]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    shapes = [df.agg(F.count("*"), F.max(F.size("embedding"))).first() for df in inputs]
    width = max(1, *(max_dim or 0 for _, max_dim in shapes))
    num_blocks = [
        get_num_partitions(count * width, components_per_block) for count, _ in shapes
    ]
    cores_per_block = get_num_partitions(
        spark.sparkContext.defaultParallelism, num_blocks[0]
    )
    num_blocks[1] = max(
        num_blocks[1],
        min(cores_per_block, get_num_partitions(shapes[1][0], _CANDIDATES_PER_STEP)),
    )

    def assign_tiles(side: int) -> DataFrame:
        return inputs[side].select(
            "vec_id",
            F.col("embedding").cast(f"array<{numeric_type}>"),
            F.lit(side == 0).alias("is_query"),
            hash_partition_id(num_blocks[side], "vec_id")
            .cast("int")
            .alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks[1 - side] - 1))).alias(
                f"block_{1 - side}"
            ),
        )

    search = partial(_search_tile, k, width, skip_own_id)
    schema = f"query_id long, vec_id long, score {numeric_type}"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        map_groups(
            assign_tiles(0).unionByName(assign_tiles(1)),
            ["block_0", "block_1"],
            search,
            schema,
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return scaled segment means and standard deviations per resolution, coarsest first.

    Inner products of the returned rows are upper bounds on those of the original vectors.
    """
    num_vectors, width = vectors.shape
    segment_lengths = [2] + [
        4**power for power in range(1, 16) if 4**power <= width // 2
    ]
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -width % segment_lengths[-1]))
    )
    levels = []
    for length in reversed(segment_lengths):
        segments = padded.reshape(num_vectors, padded.shape[1] // length, length)
        levels.append(
            length**0.5 * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
    return levels


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> Self:
        values = to_matrix(rows["embedding"].combine_chunks(), width)
        levels = compute_segment_statistics(values)
        return cls(
            rows["vec_id"].to_numpy(), values, np.linalg.norm(levels[0], axis=1), levels
        )

    def part(self, start: int, count: int) -> "_Vectors":
        row_slice = slice(start, start + count)
        levels = [level[row_slice] for level in self.levels]
        return _Vectors(
            self.ids[row_slice], self.values[row_slice], self.norms[row_slice], levels
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    finite_vectors = vectors.select("vec_id", "embedding").filter(
        is_finite_vector(F.col("embedding"))
    )
    return deduplicate_by_id(finite_vectors, "vec_id")


def _search_tile(k: int, width: int, skip_own_id: bool, tile: pa.Table) -> pa.Table:
    queries = _Vectors.of(tile.filter(tile["is_query"]), width)
    candidates = _Vectors.of(tile.filter(pc.invert(tile["is_query"])), width)
    return pa.concat_tables(
        _search_top_k(
            queries.part(start, _QUERIES_PER_STEP), candidates, k, skip_own_id
        )
        for start in range(0, max(len(queries.ids), 1), _QUERIES_PER_STEP)
    )


def _search_top_k(
    queries: _Vectors, candidates: _Vectors, k: int, skip_own_id: bool
) -> pa.Table:
    """Scan candidates in growing batches, updating per-query score thresholds after each batch."""
    thresholds = np.full(len(queries.ids), -np.inf)
    query_indices = np.empty(0, int)
    ids = np.empty(0, np.int64)
    scores = np.empty(0, queries.values.dtype)
    num_scanned = 0
    while num_scanned < len(candidates.ids):
        batch = candidates.part(
            num_scanned, min(max(num_scanned, k), _CANDIDATES_PER_STEP)
        )
        num_scanned += len(batch.ids)
        rows, columns = _prune_candidates(queries, batch, thresholds, skip_own_id)
        batch_scores = _exact_scores(queries, batch, rows, columns)
        accepted = np.flatnonzero(batch_scores >= thresholds[rows])
        query_indices = np.concatenate([query_indices, rows[accepted]])
        ids = np.concatenate([ids, batch.ids[columns[accepted]]])
        scores = np.concatenate([scores, batch_scores[accepted]])

        order = np.lexsort((ids, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth_best = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_indices[kth_best]] = scores[kth_best]
        query_indices = query_indices[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return pa.table(
        {"query_id": queries.ids[query_indices], "vec_id": ids, "score": scores}
    )


def _prune_candidates(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray, skip_own_id: bool
) -> tuple[np.ndarray, ...]:
    """Return pairs whose upper bound meets the threshold at every level, within rounding error."""
    thresholds = thresholds - 1e-9 * queries.norms * candidates.norms.max()
    mask = (queries.ids[:, None] != candidates.ids) | (not skip_own_id)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        if np.count_nonzero(mask) > _DENSE_SHARE * mask.size:
            mask &= query_stats @ candidate_stats.T >= thresholds[:, None]
        else:
            rows, columns = np.nonzero(mask)
            mask[rows, columns] = (
                _compute_inner_products(query_stats, candidate_stats, rows, columns)
                >= thresholds[rows]
            )
    return np.nonzero(mask)


def _exact_scores(
    queries: _Vectors, candidates: _Vectors, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    def compute_scores(dtype: type) -> np.ndarray:
        left = queries.values.astype(dtype)
        right = candidates.values.astype(dtype)
        return _compute_inner_products(left, right, rows, columns)

    if queries.values.dtype == np.float64:
        return compute_scores(np.float64)
    score_bound = queries.norms.max(initial=0) * candidates.norms.max()
    if score_bound < 2**23:
        return compute_scores(np.float32).astype(np.int64)
    scores = compute_scores(np.int64)
    if score_bound >= 2**62:
        estimates = compute_scores(np.float64)
        scores[estimates >= _LONG.max], scores[estimates <= _LONG.min] = (
            _LONG.max,
            -_LONG.max,
        )
    return scores


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products for the given index pairs, in batches that fit the CPU cache."""
    products = np.empty(len(rows), left.dtype)
    batch_size = max(1, _COMPONENTS_PER_GATHER // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        products[batch] = np.einsum("ij,ij->i", *pairs)
    return products
