"""Gapless row numbers without sorting all rows in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
# Broadcasting this many bucket offsets takes a few tens of megabytes, regardless of row count.
MAX_BROADCAST_OFFSETS = 64 * BUCKETS

BUCKET = "_bucket"
_RANK = "_rank_in_bucket"


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_col: str,
    id_cols: Sequence[str],
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Add 1-based row numbers as `output_col`, ordered by `order_col` with nulls first.

    Rows that tie on `order_col` must differ in `id_cols`. Rows are hashed into buckets, ranked
    within each, and offset by the cumulative size of the preceding buckets. Only the bucket sizes
    go through a single task. The result depends on the values alone, never on partitioning. `df`
    is scanned twice, so it should be materialized.
    """
    ranked_df = rank_in_buckets(
        with_bucket(df, id_cols, num_buckets), order_col, id_cols
    )
    return _number_ranked(ranked_df, output_col, order_col)


def with_bucket(
    df: DataFrame, id_cols: Sequence[str], num_buckets: int = BUCKETS
) -> DataFrame:
    """Add the hash bucket column used for row numbering."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*id_cols), F.lit(num_buckets)))


def rank_in_buckets(df: DataFrame, order_col: str, id_cols: Sequence[str]) -> DataFrame:
    """Rank rows per bucket and `order_col` value. Input partitioned by bucket needs no shuffle."""
    bucket_window = Window.partitionBy(BUCKET, order_col).orderBy(*id_cols)
    return df.withColumn(_RANK, F.row_number().over(bucket_window))


def assign_surrogate_keys(
    new_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_col: str,
    id_cols: Sequence[str],
) -> DataFrame:
    """Assign positive surrogate keys above the maximum in `existing_df`, ordered by `order_col`."""
    return _offset_by_max_key(
        existing_df, add_row_numbers(new_df, key, order_col, id_cols), key
    )


def assign_ranked_surrogate_keys(
    ranked_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_col: str,
    cardinality: int | None = None,
) -> DataFrame:
    """Assign keys like `assign_surrogate_keys`, given the materialized output of `rank_in_buckets`.

    If `cardinality`, the number of distinct `order_col` values, is low, the rows are not shuffled.
    """
    broadcast_offsets = (
        cardinality is not None and cardinality * BUCKETS <= MAX_BROADCAST_OFFSETS
    )
    return _offset_by_max_key(
        existing_df, _number_ranked(ranked_df, key, order_col, broadcast_offsets), key
    )


def _number_ranked(
    ranked_df: DataFrame,
    output_col: str,
    order_col: str,
    broadcast_offsets: bool = False,
) -> DataFrame:
    df = ranked_df.withColumn("_slot", F.struct(order_col, BUCKET))
    bucket_size = F.col("count")
    offset = F.sum(bucket_size).over(Window.orderBy("_slot")) - bucket_size
    offsets_df = df.groupBy("_slot").count().select("_slot", offset.alias("_offset"))
    return (
        df.join(F.broadcast(offsets_df) if broadcast_offsets else offsets_df, "_slot")
        .withColumn(output_col, F.col("_offset") + F.col(_RANK))
        .drop("_slot", "_offset", BUCKET, _RANK)
    )


def _offset_by_max_key(
    existing_df: DataFrame, numbered_df: DataFrame, key: str
) -> DataFrame:
    max_key = existing_df.agg(F.greatest(F.max(key), F.lit(0))).scalar()
    return numbered_df.withColumn(key, F.col(key) + max_key)
