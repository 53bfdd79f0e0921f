"""DataFrame helpers that keep partitions balanced under heavy key skew."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import Scratch
from tillhouse.runtime.session import setting

# With a few numeric columns, this many rows take about 64 MB in Spark's broadcast hash table.
BROADCAST_ROWS = 1_000_000
ROWS_PER_SLICE = 100_000


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files as soon as it ends. Use for materialized steps.

    Otherwise the files fill the executors' disks until the application's next garbage collection.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to 4 MB. Use for steps whose shuffles fill the executors' heaps."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 22))


def get_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def hash_partition_id(num_partitions: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a partition id that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_partitions))


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if within `BROADCAST_ROWS`."""
    return F.broadcast(narrow_df) if narrow_df.count() <= BROADCAST_ROWS else narrow_df


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `key`. Only about that many are shuffled."""
    bucket = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(max(df.count(), 1)))
    return df.filter(bucket < max_rows).orderBy(bucket, key).limit(max_rows)


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Keep the minimum row per `key`, casting the key to long and dropping rows with a null key."""
    value_struct = F.struct(*(name for name in df.columns if name != key))
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("long").alias(key))
        .agg(F.min(value_struct).alias("least"))
        .select(key, "least.*")
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN components."""
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return F.coalesce(is_finite, F.lit(False))


def compute_shuffled_offsets(
    df: DataFrame,
    group_col: str,
    amount: Column,
    id_cols: Sequence[Column | str],
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Compute an exclusive prefix sum of `amount` per group, in deterministic pseudorandom order.

    Returns the rows with the prefix sum in `before`, and a DataFrame of each group's `total`.
    Rows are ordered by a hash of `id_cols`, and `group_col` must not be null. Each group is split
    into hash-range slices that are summed independently; only the subtotals go to a single task.
    There are enough slices even if one group holds all rows. `df` is evaluated more than once.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(
        get_num_partitions(df.count(), ROWS_PER_SLICE), num_partitions
    ).bit_length()
    df = df.withColumns({"_amount": amount, "_draw": F.xxhash64(*id_cols)})
    df = df.withColumn("_slice", F.shiftright("_draw", 64 - slice_bits))

    def sum_preceding(
        column: str, partition_by: list[str], order_by: list[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    subtotals_df = df.groupBy(group_col, "_slice").agg(F.sum("_amount").alias("_sum"))
    slices_df = scratch.save(
        subtotals_df.withColumn("_base", sum_preceding("_sum", [group_col], ["_slice"]))
    )
    offset_in_slice = sum_preceding(
        "_amount", [group_col, "_slice"], ["_draw", *id_cols]
    )
    offsets_df = (
        df.withColumn("before", offset_in_slice)
        .join(slices_df, [group_col, "_slice"])
        .withColumn("before", F.col("_base") + F.col("before"))
        .drop("_amount", "_draw", "_slice", "_sum", "_base")
    )
    return offsets_df, slices_df.groupBy(group_col).agg(F.sum("_sum").alias("total"))
