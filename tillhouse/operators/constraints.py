"""Primary and foreign key checks, needed because Parquet does not enforce constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_labelled_rows, union_all, union_labelled
from tillhouse.operators.merge import block_and_bit
from tillhouse.operators.profiling import COLUMN_NAME, VALUE, count_by_key, value_counts


def count_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row with `violations`, the number of duplicate rows beyond the first per key."""
    return count_by_key(df, key).agg(_rows(F.col("n") - 1).alias("violations"))


def count_foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `null_rows` and `unmatched_rows` counts for each foreign key column.

    `parents` maps each column to a parent table with a column of the same name and type. All keys
    are read in one scan and aggregated before the join, so a hot key contributes only one row.
    """
    keys_df = df.select([F.col(name).cast("string") for name in parents])
    parent_keys_df = union_labelled(
        COLUMN_NAME,
        {
            name: parent_df.select(
                F.col(name).cast("string").alias(VALUE), F.lit(True).alias("found")
            )
            for name, parent_df in parents.items()
        },
    )
    joined_df = value_counts(keys_df, list(parents)).join(
        parent_keys_df.distinct(), [COLUMN_NAME, VALUE], "left"
    )
    is_null = F.col(VALUE).isNull()
    conditions = {
        "null_rows": is_null,
        "unmatched_rows": ~is_null & F.col("found").isNull(),
    }
    violation_counts = {
        name: {
            metric: _rows(F.when((F.col(COLUMN_NAME) == name) & condition, F.col("n")))
            for metric, condition in conditions.items()
        }
        for name in parents
    }
    return joined_df.select(explode_labelled_rows(COLUMN_NAME, violation_counts))


def unmatched_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with `unmatched_keys`, the number of distinct foreign keys with no parent row.

    `parents` is the same as in `count_foreign_key_violations`, but keys must be integers, and null
    never matches. Both sides are aggregated into bitmaps before the shuffle, so each shuffled row
    covers up to 64 distinct keys.
    """
    keys = [F.col(name).cast("bigint") for name in parents]
    child_keys_df = df.select(F.posexplode(F.array(*keys)), F.lit(True))
    parent_key_dfs = (
        parent_df.filter(key.isNotNull()).select(F.lit(position), key, F.lit(False))
        for position, (key, parent_df) in enumerate(zip(keys, parents.values()))
    )
    all_keys_df = union_all(
        side.toDF("position", "key", "is_used")
        for side in (child_keys_df, *parent_key_dfs)
    )
    block, bit = block_and_bit(F.col("key"))
    child_bits, parent_bits = (
        F.bit_or(F.when(condition, F.coalesce(bit, F.lit(1))).otherwise(0))
        for condition in (F.col("is_used"), ~F.col("is_used"))
    )
    unmatched_count = F.bit_count(child_bits.bitwiseAND(F.bitwise_not(parent_bits)))
    block_counts_df = all_keys_df.groupBy("position", block).agg(
        unmatched_count.alias("n")
    )
    return block_counts_df.agg(_rows(F.col("n")).alias("unmatched_keys"))


def _rows(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))
