"""Deduplication and top-N-per-key operators that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join, measure_skew
from tillhouse.runtime.scratch import Scratch

POSITION = "position"
IS_FIRST = "is_first"
FIRST_VALUE = "first_value"

Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based `position`.

    Spark applies the window group limit both before and after the shuffle, so a hot key shuffles
    at most `limit` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(POSITION, row_number).filter(F.col(POSITION) <= limit)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by keeping the first row per key. If rows are identical, only one is kept."""
    return top_n_per_key(df, keys, order_by, 1).drop(POSITION)


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add `is_first` and `first_value` (the `value_col` of the key's first row) to every row.

    Duplicates are retained, so no limit can shrink a hot key before the window's shuffle. Rows with
    hot keys therefore bypass the window: they are materialised with unique row ids, then joined to
    a lookup of the first row id per key.
    """
    skew = measure_skew(df, keys)
    if not skew:
        return _flag_first_by_window(df, keys, order_by, value_col)

    id_columns = {"_keys": F.struct(*keys), "_row": F.monotonically_increasing_id()}
    hot_df = scratch.save(df.filter(skew.is_hot()).withColumns(id_columns))
    first_rows_df = keep_first(hot_df, keys, order_by).select(
        "_keys", "_row", value_col
    )
    flagged_df = (
        lookup_join(
            hot_df,
            scratch.save(first_rows_df.toDF("_keys", "_first_row", FIRST_VALUE)),
            ["_keys"],
        )
        .withColumn(IS_FIRST, F.col("_row") == F.col("_first_row"))
        .drop(*id_columns, "_first_row")
    )
    return _flag_first_by_window(
        df.filter(~skew.is_hot()), keys, order_by, value_col
    ).unionByName(flagged_df)


def _flag_first_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            IS_FIRST: F.row_number().over(window) == 1,
            FIRST_VALUE: F.first(value_col).over(window),
        }
    )
