"""Text column profiling. Each profile covers any number of columns in one pass over a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import count_true
from tillhouse.functions.text import first_matching_label, is_blank, matches
from tillhouse.operators.frames import explode_labelled_rows, sum_by_key

COLUMN_NAME = "column_name"
VALUE = "value"

BLANK_PATTERN = "BLANK"
OTHER_PATTERN = "OTHER/UNKNOWN"


def cells(df: DataFrame, columns: Sequence[str], *id_cols: Column | str) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`, keeping `id_cols` on every row."""
    return df.unpivot(list(id_cols), list(columns), COLUMN_NAME, VALUE)


def count_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `total_rows` and `blank_rows` counts for each column."""
    row_count = F.count("*")
    counts = {
        name: {"total_rows": row_count, "blank_rows": F.count_if(is_blank(F.col(name)))}
        for name in columns
    }
    return df.select(explode_labelled_rows(COLUMN_NAME, counts))


def count_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count `n` for each key, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Return duplicate keys with their row count `n` and any additional aggregates."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"), *aggs).filter(F.col("n") > 1)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each `value` in each column."""
    return count_by_key(cells(df, columns), COLUMN_NAME, VALUE)


def column_checksums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts of rows, nulls, distinct values and characters for each column."""
    row_count = F.count("*")
    metrics = {
        name: {
            "row_count": row_count,
            "null_count": row_count - F.count(name),
            "total_chars": F.sum(F.length(name)),
        }
        for name in columns
    }
    values_df = cells(df, columns).distinct()
    cardinality_df = values_df.groupBy(COLUMN_NAME).agg(
        F.count(VALUE).alias("distinct_count")
    )
    stats_df = sum_by_key(
        [df.select(explode_labelled_rows(COLUMN_NAME, metrics)), cardinality_df],
        COLUMN_NAME,
    )
    return stats_df.select(
        COLUMN_NAME, "row_count", "null_count", "distinct_count", "total_chars"
    )


def measure_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize text columns in a single row of `table_rows`, `null_cells` and `total_chars`."""
    null_count = count_true(F.col(name).isNull() for name in columns)
    return df.agg(
        F.count("*").alias("table_rows"),
        F.coalesce(F.sum(null_count), F.lit(0)).alias("null_cells"),
        F.coalesce(F.sum(F.length(F.concat_ws("", *columns))), F.lit(0)).alias(
            "total_chars"
        ),
    )


def classify_pattern(value: Column, patterns: Mapping[str, str]) -> Column:
    """Return the first matching pattern's name, or else `BLANK_PATTERN` or `OTHER_PATTERN`."""
    cases = {name: matches(value, pattern) for name, pattern in patterns.items()}
    return first_matching_label({**cases, BLANK_PATTERN: is_blank(value)}).otherwise(
        OTHER_PATTERN
    )


def count_patterns(
    df: DataFrame, columns: Sequence[str], patterns: Mapping[str, str], output_col: str
) -> DataFrame:
    """Count each column's values, grouped by the first pattern they match."""
    pattern_name = classify_pattern(F.col(VALUE), patterns)
    return count_by_key(cells(df, columns), COLUMN_NAME, pattern_name.alias(output_col))
