"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sum_by_key(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Sum the non-key columns of several DataFrames by key, treating missing columns as 0.

    This aligns reports on different tables like a null-safe full outer join.
    """
    unioned_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sums = [
        F.coalesce(F.sum(field.name), F.lit(0)).cast(field.dataType).alias(field.name)
        for field in unioned_df.schema
        if field.name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*sums)


def explode_labelled_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a `stack` expression with one row per entry: its name in `label_col`, then its columns.

    All entries must have the same columns. These may be aggregates, which produces a long-format
    report in a single pass over a table.
    """
    columns = list(next(iter(rows.values())))
    exprs = [
        expr
        for name, row in rows.items()
        for expr in (F.lit(name), *map(row.get, columns))
    ]
    return F.stack(F.lit(len(rows)), *exprs).alias(label_col, *columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows; missing values become null.

    Converting through Arrow embeds the rows in the query plan, so no Python worker is started.
    """
    if not rows:
        return create_empty_df(spark, schema)
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
