"""Helpers for building test DataFrames, collecting results and inspecting query plans."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import create_local_df


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 1
) -> DataFrame:
    """Create a DataFrame from tuples and optionally repartition it."""
    column_names = StructType.fromDDL(schema).names
    df = create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )
    return df if partitions == 1 else df.repartition(partitions)


def collect_tuples(rows: DataFrame, *columns) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def bag(rows: DataFrame, *columns) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_tuples(rows, *columns))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan without truncating field lists."""
    jvm = rows.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total row count across all shuffles. The DataFrame must already be collected."""
    final_plan = get_physical_plan(collected_df).partition("== Initial Plan ==")[0]
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", final_plan)
    return sum(round(float(count)) for count in counts)


def get_shuffled_columns(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(rows)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def shuffles_of_writes() -> Iterator[list[set[str]]]:
    """Record `get_shuffled_columns` for every DataFrame written to Parquet within the context."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        shuffles.extend(get_shuffled_columns(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield shuffles


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
