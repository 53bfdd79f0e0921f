"""Run DuckDB queries on a data directory and compare Spark results against them."""

import tomllib
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.queries.sql import prepend_shared_ctes

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def fetch_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement that may reference the shared CTEs and return its rows."""
    return connect(data_dir).sql(prepend_shared_ctes(statement)).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the query returns rows and `result_df` matches its columns' values and types."""
    expected = connect(data_dir).sql(sql)
    actual_df = result_df.select(*expected.columns)
    types = [str(data_type).lower() for data_type in expected.types]
    assert [_SPARK_TYPES.get(name, name) for name in types] == [
        name for _, name in actual_df.dtypes
    ]
    expected_rows = _to_multiset(expected.fetchall())
    actual_rows = _to_multiset(actual_df.collect())
    assert (
        expected_rows
    ), "The statement finds no rows, so the comparison would prove nothing"
    assert (
        expected_rows == actual_rows
    ), f"missing {list(expected_rows - actual_rows)[:3]}, unexpected {list(actual_rows - expected_rows)[:3]}"


def assert_has_declared_columns(result_df: DataFrame, entry_point: str) -> None:
    """Assert that column names, order and types exactly match the entry point's public schema."""
    schemas = tomllib.loads(Path(__file__).with_name("result_columns.toml").read_text())
    assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
        schemas[entry_point].split()
    )


def _to_multiset(rows: list[tuple]) -> Counter:
    def normalize(value):
        return f"{value:.10g}" if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row)) for row in rows)
