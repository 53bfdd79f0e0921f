"""Parquet exports for downstream tools."""

from pyspark.sql import DataFrame


def export(df: DataFrame, output_dir: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet to `output_dir`, which must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(output_dir)
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(output_dir)
        .selectExpr(*quoted_columns)
    )
