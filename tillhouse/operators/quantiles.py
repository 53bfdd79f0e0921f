"""An exact median for groups that are too large to sort in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each histogram band has a relative width of about 0.1%, so 22-digit amounts need about 50,000.
BANDS_PER_LOG_UNIT = 1000


def lower_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median per group, ignoring null groups and null values.

    A log-scale histogram locates the band containing the median, so only the distinct values in
    that band need to be sorted.
    """
    value = F.col(value_col)
    frequency = F.col("count")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)
    banded_df = df.filter(value.isNotNull()).select(
        group_col, value_col, band.alias("band")
    )

    group_window = Window.partitionBy(group_col)
    median_rank = F.shiftright(F.sum(frequency).over(group_window) + 1, 1)
    preceding_count = F.sum(frequency).over(group_window.orderBy("band")) - frequency
    median_bands_df = (
        banded_df.groupBy(group_col, "band")
        .count()
        .withColumn("rank_in_band", median_rank - preceding_count)
        .filter(F.col("rank_in_band").between(1, frequency))
        .drop("count")
    )
    return (
        banded_df.groupBy(group_col, "band", value_col)
        .count()
        .join(median_bands_df, [group_col, "band"])
        .withColumn("reached", F.sum(frequency).over(group_window.orderBy(value_col)))
        .filter(F.col("reached") >= F.col("rank_in_band"))
        .groupBy(group_col)
        .agg(F.min(value_col).alias(output_col))
    )
