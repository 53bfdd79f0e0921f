"""Approximate aggregations using fixed-size sketches, to avoid shuffling every value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import fiscal_year, year_month
from tillhouse.functions.text import first_matching_label, is_non_empty
from tillhouse.operators.frames import explode_labelled_rows
from tillhouse.operators.profiling import COLUMN_NAME, VALUE, cells
from tillhouse.plans.calendar import SALE_DATE

# 2^14 registers give a standard error of 0.8 percent in an 8 KB sketch.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 75, 99)
COUNTER_BUCKETS = 2048


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-empty count and approximate distinct count of each string column."""
    metrics = {
        name: {
            "filled_rows": F.count_if(is_non_empty(F.col(name))),
            "approx_distinct": F.hll_sketch_estimate(_cardinality_sketch(name)),
        }
        for name in columns
    }
    return df.select(explode_labelled_rows(COLUMN_NAME, metrics))


def active_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, per fiscal year and overall.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    day = F.col(SALE_DATE)
    month = F.col("month")
    year = F.col("year")
    monthly_sketches = lines.groupBy(
        fiscal_year(day).alias("year"), year_month(day).alias("month")
    ).agg(
        F.count("*").alias("lines"),
        _cardinality_sketch("customer_id").alias("customers"),
        _cardinality_sketch("order_id").alias("orders"),
    )
    periods = monthly_sketches.rollup("year", "month").agg(
        F.sum("lines").alias("num_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )
    level = first_matching_label(
        {"month": month.isNotNull(), "fiscal_year": year.isNotNull()}
    )
    return periods.select(
        level.otherwise("total").alias("level"),
        F.coalesce(month, year.cast("string"), F.lit("ALL")).alias("period"),
        "num_lines",
        "approx_customers",
        "approx_orders",
    )


def estimate_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Return min, max and approximate percentiles of net amount per channel and fiscal year."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("net_amount", probabilities, QUANTILE_ACCURACY)
    return lines.groupBy(
        "sales_channel", fiscal_year(F.col(SALE_DATE)).alias("fiscal_year")
    ).agg(
        F.count("*").alias("num_lines"),
        F.min("net_amount").alias("min_net"),
        F.max("net_amount").alias("max_net"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(PERCENTILES)
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find the values that account for at least `min_percent` of a column's rows.

    The first pass counts rows in a fixed number of hash buckets, giving an upper bound on each
    value's count. The second counts only the values in heavy buckets, a small fraction of all.
    """
    bucket = F.pmod(
        F.xxhash64(COLUMN_NAME, VALUE), F.lit(COUNTER_BUCKETS * len(columns))
    )
    unpivoted_df = cells(df, columns)
    bucket_counts = dict(unpivoted_df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values()) // len(columns)
    heavy_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count * 100 >= total_rows * min_percent
    ]
    return (
        unpivoted_df.filter(F.col(VALUE).isNotNull() & bucket.isin(heavy_buckets))
        .groupBy(COLUMN_NAME, F.col(VALUE).alias("key_value"))
        .agg(F.count("*").alias("approx_rows"))
        .filter(F.col("approx_rows") * 100 >= total_rows * min_percent)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def _cardinality_sketch(name: str) -> Column:
    """Build an HLL sketch of non-empty values, hashed as numbers are much faster than strings."""
    return F.hll_sketch_agg(F.when(F.col(name) != "", F.xxhash64(name)), SKETCH_BITS)
