"""Store revenue over time and by region. Sales lines are aggregated per store before windowing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import fiscal_year
from tillhouse.functions.money import TOTAL_TYPE, percent, total, sum_or_zero
from tillhouse.plans.calendar import SALE_DATE
from tillhouse.plans.staging import is_return

_ROLLUP_KEYS = ("fiscal_year", "region", "store_id")
# Rollup level names, indexed by the number of keys rolled up.
_ROLLUP_LEVELS = ["store", "region", "year", "total"]


def fiscal_region_rollup(sales_lines: DataFrame) -> DataFrame:
    """Roll up revenue by store, region, fiscal year and grand total, with percent of parent.

    The input must include a `region` column.
    """
    by_store = sales_lines.groupBy(
        fiscal_year(F.col(SALE_DATE)).alias("fiscal_year"), "region", "store_id"
    )
    depth = F.col("depth")
    revenue = F.col("total_net_revenue")
    totals = (
        by_store.agg(F.count("*").alias("lines"), total("net_amount").alias("net"))
        .rollup(*_ROLLUP_KEYS)
        .agg(
            F.bit_count(F.grouping_id()).alias("depth"),
            F.sum("lines").alias("num_transactions"),
            total("net").alias("total_net_revenue"),
        )
    )
    # Parent revenue is the sum over rows at the same level that share the parent's keys.
    parent_window = Window.partitionBy(
        depth,
        F.when(depth < 2, F.col("fiscal_year")),
        F.when(depth < 1, F.col("region")),
    )
    return totals.withColumn("parent", F.sum(revenue).over(parent_window)).select(
        F.lit(_ROLLUP_LEVELS)[depth].alias("level"),
        *_ROLLUP_KEYS,
        "num_transactions",
        revenue,
        F.when(depth < len(_ROLLUP_KEYS), percent(revenue, F.col("parent"))).alias(
            "pct_of_parent"
        ),
    )


def daily_revenue(sales_lines: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and returned revenue per store and day."""
    return sales_lines.groupBy("store_id", SALE_DATE).agg(
        F.count("*").alias("num_transactions"),
        total("net_amount").alias("total_net_revenue"),
        sum_or_zero(F.when(is_return(), F.col("net_amount"))).alias("returned_net"),
    )


def daily_trend(sales_lines: DataFrame) -> DataFrame:
    """Return daily store revenue with rolling and fiscal year-to-date totals.

    Only days with sales are returned, but the rolling windows span calendar days.
    """
    sale_date = F.col(SALE_DATE)
    revenue = F.col("total_net_revenue")
    daily_window = Window.partitionBy("store_id").orderBy(F.unix_date(sale_date))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        range_total = F.sum(revenue).over(
            daily_window.rangeBetween(start_offset, end_offset)
        )
        return F.coalesce(range_total, F.lit(0)).cast(TOTAL_TYPE)

    ytd_window = Window.partitionBy("store_id", fiscal_year(sale_date)).orderBy(
        sale_date
    )
    return daily_revenue(sales_lines).select(
        "store_id",
        sale_date,
        revenue.alias("net_revenue"),
        sum_revenue_between(-6, 0).alias("net_7d"),
        sum_revenue_between(-27, 0).alias("net_28d"),
        F.sum(revenue).over(ytd_window).cast(TOTAL_TYPE).alias("fiscal_ytd"),
        sum_revenue_between(-7, -7).alias("net_week_before"),
    )
