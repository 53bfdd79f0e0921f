"""Order-level analysis, complementing the line-level marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.money import TOTAL_TYPE, ratio, total
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.quantiles import lower_median
from tillhouse.plans.calendar import SALE_DATE
from tillhouse.plans.staging import is_return
from tillhouse.runtime.scratch import Scratch


def order_value_summary(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return monthly order count, mean and median order value, and count of orders with a return.

    Each order is assigned to the month of its earliest line.
    """
    orders = scratch.save(
        lines.filter(is_non_empty(F.col("order_id")))
        .groupBy("order_id")
        .agg(
            year_month(F.min(SALE_DATE)).alias("year_month"),
            F.count("*").alias("lines"),
            total("net_amount").alias("value"),
            F.bool_or(is_return()).alias("has_return"),
        )
        .drop("order_id")
    )
    monthly = orders.groupBy("year_month").agg(
        F.count("*").alias("num_orders"),
        F.sum("lines").alias("num_lines"),
        total("value").alias("total_net_revenue"),
        ratio(total("value"), F.count("*"), TOTAL_TYPE).alias("avg_order_value"),
        F.count_if("has_return").alias("orders_with_return"),
    )
    medians = lower_median(orders, "year_month", "value", "median_order_value")
    *leading_cols, last_col = monthly.columns
    return monthly.join(medians, "year_month").select(
        *leading_cols, "median_order_value", last_col
    )


def basket_affinity(
    lines: DataFrame, scratch: Scratch, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders.

    A lift above 1 means the pair occurs more often than expected by chance.
    """
    basket_items = scratch.save(
        lines.filter(
            is_non_empty(F.col("order_id")) & is_non_empty(F.col("product_code"))
        )
        .select(F.col("order_id").alias("basket"), F.col("product_code").alias("item"))
        .distinct()
    )
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return find_frequent_pairs(basket_items, min_orders, scratch).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("shared").cast("double") * total_baskets / expected).alias("lift"),
    )
