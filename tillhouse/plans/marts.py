"""Reporting marts built on the sales star schema.

Each mart aggregates facts by surrogate key before joining a dimension. The join then handles one
row per member, avoiding skew from walk-in accounts or the unknown member. All marts count lines
rather than orders, and include returned and cancelled lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    percent,
    ratio,
    total,
    sum_or_zero,
)
from tillhouse.functions.text import redact
from tillhouse.model.dimensions import CUSTOMER, PRODUCT, STORE
from tillhouse.model.feeds import LOAD
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.scd import IS_CURRENT
from tillhouse.plans.calendar import with_calendar
from tillhouse.plans.dimensions import is_known_member
from tillhouse.plans.staging import is_return

HEADLINE_MONTHS = 12
HEADLINE_ROWS = 10

_MONTH = ("year", "month_num", "month_name")
_STORE = ("store_id", "store_name", "region", "city", "state", "store_status")
_PRODUCT = (
    "product_code",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "product_status",
)
_RETURN_GROUP = ("category", "product_name", "order_status", "return_reason")


def monthly_sales_summary(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return line count, units, amounts and average line value per month, in calendar order."""
    by_month = with_calendar(facts, calendar, *_MONTH).groupBy(*_MONTH)
    summary = by_month.agg(
        F.count("*").alias("num_transactions"),
        F.sum("quantity").alias("total_units_sold"),
        total("gross_amount").alias("total_gross_revenue"),
        total("discount_amount").alias("total_discounts"),
        total("tax_amount").alias("total_tax"),
        total("net_amount").alias("total_net_revenue"),
    )
    return summary.withColumn("avg_order_value", _average_line_value()).orderBy(
        "year", "month_num"
    )


def revenue_by_month(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return monthly revenue and line count in calendar order, as a star schema smoke test."""
    return monthly_sales_summary(facts, calendar).select(
        "year",
        "month_name",
        F.col("total_net_revenue").alias("total_revenue"),
        "num_transactions",
    )


def store_performance(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return line count, units and revenue per known store with sales, highest revenue first."""
    known_stores = stores.filter(is_known_member(STORE)).select(STORE.key, *_STORE)
    return (
        known_stores.join(_aggregate_sales(facts, STORE.key), STORE.key)
        .drop(STORE.key)
        .withColumn("avg_order_value", _average_line_value())
        .orderBy(F.desc("total_net_revenue"))
    )


def product_performance(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return line count, units and revenue per known product, highest revenue first.

    Products are grouped by their descriptive attributes at the time of sale, so a rename splits a
    product into two rows but a price change does not.
    """
    return (
        products.filter(is_known_member(PRODUCT))
        .join(_aggregate_sales(facts, PRODUCT.key), PRODUCT.key)
        .groupBy(*_PRODUCT)
        .agg(
            F.sum("num_transactions").alias("num_transactions"),
            F.sum("total_units_sold").alias("total_units_sold"),
            total("total_net_revenue").alias("total_net_revenue"),
        )
        .withColumn("avg_transaction_value", _average_line_value())
        .orderBy(F.desc("total_net_revenue"))
    )


def customer_summary(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return purchase totals for every customer's current version; a new version resets them.

    Email and phone are redacted for opted-out customers. Names are not, so this is not anonymized.
    """
    opted_out = F.col("gdpr_opt_out")
    current = customers.filter(F.col(IS_CURRENT) & is_known_member(CUSTOMER))
    return current.join(_purchases_by_version(facts), CUSTOMER.key, "left").select(
        "customer_id",
        "customer_name",
        redact(F.col("email"), opted_out).alias("email"),
        redact(F.col("phone"), opted_out).alias("phone"),
        "city",
        "state",
        "loyalty_tier",
        "status",
        opted_out,
        F.coalesce("lines", F.lit(0)).alias("num_transactions"),
        F.coalesce("value", F.lit(0)).cast(TOTAL_TYPE).alias("lifetime_value"),
        date_from_key(F.col("last_date_key")).alias("last_purchase_date"),
    )


def customer_lifetime_value(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return purchase totals for every customer across all of their versions."""
    versions = customers.filter(is_known_member(CUSTOMER))
    current_attrs = [
        F.max_by(name, IS_CURRENT).alias(name)
        for name in ("customer_name", "loyalty_tier")
    ]
    return (
        versions.join(_purchases_by_version(facts), CUSTOMER.key, "left")
        .groupBy("customer_id")
        .agg(
            *current_attrs,
            F.count("*").alias("num_versions"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("num_transactions"),
            sum_or_zero("value").alias("lifetime_value"),
            date_from_key(F.min("first_date_key")).alias("first_purchase_date"),
            date_from_key(F.max("last_date_key")).alias("last_purchase_date"),
        )
    )


def returns_analysis(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate returned and cancelled lines by product and reason, highest count first.

    Unknown products are included.
    """
    by_version = _aggregate_sales(
        facts.filter(is_return()), PRODUCT.key, "order_status", "return_reason"
    )
    return (
        by_version.join(
            products.select(PRODUCT.key, "category", "product_name"), PRODUCT.key
        )
        .groupBy(*_RETURN_GROUP)
        .agg(
            F.sum("num_transactions").alias("num_orders"),
            total("total_net_revenue").alias("total_value"),
        )
        .orderBy(F.desc("num_orders"))
    )


def channel_payment_mix(facts: DataFrame) -> DataFrame:
    """Return line count, revenue and line share per channel and payment mode, most lines first."""
    line_count = F.col("num_transactions")
    mix = _aggregate_sales(facts, "sales_channel", "payment_mode").drop(
        "total_units_sold"
    )
    # The unpartitioned window only processes one aggregated row per channel and payment mode.
    share = percent(line_count, F.sum(line_count).over(Window.partitionBy()))
    return mix.withColumn("pct_of_all_transactions", share).orderBy(line_count.desc())


def batch_status(attempts: DataFrame) -> DataFrame:
    """Return every attempt in a batch log with its duration and main row counts, newest first."""
    duration = (F.col("finished_at") - F.col("started_at")).cast("decimal(18,6)")
    return attempts.select(
        "batch_id",
        LOAD,
        "status",
        "started_at",
        "finished_at",
        duration.alias("duration_seconds"),
        "sales_rows_appended",
        "fact_rows_appended",
        "error_message",
    ).orderBy(F.desc(LOAD), F.desc("started_at"))


def headline_rows(
    facts: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Union the first twelve months and the top ten stores, products and return groups."""
    sales_measures = ("num_transactions", "total_net_revenue")
    return_measures = ("num_orders", "total_value")
    by_value = [F.desc("net_value"), F.desc("num_lines")]
    month = F.format_string("%04d-%02d", "year", "month_num")
    return_group = F.array_join(F.array(*_RETURN_GROUP), "|", "")
    top_rows_by_mart = {
        "monthly_sales_summary": _top_rows(
            monthly_sales_summary(facts, calendar),
            month,
            sales_measures,
            [],
            HEADLINE_MONTHS,
        ),
        "store_performance": _top_rows(
            store_performance(facts, stores),
            F.col("store_id"),
            sales_measures,
            by_value,
        ),
        "product_performance": _top_rows(
            product_performance(facts, products),
            F.col("product_code"),
            sales_measures,
            by_value,
        ),
        "returns_analysis": _top_rows(
            returns_analysis(facts, products),
            return_group,
            return_measures,
            by_value[::-1],
        ),
    }
    return union_labelled("mart", top_rows_by_mart)


def _top_rows(
    mart: DataFrame,
    label: Column,
    measures: tuple[str, str],
    order_by: list[Column],
    limit: int = HEADLINE_ROWS,
) -> DataFrame:
    order_by = [*order_by, F.asc("label")]
    df = mart.select(label, *measures).toDF("label", "num_lines", "net_value")
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def _aggregate_sales(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.count("*").alias("num_transactions"),
        F.sum("quantity").alias("total_units_sold"),
        total("net_amount").alias("total_net_revenue"),
    )


def _purchases_by_version(facts: DataFrame) -> DataFrame:
    return facts.groupBy(CUSTOMER.key).agg(
        F.count("*").alias("lines"),
        total("net_amount").alias("value"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )


def _average_line_value() -> Column:
    return ratio(F.col("total_net_revenue"), F.col("num_transactions"), AMOUNT_TYPE)
