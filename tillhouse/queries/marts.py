"""Reporting marts built from a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.dimensions import CUSTOMER, PRODUCT, STORE, Dimension
from tillhouse.plans import marts
from tillhouse.plans.calendar import build_calendar
from tillhouse.plans.history import FeedHistory
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.feeds import read_batch_log

# Non-key fact columns used by the four headline marts. They are materialized once and shared.
_HEADLINE_FACT_COLUMNS = (
    "date_key",
    "quantity",
    "gross_amount",
    "discount_amount",
    "tax_amount",
    "net_amount",
    "order_status",
    "return_reason",
)


def _build_facts_and_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Return the facts with surrogate keys resolved for one dimension, and that dimension."""
    history = FeedHistory(spark, data_dir)
    dimension_df = history.dimension(dimension)
    return history.facts({dimension: dimension_df}), dimension_df


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units, revenue, discounts, tax and average line value by month."""
    facts = FeedHistory(spark, data_dir).facts({})
    return marts.monthly_sales_summary(facts, build_calendar(spark))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and line count by month."""
    return marts.revenue_by_month(
        FeedHistory(spark, data_dir).facts({}), build_calendar(spark)
    )


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units, revenue and average line value by store, top performers first."""
    return marts.store_performance(*_build_facts_and_dimension(spark, data_dir, STORE))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics by product, using the product attributes as of the sale date."""
    return marts.product_performance(
        *_build_facts_and_dimension(spark, data_dir, PRODUCT)
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases for each customer's current version, masking opted-out contact details."""
    return marts.customer_summary(
        *_build_facts_and_dimension(spark, data_dir, CUSTOMER)
    )


def customer_lifetime_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's lifetime purchases across all SCD Type 2 versions."""
    return marts.customer_lifetime_value(
        *_build_facts_and_dimension(spark, data_dir, CUSTOMER)
    )


def returns_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returned and cancelled sales, with their reasons and total value."""
    return marts.returns_analysis(*_build_facts_and_dimension(spark, data_dir, PRODUCT))


def channel_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue by sales channel and payment mode."""
    return marts.channel_payment_mix(FeedHistory(spark, data_dir).lines())


def mart_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the top rows of the monthly, store, product and returns marts into one report."""
    history = FeedHistory(spark, data_dir)
    stores = history.dimension(STORE)
    products = history.dimension(PRODUCT)
    facts = history.facts({STORE: stores, PRODUCT: products})
    facts = Scratch(spark).save(
        facts.select(STORE.key, PRODUCT.key, *_HEADLINE_FACT_COLUMNS)
    )
    return marts.headline_rows(facts, build_calendar(spark), stores, products)


def batch_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attempt in the batch log of `data_dir` with its duration, newest first."""
    return marts.batch_status(read_batch_log(spark, data_dir))
