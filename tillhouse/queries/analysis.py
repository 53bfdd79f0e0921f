"""Store, order, pricing and customer analytics over a directory of raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensions import CUSTOMER, PRODUCT, STORE
from tillhouse.model.feeds import CUSTOMERS, LOAD, SALES
from tillhouse.plans import customers, orders, pricing, stores
from tillhouse.plans.facts import enrich
from tillhouse.plans.history import FeedHistory
from tillhouse.queries import RUN_DATE
from tillhouse.runtime.scratch import Scratch

SIX_MONTHS_BEFORE_RUN = date(2025, 6, 30)


def fiscal_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by fiscal year, region and store, with subtotals and shares."""
    history = FeedHistory(spark, data_dir)
    sales_lines = enrich(
        history.lines(),
        {STORE: history.members(STORE)},
        {STORE: {"region": "region"}},
        known_by=F.col(LOAD),
        skew_like=history.raw(SALES),
    )
    return stores.fiscal_region_rollup(sales_lines)


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with rolling one-week, four-week and fiscal YTD metrics."""
    return stores.daily_trend(FeedHistory(spark, data_dir).lines_with(STORE, []))


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and order value statistics by month."""
    return orders.order_value_summary(
        FeedHistory(spark, data_dir).lines(), Scratch(spark)
    )


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that were ordered together at least three times."""
    return orders.basket_affinity(FeedHistory(spark, data_dir).lines(), Scratch(spark))


def list_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose gross or tax does not match the point-in-time list price and tax rate."""
    sales_lines = FeedHistory(spark, data_dir).lines_with(
        PRODUCT, pricing.PRICE_COLUMNS
    )
    return pricing.audit_list_prices(sales_lines)


def loyalty_tier_migration(
    spark: SparkSession,
    data_dir: str,
    start: date = SIX_MONTHS_BEFORE_RUN,
    end: date = RUN_DATE,
) -> DataFrame:
    """Count customers per loyalty tier transition between `start` and `end`."""
    return customers.tier_migration(
        FeedHistory(spark, data_dir).members(CUSTOMER), start, end
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    history = FeedHistory(spark, data_dir)
    return customers.cohort_retention(history.lines(), history.known_keys(CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer ID to a cluster of IDs that likely belong to the same person."""
    return customers.build_identity_clusters(
        FeedHistory(spark, data_dir).kept(CUSTOMERS), Scratch(spark)
    )


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate customers, using fuzzy matching to allow for typos."""
    return customers.find_fuzzy_matches(
        FeedHistory(spark, data_dir).latest(CUSTOMERS), Scratch(spark)
    )
