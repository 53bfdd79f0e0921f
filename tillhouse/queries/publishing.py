"""Publish views, exports and aggregate tables for consumers from a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sum_or_zero
from tillhouse.jobs import daily, steps
from tillhouse.jobs.publish import publish_views
from tillhouse.jobs.totals import refresh_monthly_totals
from tillhouse.model.dimensions import CUSTOMER, DIMENSIONS
from tillhouse.model.feeds import LOAD, SALES
from tillhouse.model.tables import MONTHLY_REFRESHES, SUCCESS
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.customers import mask_opted_out_history
from tillhouse.plans.extracts import build_star_extract
from tillhouse.plans.history import FeedHistory
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.exports import export
from tillhouse.sources.feeds import (
    filter_daily_batches,
    split_initial_and_daily,
    list_loads,
    read_batch_log,
    read_feeds,
)
from tillhouse.sources.warehouse import Warehouse

_STATUS_VIEW = "vw_etl_batch_status"
# Maps each mart view to its (line count column, total value column).
_MART_MEASURES = {
    "vw_monthly_sales_summary": ("num_transactions", "total_net_revenue"),
    "vw_store_performance": ("num_transactions", "total_net_revenue"),
    "vw_product_performance": ("num_transactions", "total_net_revenue"),
    "vw_customer_summary": ("num_transactions", "lifetime_value"),
    "vw_returns_analysis": ("num_orders", "total_value"),
    "vw_channel_payment_mix": ("num_transactions", "total_net_revenue"),
}


def marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, publish the seven views, and return their row counts and totals."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.run() as run:
        steps.update_star_only(run, read_feeds(spark, data_dir))
    views = publish_views(warehouse, read_batch_log(spark, data_dir))
    totals = {view: _aggregate_view_totals(view, spark.table(view)) for view in views}
    return union_labelled("view_name", totals)


def live_mart_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views once, after the initial load, and snapshot totals as batches arrive."""
    feeds = read_feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    batch_dates = list_loads(filter_daily_batches(feeds))
    scratch = Scratch(spark)
    daily.apply_batches(warehouse, feeds, [None])
    views = publish_views(warehouse)
    totals_by_phase = {}
    is_applied_batch = (F.col("status") == SUCCESS) & F.col(LOAD).isNotNull()
    for phase, batches in {
        "initial": [],
        "backlog": batch_dates[:-1],
        "latest": batch_dates[-1:],
    }.items():
        daily.apply_batches(warehouse, feeds, batches)
        view_dfs = {view: spark.table(view) for view in views}
        view_dfs[_STATUS_VIEW] = view_dfs[_STATUS_VIEW].filter(is_applied_batch)
        totals = {view: _aggregate_view_totals(view, view_dfs[view]) for view in views}
        totals_by_phase[phase] = scratch.save(union_labelled("view_name", totals))
    return union_labelled("phase", totals_by_phase)


def monthly_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the monthly totals over all loads and return the changes per load."""
    warehouse = Warehouse.temporary(spark)
    for feeds in split_initial_and_daily(read_feeds(spark, data_dir, [SALES])):
        with warehouse.run() as run:
            steps.append_new_sales(run, feeds[SALES])
            refresh_monthly_totals(run)
    return warehouse.read(MONTHLY_REFRESHES)


def star_sales_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales with date, customer, product and store columns, partitioned by fiscal year."""
    history = FeedHistory(spark, data_dir)
    members = {dimension: history.members(dimension) for dimension in DIMENSIONS}
    denormalized_sales = build_star_extract(
        history.lines(), members, skew_like=history.raw(SALES)
    )
    return export(
        denormalized_sales,
        output_dir or Scratch(spark).path("star_sales"),
        "fiscal_year",
    )


def customer_history_masked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all customer versions, masking the contact details of opted-out customers."""
    masked_history = mask_opted_out_history(
        FeedHistory(spark, data_dir).members(CUSTOMER)
    )
    return export(masked_history, output_dir or Scratch(spark).path("customer_history"))


def _aggregate_view_totals(view: str, df: DataFrame) -> DataFrame:
    total_lines = F.lit(None).cast("bigint")
    total_value = F.lit(None).cast(TOTAL_TYPE)
    if view in _MART_MEASURES:
        count_col, value_col = _MART_MEASURES[view]
        total_lines = F.coalesce(F.sum(count_col), F.lit(0))
        total_value = sum_or_zero(value_col)
    return df.agg(
        F.count("*").alias("row_count"),
        total_lines.alias("total_lines"),
        total_value.alias("total_value"),
    )
