"""Build the dimensions from a directory of raw feeds and query their change history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import checks, steps
from tillhouse.model.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    HISTORY_DIMENSIONS,
    PRODUCT,
    STORE,
    Dimension,
)
from tillhouse.model.feeds import LOAD, MASTER_FEEDS, SALES
from tillhouse.model.tables import DIM_DATE
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.calendar import count_sales_per_day
from tillhouse.plans.dimensions import get_attribute_changes, list_members
from tillhouse.plans.history import FeedHistory
from tillhouse.plans.staging import kept_rows
from tillhouse.queries import RUN_DATE
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.feeds import (
    filter_initial_extract,
    split_initial_and_daily,
    read_feeds,
)
from tillhouse.sources.star import read_dimension, read_dimensions
from tillhouse.sources.warehouse import Run, Warehouse


def dim_date_build(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build and validate the date dimension, and return it with the sales count for each day."""
    daily_counts = Scratch(spark).save(
        count_sales_per_day(FeedHistory(spark, data_dir).kept(SALES))
    )
    warehouse = Warehouse.temporary(spark)
    with warehouse.run() as run:
        steps.ensure_calendar(run)
        checks.verify_calendar(run, daily_counts, as_of)
    dates_with_counts = warehouse.read(DIM_DATE).join(daily_counts, "full_date", "left")
    return dates_with_counts.select(
        *DIM_DATE.columns, F.coalesce("staged_sales", F.lit(0)).alias("staged_sales")
    )


def dimensions_initial_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the three dimensions from the initial extract, and list their members."""
    feeds = filter_initial_extract(read_feeds(spark, data_dir, MASTER_FEEDS))
    warehouse = Warehouse.temporary(spark)

    def merge_and_verify(run: Run, dimension: Dimension) -> None:
        staged_rows = kept_rows(feeds[dimension.feed], dimension.feed)
        steps.merge_dimension(run, dimension, staged_rows)
        checks.verify_dimension(run, dimension, staged=staged_rows)

    with warehouse.run() as run:
        run_concurrently(
            spark,
            *(partial(merge_and_verify, run, dimension) for dimension in DIMENSIONS)
        )
    dimension_dfs = read_dimensions(warehouse)
    return union_labelled(
        "dimension",
        {
            dimension.name: list_members(dimension_dfs[dimension], dimension)
            for dimension in dimension_dfs
        },
    )


def dim_store_scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 1 store dimension after all loads: latest attributes, stable keys."""
    return _build_merged_dimension(spark, data_dir, STORE)


def dim_customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension after all loads, with full version history."""
    return _build_merged_dimension(spark, data_dir, CUSTOMER)


def dim_product_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product dimension after all loads, with full version history."""
    return _build_merged_dimension(spark, data_dir, PRODUCT)


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product attribute changes per batch, with old and new values."""
    history = FeedHistory(spark, data_dir)
    changes = {
        dimension.name: get_attribute_changes(history.kept(dimension.feed), dimension)
        for dimension in HISTORY_DIMENSIONS
    }
    return union_labelled("dimension", changes)


def _build_merged_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    feed = dimension.feed
    for feeds in split_initial_and_daily(read_feeds(spark, data_dir, [feed])):
        with warehouse.run() as run:
            steps.merge_dimension(run, dimension, kept_rows(feeds[feed], feed))
    checks.verify_dimension(warehouse, dimension)
    return read_dimension(warehouse, dimension).drop(LOAD)
