"""Entry points that stage a folder of raw feeds and report on the excluded rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import checks, steps
from tillhouse.model.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES, STORES, Feed
from tillhouse.model.tables import REJECTS, STAGING
from tillhouse.operators.frames import union_labelled
from tillhouse.plans import reconciliation, staging
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.feeds import (
    filter_initial_extract,
    split_initial_and_daily,
    read_feed,
    read_feeds,
)
from tillhouse.sources.warehouse import Run, Warehouse


def staging_initial_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the initial extract and count each feed's stored rows by outcome.

    Unlike the warehouse jobs, this accepts customer dates with a single-digit day or month.
    """
    feeds = filter_initial_extract(read_feeds(spark, data_dir))
    warehouse = Warehouse.temporary(spark)

    def stage_and_verify(run: Run, feed: Feed) -> None:
        steps.stage_feed(run, feed, staging.pad_day_first_dates(feeds[feed], feed))
        checks.verify_staging(run, feed, feeds[feed])

    with warehouse.run() as run:
        run_concurrently(
            spark, *(partial(stage_and_verify, run, feed) for feed in FEEDS)
        )
    stored_dfs = {
        feed: map(warehouse.read, (STAGING[feed], REJECTS[feed])) for feed in FEEDS
    }
    outcomes = {
        feed.name: reconciliation.count_staging_outcomes(*stored_dfs[feed])
        for feed in FEEDS
    }
    return union_labelled("feed", outcomes)


def stage_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged stores after upserting the initial extract and all batches."""
    return _build_staging_table(spark, data_dir, STORES)


def stage_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged products after upserting the initial extract and all batches."""
    return _build_staging_table(spark, data_dir, PRODUCTS)


def stage_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customers after upserting the initial extract and all batches."""
    return _build_staging_table(spark, data_dir, CUSTOMERS)


def stage_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales after all loads, keeping the first record written for each id."""
    return _build_staging_table(spark, data_dir, SALES)


def store_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected store rows from all loads, with rejection reasons."""
    return _build_reject_table(spark, data_dir, STORES)


def product_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected product rows from all loads, with rejection reasons."""
    return _build_reject_table(spark, data_dir, PRODUCTS)


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected customer rows from all loads, with rejection reasons."""
    return _build_reject_table(spark, data_dir, CUSTOMERS)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected sales rows from all loads, merging the narrow and wide schemas."""
    return _build_reject_table(spark, data_dir, SALES)


def row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the raw row count of each feed and load into the four possible outcomes."""
    feeds = read_feeds(spark, data_dir)
    counts = {
        feed.name: reconciliation.reconcile_row_counts(raw_df, feed)
        for feed, raw_df in feeds.items()
    }
    return union_labelled("feed", counts)


def resent_sales_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales corrections that are never loaded because the first write wins."""
    return reconciliation.resent_sales_conflicts(read_feed(spark, data_dir, SALES))


def _build_staging_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    for feeds in split_initial_and_daily(read_feeds(spark, data_dir, [feed])):
        with warehouse.run() as run:
            steps.stage_feed(run, feed, feeds[feed])
    return warehouse.read(STAGING[feed])


def _build_reject_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    with warehouse.run() as run:
        validated_df = staging.screen(
            read_feed(spark, data_dir, feed), feed, run.scratch
        )
        steps.quarantine(
            run, feed, run.scratch.save(validated_df.filter(staging.is_rejected()))
        )
    return warehouse.read(REJECTS[feed]).drop("loaded_at")
