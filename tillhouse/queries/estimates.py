"""Approximate aggregations over a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.dimensions import DIMENSIONS
from tillhouse.model.feeds import SALES
from tillhouse.operators.frames import union_labelled
from tillhouse.plans import estimates
from tillhouse.plans.history import FeedHistory
from tillhouse.sources.feeds import read_feed, read_feeds


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each feed column."""
    feeds = read_feeds(spark, data_dir)
    cardinalities = {
        feed.name: estimates.estimate_cardinality(feeds[feed], feed.columns)
        for feed in feeds
    }
    return union_labelled("feed", cardinalities)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers and orders by month, by fiscal year and overall."""
    return estimates.active_customers(FeedHistory(spark, data_dir).lines())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of line values by channel and fiscal year."""
    return estimates.estimate_amount_quantiles(FeedHistory(spark, data_dir).lines())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customer, product and store keys in at least 1% of the raw sales."""
    natural_keys = [dimension.natural_key for dimension in DIMENSIONS]
    return estimates.find_heavy_hitters(read_feed(spark, data_dir, SALES), natural_keys)
