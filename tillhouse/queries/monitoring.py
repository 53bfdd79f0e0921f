"""Monitor the loads in a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.feeds import SALES
from tillhouse.operators.frames import union_labelled
from tillhouse.plans import calendar, monitoring, reconciliation
from tillhouse.plans.history import FeedHistory
from tillhouse.sources.feeds import read_batch_log, read_feed, read_feeds


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by feed, load and reject reason."""
    feeds = read_feeds(spark, data_dir)
    counts = {
        feed.name: reconciliation.count_rejects(raw_df, feed)
        for feed, raw_df in feeds.items()
    }
    return union_labelled("feed", counts)


def dq_flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged sales by data quality flag (`OK` or `INCONSISTENT`)."""
    return monitoring.flag_distribution(FeedHistory(spark, data_dir).kept(SALES))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged sales per date missing from the date dimension. The fact table excludes them."""
    daily_counts = calendar.count_sales_per_day(
        FeedHistory(spark, data_dir).kept(SALES)
    )
    return calendar.find_missing_calendar_days(
        daily_counts, calendar.build_calendar(spark)
    )


def sales_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales arrival delays per batch, which show how far back reports are restated."""
    return monitoring.arrival_delays(FeedHistory(spark, data_dir).lines())


def sales_reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected sales that the source has corrected and those still outstanding."""
    return monitoring.reject_recovery(read_feed(spark, data_dir, SALES))


def batch_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with no successful load in the batch log of `data_dir`."""
    return monitoring.find_unloaded_days(read_batch_log(spark, data_dir))
