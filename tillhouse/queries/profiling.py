"""Data profiling and plausibility checks over a directory of raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.profile import write_profile
from tillhouse.model.feeds import CUSTOMERS, MASTER_FEEDS, PRODUCTS, SALES, STORES
from tillhouse.plans import profiling, value_checks
from tillhouse.plans.history import FeedHistory
from tillhouse.queries import RUN_DATE
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.feeds import read_feed, read_feeds


def raw_profile_report(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write all profiling reports, and list the reports and feeds with their sizes."""
    return write_profile(
        read_feeds(spark, data_dir), Scratch(spark).path("profile"), as_of
    )


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each feed."""
    return profiling.row_counts(read_feeds(spark, data_dir))


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or empty values in each feed column."""
    return profiling.blank_profile(read_feeds(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate source keys with the number of loads each appears in."""
    return profiling.duplicate_keys(read_feeds(spark, data_dir))


def duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document numbers, emails and phone numbers that appear in multiple customer rows."""
    return profiling.duplicate_identities(read_feed(spark, data_dir, CUSTOMERS))


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that contain the same product on multiple lines."""
    return profiling.duplicate_order_lines(read_feed(spark, data_dir, SALES))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, to reveal inconsistent spellings."""
    return profiling.value_frequencies(read_feeds(spark, data_dir))


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of the date columns in the master data feeds."""
    return profiling.date_format_census(read_feeds(spark, data_dir, MASTER_FEEDS))


def timestamp_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of the customer update and sales transaction timestamps."""
    feeds = read_feeds(spark, data_dir, (CUSTOMERS, SALES))
    return profiling.timestamp_format_census(feeds[CUSTOMERS], feeds[SALES])


def top_malformed_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent customer update timestamps that have no date component."""
    return profiling.top_malformed_update_times(read_feed(spark, data_dir, CUSTOMERS))


def kyc_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile KYC document number lengths by document type."""
    return profiling.kyc_length_profile(read_feed(spark, data_dir, CUSTOMERS))


def load_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid values, duplicate keys and orphans by feed and load to track quality drift."""
    return profiling.load_quality_scorecard(read_feeds(spark, data_dir))


def phone_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer phone numbers that are negative, non-numeric or the wrong length."""
    return profiling.phone_quality(read_feed(spark, data_dir, CUSTOMERS))


def negative_phone_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 customer rows whose phone number starts with a minus sign."""
    return profiling.negative_phone_sample(read_feed(spark, data_dir, CUSTOMERS))


def sales_numeric_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid values in each numeric sales column."""
    return profiling.sales_numeric_validity(read_feed(spark, data_dir, SALES))


def reason_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the return reason is populated for each order status."""
    return profiling.reason_by_status(read_feed(spark, data_dir, SALES))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales that reference a customer, product or store missing from its master data feed."""
    return profiling.orphan_counts(read_feeds(spark, data_dir))


def store_value_checks(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return store rows with invalid coordinates or an opening date after `as_of`."""
    return value_checks.store_value_checks(read_feed(spark, data_dir, STORES), as_of)


def product_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product rows with an invalid price, tax rate or price revision date."""
    return value_checks.product_value_checks(read_feed(spark, data_dir, PRODUCTS))


def customer_value_checks(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return customer rows with an implausible date of birth or a malformed email."""
    return value_checks.customer_value_checks(
        read_feed(spark, data_dir, CUSTOMERS), as_of
    )


def net_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose net amount is not within tolerance of gross - discount + tax."""
    return value_checks.net_amount_check(read_feed(spark, data_dir, SALES))


def sale_before_opening(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return sales dated before their store opened or after `as_of`."""
    history = FeedHistory(spark, data_dir)
    return value_checks.sale_before_opening(
        history.raw(SALES), history.latest(STORES), as_of
    )
