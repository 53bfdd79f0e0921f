"""Run the full profiling suite on raw feeds and save the reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import FEEDS, SALES, STORES
from tillhouse.operators.frames import union_labelled
from tillhouse.plans import profiling, staging, value_checks
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.exports import export
from tillhouse.sources.feeds import RawFeeds


def _get_standalone_reports(
    feeds: RawFeeds, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the reports that need their own scan, keyed by report name."""
    stores, products, customers, sales = (feeds[feed] for feed in FEEDS)
    staged_stores = staging.get_latest_master_records(
        staging.kept_rows(stores, STORES), STORES
    )
    builders = [
        partial(profiling.duplicate_keys, feeds),
        partial(profiling.duplicate_identities, customers),
        partial(profiling.duplicate_order_lines, sales),
        partial(profiling.value_frequencies, feeds),
        partial(profiling.date_format_census, feeds),
        partial(profiling.top_malformed_update_times, customers),
        partial(profiling.kyc_length_profile, customers),
        partial(profiling.phone_quality, customers),
        partial(profiling.negative_phone_sample, customers),
        partial(profiling.orphan_counts, feeds),
        partial(value_checks.store_value_checks, stores, as_of),
        partial(value_checks.product_value_checks, products),
        partial(value_checks.customer_value_checks, customers, as_of),
        partial(value_checks.net_amount_check, sales),
        partial(value_checks.sale_before_opening, sales, staged_stores, as_of),
    ]
    return {builder.func.__name__: builder for builder in builders}


def write_profile(feeds: RawFeeds, report_dir: str, as_of: date) -> DataFrame:
    """Write each report to its own new folder. Return the `row_count` of each report and feed."""
    spark = feeds[SALES].sparkSession
    saved_reports: dict[str, DataFrame] = {}

    def write_report(name: str, report: DataFrame) -> None:
        saved_reports[name] = export(report, f"{report_dir}/{name}")

    def write_standalone_report(name: str, builder: Callable[[], DataFrame]) -> None:
        write_report(name, builder())

    def write_metric_reports() -> None:
        with Scratch(spark) as scratch:
            sales_metrics = scratch.save(profiling.compute_sales_metrics(feeds[SALES]))
            reports = profiling.build_profile_reports(feeds, sales_metrics)
            run_concurrently(
                spark, *(partial(write_report, *item) for item in reports.items())
            )

    standalone_tasks = (
        partial(write_standalone_report, *item)
        for item in _get_standalone_reports(feeds, as_of).items()
    )
    run_concurrently(spark, write_metric_reports, *standalone_tasks)
    row_counts = {
        name: saved_reports[name].agg(F.count("*").alias("row_count"))
        for name in sorted(saved_reports)
    }
    per_feed = saved_reports["blank_profile"].groupBy(F.col("feed").alias("name"))
    counts_by_kind = {
        "report": union_labelled("name", row_counts),
        "feed": per_feed.agg(F.max("total_rows").alias("row_count")),
    }
    return union_labelled("kind", counts_by_kind)
