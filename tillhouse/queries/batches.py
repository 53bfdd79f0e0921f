"""Apply the batches in a directory of raw feeds and inspect its CSV deliveries."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.jobs import daily
from tillhouse.jobs.audit import read_batch_log
from tillhouse.jobs.extract_files import reload_from_files
from tillhouse.jobs.incoming import (
    apply_deliveries,
    build_delivery_report,
    land_deliveries,
)
from tillhouse.model.dimensions import HISTORY_DIMENSIONS
from tillhouse.model.feeds import LOAD, SALES
from tillhouse.model.tables import BATCH_COUNTERS, FACT, FILE_FAULTS, FILE_LEDGER, RAW
from tillhouse.operators.frames import create_empty_df, union_all
from tillhouse.operators.profiling import measure_text_columns
from tillhouse.plans import batches, deliveries
from tillhouse.plans.history import FeedHistory
from tillhouse.sources.deliveries import read_delivery_tables
from tillhouse.sources.feeds import (
    filter_daily_batches,
    list_loads,
    filter_by_loads,
    read_feeds,
)
from tillhouse.sources.star import read_dimensions
from tillhouse.sources.warehouse import Warehouse

_RELOAD_REPORT_SCHEMA = (
    "file_id bigint, feed string, status string, short_records bigint, "
    "table_rows bigint, null_cells bigint, total_chars bigint"
)


def backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse and return the audit rows of the daily batches."""
    warehouse = Warehouse.temporary(spark)
    daily.catch_up(warehouse, read_feeds(spark, data_dir))
    attempts = read_batch_log(warehouse).filter(F.col(LOAD).isNotNull())
    return attempts.select(LOAD, "batch_id", "status", *BATCH_COUNTERS).orderBy(
        "batch_id"
    )


def daily_batch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest batch on top of the earlier loads and return the rows it changed."""
    feeds = read_feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    batch_dates = list_loads(filter_daily_batches(feeds))
    daily.apply_batches(warehouse, feeds, [None, *batch_dates[:-1]])
    previous_snapshot = Warehouse(spark, warehouse.root)
    daily.apply_batches(warehouse, feeds, batch_dates[-1:])
    new_facts = warehouse.read_appended(
        FACT, after_run=previous_snapshot.last_run(FACT)
    )
    return batches.diff_warehouse_states(
        read_dimensions(previous_snapshot), read_dimensions(warehouse), new_facts
    )


def late_batch_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which earlier batches the daily job would reject if they were redelivered now."""
    feeds = filter_daily_batches(read_feeds(spark, data_dir))
    history = FeedHistory(spark, data_dir)
    latest_records = {
        dimension: history.latest(dimension.feed) for dimension in HISTORY_DIMENSIONS
    }
    return batches.late_batch_verdicts(
        filter_by_loads(feeds, list_loads(feeds)[:-1]), latest_records
    )


def pending_batch_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery folders that contain CSV files, with their processing order."""
    return deliveries.get_pending_folders(read_delivery_tables(spark, data_dir))


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and unexpected columns of each delivered feed file."""
    return deliveries.check_headers(read_delivery_tables(spark, data_dir).files)


def file_disposition_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the deliveries and return the ledger of processed and rejected files."""
    return (
        _build_landed_warehouse(spark, data_dir).read(FILE_LEDGER).drop("modified_at")
    )


def junk_file_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the deliveries and return each rejected file's column mismatches or bad records."""
    return (
        _build_landed_warehouse(spark, data_dir).read(FILE_FAULTS).drop("modified_at")
    )


def incoming_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from all landed loads, apply newer deliveries and report on each folder."""
    feeds = read_feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    loads = list_loads(feeds)
    delivery_tables = read_delivery_tables(spark, data_dir)
    daily.apply_batches(warehouse, feeds, loads)
    is_historical = deliveries.parse_folder_date() <= date_literal(
        max(filter(None, loads), default=date.min)
    )
    pending_files = delivery_tables.files.filter(~is_historical.eqNullSafe(True))
    apply_deliveries(warehouse, replace(delivery_tables, files=pending_files))
    return build_delivery_report(warehouse)


def extract_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered feed file as a full extract; report its status and raw table stats."""
    warehouse = Warehouse.temporary(spark)
    reports = [create_empty_df(spark, _RELOAD_REPORT_SCHEMA)]
    for feed, file in reload_from_files(
        warehouse, read_delivery_tables(spark, data_dir)
    ):
        status_cols = map(
            F.lit, (file.file_id, feed.name, file.status, file.short_records)
        )
        table_stats = measure_text_columns(warehouse.read(RAW[feed]), feed.columns)
        reports.append(table_stats.select(*status_cols, "*").toDF(*reports[0].columns))
    return union_all(reports)


def raw_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the deliveries in empty raw tables and return the raw sales."""
    return (
        _build_landed_warehouse(spark, data_dir)
        .read(RAW[SALES])
        .selectExpr(LOAD, *SALES.columns)
    )


def _build_landed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    land_deliveries(warehouse, read_delivery_tables(spark, data_dir))
    return warehouse
