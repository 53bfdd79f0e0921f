"""Daily entry point: ingest delivered CSV files into the warehouse.

Delivered files are never moved or deleted. A ledger records each file's outcome, and a file is
pending until it has a ledger entry.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.jobs import daily, steps
from tillhouse.jobs.audit import read_batch_log
from tillhouse.model.feeds import FEEDS, LOAD, BatchDate
from tillhouse.model.tables import BATCH_COUNTERS, FACT, FILE_FAULTS, FILE_LEDGER
from tillhouse.operators.dedup import keep_first
from tillhouse.plans.deliveries import (
    JUNK,
    PROCESSED,
    REFUSED,
    extract_raw_rows,
    file_faults,
    parse_folder_date,
    validate_files,
    get_pending_files,
)
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.deliveries import Deliveries, list_incoming, read_listed_files
from tillhouse.sources.feeds import RawFeeds, is_in_loads
from tillhouse.sources.warehouse import Run, Tables, Warehouse

log = logging.getLogger(__name__)


def process_incoming(
    spark: SparkSession, incoming_dir: str, warehouse_dir: str
) -> Warehouse:
    """Apply each dated folder with pending files as a batch, oldest first."""
    warehouse = Warehouse(spark, warehouse_dir)
    with Scratch(spark) as scratch:
        listing = list_incoming(spark, incoming_dir)
        pending = scratch.save(get_pending_files(listing, warehouse.read(FILE_LEDGER)))
        if pending.isEmpty():
            log.info("Nothing is pending in %s", incoming_dir)
        else:
            apply_deliveries(
                warehouse, read_listed_files(pending, incoming_dir, scratch)
            )
    return warehouse


def apply_deliveries(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Validate the pending files, and apply each dated folder as a batch, oldest first.

    Invalid files are recorded in the ledger immediately. Valid files are recorded atomically with
    their batch, as `PROCESSED`, or as `REFUSED` if it arrived too late. A rejected folder does not
    block the others.
    """
    pending = get_pending_files(deliveries.files, warehouse.read(FILE_LEDGER))
    with Scratch(warehouse.spark) as scratch:
        validation_results = scratch.save(
            validate_files(replace(deliveries, files=pending))
        )
        if not validation_results.isEmpty():
            _apply_folders(warehouse, deliveries.records, validation_results)


def land_deliveries(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Load valid pending files into the raw layer only, for a warehouse used as a raw archive."""
    pending = get_pending_files(deliveries.files, warehouse.read(FILE_LEDGER))
    with warehouse.run() as run:
        validation_results = run.scratch.save(
            validate_files(replace(deliveries, files=pending))
        )
        steps.land_raw(run, _build_raw_feeds(deliveries.records, validation_results))
        run.append(FILE_LEDGER, validation_results)
        run.append(FILE_FAULTS, file_faults(deliveries.records, validation_results))


def build_delivery_report(tables: Tables) -> DataFrame:
    """Return the latest attempt, file counts and net amount added for each delivered batch date."""
    outcome = F.col("outcome")
    file_counts = (
        tables.read(FILE_LEDGER)
        .groupBy(parse_folder_date().alias(LOAD))
        .agg(
            F.count_if(outcome == PROCESSED).alias("files_processed"),
            F.count_if(outcome == JUNK).alias("files_junk"),
        )
    )
    net_per_load = tables.read(FACT).groupBy(LOAD).agg(total("net_amount").alias("net"))
    net_appended = F.when(
        F.col("fact_rows_appended").isNotNull(),
        F.coalesce("net", F.lit(0)).cast(TOTAL_TYPE),
    )
    return (
        keep_first(read_batch_log(tables), [LOAD], [F.desc("batch_id")])
        .join(file_counts, LOAD)
        .join(net_per_load, LOAD, "left")
        .select(
            LOAD,
            "status",
            "files_processed",
            "files_junk",
            *BATCH_COUNTERS,
            net_appended.alias("net_appended"),
            "error_message",
        )
        .orderBy(LOAD)
    )


def _apply_folders(
    warehouse: Warehouse, records: DataFrame, validation_results: DataFrame
) -> None:
    is_valid = F.col("outcome") == PROCESSED
    with warehouse.run() as run:
        run.append(FILE_LEDGER, validation_results.filter(~is_valid))
        run.append(FILE_FAULTS, file_faults(records, validation_results))

    dated_files = validation_results.filter(F.col(LOAD).isNotNull())
    has_valid_file = dict(dated_files.groupBy(LOAD).agg(F.bool_or(is_valid)).collect())
    without_files = {
        load for load, any_valid in has_valid_file.items() if not any_valid
    }

    def record_in_ledger(run: Run, loads: Sequence[BatchDate], applied: bool) -> None:
        files = validation_results.filter(is_valid & is_in_loads(loads))
        rejection_columns = {
            "outcome": F.lit(REFUSED),
            "reason": F.lit("too_late"),
            "rows_loaded": F.lit(0),
        }
        run.append(
            FILE_LEDGER, files if applied else files.withColumns(rejection_columns)
        )

    feeds = _build_raw_feeds(records, validation_results)
    backlog = daily.Backlog(
        feeds, without_files=without_files, on_settled=record_in_ledger
    )
    daily.process_backlog(warehouse, backlog, list(has_valid_file))


def _build_raw_feeds(records: DataFrame, validation_results: DataFrame) -> RawFeeds:
    return {feed: extract_raw_rows(records, validation_results, feed) for feed in FEEDS}
