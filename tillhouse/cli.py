"""Command-line interface with one subcommand per job on a persistent warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import checks, daily
from tillhouse.jobs.arrivals import process_arrivals
from tillhouse.jobs.audit import read_batch_log
from tillhouse.jobs.backfill import rebuild_facts
from tillhouse.jobs.erasure import count_contacts_by_layer, erase_opted_out
from tillhouse.jobs.incoming import build_delivery_report, process_incoming
from tillhouse.jobs.initial_load import initial_load, reload_raw
from tillhouse.jobs.profile import write_profile
from tillhouse.jobs.publish import publish_tables, publish_views
from tillhouse.jobs.status import (
    compute_growth_by_load,
    count_rows_by_layer,
    compute_raw_checksums,
)
from tillhouse.jobs.totals import refresh_monthly_totals
from tillhouse.jobs.withdrawal import withdraw_batch
from tillhouse.model.dimensions import DIMENSIONS
from tillhouse.model.feeds import FEEDS, LOAD, SALES
from tillhouse.model.tables import (
    ALL_TABLES,
    DIM_DATE,
    FACT,
    FILE_FAULTS,
    MONTHLY_TOTALS,
    RAW,
    STAGING,
)
from tillhouse.plans.marts import batch_status, revenue_by_month
from tillhouse.plans.monitoring import find_unloaded_days
from tillhouse.plans.reconciliation import fact_reconciliation
from tillhouse.runtime.session import build_session
from tillhouse.sources.arrivals import read_arrivals
from tillhouse.sources.exports import export
from tillhouse.sources.feeds import read_feeds
from tillhouse.sources.landing import stream_landing_folders
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.loads import update_warehouse

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, argparse.Namespace], DataFrame | None]


def _initial_load(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Build a new warehouse from four full CSV extracts."""
    loaded = initial_load(warehouse.spark, args.extract_dir, warehouse.root, args.as_of)
    return revenue_by_month(loaded.read(FACT), loaded.read(DIM_DATE))


def _reload_raw(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Overwrite the raw tables with four full CSV extracts, e.g. to profile them before a load."""
    with warehouse.run() as run:
        reload_raw(run, args.extract_dir)
    return compute_raw_checksums(warehouse)


def _daily(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load pending CSV batches from dated folders."""
    updated = process_incoming(warehouse.spark, args.incoming_dir, warehouse.root)
    return batch_status(read_batch_log(updated))


def _catch_up(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Apply missing loads from a folder of Parquet feeds."""
    daily.catch_up(warehouse, read_feeds(warehouse.spark, args.data_dir))
    return batch_status(read_batch_log(warehouse))


def _arrivals(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Process pending redeliveries and out-of-order deliveries in arrival order."""
    for arrival in process_arrivals(
        warehouse, read_arrivals(warehouse.spark, args.data_dir)
    ):
        log.info("Settled %s of %s", arrival.receipt, arrival.batch_date)
    return batch_status(read_batch_log(warehouse))


def _withdraw(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Roll back an applied batch, as if it had never been delivered."""
    batch_date = date.fromisoformat(args.batch_date)
    return count_rows_by_layer(
        withdraw_batch(warehouse.spark, warehouse.root, batch_date)
    )


def _erase_opted_out(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Rewrite the customer tables to erase the email and phone of opted-out customers."""
    for folder in erase_opted_out(warehouse):
        log.warning("To complete the erasure, remove %s", folder)
    return count_contacts_by_layer(warehouse)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Process deliveries added to a landing folder since the last run."""
    landing_df = stream_landing_folders(warehouse.spark, args.landing_dir)
    update_warehouse(landing_df, warehouse).awaitTermination()
    return batch_status(read_batch_log(warehouse))


def _profile(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Profile the raw tables and write the reports."""
    raw_feeds = {feed: warehouse.read(RAW[feed]) for feed in FEEDS}
    return write_profile(raw_feeds, args.report_dir, args.as_of)


def _check(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Fail if a key constraint is violated, and reconcile the fact table with staging."""
    checks.verify_constraints(checks.find_constraint_violations(warehouse))
    for dimension in DIMENSIONS:
        checks.verify_dimension(
            warehouse, dimension, warehouse.read(STAGING[dimension.feed])
        )
    return fact_reconciliation(warehouse.read(STAGING[SALES]), warehouse.read(FACT))


def _status(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Show row counts for each layer."""
    return count_rows_by_layer(warehouse)


def _growth(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Show the size of the star schema after each load, newest first."""
    return compute_growth_by_load(warehouse).orderBy(LOAD, ascending=False)


def _deliveries(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Show file counts, load metrics and added revenue per delivery folder, newest first."""
    return build_delivery_report(warehouse).orderBy(LOAD, ascending=False)


def _faults(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Show column mismatches and malformed records in rejected files, newest folder first."""
    return warehouse.read(FILE_FAULTS).orderBy(
        F.desc("folder"), "file_name", "record_no"
    )


def _gaps(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """List the days between the first and the last batch that were never loaded."""
    return find_unloaded_days(read_batch_log(warehouse)).orderBy(LOAD)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the marts and tables."""
    publish_views(warehouse)
    publish_tables(warehouse)
    return warehouse.spark.sql(args.statement)


def _refresh_totals(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Add the newly staged sales to the stored monthly totals."""
    with warehouse.run() as run:
        refresh_monthly_totals(run)
    return warehouse.read(MONTHLY_TOTALS).orderBy("year_month")


def _rebuild_facts(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Rebuild all sales into a separate fact table and count the surrogate keys that differ."""
    return rebuild_facts(warehouse).groupBy("dimension", "change").count()


def _unused_folders(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """List folders no longer referenced by any table. Nothing is deleted."""
    for table in ALL_TABLES:
        for folder in warehouse.unused_folders(table):
            print(folder)


# Maps each subcommand to its handler and the positional arguments that follow `warehouse_dir`.
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "initial-load": (_initial_load, ("extract_dir",)),
    "reload-raw": (_reload_raw, ("extract_dir",)),
    "daily": (_daily, ("incoming_dir",)),
    "catch-up": (_catch_up, ("data_dir",)),
    "arrivals": (_arrivals, ("data_dir",)),
    "withdraw": (_withdraw, ("batch_date",)),
    "erase-opted-out": (_erase_opted_out, ()),
    "stream": (_stream, ("landing_dir",)),
    "profile": (_profile, ("report_dir",)),
    "check": (_check, ()),
    "status": (_status, ()),
    "growth": (_growth, ()),
    "deliveries": (_deliveries, ()),
    "faults": (_faults, ()),
    "gaps": (_gaps, ()),
    "sql": (_sql, ("statement",)),
    "refresh-totals": (_refresh_totals, ()),
    "rebuild-facts": (_rebuild_facts, ()),
    "unused-folders": (_unused_folders, ()),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="run date (default: today)",
    )
    parser.add_argument(
        "--rows", type=int, default=60, help="result rows to print (default: 60)"
    )
    parser.add_argument(
        "--output", help="new folder to which the whole result goes, as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in ("warehouse_dir", *arguments):
            subparser.add_argument(argument)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, optionally export its result, and print the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = args.command(Warehouse(build_session(), args.warehouse_dir), args)
    if result_df is not None:
        output_df = export(result_df, args.output) if args.output else result_df
        output_df.show(args.rows, truncate=False)
