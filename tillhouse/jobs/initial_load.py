"""Build a new warehouse from four full CSV extracts."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.jobs import audit, checks, steps
from tillhouse.model.dimensions import DIMENSIONS
from tillhouse.model.feeds import FEEDS, SALES, Feed
from tillhouse.model.tables import RAW, STAGING
from tillhouse.plans.calendar import count_sales_per_day
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)


def initial_load(
    spark: SparkSession, extract_dir: str, warehouse_dir: str, as_of: date | None = None
) -> Warehouse:
    """Load raw, staging, rejects, dimensions and fact, and publish them if the layers reconcile."""
    warehouse = Warehouse(spark, warehouse_dir)
    progress = audit.read_progress(warehouse)
    if progress.applied:
        raise FileExistsError(f"{warehouse_dir} is loaded already; use a new folder")
    attempt = audit.started(progress.last_batch_id + 1, None)
    audit.commit_event(warehouse, attempt)
    with audit.attempted_run(warehouse, attempt) as run:
        reload_raw(run, extract_dir)
        steps.update_warehouse(run, {feed: run.read(RAW[feed]) for feed in FEEDS})
        _verify_layers(run, as_of or date.today())
        audit.record(run, [audit.build_success_event(attempt, run.counters)])
    return warehouse


def reload_raw(run: Run, extract_dir: str) -> dict[Feed, int]:
    """Create or replace each raw table from its extract, and return the row count per feed.

    Tables are overwritten, so the load is idempotent.
    """

    def reload_feed(feed: Feed) -> int:
        extract = read_extract(run.spark, feed, extract_dir, run.scratch)
        row_count = run.replace(RAW[feed], extract).count()
        log.info("Loaded %d rows into %s", row_count, RAW[feed].name)
        return row_count

    counts = run_concurrently(
        run.spark, *(partial(reload_feed, feed) for feed in FEEDS)
    )
    return dict(zip(FEEDS, counts, strict=True))


def _verify_layers(run: Run, as_of: date) -> None:
    staged = {feed: run.read(STAGING[feed]) for feed in FEEDS}
    run_concurrently(
        run.spark,
        *(
            partial(checks.verify_staging, run, feed, run.read(RAW[feed]))
            for feed in FEEDS
        ),
        *(
            partial(checks.verify_dimension, run, dim, staged[dim.feed])
            for dim in DIMENSIONS
        ),
        partial(checks.verify_calendar, run, count_sales_per_day(staged[SALES]), as_of),
        partial(checks.verify_new_facts, run),
        partial(checks.verify_batch, run),
    )
