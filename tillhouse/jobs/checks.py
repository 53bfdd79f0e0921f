"""Data quality checks on a run's output. A failed check raises, so the run is never committed."""

import logging
from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.dimensions import DIMENSIONS, Dimension
from tillhouse.model.feeds import FEEDS, SALES, Feed
from tillhouse.model.tables import (
    CURRENT_MEMBERS,
    DIM_DATE,
    FACT,
    REJECTS,
    SALES_IDS,
    STAGING,
)
from tillhouse.operators.frames import sum_by_key
from tillhouse.operators.merge import known_keys
from tillhouse.plans import calendar, publication, reconciliation
from tillhouse.plans.facts import is_unknown
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.star import read_dimension, read_dimensions
from tillhouse.sources.warehouse import Run, Tables

log = logging.getLogger(__name__)


class CheckFailedError(RuntimeError):
    """Raised when warehouse tables are inconsistent with each other."""


class BatchValidationError(CheckFailedError):
    """A batch failed validation. `faults` holds every rule's result; the message lists failures."""

    def __init__(self, faults: Mapping[str, int | Decimal]) -> None:
        failed_rules = ", ".join(
            f"{rule} = {value}" for rule, value in faults.items() if value
        )
        super().__init__(f"The batch was not published: {failed_rules}")
        self.faults = faults


def verify_batch(run: Run) -> None:
    """Validate keys, referential integrity and totals before a run is published.

    Only new rows are read from the fact table and the sales staging table.
    """
    last_fact_run = run.before.last_run(FACT)
    facts = run.appended(FACT)
    dimensions = read_dimensions(run)
    dim_date = run.read(DIM_DATE)
    staged = calendar.filter_sales_by_calendar(
        run.read_appended(STAGING[SALES], last_fact_run), dim_date
    )
    updated_dimensions = {
        dim: df if run.last_run(CURRENT_MEMBERS[dim]) == run.run_id else df.limit(0)
        for dim, df in dimensions.items()
    }

    def check_new_rows() -> dict[str, int | Decimal]:
        metrics = [
            publication.count_key_violations(facts),
            publication.dangling_keys(facts, dimensions, dim_date).toDF(
                "dangling_facts"
            ),
            publication.bad_current_keys(updated_dimensions),
            publication.net_difference(facts, staged),
        ]
        results = sum_by_key(metrics).first().asDict()
        # This is a count of orphaned keys. Run the joins that count their facts only if any exist.
        if results["dangling_facts"]:
            results |= (
                publication.dangling_facts(facts, dimensions, dim_date).first().asDict()
            )
        return results

    def count_existing_ids() -> int:
        if not run.has(SALES_IDS):
            return 0
        previously_staged = known_keys(
            facts, run.read(SALES_IDS), SALES.key, run.scratch
        )
        pending_sales = run.before.read_appended(STAGING[SALES], last_fact_run)
        return previously_staged.join(pending_sales, SALES.key, "left_anti").count()

    faults, existing_id_count = run_concurrently(
        run.spark, check_new_rows, count_existing_ids
    )
    faults["ids_already_stored"] = existing_id_count
    if any(faults.values()):
        raise BatchValidationError(faults)


def verify_staging(run: Run, feed: Feed, raw: DataFrame) -> None:
    """Check that an initial load has unique staged keys and staged or rejected every raw row."""
    staged = run.read(STAGING[feed])
    dfs_to_count = {
        "landed": raw,
        "rows": staged,
        "keys": staged.select(feed.key).distinct(),
        "rejected": run.appended(REJECTS[feed]),
    }
    counts = (df.agg(F.count("*").alias(name)) for name, df in dfs_to_count.items())
    raw_count, staged_count, key_count, rejected_count = sum_by_key(counts).first()
    _require(
        staged_count == key_count,
        f"{feed.name}: {staged_count} staged rows have only {key_count} keys",
    )
    _require(
        staged_count + rejected_count == raw_count,
        f"{feed.name}: {staged_count} staged and {rejected_count} rejected rows are not the {raw_count} raw ones",
    )


def verify_dimension(
    tables: Tables, dimension: Dimension, staged: DataFrame | None = None
) -> None:
    """Check for one current row per natural key and, if given, one more key than `staged` has rows."""
    stats = reconciliation.check_dimension_integrity(
        read_dimension(tables, dimension), dimension
    ).first()
    _require(
        stats.multi_current_keys == 0 and stats.current_rows == stats.entities,
        f"{dimension.name}: {stats.entities} keys have {stats.current_rows} current rows",
    )
    if staged is not None:
        expected = staged.count() + 1
        _require(
            stats.entities == expected,
            f"{dimension.name}: {stats.entities} members instead of {expected}",
        )


def verify_calendar(tables: Tables, sales_per_day: DataFrame, as_of: date) -> None:
    """Check that the date dimension has no gaps and includes `as_of`. Log out-of-range sales."""
    dim_date = tables.read(DIM_DATE)
    stats = calendar.summarize_calendar_range(dim_date).first()
    _require(
        stats.row_count == stats.distinct_days == stats.expected_count,
        f"The calendar has {stats.row_count} rows for {stats.expected_count} days",
    )
    as_of_row = calendar.get_calendar_day(dim_date, as_of).first()
    _require(as_of_row is not None, f"The calendar does not reach {as_of}")
    unmatched_count = (
        calendar.find_missing_calendar_days(sales_per_day, dim_date)
        .agg(F.sum("staged_sales"))
        .first()[0]
    )
    log.info("Calendar row of the run date: %s", as_of_row.asDict())
    log.info("Staged sales without a calendar day: %d", unmatched_count or 0)


def verify_facts(sales: DataFrame, facts: DataFrame) -> None:
    """Reconcile the fact row count and net total with the source sales. Log unknown key counts."""
    totals = [F.count("*").alias("rows"), F.sum("net_amount").alias("net")]
    unknown_counts = [
        F.count_if(is_unknown(facts, dim)).alias(dim.name) for dim in DIMENSIONS
    ]
    comparison = sales.agg(F.lit(0).alias("side"), *totals).unionByName(
        facts.agg(F.lit(1).alias("side"), *totals, *unknown_counts),
        allowMissingColumns=True,
    )
    expected, actual = sorted(comparison.collect())
    _require(
        (actual.rows, actual.net) == (expected.rows, expected.net),
        f"{actual.rows} facts worth {actual.net} for {expected.rows} sales worth {expected.net}",
    )
    log.info(
        "Facts on unknown members: %s",
        {dim.name: actual[dim.name] for dim in DIMENSIONS},
    )


def verify_new_facts(run: Run) -> None:
    """Reconcile a run's appended facts with the sales it staged within the calendar range."""
    staged = calendar.filter_sales_by_calendar(
        run.appended(STAGING[SALES]), run.read(DIM_DATE)
    )
    verify_facts(staged, run.appended(FACT))


def find_constraint_violations(tables: Tables) -> DataFrame:
    """Count primary key violations in staging and foreign key violations in the fact table."""
    parent_tables = {dim.key: df for dim, df in read_dimensions(tables).items()}
    return reconciliation.count_constraint_violations(
        {feed: tables.read(STAGING[feed]) for feed in FEEDS},
        tables.read(FACT),
        {"date_key": tables.read(DIM_DATE), **parent_tables},
    )


def verify_constraints(violations: DataFrame) -> None:
    """Raise if any constraint has violations."""
    failed_constraints = dict(violations.filter(F.col("violations") > 0).collect())
    _require(not failed_constraints, f"Constraints violated: {failed_constraints}")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CheckFailedError(message)
