"""Load the sales fact table from a directory of raw feeds and reconcile it with upstream layers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import checks, steps
from tillhouse.jobs.backfill import rebuild_facts
from tillhouse.model.dimensions import DIMENSIONS, STORE
from tillhouse.model.feeds import LOAD, MASTER_FEEDS, SALES
from tillhouse.model.tables import FACT
from tillhouse.operators.frames import union_labelled
from tillhouse.plans import reconciliation
from tillhouse.plans.calendar import build_calendar
from tillhouse.plans.facts import VERSION_COLUMNS, VERSION_NAMES, join_dimensions
from tillhouse.plans.history import FeedHistory
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.feeds import (
    filter_initial_extract,
    split_initial_and_daily,
    read_feeds,
)
from tillhouse.sources.star import read_dimensions
from tillhouse.sources.warehouse import Tables, Warehouse


def fact_sales_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reconcile the fact table from the initial extract; return it with natural keys."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.run() as run:
        steps.update_star_only(run, filter_initial_extract(read_feeds(spark, data_dir)))
        checks.verify_new_facts(run)
    return _read_facts_with_natural_keys(warehouse).drop(
        "customer_valid_from", "product_valid_from", LOAD
    )


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, append all batches, and return the facts with dimension versions."""
    warehouse = Warehouse.temporary(spark)
    for feeds in split_initial_and_daily(read_feeds(spark, data_dir)):
        with warehouse.run() as run:
            steps.update_star_only(run, feeds)
    return _read_facts_with_natural_keys(warehouse)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and facts per load: row counts, net totals, unknown members and flags."""
    history = FeedHistory(spark, data_dir)
    return reconciliation.fact_reconciliation(
        history.kept(SALES), _build_facts_with_surrogate_keys(history)
    )


def unknown_member_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why sales map to an unknown customer, product or store, and the revenue affected."""
    facts = _build_facts_with_surrogate_keys(FeedHistory(spark, data_dir))
    return reconciliation.unknown_member_causes(
        facts, read_feeds(spark, data_dir, MASTER_FEEDS)
    )


def fact_rekey_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose dimension keys would change if the fact table were rebuilt now."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.run() as run:
        steps.update_star_only(run, read_feeds(spark, data_dir))
    return rebuild_facts(warehouse)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations in the valid raw rows and in the warehouse, which must have none."""
    feeds = read_feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.run() as run:
        steps.update_warehouse(run, feeds)
        warehouse_violations = Scratch(spark).save(
            checks.find_constraint_violations(run)
        )
        checks.verify_constraints(warehouse_violations)
    raw_violations = reconciliation.count_raw_constraint_violations(
        feeds, build_calendar(spark)
    )
    return union_labelled(
        "stage", {"candidate": raw_violations, "published": warehouse_violations}
    )


def _build_facts_with_surrogate_keys(history: FeedHistory) -> DataFrame:
    return history.facts(
        {dimension: history.dimension(dimension) for dimension in DIMENSIONS}
    )


def _read_facts_with_natural_keys(tables: Tables) -> DataFrame:
    """Read the fact table, with the dimensions' natural keys placed after the surrogate keys."""
    fact_cols = [name for name in FACT.columns if name not in FACT.partition_by]
    insert_index = fact_cols.index(STORE.key) + 1
    facts = join_dimensions(
        tables.read(FACT), read_dimensions(tables), VERSION_COLUMNS, code_labels=True
    )
    return facts.selectExpr(
        *fact_cols[:insert_index], *VERSION_NAMES, *fact_cols[insert_index:]
    )
