"""Status metrics for the committed state of a warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import any_of
from tillhouse.functions.money import sum_or_zero
from tillhouse.jobs.audit import read_batch_log
from tillhouse.model.dimensions import CUSTOMER, DIMENSIONS, PRODUCT, STORE
from tillhouse.model.feeds import FEEDS, LOAD, SALES
from tillhouse.model.tables import (
    BATCH_COUNTERS,
    BATCH_EVENTS,
    FACT,
    RAW,
    REJECTS,
    RUNNING,
    STAGING,
    SUCCESS,
)
from tillhouse.operators.frames import sum_by_key, union_labelled
from tillhouse.operators.gate import REJECT_REASON
from tillhouse.operators.profiling import column_checksums
from tillhouse.plans.facts import is_unknown
from tillhouse.plans.staging import DUPLICATE_REASONS
from tillhouse.sources.star import read_dimension
from tillhouse.sources.warehouse import Tables

_DIMENSION_COUNT_COLUMNS = {
    STORE: "store_rows",
    CUSTOMER: "customer_versions",
    PRODUCT: "product_versions",
}


def compute_raw_checksums(tables: Tables) -> DataFrame:
    """Compute checksums for each raw column to verify that a load preserved every value."""
    checksums = {
        feed.name: column_checksums(tables.read(RAW[feed]), feed.columns)
        for feed in FEEDS
    }
    return union_labelled("feed", checksums)


def count_rows_by_layer(tables: Tables) -> DataFrame:
    """Return one row of counts for raw, rejects, staged sales, the dimensions and the fact table."""
    return sum_by_key(
        [
            *(tables.read(RAW[feed]).agg(_rows("raw_rows")) for feed in FEEDS),
            *(tables.read(REJECTS[feed]).agg(_rows("reject_rows")) for feed in FEEDS),
            tables.read(STAGING[SALES]).agg(_rows("staged_sales")),
            *_count_star_rows(tables),
        ]
    )


def get_attempts_since(tables: Tables, after_run: int) -> DataFrame:
    """Return attempts that ended after a run, with invalid row counts and current fact totals."""
    invalid_count = F.count_if(~F.col(REJECT_REASON).isin(*DUPLICATE_REASONS)).alias(
        "invalid_rows"
    )
    rejects = (tables.read_appended(REJECTS[feed], after_run) for feed in FEEDS)
    invalid_per_load = sum_by_key(
        (df.groupBy(LOAD).agg(invalid_count) for df in rejects), LOAD
    )
    end_events = tables.read_appended(BATCH_EVENTS, after_run).filter(
        F.col("status") != RUNNING
    )
    fact_totals = tables.read(FACT).agg(
        F.struct(_rows("rows"), sum_or_zero("net_amount").alias("net"))
    )
    return end_events.join(
        invalid_per_load, end_events[LOAD].eqNullSafe(invalid_per_load[LOAD]), "left"
    ).select(
        end_events[LOAD],
        "status",
        *BATCH_COUNTERS,
        F.coalesce("invalid_rows", F.lit(0)).alias("invalid_rows"),
        *(fact_totals.scalar()[name].alias(f"fact_{name}") for name in ("rows", "net")),
    )


def compute_growth_by_load(tables: Tables) -> DataFrame:
    """Return cumulative dimension and fact table totals after each applied load."""
    successes = read_batch_log(tables).filter(F.col("status") == SUCCESS)
    applied_loads = successes.groupBy(LOAD).agg(_rows("applied"))
    increments = sum_by_key([*_count_star_rows(tables, LOAD), applied_loads], LOAD)
    running_totals = [
        F.sum(column.name)
        .over(Window.orderBy(LOAD))
        .cast(column.dataType)
        .alias(column.name)
        for column in increments.schema
        if column.name not in (LOAD, "applied")
    ]
    return (
        increments.select(LOAD, *running_totals, "applied")
        .filter(F.col("applied") > 0)
        .drop("applied")
    )


def _count_star_rows(tables: Tables, *group_keys: str) -> list[DataFrame]:
    facts = tables.read(FACT)
    dimension_counts = [
        read_dimension(tables, dimension).groupBy(*group_keys).agg(_rows(name))
        for dimension, name in _DIMENSION_COUNT_COLUMNS.items()
    ]
    fact_totals = facts.groupBy(*group_keys).agg(
        _rows("fact_rows"),
        sum_or_zero("net_amount").alias("fact_net"),
        F.count_if(any_of(is_unknown(facts, dim) for dim in DIMENSIONS)).alias(
            "unknown_facts"
        ),
    )
    return [*dimension_counts, fact_totals]


def _rows(name: str) -> Column:
    return F.count("*").alias(name)
