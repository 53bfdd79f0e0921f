"""Backfill surrogate keys: the daily job resolves them once, even if a dimension row arrives late."""

from pyspark.sql import DataFrame

from tillhouse.jobs.checks import verify_facts
from tillhouse.model.feeds import SALES
from tillhouse.model.tables import DIM_DATE, FACT, KEY_CHANGES, REBUILT_FACT, STAGING
from tillhouse.plans.calendar import filter_sales_by_calendar
from tillhouse.plans.facts import resolve_keys
from tillhouse.plans.reconciliation import (
    describe_key_changes,
    find_key_changes,
    apply_key_changes,
)
from tillhouse.sources.star import read_dimensions
from tillhouse.sources.warehouse import Warehouse


def rebuild_facts(warehouse: Warehouse) -> DataFrame:
    """Write a second fact table keyed against the latest dimensions, and return the key changes.

    Keys are resolved again for every sale, but only its ID, date and dimension references go
    through the lookups. The original fact table is not modified.
    """
    with warehouse.run() as run:
        staged_sales = run.read(STAGING[SALES])
        original_facts = run.read(FACT)
        dimensions = read_dimensions(run)
        sales_in_range = filter_sales_by_calendar(staged_sales, run.read(DIM_DATE))
        resolved_sales = resolve_keys(
            sales_in_range, dimensions, skew_like=staged_sales
        )
        key_changes = run.replace(
            KEY_CHANGES, find_key_changes(original_facts, resolved_sales, dimensions)
        )
        rebuilt_facts = run.replace(
            REBUILT_FACT, apply_key_changes(original_facts, key_changes, dimensions)
        )
        verify_facts(original_facts, rebuilt_facts)
        verify_facts(sales_in_range, rebuilt_facts)
    return describe_key_changes(key_changes, dimensions)
