"""Tests that large loads minimize shuffled data and write the same results as small loads."""

import pytest
from pyspark.sql import functions as F

from tests.support.rows import (
    bag,
    get_physical_plan,
    get_shuffled_columns,
    shuffles_of_writes,
)
from tests.support.small_shop import (
    BATCH_RECORDS,
    BATCH_DATE,
    INITIAL_RECORDS,
    KETTLE_AMOUNTS,
    make_raw_feeds,
    make_sale,
)
from tillhouse.jobs import checks, steps
from tillhouse.model.feeds import CUSTOMERS, SALES
from tillhouse.model.tables import DQ_FLAG, FACT, STAGING
from tillhouse.operators import skew
from tillhouse.plans import publication, staging
from tillhouse.plans.calendar import build_sales_lines
from tillhouse.plans.facts import VERSION_COLUMNS, join_dimensions, resolve_keys
from tillhouse.sources.star import read_dimensions

LABELS = (
    "sales_channel",
    "quantity",
    "payment_mode",
    "order_status",
    "return_reason",
    DQ_FLAG,
)


@pytest.fixture
def feeds(spark):
    """Return the small_shop initial and incremental loads, with 500 extra sales."""
    extra_sales = [
        make_sale(i, "2024-04-03 10:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)
        for i in range(100, 600)
    ]
    initial_records = {
        **INITIAL_RECORDS,
        SALES: [*INITIAL_RECORDS[SALES], *extra_sales],
    }
    return make_raw_feeds(spark, {None: initial_records, BATCH_DATE: BATCH_RECORDS})


@pytest.mark.usefixtures("as_if_large")
def test_key_lookups_do_not_shuffle_label_columns(feeds, warehouse):
    with shuffles_of_writes() as shuffles, warehouse.run() as run:
        steps.update_star_only(run, feeds)
    lookup_shuffles = [columns for columns in shuffles if "sale_date" in columns]
    assert lookup_shuffles
    assert all(
        columns.isdisjoint({*LABELS, "date_key", "sale_year"})
        for columns in lookup_shuffles
    )
    facts_df = warehouse.read(FACT)
    staged_df = warehouse.read(STAGING[SALES])
    assert bag(facts_df, SALES.key, *LABELS) == bag(staged_df, SALES.key, *LABELS)


def test_encoded_star_join_does_not_shuffle_label_columns(request, feeds, warehouse):
    with warehouse.run() as run:
        steps.update_star_only(run, feeds)
    join_args = warehouse.read(FACT), read_dimensions(warehouse), VERSION_COLUMNS
    expected_df = join_dimensions(*join_args)
    request.getfixturevalue("as_if_large")
    encoded_join_df = join_dimensions(*join_args, code_labels=True)
    shuffles = get_shuffled_columns(encoded_join_df)
    assert shuffles and all(columns.isdisjoint(LABELS) for columns in shuffles)
    assert bag(encoded_join_df, *expected_df.columns) == bag(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_only_master_records_duplicated_within_a_load_are_ranked(
    feeds, warehouse, monkeypatch
):
    ranked_keys = {}
    original_kept_rows = staging.kept_rows

    def spy_kept_rows(raw_df, feed):
        ranked_keys[feed] = bag(raw_df, feed.key)
        return original_kept_rows(raw_df, feed)

    monkeypatch.setattr(staging, "kept_rows", spy_kept_rows)
    with warehouse.run() as run:
        steps.update_star_only(run, feeds)
    assert ranked_keys[CUSTOMERS] == {("C1",): 2, ("C4",): 2}


def test_valid_batch_is_verified_without_joining_facts(feeds, warehouse, monkeypatch):
    monkeypatch.setattr(
        publication, "lookup_join", lambda *args, **kwargs: pytest.fail("Facts joined")
    )
    with warehouse.run() as run:
        steps.update_star_only(run, feeds)
        checks.verify_batch(run)


def test_every_fact_with_a_dangling_foreign_key_is_counted(
    feeds, warehouse, monkeypatch
):
    resolve_keys = steps.resolve_keys
    dangling_keys = {"product_key": F.lit(99), "store_key": F.lit(99)}
    monkeypatch.setattr(
        steps,
        "resolve_keys",
        lambda *args, **kwargs: resolve_keys(*args, **kwargs).withColumns(
            dangling_keys
        ),
    )
    with warehouse.run() as run:
        steps.update_star_only(run, feeds)
        with pytest.raises(
            checks.BatchValidationError, match="published: dangling_facts = 507$"
        ):
            checks.verify_batch(run)


def test_lookups_sort_sales_only_if_dimension_is_too_large_for_hash_join(
    request, feeds, warehouse, monkeypatch
):
    with warehouse.run() as run:
        steps.update_star_only(run, feeds)
    request.getfixturevalue("as_if_large")
    lookup_args = build_sales_lines(warehouse.read(STAGING[SALES])), read_dimensions(
        warehouse
    )
    hash_join_df = resolve_keys(*lookup_args)
    assert "Sort" not in get_physical_plan(hash_join_df)
    monkeypatch.setattr(skew, "HASHED_BYTES_PER_TASK", 1)
    sort_merge_df = resolve_keys(*lookup_args)
    assert "ShuffledHashJoin" not in get_physical_plan(sort_merge_df)
    assert bag(hash_join_df) == bag(sort_merge_df)
