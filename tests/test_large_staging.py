"""Tests that staging a large feed shuffles only rows with duplicate or already loaded keys."""

import pytest

from tests.support.rows import bag, count_shuffled_rows
from tests.support.small_shop import (
    BATCH_RECORDS,
    BATCH_DATE,
    INITIAL_RECORDS,
    KETTLE_AMOUNTS,
    make_raw_feeds,
    make_sale,
)
from tillhouse.jobs import steps
from tillhouse.model.feeds import LOAD, SALES
from tillhouse.model.tables import STAGING
from tillhouse.plans import staging


@pytest.fixture
def raw_sales(spark, scratch):
    """Return the small_shop sales plus 500 extra sales, one of which is duplicated."""
    extra_sales = [
        make_sale(i, "2024-04-03 10:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)
        for i in range(100, 600)
    ]
    loads = {
        None: {SALES: [*INITIAL_RECORDS[SALES], *extra_sales, extra_sales[0]]},
        BATCH_DATE: BATCH_RECORDS,
    }
    return scratch.save(make_raw_feeds(spark, loads)[SALES])


def test_sales_with_new_unique_ids_are_not_shuffled(request, spark, raw_sales, scratch):
    existing_ids_df = spark.range(598, 602)
    expected = bag(staging.screen(raw_sales, SALES, scratch, existing_ids_df))
    request.getfixturevalue("as_if_large")
    result_df = staging.screen(raw_sales, SALES, scratch, existing_ids_df)
    assert bag(result_df) == expected
    assert 0 < count_shuffled_rows(result_df) < 50


@pytest.mark.usefixtures("as_if_large")
def test_appending_sales_ranks_only_duplicate_and_redelivered_ids(
    raw_sales, warehouse, monkeypatch
):
    ranked_keys = []
    original_kept_rows = staging.kept_rows
    monkeypatch.setattr(
        staging,
        "kept_rows",
        lambda raw_df, feed: ranked_keys.append(bag(raw_df, feed.key))
        or original_kept_rows(raw_df, feed),
    )
    for load_filter in (f"{LOAD} IS NULL", f"{LOAD} IS NOT NULL"):
        with warehouse.run() as run:
            steps.append_new_sales(run, raw_sales.filter(load_filter))
    assert ranked_keys == [{("100",): 2}, {("1",): 1}]
    assert bag(warehouse.read(STAGING[SALES])) == bag(
        original_kept_rows(raw_sales, SALES)
    )
