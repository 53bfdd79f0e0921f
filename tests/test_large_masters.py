"""Tests that large master data loads minimize full-row shuffles without changing surrogate keys."""

import pytest

from tests.support.rows import bag, count_shuffled_rows, shuffles_of_writes
from tests.support.small_shop import BATCH_DATE, customer, make_raw_feeds
from tillhouse.jobs import steps
from tillhouse.model.dimensions import CUSTOMER
from tillhouse.model.feeds import CUSTOMERS, LOAD
from tillhouse.model.tables import STAGING
from tillhouse.operators.numbering import assign_surrogate_keys
from tillhouse.plans import dimensions, staging
from tillhouse.sources.star import read_dimension


@pytest.fixture
def raw(spark):
    """Return 300 synthetic customers plus a batch that updates the last 100 and adds 100 more."""
    initial_records = [customer(i, f"C{i}", "SILVER") for i in range(300)]
    batch_records = [customer(i, f"C{i}", "GOLD") for i in range(200, 400)]
    return make_raw_feeds(
        spark,
        {None: {CUSTOMERS: initial_records}, BATCH_DATE: {CUSTOMERS: batch_records}},
    )[CUSTOMERS]


@pytest.mark.usefixtures("as_if_large")
def test_change_detection_and_key_assignment_share_one_shuffle(
    spark, raw, warehouse, scratch
):
    deduped_df = scratch.save(staging.kept_rows(raw, CUSTOMERS))
    with shuffles_of_writes() as shuffles, warehouse.run() as run:
        steps.merge_dimension(run, CUSTOMER, deduped_df)
    assert (
        sum("email" in columns and CUSTOMER.key not in columns for columns in shuffles)
        == 1
    )

    unknown_member_df = dimensions.build_unknown_member(spark, CUSTOMER)
    build_versions = dimensions.new_versions
    keyed_df = assign_surrogate_keys(
        build_versions(deduped_df, CUSTOMER),
        unknown_member_df,
        CUSTOMER.key,
        LOAD,
        [CUSTOMERS.key],
    )
    assert bag(read_dimension(warehouse, CUSTOMER)) == bag(unknown_member_df) + bag(
        keyed_df, *unknown_member_df.columns
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("first", "ranked"), [(0, 300), (150, 250)])
def test_keys_present_only_in_largest_load_are_not_ranked(raw, scratch, first, ranked):
    deduped_df = scratch.save(
        staging.kept_rows(raw, CUSTOMERS).filter(f"customer_sk >= {first}")
    )
    latest_df = staging.get_latest_master_records(
        deduped_df, CUSTOMERS, {None: 300 - first, BATCH_DATE: 200}
    )
    assert bag(latest_df) == bag(
        staging.get_latest_master_records(deduped_df, CUSTOMERS)
    )
    bitmap_words = min(300 - first, 200)
    assert ranked <= count_shuffled_rows(latest_df) <= ranked + bitmap_words


@pytest.mark.usefixtures("as_if_large")
def test_redelivered_master_records_are_staged_without_a_shuffle(
    raw, warehouse, monkeypatch
):
    batch_df = raw.filter(f"{LOAD} IS NOT NULL")
    with warehouse.run() as run:
        steps.stage_master(run, CUSTOMERS, batch_df)
    staged_rows = bag(warehouse.read(STAGING[CUSTOMERS]))
    monkeypatch.setattr(
        staging, "keep_first", lambda *args: pytest.fail("Masters ranked")
    )
    with warehouse.run() as run:
        steps.stage_master(run, CUSTOMERS, batch_df)
    assert len(staged_rows) == 200
    assert bag(warehouse.read(STAGING[CUSTOMERS])) == staged_rows


def test_intermediate_tables_use_zstd_compression(raw, warehouse):
    with warehouse.run() as run:
        files = run.scratch.save(raw).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)
