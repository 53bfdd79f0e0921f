"""Test batch withdrawal when totals or raw tables are out of sync with the rest of the warehouse."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from tests.support.rows import bag, collect_tuples
from tests.support.small_shop import (
    BATCH_RECORDS,
    BATCH_DATE,
    INITIAL_RECORDS,
    KETTLE_AMOUNTS,
    customer,
    make_raw_feeds,
    make_sale,
    write_csv_files,
)
from tillhouse.jobs import daily, steps
from tillhouse.jobs.initial_load import initial_load
from tillhouse.jobs.totals import (
    add_store_revenue,
    read_daily_store_revenue,
    refresh_monthly_totals,
)
from tillhouse.jobs.withdrawal import withdraw_batch
from tillhouse.model.feeds import CUSTOMERS, SALES
from tillhouse.model.tables import FACT, MONTHLY_TOTALS, RAW, STAGING
from tillhouse.sources.warehouse import Warehouse

APPLIED_BATCHES = {
    BATCH_DATE: BATCH_RECORDS,
    date(2024, 4, 11): {
        SALES: [make_sale(20, "2024-04-11 10:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)]
    },
}
LANDED_ONLY_BATCHES = {
    date(2024, 4, 12): {
        CUSTOMERS: [customer(30, "C8", "GOLD")],
        SALES: [make_sale(30, "2024-05-01 10:00:00", "C8,SKU1,ST1", KETTLE_AMOUNTS)],
    }
}


@pytest.fixture(scope="module")
def loaded_root(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("loaded")
    write_csv_files(folder / "extracts", INITIAL_RECORDS)
    warehouse = initial_load(spark, str(folder / "extracts"), str(folder / "warehouse"))
    daily.catch_up(warehouse, make_raw_feeds(spark, APPLIED_BATCHES))
    return warehouse.root


@pytest.fixture(scope="module")
def withdrawn(spark, loaded_root, tmp_path_factory) -> Warehouse:
    """Return a warehouse with its first batch withdrawn, no totals yet, and one raw-only load."""
    root = str(
        shutil.copytree(loaded_root, tmp_path_factory.mktemp("withdrawn") / "shop")
    )
    with Warehouse(spark, root).run() as run:
        steps.land_raw(run, make_raw_feeds(spark, LANDED_ONLY_BATCHES))
    return withdraw_batch(spark, root, BATCH_DATE)


def test_totals_initialized_after_withdrawal_count_each_remaining_sale_once(withdrawn):
    for _ in range(2):
        with withdrawn.run() as run:
            refresh_monthly_totals(run)
            add_store_revenue(run)
    april_totals = withdrawn.read(MONTHLY_TOTALS).filter("year_month = '2024-04'")
    assert collect_tuples(april_totals) == [("2024-04", 3, Decimal("290.50"))]
    daily_revenue = (
        read_daily_store_revenue(withdrawn)
        .filter("month(sale_date) = 4")
        .orderBy("sale_date")
    )
    assert collect_tuples(daily_revenue, "store_id", "num_transactions") == [
        ("ST2", 1),
        ("ST9", 1),
        ("ST1", 1),
    ]


def test_landed_only_load_is_not_replayed(withdrawn):
    assert sorted(collect_tuples(withdrawn.read(FACT), "sales_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (20,),
    ]
    customers = collect_tuples(withdrawn.read(STAGING[CUSTOMERS]), "customer_id")
    assert sorted(customers) == [("C1",), ("C2",), ("C3",)]


def test_withdrawal_is_rejected_after_raw_table_is_replaced(
    spark, loaded_root, tmp_path
):
    warehouse = Warehouse(spark, str(shutil.copytree(loaded_root, tmp_path / "shop")))
    with warehouse.run() as run:
        run.replace(RAW[SALES], make_raw_feeds(spark, {None: INITIAL_RECORDS})[SALES])
    with pytest.raises(ValueError, match="has been replaced"):
        withdraw_batch(spark, warehouse.root, BATCH_DATE)
    assert bag(Warehouse(spark, warehouse.root).read(FACT)) == bag(warehouse.read(FACT))
