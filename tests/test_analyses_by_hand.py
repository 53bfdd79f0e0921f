"""Test eight analytics queries on over a year of small-shop data against hand-computed results."""

from datetime import date

import pytest

from tests.support.small_shop import (
    BATCH_RECORDS,
    BATCH_DATE,
    INITIAL_RECORDS,
    KETTLE_AMOUNTS,
    customer,
    make_raw_feeds,
    make_sale,
)
from tillhouse.model.feeds import CUSTOMERS, SALES
from tillhouse.queries import analysis, facts, monitoring

# Sale 5 is corrected, a kettle is sold at its old price, and two customers get a new tier.
LATER_RECORDS = {
    CUSTOMERS: [customer(11, "C2", "PLATINUM"), customer(17, "C6", "BRONZE")],
    SALES: [
        make_sale(5, "2024-04-02 09:30:00", "C1,SKU1,ST1", KETTLE_AMOUNTS),
        make_sale(11, "2025-07-01 09:00:00", "C2,SKU1,ST3", KETTLE_AMOUNTS),
    ],
}

EXPECTED = {
    analysis.fiscal_region_rollup: [
        "total None None None 9 921.30 None",
        "year 2024 None None 2 212.50 23.07",
        "year 2025 None None 6 590.80 64.13",
        "year 2026 None None 1 118.00 12.81",
        "region 2024 West None 1 118.00 55.53",
        "region 2024 East None 1 94.50 44.47",
        "region 2025 West None 3 365.80 61.92",
        "region 2025 East None 2 105.00 17.77",
        "region 2025 None None 1 120.00 20.31",
        "region 2026 None None 1 118.00 100.00",
        "store 2024 West ST1 1 118.00 100.00",
        "store 2024 East ST2 1 94.50 100.00",
        "store 2025 West ST1 3 365.80 100.00",
        "store 2025 East ST2 2 105.00 100.00",
        "store 2025 None UNKNOWN 1 120.00 100.00",
        "store 2026 None UNKNOWN 1 118.00 100.00",
    ],
    analysis.cohort_retention: [
        "2024-03 0 2 2 100.00 212.50",
        "2024-03 1 2 2 100.00 418.30",
        "2024-03 16 1 2 50.00 118.00",
        "2024-04 0 1 1 100.00 52.50",
    ],
    analysis.store_daily_trend: [
        "ST1 2024-03-31 118.00 118.00 118.00 118.00 0.00",
        "ST1 2024-04-02 118.00 236.00 236.00 118.00 0.00",
        "ST1 2024-04-09 118.00 118.00 354.00 236.00 118.00",
        "ST1 2024-04-10 129.80 247.80 483.80 365.80 0.00",
        "ST2 2024-03-31 94.50 94.50 94.50 94.50 0.00",
        "ST2 2024-04-01 52.50 147.00 147.00 52.50 0.00",
        "ST2 2024-04-09 52.50 52.50 199.50 105.00 0.00",
    ],
    analysis.list_price_audit: [
        "11 SKU1 2025-07-01 1 110.00 18.00 100.00 110.00 18.00 18.00"
    ],
    analysis.loyalty_tier_migration: [
        "False GOLD GOLD 1",
        "False GOLD PLATINUM 1",
        "False None None 1",
        "False SILVER SILVER 1",
        "True None BRONZE 1",
    ],
    facts.unknown_member_causes: [
        "customer never_delivered 1 120.00 1",
        "customer before_first_version 1 52.50 1",
        "product before_first_version 1 94.50 1",
        "store never_delivered 1 120.00 1",
        "store master_rejected 1 118.00 1",
    ],
    monitoring.sales_arrival_delays: [
        "2024-04-10 within_day 3 300.30 100.00",
        "2025-07-05 within_week 1 118.00 50.00",
        "2025-07-05 over_a_year 1 118.00 50.00",
    ],
    monitoring.sales_reject_recovery: [
        "invalid_tax_or_net_amount 1 0 0",
        "missing_required_value 0 1 0",
        "invalid_numeric_or_date_field 0 1 0",
    ],
}


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("analyses")
    batches = {
        None: INITIAL_RECORDS,
        BATCH_DATE: BATCH_RECORDS,
        date(2025, 7, 5): LATER_RECORDS,
    }
    for feed, df in make_raw_feeds(spark, batches).items():
        df.write.parquet(str(data_dir / f"{feed.name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, shop_dir, query):
    actual = [" ".join(map(str, row)) for row in query(spark, shop_dir).collect()]
    assert sorted(actual) == sorted(EXPECTED[query])
