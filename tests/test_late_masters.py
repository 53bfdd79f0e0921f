"""Tests that a late-arriving batch is compared only with stored rows sharing its business keys."""

from datetime import date

import pytest

from tests.support.rows import collect_tuples
from tests.support.small_shop import BATCH_DATE, customer, make_raw_feeds
from tillhouse.jobs import audit, daily, steps
from tillhouse.model.dimensions import CUSTOMER
from tillhouse.model.feeds import CUSTOMERS
from tillhouse.plans.staging import kept_rows


@pytest.mark.usefixtures("as_if_large")
def test_late_batch_rejection_checks_only_customers_in_the_batch(
    spark, warehouse, monkeypatch
):
    loads = {
        BATCH_DATE: {CUSTOMERS: [customer(i, f"C{i}", "GOLD") for i in range(200)]}
    }
    with warehouse.run() as run:
        deduped_df = kept_rows(make_raw_feeds(spark, loads)[CUSTOMERS], CUSTOMERS)
        steps.merge_dimension(run, CUSTOMER, deduped_df)
        audit.record(run, [audit.build_success_event(audit.started(1, BATCH_DATE), {})])
    captured_dimensions = []
    original_check = daily.late_batch_verdicts
    late_date = date(2024, 4, 1)
    monkeypatch.setattr(
        daily,
        "late_batch_verdicts",
        lambda *args: captured_dimensions.append(args[1]) or original_check(*args),
    )
    late_feeds = make_raw_feeds(
        spark, {late_date: {CUSTOMERS: [customer(7, "C7", "SILVER")]}}
    )
    with pytest.raises(daily.LateBatchError):
        daily.apply_batches(warehouse, late_feeds, [late_date])
    assert collect_tuples(captured_dimensions[0][CUSTOMER], "customer_id") == [("C7",)]
