"""Test that backfilling dimension keys in the fact table does not shuffle unchanged rows."""

import pytest

from tests.support.rows import make_df, count_shuffled_rows, collect_tuples
from tillhouse.model.dimensions import CUSTOMER, PRODUCT
from tillhouse.plans.reconciliation import apply_key_changes


@pytest.mark.usefixtures("as_if_large")
def test_only_facts_with_changed_keys_are_shuffled(spark):
    facts_df = spark.range(900).selectExpr(
        "id sales_id", "-1L customer_key", "3L product_key"
    )
    key_changes = [(1, "customer", 5), (1, "product", 6), (2, "product", -1)]
    changes_df = make_df(
        spark, "sales_id bigint, dimension string, new_key bigint", key_changes
    )
    result_df = apply_key_changes(
        facts_df, changes_df, dict.fromkeys([CUSTOMER, PRODUCT])
    )
    unchanged_rows = [(sales_id, -1, 3) for sales_id in range(3, 900)]
    assert sorted(collect_tuples(result_df)) == [
        (0, -1, 3),
        (1, 5, 6),
        (2, -1, -1),
        *unchanged_rows,
    ]
    assert count_shuffled_rows(result_df) < 50
