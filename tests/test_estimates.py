"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.expected import fetch_rows
from tests.support.rows import collect_tuples
from tillhouse.plans.estimates import PERCENTILES
from tillhouse.queries import estimates


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_column_cardinality_is_within_tolerance(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT feed, column_name, count(nullif(value, '')), count(DISTINCT nullif(value, ''))
        FROM raw_cells GROUP BY ALL""",
    )
    actual = sorted(
        collect_tuples(estimates.approx_column_cardinality(spark, data_dir))
    )
    assert actual == [(*row[:3], approx_estimate(row[3])) for row in sorted(exact)]


def test_active_customer_counts_are_within_tolerance(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT level, period, count(*), count(DISTINCT nullif(customer_id, '')),
            count(DISTINCT nullif(order_id, ''))
        FROM (
            SELECT *, unnest(['month', 'fiscal_year', 'total']) AS level, unnest([
                strftime(sale_date, '%Y-%m'), year(sale_date + INTERVAL 9 MONTH)::VARCHAR, 'ALL'
            ]) AS period
            FROM lines
        )
        GROUP BY ALL""",
    )
    actual = sorted(collect_tuples(estimates.approx_active_customers(spark, data_dir)))
    assert actual == [
        (*row[:3], approx_estimate(row[3]), approx_estimate(row[4]))
        for row in sorted(exact)
    ]


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = fetch_rows(
        data_dir,
        """SELECT sales_channel, year(sale_date + INTERVAL 9 MONTH), list(net_amount)
        FROM lines GROUP BY ALL""",
    )
    exact = {(channel, year): sorted(amounts) for channel, year, amounts in groups}
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_amount_quantiles(spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for group, (line_count, min_amount, max_amount, *quantiles) in actual.items():
        amounts = exact[group]
        assert (line_count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for percentile, value in zip(PERCENTILES, quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.005 * line_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= line_count * percentile / 100
                <= max_rank + tolerance
            )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT column_name, value, count(*) AS n,
            (SELECT count(*) FROM sales_transaction) AS total
        FROM raw_cells
        WHERE feed = 'sales_transaction' AND value IS NOT NULL
            AND column_name IN ('customer_id', 'product_code', 'store_id')
        GROUP BY column_name, value HAVING n * 100 >= total""",
    )
    assert exact
    assert sorted(
        collect_tuples(estimates.approx_heavy_keys(spark, data_dir))
    ) == sorted(exact)
