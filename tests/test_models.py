"""Tests for the models against simple baselines on holdout data, and on degenerate training data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support.expected import fetch_rows
from tests.support.rows import make_df, collect_tuples
from tillhouse.learning import demand, recommendations, return_risk, segments
from tillhouse.queries import models


def area_under_curve(labels, scores) -> float:
    is_positive = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_return_risk_is_calibrated_and_beats_the_channel_average(spark, sample_dir):
    holdout_rows = fetch_rows(
        sample_dir,
        """SELECT sales_id, label, coalesce(
            avg(label) FILTER (batch_date IS NULL) OVER (PARTITION BY sales_channel),
            avg(label) FILTER (batch_date IS NULL) OVER ())
        FROM (SELECT *, (order_status <> 'DELIVERED')::INTEGER AS label FROM lines)
        WHERE order_status IN ('DELIVERED', 'RETURNED', 'CANCELLED')
        QUALIFY batch_date IS NOT NULL""",
    )
    ids, labels, baseline = zip(*sorted(holdout_rows), strict=True)
    predictions = sorted(collect_tuples(models.return_risk_model(spark, sample_dir)))
    actual_ids, actual_labels, risks = zip(*predictions, strict=True)

    assert (actual_ids, actual_labels) == (ids, labels)
    assert np.mean(risks) == pytest.approx(np.mean(labels), abs=0.02)
    assert area_under_curve(labels, risks) > area_under_curve(labels, baseline) + 0.02


def test_return_risk_scores_lines_with_dirty_values(spark, messy_dir):
    risks = [
        risk
        for _, _, risk in collect_tuples(models.return_risk_model(spark, messy_dir))
    ]
    assert risks
    assert all(0 <= risk <= 1 for risk in risks)


def test_return_risk_falls_back_to_base_rate_for_single_class_input(spark, scratch):
    schema = ", ".join(
        [*(f"{name} string" for name in return_risk.FEATURES), "label int"]
    )
    delivered_df = make_df(
        spark, schema, [(*[None] * len(return_risk.FEATURES), 0)] * 8
    )
    assert set(
        collect_tuples(return_risk.score(delivered_df, delivered_df, scratch), "risk")
    ) == {(0.1,)}


def test_segments_are_compact_and_ordered_by_spending(spark, sample_dir):
    expected = fetch_rows(
        sample_dir,
        """SELECT customer_id, DATE '2025-12-31' - max(sale_date), count(*), sum(net_amount)
        FROM lines SEMI JOIN kept_customers USING (customer_id)
        WHERE sale_date <= DATE '2025-12-31' GROUP BY ALL""",
    )
    actual = sorted(collect_tuples(models.customer_segments(spark, sample_dir)))
    assert [row[:4] for row in actual] == sorted(expected)

    features = np.log1p(np.array([row[1:4] for row in actual], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids = np.array([row[4] for row in actual])
    assert set(segment_ids) == set(range(5))
    centroids = np.array([features[segment_ids == i].mean(axis=0) for i in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment_ids).mean() >= 0.97
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_identical_or_no_customers_yield_at_most_one_segment(spark, scratch, customers):
    rows = [(f"C{i}", 0, 1, Decimal(0)) for i in range(customers)]
    rfm_df = make_df(
        spark,
        "id string, recency_days int, frequency int, monetary decimal(22,2)",
        rows,
    )
    assert (
        collect_tuples(segments.segment_customers(rfm_df, scratch), "segment")
        == [(0,)] * customers
    )


def test_forecast_beats_the_trailing_mean(spark, sample_dir):
    daily_counts = fetch_rows(
        sample_dir,
        """SELECT store_id, sale_date, count(*)
        FROM lines SEMI JOIN kept_stores USING (store_id) GROUP BY ALL""",
    )
    start = models.FORECAST_START
    actual = Counter({row[:2]: row[2] for row in daily_counts})
    trailing_mean = {
        store: sum(actual[store, start - timedelta(days=lag)] for lag in range(1, 29))
        / 28
        for store in {store for store, day in actual if day < start}
    }
    forecasts = collect_tuples(models.store_demand_forecast(spark, sample_dir))

    horizon = [start + timedelta(days=offset) for offset in range(28)]
    assert sorted(row[:3] for row in forecasts) == sorted(
        (store, day, actual[store, day]) for store in trailing_mean for day in horizon
    )
    assert all(forecast >= 0 for *_, forecast in forecasts)
    squared_error = sum((lines - forecast) ** 2 for _, _, lines, forecast in forecasts)
    assert squared_error < sum(
        (lines - trailing_mean[store]) ** 2 for store, _, lines, _ in forecasts
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark, scratch):
    monday = date(2025, 12, 1)
    past_rows = [("S1", monday - timedelta(weeks=lag)) for lag in range(1, 9)] * 3
    unmatched_rows = [
        (None, monday - timedelta(days=1)),
        ("unlisted", monday - timedelta(days=1)),
    ]
    future_rows = [("S1", monday + timedelta(days=1))] * 50 + [("S2", monday)]
    lines_df = make_df(
        spark,
        "store_id string, sale_date date",
        past_rows + unmatched_rows + future_rows,
    )
    stores_df = make_df(spark, "store_id string", [("S1",), ("S2",)])
    assert sorted(
        collect_tuples(
            demand.forecast_store_demand(lines_df, stores_df, monday, 2, scratch)
        )
    ) == [
        ("S1", monday, 0, pytest.approx(3)),
        ("S1", monday + timedelta(days=1), 50, 0),
    ]


def group_recommendations_by_customer(recommendations_df) -> dict[str, list[str]]:
    by_customer = defaultdict(list)
    for customer, rank, product in sorted(collect_tuples(recommendations_df)):
        by_customer[customer].append(product)
        assert rank == len(by_customer[customer])
    return by_customer


def test_recommendations_are_personalized_with_hit_rate_near_bestsellers(
    spark, sample_dir
):
    purchases = fetch_rows(
        sample_dir,
        """SELECT DISTINCT customer_id, product_code, batch_date IS NULL FROM lines
        SEMI JOIN kept_customers USING (customer_id)
        SEMI JOIN kept_products USING (product_code)""",
    )
    train_pairs = {row[:2] for row in purchases if row[2]}
    holdout_pairs = {row[:2] for row in purchases if not row[2]}
    buyer_counts = Counter(product for _, product in train_pairs)
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [
            product for product in bestsellers if (customer, product) not in train_pairs
        ][:10]
        for customer in {customer for customer, _ in train_pairs}
    }

    actual = group_recommendations_by_customer(
        models.product_recommendations(spark, sample_dir)
    )

    def to_pairs(by_customer):
        return {
            (customer, product)
            for customer in by_customer
            for product in by_customer[customer]
        }

    assert all(
        len(set(actual[customer])) == len(baseline[customer]) for customer in baseline
    )
    assert not to_pairs(actual) & train_pairs
    assert len(to_pairs(actual) & holdout_pairs) >= 0.9 * len(
        to_pairs(baseline) & holdout_pairs
    )
    assert sum(
        actual[customer] != baseline[customer] for customer in baseline
    ) > 0.7 * len(baseline)


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_match_brute_force_scoring(spark, scratch, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_STRETCH", 3)
    rng = random.Random(6)
    categories = {f"P{i}": rng.choice(["a", "b", "*", "", None]) for i in range(40)}
    purchases = {
        f"C{n}": set(rng.choices(list(categories), range(40, 0, -1), k=n + 1))
        for n in range(25)
    }
    purchases["walk-in"] = set(list(categories)[2:])
    rows = [
        (customer, product) for customer in purchases for product in purchases[customer]
    ]
    buyer_counts = Counter(product for _, product in rows)
    category_counts = Counter(categories[product] for _, product in rows)

    def score(customer: str, product: str) -> float:
        observed_count = sum(
            categories[other] == categories[product] for other in purchases[customer]
        )
        prior_count = (
            recommendations.PRIOR_PURCHASES
            * category_counts[categories[product]]
            / len(rows)
        )
        return buyer_counts[product] * (1 + observed_count / prior_count)

    dirty_rows = [
        *rows[:5],
        (None, "P1"),
        ("C1", None),
        ("stranger", "P1"),
        ("C1", "unlisted"),
    ]
    recommendations_df = recommendations.recommend(
        make_df(spark, "customer_id string, product_code string", rows + dirty_rows),
        make_df(spark, "customer_id string", [(customer,) for customer in purchases]),
        make_df(spark, "product_code string, category string", categories.items()),
        scratch,
        count=4,
    )
    actual = group_recommendations_by_customer(recommendations_df)
    assert actual.keys() == purchases.keys()
    for customer, products in actual.items():
        expected_scores = sorted(
            (
                score(customer, candidate)
                for candidate in buyer_counts.keys() - purchases[customer]
            ),
            reverse=True,
        )
        assert not purchases[customer] & set(products)
        assert [score(customer, product) for product in products] == pytest.approx(
            expected_scores[:4]
        )
