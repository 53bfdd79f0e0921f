"""Test source mixing against a reference implementation, and training order against the schedule."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_long_text
from tests.support.rows import bag, make_df, get_physical_plan, collect_tuples
from tillhouse.llm.curriculum import (
    sort_in_training_order,
    plan_curriculum,
    build_ramp_schedule,
    word_count,
)

SCHEDULE_SCHEMA = "source string, progress double, weight double"


def make_docs_with_source(spark, rows, partitions: int = 3):
    return documents(spark, rows, "source string", partitions)


def plan_by_word_count(docs, schedule=None, **options):
    schedule = build_ramp_schedule(docs, [1, 2, 3]) if schedule is None else schedule
    return plan_curriculum(docs, schedule, word_count(F.col("text")), **options)


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.mark.usefixtures("as_if_large")
def test_sampled_sizes_are_within_half_a_document_of_capped_targets(spark):
    rng = random.Random(1)
    doc_counts = {"": 30, "B": 2, "a": 900, "b": 0, "c": 75, "é": 12, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, "word " * rng.randint(1, 40), source) for i, source in enumerate(sources)
    ]
    rows += [(*row, "c") for row in EDGE_CASE_ROWS] + [(-9, None, "b")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = compute_expected_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(doc_counts)}
    )

    plan = plan_by_word_count(make_docs_with_source(spark, rows))
    sampled_sizes = Counter()
    actual = plan.collect()
    assert Counter(tuple(row.document)[:3] for row in actual) == Counter(rows)
    for row in actual:
        source = row.document.source
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert len(row.positions) <= 3 and all(
            0 < position < 1 for position in row.positions
        )
        assert (
            not row.size or abs(len(row.positions) - row.target / row.source_size) < 1
        )
        sampled_sizes[source] += row.size * len(row.positions)
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert not [
        name
        for name in ("Python", "Arrow", "Pandas")
        if name in get_physical_plan(plan)
    ]

    position_columns = "document.doc_id", F.col("positions").cast("string")
    assert bag(
        plan_by_word_count(make_docs_with_source(spark, rows, 7)), *position_columns
    ) == bag(plan, *position_columns)


def test_training_order_follows_schedule(spark):
    knots = {
        "fading": [(0, 2), (1, 0)],
        "late": [(0.5, 0), (0.75, 4), (1, 2)],
        "even": [(0, 1), (1, 1)],
    }
    edge_case_knots = [
        ("even", None, 9),
        ("even", 0.5, None),
        ("absent", 0, 1),
        ("absent", 1, 1),
    ]
    schedule = [
        (source, *knot)
        for source, source_knots in knots.items()
        for knot in source_knots
    ] + edge_case_knots
    sources = [*knots, "unlisted"] * 1000
    docs = make_docs_with_source(
        spark, [(i, "two words", source) for i, source in enumerate(sources)]
    )
    ordered_df = sort_in_training_order(
        plan_by_word_count(
            docs, make_df(spark, SCHEDULE_SCHEMA, schedule), share=0.8125
        )
    )
    assert ordered_df.dtypes == docs.dtypes

    source_order = [source for (source,) in collect_tuples(ordered_df, "source")]
    assert len(source_order) == 3250
    for progress in (0.1, 0.5, 0.6, 0.9, 1):
        grid = np.linspace(0, progress, 2001)
        expected_counts = {
            source: 1000
            * np.trapezoid(np.interp(grid, *zip(*source_knots), left=0), grid)
            for source, source_knots in knots.items()
        }
        actual_counts = Counter(source_order[: round(sum(expected_counts.values()))])
        assert all(
            abs(actual_counts[source] - expected_counts[source]) <= 2
            for source in knots
        )


def test_long_text_is_fully_counted_and_budget_is_capped_at_max_epochs(spark):
    docs = make_docs_with_source(
        spark, [(1, generate_long_text(), "a"), (2, "few words", "b")]
    )
    plan = plan_by_word_count(docs, share=10, max_epochs=2)
    assert sorted(collect_tuples(plan, "size", "target", F.size("positions"))) == [
        (2, 4.0, 2),
        (400_000, 800_000.0, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text_yields_no_samples(spark, rows):
    plan = plan_by_word_count(make_docs_with_source(spark, rows))
    assert collect_tuples(plan, "size", "target", "positions") == [(0, 0.0, [])] * len(
        rows
    )
    assert collect_tuples(sort_in_training_order(plan)) == []
