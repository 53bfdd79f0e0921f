"""Tests for validation, merge, key, SCD and constraint operators on handwritten rows."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.rows import (
    bag,
    make_df,
    get_physical_plan,
    count_shuffled_rows,
    collect_tuples,
)
from tillhouse.operators import scd
from tillhouse.operators import merge
from tillhouse.operators.constraints import (
    count_foreign_key_violations,
    count_primary_key_violations,
    unmatched_keys,
)
from tillhouse.operators.frames import sum_by_key
from tillhouse.operators.gate import ValidationRule
from tillhouse.operators.merge import build_bitmap_blocks, known_keys, upsert
from tillhouse.operators.numbering import assign_surrogate_keys, add_row_numbers

MAY_1, MAY_5, MAY_9 = (date(2024, 5, day) for day in (1, 5, 9))


def test_validation_tags_first_reject_reason_without_dropping_rows(spark):
    n = F.col("n")
    rule = ValidationRule(n.between(1, 9), {"negative": n < 0, "small": n < 1}, "other")
    df = make_df(spark, "n int", [(5,), (-1,), (0,), (10,), (None,)])
    assert collect_tuples(rule.accept(df)) == [(5,)]
    assert dict(collect_tuples(rule.tag(df))) == {
        5: None,
        -1: "negative",
        0: "small",
        10: "other",
        None: "other",
    }


def test_upsert_overwrites_with_nulls_and_deletes_nothing(spark):
    target_df = make_df(spark, "id int, name string", [(1, "old"), (2, "stays")])
    changes_df = make_df(spark, "name string, id int", [(None, 1), ("new", 3)])
    assert sorted(collect_tuples(upsert(target_df, changes_df, "id"))) == [
        (1, None),
        (2, "stays"),
        (3, "new"),
    ]


@pytest.mark.parametrize(("zones", "ranges"), [(4096, 32), (8, 3)])
def test_known_keys_returns_exact_intersection(
    spark, scratch, monkeypatch, zones, ranges
):
    monkeypatch.setattr(merge, "ZONES", zones)
    monkeypatch.setattr(merge, "SCAN_RANGES", ranges)
    boundary_ids = [None, -(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    stored_ids, incoming_ids = (
        [*boundary_ids, *(step * i**2 for i in range(90))] for step in (1, 4)
    )
    incoming_df = make_df(spark, "id bigint", zip([*incoming_ids, 62, -2]))
    blocks_df = build_bitmap_blocks(make_df(spark, "id bigint", zip(stored_ids)), "id")
    history_df = scratch.save(blocks_df.union(blocks_df))
    actual = sorted(collect_tuples(known_keys(incoming_df, history_df, "id", scratch)))
    assert actual == sorted(zip(set(stored_ids) & set(incoming_ids) - {None}))
    assert known_keys(incoming_df.limit(0), history_df, "id", scratch).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_old_key_lookup_shuffle_does_not_grow_with_history(spark, scratch):
    shuffled_row_counts = []
    for history_size in (6_400, 640_000):
        history_df = scratch.save(build_bitmap_blocks(spark.range(history_size), "id"))
        incoming_df = spark.range(history_size, history_size + 640).union(
            spark.range(3, 4)
        )
        existing_keys_df = known_keys(incoming_df, history_df, "id", scratch)
        assert collect_tuples(existing_keys_df) == [(3,)]
        assert "LessThanOrEqual(block,0)" in get_physical_plan(existing_keys_df)
        shuffled_row_counts.append(count_shuffled_rows(existing_keys_df))
    assert shuffled_row_counts == [12, 12]


def test_sum_by_key_fills_missing_measures_with_zero(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3)])
    assert set(collect_tuples(sum_by_key([left_df, right_df], "key"))) == {
        (None, 1, 3),
        ("x", 2, 0),
    }


def test_row_numbers_are_gapless_ordered_and_independent_of_partitioning(spark):
    rows = [(f"id{i}", [None, 1, 2][i % 3]) for i in range(300)]
    results = [
        sorted(
            collect_tuples(
                add_row_numbers(
                    make_df(spark, "id string, load int", rows, num_partitions),
                    "n",
                    "load",
                    ["id"],
                    7,
                ),
                *("n", "load", "id"),
            )
        )
        for num_partitions in (1, 5)
    ]
    assert results[0] == results[1]
    assert [n for n, _, _ in results[0]] == list(range(1, 301))
    assert [load for _, load, _ in results[0]] == [None] * 100 + [1] * 100 + [2] * 100


def test_surrogate_keys_start_above_existing_max_and_are_positive(spark):
    new_df = make_df(spark, "id string, load int", [("a", 2), ("b", 1)])
    for max_key, expected in ((-1, {"b": 1, "a": 2}), (40, {"b": 41, "a": 42})):
        keyed_df = assign_surrogate_keys(
            new_df, make_df(spark, "key bigint", [(max_key,)]), "key", "load", ["id"]
        )
        assert dict(collect_tuples(keyed_df, "id", "key")) == expected


def test_change_detection_uses_null_safe_comparison(spark):
    existing_df = make_df(
        spark, "id int, a string, b string", [(1, None, None), (2, "x", None)]
    )
    incoming_df = make_df(
        spark,
        "id int, a string, b string, load date",
        [
            (1, None, None, MAY_1),
            (1, "gold", None, MAY_5),
            (1, None, None, MAY_9),
            (2, None, "x", MAY_1),
            (2, None, "x", MAY_5),
            (3, None, None, MAY_9),
        ],
    )
    changes_df = scd.detect_changes(incoming_df, "id", ["a", "b"], "load", existing_df)
    assert bag(changes_df, "id", "load", F.col(scd.PREVIOUS).isNull()) == Counter(
        [(1, MAY_5, False), (1, MAY_9, False), (2, MAY_1, False), (3, MAY_9, True)]
    )


def test_scd2_validity_ranges_are_contiguous(spark):
    existing_df = make_df(
        spark,
        "id int, valid_from date, valid_to date, is_current boolean",
        [
            (1, MAY_1, MAY_1, False),
            (1, date(2024, 5, 2), date.max, True),
            (2, MAY_1, date.max, True),
        ],
    )
    changes_df = make_df(spark, "id int, load date", [(1, MAY_9), (1, MAY_5)])
    new_versions_df = scd.add_validity_ranges(
        changes_df, "id", "load", F.col("load")
    ).drop("load")
    assert sorted(
        collect_tuples(
            scd.close_versions(existing_df, new_versions_df, "id").unionByName(
                new_versions_df
            )
        )
    ) == [
        (1, MAY_1, MAY_1, False),
        (1, date(2024, 5, 2), date(2024, 5, 4), False),
        (1, MAY_5, date(2024, 5, 8), False),
        (1, MAY_9, date.max, True),
        (2, MAY_1, date.max, True),
    ]


def test_counts_primary_and_foreign_key_violations(spark):
    df = make_df(
        spark, "a int, b string", [(1, "x"), (1, "y"), (1, None), (2, "y"), (None, "x")]
    )
    parent_dfs = {
        "a": make_df(spark, "a int", [(1,), (1,), (None,)]),
        "b": make_df(spark, "b string", []),
    }
    assert collect_tuples(count_primary_key_violations(df, "a")) == [(2,)]
    assert collect_tuples(count_foreign_key_violations(df, parent_dfs)) == [
        ("a", 1, 1),
        ("b", 1, 4),
    ]
    assert collect_tuples(count_foreign_key_violations(df.limit(0), parent_dfs)) == [
        ("a", 0, 0),
        ("b", 0, 0),
    ]


def test_unmatched_keys_are_distinguished_by_column_sign_and_null(spark):
    rows = [(-1, 5), (63, 5), (64, 63), (2**63 - 1, None), (-(2**63), None), (None, 0)]
    df = make_df(spark, "a bigint, b int", rows)
    parent_dfs = {
        "a": make_df(spark, "a bigint", [(63,), (63,), (0,), (-(2**63),), (None,)]),
        "b": make_df(spark, "b int", [(5,)]),
    }
    assert collect_tuples(unmatched_keys(df, parent_dfs)) == [(4 + 3,)]
    assert collect_tuples(unmatched_keys(df.dropna(), {"a": df, "b": df})) == [(0,)]
    assert collect_tuples(unmatched_keys(df.limit(0), parent_dfs)) == [(0,)]
