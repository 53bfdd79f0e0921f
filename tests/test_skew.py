"""Tests that salting spreads hot keys across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.rows import bag, make_df, get_physical_plan, collect_tuples
from tillhouse.operators.dedup import (
    FIRST_VALUE,
    IS_FIRST,
    keep_first,
    flag_first_per_key,
)
from tillhouse.operators.skew import BUCKETS, SALT, lookup_join, measure_skew


@pytest.fixture
def skewed(spark, scratch):
    """Return 600 materialized rows. A third are exact duplicates and a sixth have a null key."""
    rng = random.Random(3)
    rows = (
        [("hot", 7)] * 200
        + [("hot", 5)] * 2
        + [(None, rng.randrange(9)) for _ in range(100)]
    )
    rows += [(f"k{rng.randrange(200)}", rng.randrange(9)) for _ in range(298)]
    return scratch.save(make_df(spark, "key string, value int", rows, partitions=6))


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        "key string, at_least int",
        [("hot", 6), ("hot", 0), ("k1", 0), (None, 0)],
    )


def test_small_input_uses_broadcast_join_without_salting(skewed, table):
    assert not measure_skew(skewed, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, table, ["key"]))


@pytest.mark.usefixtures("as_if_large")
def test_exact_duplicates_are_spread_across_salt_buckets(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(600, numPartitions=6).select(key)
    skew = measure_skew(df, ["key"])
    assert max(bag(skew.salt(df), "key", SALT).values()) <= 34
    assert sum(skew.parts.values()) <= BUCKETS


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, table, how):
    condition = F.col("value") >= F.col("at_least")
    salted_df = lookup_join(skewed, table, ["key"], how, condition=condition)
    lookup_df = table.withColumnRenamed("key", "theirs")
    unsalted_df = skewed.join(
        lookup_df, (F.col("key") == F.col("theirs")) & condition, how
    ).drop("theirs")
    assert SALT in get_physical_plan(salted_df)
    assert bag(salted_df) == bag(unsalted_df)


@pytest.mark.parametrize("salted", [False, True])
def test_deduplication_selects_exactly_one_row_per_key(
    request, skewed, scratch, salted
):
    if salted:
        request.getfixturevalue("as_if_large")
    rows = collect_tuples(skewed)
    min_by_key = {
        key: min(value for row_key, value in rows if row_key == key) for key, _ in rows
    }

    flagged_df = flag_first_per_key(skewed, ["key"], ["value"], "value", scratch)

    assert bag(flagged_df, "key", "value") == Counter(rows)
    assert bag(flagged_df.filter(IS_FIRST), "key", "value") == Counter(
        min_by_key.items()
    )
    assert set(collect_tuples(flagged_df, "key", FIRST_VALUE)) == set(
        min_by_key.items()
    )
    assert bag(keep_first(skewed, ["key"], ["value"])) == Counter(min_by_key.items())
