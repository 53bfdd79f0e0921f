"""Tests that bitmap key filtering reduces shuffling without dropping rows."""

import pytest
from pyspark.sql import functions as F

from tests.support.rows import bag, make_df, count_shuffled_rows
from tillhouse.model.tables import Table
from tillhouse.operators import key_filter
from tillhouse.operators.key_filter import build_key_bitmap, split_by_bitmap


@pytest.mark.parametrize("word_bits", [1, 20])
def test_bitmap_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(key_filter, "WORD_BITS", word_bits)
    keys = [(None,), *((f"k{i}",) for i in range(300))]
    df = make_df(spark, "key string", keys * 2)
    keys_df = make_df(spark, "key string", keys[::3])
    candidates, non_matches = map(
        bag, split_by_bitmap(df, ["key"], build_key_bitmap(keys_df))
    )
    assert candidates + non_matches == bag(df)
    assert all(candidates[key] == 2 for key in keys[::3])


@pytest.mark.usefixtures("as_if_large")
def test_reading_a_few_keys_does_not_shuffle_the_table(spark, warehouse):
    table = Table("demo/prices", {"item": "bigint", "price": "bigint"}, key="item")
    for num_items, price in ((5000, 1), (2, 7)):
        with warehouse.run() as run:
            run.upsert(
                table,
                spark.range(num_items).toDF("item").withColumn("price", F.lit(price)),
            )
    result_df = warehouse.read(
        table, wanted=make_df(spark, "item bigint", [(1,), (9,), (-4,)])
    )
    assert bag(result_df) == {(0, 7): 1, (1, 7): 1, (9, 1): 1}
    assert count_shuffled_rows(result_df) < 50
