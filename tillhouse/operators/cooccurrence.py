"""Frequent item pair mining, with exact co-occurrence counts for baskets of any size.

Three optimisations limit the cost of generating every pair in every basket:

* Items below the minimum support are pruned first.
* A pair that occurs in `n` baskets must occur in one that is not among either item's `n - 1`
  largest (the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). An item's largest baskets
  are therefore deferred: they are only checked for candidate pairs generated from other baskets.
* The rest of each large basket is split into tiles of bounded size, distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import Scratch

ITEMS_PER_TILE = 256


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, scratch: Scratch, tile_size: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_baskets` baskets.

    `df` must be materialised and contain distinct (`basket`, `item`) rows. The result has `item_a`
    (the lower item), `item_b`, the co-occurrence count `shared`, and the per-item basket counts
    `baskets_a` and `baskets_b`.
    """
    size = F.col("size")
    large_baskets_df = scratch.save(
        df.groupBy("basket").agg(F.count("*").alias("size")).filter(size > tile_size)
    )
    with_size_df = lookup_join(df, large_baskets_df, ["basket"])
    large_basket_items_df = with_size_df.filter(size.isNotNull())
    frequent_items_df = scratch.save(
        _find_frequent_items(df, large_basket_items_df, min_baskets)
    )

    prefix_df = lookup_join(
        with_size_df, frequent_items_df, ["item"], "inner", skew_like=df
    ).filter(~F.array_contains("deferred", F.col("basket")))
    grouped_pairs = _pairs_by_tile(prefix_df, tile_size).groupBy("item_a", "item_b")
    pairs_df = scratch.save(grouped_pairs.agg(F.count("*").alias("shared")))
    enriched_df = pairs_df
    for side in "ab":
        item_stats_df = frequent_items_df.toDF(
            *(f"{name}_{side}" for name in frequent_items_df.columns)
        )
        enriched_df = lookup_join(
            enriched_df, item_stats_df, [f"item_{side}"], "inner", skew_like=pairs_df
        )
    return _add_deferred_counts(enriched_df, large_basket_items_df, min_baskets)


def _find_frequent_items(
    df: DataFrame, large_basket_items_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Return each frequent `item` with its count of `baskets` and its largest ones as `deferred`."""
    largest_df = top_n_per_key(
        large_basket_items_df, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    )
    deferred_df = largest_df.groupBy("item").agg(
        F.collect_list("basket").alias("deferred")
    )
    return (
        df.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .join(deferred_df, "item", "left")
        .withColumn("deferred", F.coalesce("deferred", F.array()))
    )


def _pairs_by_tile(df: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs by hashing a basket's items into slices, with one tile per slice pair."""
    num_slices = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    item_slice = F.col("slice")
    other_slice = F.col("other_slice")
    tiles_df = (
        df.withColumn("slice", F.pmod(F.xxhash64("item"), num_slices))
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .groupBy(
            "basket",
            F.least(item_slice, other_slice).alias("low"),
            F.greatest(item_slice, other_slice).alias("high"),
        )
        .agg(
            F.collect_list(F.when(item_slice <= other_slice, F.col("item"))).alias(
                "low_items"
            ),
            F.collect_list(F.when(item_slice >= other_slice, F.col("item"))).alias(
                "high_items"
            ),
        )
    )
    left, right = F.col("one"), F.col("another")
    return (
        tiles_df.withColumn("one", F.explode("low_items"))
        .withColumn("another", F.explode("high_items"))
        .filter((left < right) | (F.col("low") != F.col("high")))
        .select(
            F.least(left, right).alias("item_a"),
            F.greatest(left, right).alias("item_b"),
        )
    )


def _add_deferred_counts(
    pairs_df: DataFrame, large_basket_items_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Add deferred baskets containing both items to `shared`, then filter by `min_baskets`."""
    deferred_baskets = F.array_union("deferred_a", "deferred_b")
    is_deferred_for_a = F.array_contains("deferred_a", F.col("basket"))
    probes_df = (
        pairs_df.filter(F.col("shared") + F.size(deferred_baskets) >= min_baskets)
        .withColumn("basket", F.explode_outer(deferred_baskets))
        .withColumn(
            "item",
            F.when(is_deferred_for_a, F.col("item_b")).otherwise(F.col("item_a")),
        )
    )
    return (
        lookup_join(probes_df, large_basket_items_df, ["basket", "item"])
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg((F.max("shared") + F.count("size")).alias("shared"))
        .filter(F.col("shared") >= min_baskets)
    )
