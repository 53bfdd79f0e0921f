"""Product recommendations based on popularity and each customer's category affinity.

A product's score is its buyer count, boosted by the customer's affinity for its category. The
ranking within a category is therefore the same for every customer, as is the ranking across the
categories a customer never bought from. The best unpurchased products must then be at the top of a
few product groups (the `shelf` column): the customer's categories and the group of all products.
Limiting candidates to these gives the exact top N at a cost linear in the number of purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import POSITION, top_n_per_key
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import Scratch

# Pseudo-count of purchases that smooths a customer's affinity toward the overall category mix.
PRIOR_PURCHASES = 30
# Maximum number of ranks per array, which bounds array size for customers with many purchases.
PLACES_PER_STRETCH = 4096
# Number of tasks over which products with tied buyer counts are distributed for ranking.
TIE_BUCKETS = 64

_ALL_PRODUCTS = "*"


def recommend(
    lines: DataFrame,
    customer_ids: DataFrame,
    products: DataFrame,
    scratch: Scratch,
    count: int = 10,
) -> DataFrame:
    """Return the top `count` unpurchased products for each known customer in `lines`."""
    purchases = scratch.save(lines.select("customer_id", "product_code").distinct())
    group_key = F.concat_ws(":", F.lit("category"), "category")
    product_groups = products.select("product_code", group_key.alias("shelf"))
    matched = lookup_join(purchases, customer_ids, ["customer_id"], "left_semi")
    purchases = scratch.save(
        lookup_join(
            matched, product_groups, ["product_code"], "inner", skew_like=purchases
        )
    )
    group_purchases = purchases.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_ALL_PRODUCTS)))
    )

    product_ranks = scratch.save(_rank_products_by_group(group_purchases, scratch))
    candidate_ranks = scratch.save(
        _select_candidate_ranks(group_purchases, product_ranks, count)
    )
    candidates = lookup_join(candidate_ranks, product_ranks, ["place"], "inner").select(
        "customer_id", "product_code", (F.col("buyers") * F.col("lift")).alias("score")
    )
    unpurchased = (
        candidates.groupBy("customer_id", "product_code")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_code"], "left_anti")
    )
    top_products = top_n_per_key(
        unpurchased, ["customer_id"], [F.desc("score"), "product_code"], count
    )
    return top_products.select("customer_id", POSITION, "product_code")


def _rank_products_by_group(group_purchases: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign products a global rank (`place`), ordered by group and then descending buyer count."""
    popularity = group_purchases.groupBy("shelf", "product_code").agg(
        F.count("*").alias("buyers")
    )
    with_sort_key = scratch.save(popularity).withColumn(
        "rank", F.struct("shelf", -F.col("buyers"))
    )
    return add_row_numbers(
        with_sort_key, "place", "rank", ["product_code"], TIE_BUCKETS
    ).drop("rank")


def _select_candidate_ranks(
    group_purchases: DataFrame, product_ranks: DataFrame, count: int
) -> DataFrame:
    """Select enough top ranks per customer and group to cover `count` unpurchased products."""
    is_all_products = F.col("shelf") == _ALL_PRODUCTS
    total_purchases = (
        product_ranks.filter(is_all_products).agg(F.sum("buyers")).scalar()
    )
    group_stats = product_ranks.groupBy("shelf").agg(
        F.min("place").alias("front"),
        F.max("place").alias("back"),
        (F.sum("buyers") / total_purchases).alias("share"),
    )
    num_purchased = F.col("count")
    start = F.col("start")
    end = F.col("end")
    lift = F.when(is_all_products, 1.0).otherwise(
        1 + num_purchased / (PRIOR_PURCHASES * F.col("share"))
    )
    purchase_counts = group_purchases.groupBy("customer_id", "shelf").count()
    rank_chunk = F.sequence(start, F.least(start + PLACES_PER_STRETCH - 1, end))
    return (
        lookup_join(
            purchase_counts, group_stats, ["shelf"], "inner", skew_like=group_purchases
        )
        .withColumn("end", F.least(F.col("front") + num_purchased + count - 1, "back"))
        .withColumn(
            "start", F.explode(F.sequence("front", end, F.lit(PLACES_PER_STRETCH)))
        )
        .select("customer_id", lift.alias("lift"), F.explode(rank_chunk).alias("place"))
    )
