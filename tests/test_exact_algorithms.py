"""Test the distributed median, connected components, pair counts and similarity join against brute force."""

import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from string import ascii_lowercase

import pytest

from tests.support.expected import fetch_rows
from tests.support.rows import bag, make_df, collect_tuples
from tillhouse.operators import similarity
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.quantiles import lower_median
from tillhouse.queries.analysis import customer_identity_clusters


def compute_expected_components(edges) -> Counter:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(component), len(component)) for node, component in components.items()
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typo(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(["", "a", "é", "\U0001f600"])
        + text[pos + rng.randrange(2) :]
    )


def test_median_is_the_lower_middle_value(spark):
    rng = random.Random(1)
    groups = {
        "single": [0],
        "even": [400, 100, 300, 200],
        "ties": [5] * 9 + [6] * 9,
        "one band": [10**9 + rng.randrange(50) for _ in range(101)],
        "wide": [
            rng.randrange(-(10**6), 10 ** rng.randrange(1, 20)) for _ in range(200)
        ],
    }
    rows = [
        (name, Decimal(cents) / 100)
        for name, values in groups.items()
        for cents in values
    ]
    rows = make_df(
        spark, "name string, value decimal(22,2)", [*rows, ("even", None)], partitions=3
    )
    assert dict(collect_tuples(lower_median(rows, "name", "value", "median"))) == {
        name: Decimal(statistics.median_low(values)) / 100
        for name, values in groups.items()
    }


def test_connected_components_of_chains_stars_cycles_and_self_loops(spark, scratch):
    rng = random.Random(2)
    edges = [
        *pairwise(range(150)),
        *((999, leaf) for leaf in range(900, 960)),
        *((500, 501), (501, 502), (502, 500), (501, 500), (700, 700)),
        *((rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)),
    ]
    components_df = connected_components(
        make_df(spark, "x int, y int", edges, partitions=3), scratch
    )
    assert bag(components_df) == compute_expected_components(edges)


@pytest.mark.usefixtures("as_if_large")
def test_identity_clusters_link_customers_sharing_any_identifier(spark, messy_dir):
    customers_by_identifier = defaultdict(list)
    for customer_id, *identifiers in fetch_rows(
        messy_dir, "SELECT customer_id, kyc_number, email, phone FROM kept_customers"
    ):
        for column_index, value in enumerate([customer_id, *identifiers]):
            if value:
                customers_by_identifier[column_index, value].append(customer_id)
    edges = [
        (group[0], customer_id)
        for group in customers_by_identifier.values()
        for customer_id in group
    ]
    assert bag(
        customer_identity_clusters(spark, messy_dir)
    ) == compute_expected_components(edges)


@pytest.mark.parametrize(("min_baskets", "tile_items"), [(3, 4), (2, 10), (1, 4)])
def test_pair_counts_are_exact_across_support_thresholds_and_tile_sizes(
    spark, scratch, min_baskets, tile_items
):
    rng = random.Random(min_baskets)
    sizes = [40, 35, 35, 20, 12, *(rng.randrange(1, 7) for _ in range(60))]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    pairs_df = find_frequent_pairs(
        make_df(spark, "basket int, item int", basket_items),
        min_baskets,
        scratch,
        tile_items,
    )

    assert bag(
        pairs_df, "item_a", "item_b", "shared", "baskets_a", "baskets_b"
    ) == Counter(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_large_basket_is_not_exploded_into_all_pairs(spark, scratch):
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, if(item < 2, -2, item * 2), if(item < 2, -3, item * 2 + 1))) AS basket",
        "item",
    )
    pairs_df = find_frequent_pairs(scratch.save(basket_items_df), 3, scratch)
    assert collect_tuples(pairs_df, "item_a", "item_b", "shared") == [(0, 1, 3)]


@pytest.mark.usefixtures("compiled")
def test_common_prefix_does_not_cause_all_pairs_comparison(spark, scratch):
    rng = random.Random(3)
    names = {
        "placeholder " + "".join(rng.choices(ascii_lowercase, k=6))
        for _ in range(20_000)
    }
    texts_df = make_df(
        spark,
        "town int, text string, slices bigint",
        [(1, name, 1) for name in names],
        8,
    )
    candidates_df = similarity.generate_candidate_pairs(
        scratch.save(texts_df), ["town"], scratch
    )
    assert (
        5_000
        < candidates_df.filter("text_a < text_b").count()
        < math.comb(len(names), 2) / 1000
    )


@pytest.mark.parametrize(
    ("segments", "crowd"),
    [({2: 3}, 500), ({100: 6, 2: 3}, 500), ({100: 12, 2: 6}, 500), ({3: 6, 2: 3}, 3)],
)
def test_similarity_join_returns_all_pairs_within_two_edits(
    spark, scratch, monkeypatch, segments, crowd
):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    monkeypatch.setattr(similarity, "SEGMENTS_FROM_BLOCK_SIZE", segments)
    monkeypatch.setattr(similarity, "SLICE_ROWS", 2)
    rng = random.Random(4)
    texts = ["same"] * 7
    for length in (0, 1, 2, 3, 5, 6, 7, 11, 12, 18, 25, 60):
        original = "".join(rng.choices("abcde", k=length))
        variants = [add_typo(rng, original) for _ in range(8)]
        texts += [original, *variants, *(add_typo(rng, text) for text in variants * 2)]
    rows = [
        (row_id, text, int(rng.random() < 0.1)) for row_id, text in enumerate(texts)
    ]
    expected = Counter(
        (id_a, id_b, block_a, distance)
        for (id_a, text_a, block_a), (id_b, text_b, block_b) in combinations(rows, 2)
        if block_a == block_b
        and abs(len(text_a) - len(text_b)) <= 2
        and (distance := edit_distance(text_a, text_b)) <= 2
    )
    people_df = make_df(spark, "n int, name string, town int", rows)
    assert (
        bag(similarity.find_similar_pairs(people_df, "n", "name", ["town"], scratch))
        == expected
    )
