"""Test top-k search and vector deduplication against brute-force implementations."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import find_component_ids, with_conflicting_columns
from tests.support.rows import make_df, collect_tuples
from tillhouse.llm import segment_search, vector_dedup
from tillhouse.llm.multi_index import MultiIndex, unit_rows
from tillhouse.llm.segment_search import compute_segment_statistics, top_k_inner_product
from tillhouse.llm.vector_dedup import deduplicate_vectors


def make_vectors_df(spark, rows, element_type="double", more=""):
    schema = f"vec_id bigint, embedding array<{element_type}>{more}"
    return with_conflicting_columns(make_df(spark, schema, rows, 3))


def brute_force_top_k(queries, candidates, k):
    top_k = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_k += [
            (query_id, i + 1, candidate_id, -score)
            for i, (score, candidate_id) in enumerate(scored[:k])
        ]
    return sorted(top_k)


@pytest.mark.parametrize("components_per_block", [1500, 10**6])
def test_search_matches_brute_force_with_ties_and_edge_cases(
    spark, components_per_block
):
    rng = np.random.default_rng(1)
    random_walks = rng.integers(-2, 3, (400, 22)).cumsum(axis=1).tolist()
    valid_rows = list(
        enumerate([*random_walks, *[random_walks[0]] * 200, [0] * 22, [5, 5], []])
    )
    edge_case_rows = [
        (None, random_walks[1]),
        (-1, None),
        (-2, [9, None]),
        valid_rows[3],
        (4, [99] * 22),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + edge_case_rows, "bigint")
    result_df = top_k_inner_product(
        vectors_df.filter("vec_id % 7 = 0 OR vec_id < 0 OR vec_id >= 600"),
        vectors_df,
        k=5,
        components_per_block=components_per_block,
    )
    queries = [row for row in valid_rows if row[0] % 7 == 0 or row[0] >= 600]
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        queries, valid_rows, 5
    )


def test_large_k_returns_all_candidates_with_exact_or_clamped_scores(spark):
    df = make_vectors_df(
        spark, [(1, [2**31 + 1, 1]), (2, [2**31 + 3, 1]), (3, [-(2**62), 0])], "bigint"
    )
    assert sorted(
        collect_tuples(top_k_inner_product(df.filter("vec_id = 1"), df, k=9))
    ) == [
        (1, 1, 2, (2**31 + 1) * (2**31 + 3) + 1),
        (1, 2, 3, -(2**63) + 1),
    ]


def test_search_skips_non_finite_float_vectors(spark):
    df = make_vectors_df(
        spark, [(1, [0.5, 2.0]), (2, [1.0, 0.25]), (3, [math.nan, 1]), (4, [-math.inf])]
    )
    result_df = top_k_inner_product(df, df, k=1, skip_own_id=False)
    assert sorted(collect_tuples(result_df)) == [(1, 1, 1, 4.25), (2, 1, 2, 1.0625)]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert collect_tuples(top_k_inner_product(empty_df, single_row_df, k=3)) == []
    assert collect_tuples(top_k_inner_product(single_row_df, empty_df, k=3)) == []
    assert collect_tuples(deduplicate_vectors(empty_df, 0.9)) == []


def test_upper_bounds_tighten_monotonically_to_exact_score():
    vectors = np.random.default_rng(2).normal(size=(50, 70))
    bounds = [
        level @ level.T for level in (*compute_segment_statistics(vectors), vectors)
    ]
    assert len(bounds) == 4
    assert all(
        (coarse >= fine - 1e-9).all() for coarse, fine in itertools.pairwise(bounds)
    )


def test_search_prunes_most_candidates_for_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(3).normal(size=(4000, 64)).cumsum(axis=1)
    tile = {
        "vec_id": range(4000),
        "embedding": random_walks.tolist(),
        "is_query": np.arange(4000) < 100,
    }
    scored_counts = []
    original_exact_scores = segment_search._exact_scores
    monkeypatch.setattr(
        segment_search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2]))
        or original_exact_scores(*args),
    )
    assert len(segment_search._search_tile(5, 64, True, pa.table(tile))) == 500
    assert sum(scored_counts) < 0.03 * 100 * 3900


def test_traversal_visits_all_cells_in_distance_order():
    sample = unit_rows(np.random.default_rng(4).normal(size=(300, 9)))
    index = MultiIndex.fit(sample, codewords=5, threshold=0.9, target_recall=0.95)
    centroids = np.array(
        [[*first, *second] for first, second in itertools.product(*index.codebooks)]
    )
    distances = np.linalg.norm(sample[:, None] - centroids, axis=2)
    assert (
        np.column_stack(list(index.traverse(sample))) == distances.argsort(axis=1)
    ).all()
    assert index.recall >= 0.95 and index.visits < 13


def generate_clustered_vectors(num_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled pairs around cosine 0.93, plus a near- and an exact-duplicate cluster."""
    rng = np.random.default_rng(5)
    bases = rng.normal(size=(num_pairs, 64))
    near_duplicates = bases[0] + 0.26 * rng.normal(size=(60, 64))
    vectors = np.vstack(
        [
            bases,
            bases + 0.36 * rng.normal(size=bases.shape),
            near_duplicates,
            [bases[2]] * 40,
        ]
    )
    return vectors, np.append(np.tile(np.arange(num_pairs) % 2, 2), [0] * 90 + [1] * 10)


def brute_force_neighbours(vectors, labels) -> dict[int, list[int]]:
    adjacency = (unit_rows(vectors) @ unit_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return {node: np.flatnonzero(row).tolist() for node, row in enumerate(adjacency)}


def collect_cosine_clusters(spark, vectors, labels, **options) -> list[tuple]:
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    input_df = make_vectors_df(spark, rows, more=", topic int")
    return sorted(
        collect_tuples(deduplicate_vectors(input_df, 0.93, within="topic", **options))
    )


def test_high_recall_near_threshold_without_false_positives(spark):
    vectors, labels = generate_clustered_vectors(2000)
    neighbours = brute_force_neighbours(vectors, labels)
    actual = collect_cosine_clusters(spark, vectors, labels)
    component_ids = find_component_ids(neighbours)
    assert all(
        n <= len(neighbours[node]) and component_ids[root] == component_ids[node]
        for node, n, root, _ in actual
    )
    pair_hits = [n for node, n, _, _ in actual if len(neighbours[node]) == 1]
    assert len(pair_hits) > 2000 and np.mean(pair_hits) > 0.95


@pytest.mark.usefixtures("as_if_large")
def test_skewed_cells_are_tiled_and_count_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "NODES_PER_BLOCK", 16)
    vectors, labels = generate_clustered_vectors(100)
    neighbours = brute_force_neighbours(vectors, labels)
    component_ids = find_component_ids(neighbours)
    assert collect_cosine_clusters(spark, vectors, labels, target_recall=1.0) == [
        (node, len(neighbours[node]), component_ids[node], component_ids[node] == node)
        for node in neighbours
    ]


def test_invalid_or_incomparable_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    isolated_rows = [(10 + i, vector, "a") for i, vector in enumerate(invalid_vectors)]
    isolated_rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], "a"),
    ]
    duplicate_rows = [
        (1, [1.0, 1.0], "a"),
        (1, [1.0, 1.0], "a"),
        (2, [1e300, 1e300], "a"),
    ]
    input_df = make_vectors_df(
        spark,
        [*isolated_rows, *duplicate_rows, (None, [1.0, 1.0], "a")],
        more=", topic string",
    )
    assert sorted(
        collect_tuples(deduplicate_vectors(input_df, 0.93, within="topic"))
    ) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows),
    ]
