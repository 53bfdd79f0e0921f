"""Test the parity-sketch join against a brute-force pairwise comparison of shingle sets."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_long_text,
    find_component_ids,
    generate_text,
)
from tests.support.rows import bag, collect_tuples
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tillhouse.llm.parity_sketch import ShingleSets, SimilarityConfig
from tillhouse.llm.support.texts import Texts


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_jaccard_clusters(rows, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in rows}
    adjacency = {doc_id: [] for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= similarity.percent * len(
            left_set | right_set
        ):
            adjacency[left_id].append(right_id)
            adjacency[right_id].append(left_id)
    component_ids = find_component_ids(adjacency)
    return sorted(
        (node, len(shingle_sets[node]), len(adjacency[node]), component_ids[node])
        for node in shingle_sets
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randrange(2)] = generate_text(
            rng, rng.randrange(3), "bb"
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Generate edit chains, dense clusters, prefixes, exact duplicates and shared boilerplate."""
    rng = random.Random(seed)
    texts = [None, "", " ", "One", "one", "one two", "two one", "É", "é"]
    for size in (4, 9, 15, 28, 45, 70, 110, 170, 400):
        base = latest = generate_text(rng, size)
        for _ in range(6):
            latest = apply_random_edits(rng, latest, 1 + size // 80)
            texts += [latest, apply_random_edits(rng, base, 1 + size // 80)]
    base, boilerplate = generate_text(rng, 120), generate_text(rng, 60)
    texts += [apply_random_edits(rng, base, rng.randrange(3)) for _ in range(90)]
    texts += [" ".join(boilerplate.split()[:size]) for size in range(1, 60, 2)]
    texts += [
        f"{boilerplate}\n{generate_text(rng, rng.randrange(40))}" for _ in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 90), SimilarityConfig(1, 50)]
)
def test_clusters_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(similarity.words)
    clusters = cluster_by_jaccard(documents(spark, rows), similarity)
    assert sorted(collect_tuples(clusters)) == brute_force_jaccard_clusters(
        rows, similarity
    )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_with_small_tiles_and_no_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "NODES_PER_BLOCK", 8)
    monkeypatch.setattr("tillhouse.llm.support.frames.BROADCAST_ROWS", -1)
    rows = generate_near_duplicates(9)
    clusters = cluster_by_jaccard(documents(spark, rows))
    assert sorted(collect_tuples(clusters)) == brute_force_jaccard_clusters(
        rows, SimilarityConfig()
    )


@pytest.mark.parametrize("percent", [34, 50, 80, 90, 100])
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(percent):
    for size in [*range(1, 120), 500, 3000]:
        words = [f"w{size}x{i}" for i in range(size)]
        min_overlap = -(-size * percent // 100)
        shingle_sets = ShingleSets.of(
            Texts.of(pa.array([" ".join(words), " ".join(words[:min_overlap])])), 1
        )
        signatures = shingle_sets.signatures(SimilarityConfig(1, percent))
        is_shared = np.isin(
            signatures.signature, signatures.signature[signatures.owner == 0]
        ) & (signatures.owner == 1)
        assert any(
            count > signatures.spare[signatures.band == band].max()
            for band, count in Counter(signatures.band[is_shared]).items()
        )


def test_hamming_distance_is_lower_bound_on_symmetric_difference():
    texts = [text or "" for _, text in generate_near_duplicates(2)[:80]]
    sketches = ShingleSets.of(Texts.of(pa.array(texts)), 3).folded(64)
    for i, j in itertools.combinations(range(80), 2):
        difference = shingles(texts[i], 3) ^ shingles(texts[j], 3)
        assert np.count_nonzero(sketches[i] != sketches[j]) <= len(difference)


def test_shared_boilerplate_produces_no_matches_and_few_tiles(spark, monkeypatch):
    rng = random.Random(3)
    tiles = []
    original_tiles = jaccard_join._tiles
    boilerplate = generate_text(rng, 80)
    rows = [(i, f"{boilerplate} {generate_text(rng, 160)}") for i in range(1000)]
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *tables: tiles.append(original_tiles(*tables)) or tiles[0],
    )
    assert bag(cluster_by_jaccard(documents(spark, rows)), "n_links") == {(0,): 1000}
    assert tiles[0].count() <= 3


def test_many_heavily_edited_copies_produce_few_tiles(spark, monkeypatch):
    rng = random.Random(5)
    tiles = []
    original_tiles = jaccard_join._tiles
    base = generate_text(rng, 200)
    rows = [(i, apply_random_edits(rng, base, 1 + i % 12)) for i in range(400)]
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *tables: tiles.append(original_tiles(*tables)) or tiles[0],
    )
    clusters = cluster_by_jaccard(documents(spark, rows))
    assert sorted(collect_tuples(clusters)) == brute_force_jaccard_clusters(
        rows, SimilarityConfig()
    )
    assert tiles[0].count() <= 3


def test_clusters_edge_case_rows_and_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_long_text()),
        (2, f"{generate_long_text()} and a different end"),
        (3, None),
    ]
    clusters = cluster_by_jaccard(documents(spark, rows))
    actual = {doc_id: stats for doc_id, *stats in collect_tuples(clusters)}
    expected = brute_force_jaccard_clusters(
        [row for row in rows if row[0] is not None], SimilarityConfig()
    )
    assert actual == {doc_id: stats for doc_id, *stats in expected}
    assert actual[2][1:] == [1, 1]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(random.Random(4), 100)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (7, text), (8, text.upper()), (9, f"{text} more")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert bag(deduped_df, "doc_id") == {(None,): 2} | {
        (doc_id,): 1 for doc_id in (*range(-7, 0), 7)
    }
    assert bag(deduped_df) <= bag(docs)


def test_handles_empty_input_and_null_text(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []
    assert collect_tuples(cluster_by_jaccard(documents(spark, [(1, None)]))) == [
        (1, 0, 0, 1)
    ]
