"""Test the Kneser-Ney language model against a recursive pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_long_text,
    generate_text,
)
from tests.support.rows import collect_tuples
from tillhouse.llm.kneser_ney import (
    DEFAULT_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)

START, END = "start", "end"

RNG = random.Random(1)
TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((i, generate_text(RNG, RNG.randrange(80))) for i in range(200)),
]


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[START] * (order - 1), *(text or "").encode().lower().split(), END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def build_reference_model(texts, order: int):
    counts = {order: Counter(ngram for text in texts for ngram in ngrams(text, order))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    totals = Counter()
    backoff_mass = defaultdict(float)
    for length, ngram_counts in counts.items():
        count_freqs = Counter(ngram_counts.values())
        discounts[length] = [
            0,
            *estimate_discounts(
                count_freqs[1], count_freqs[2], count_freqs[3], count_freqs[4]
            ),
        ]
        for ngram, count in ngram_counts.items():
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[length][min(count, 3)]

    @cache
    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        context = ngram[:-1]
        count = counts[len(ngram)][ngram]
        lower_order_prob = probability(ngram[1:])
        if not totals[context]:
            return lower_order_prob
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        return (discounted_count + backoff_mass[context] * lower_order_prob) / totals[
            context
        ]

    return probability, [word for (word,) in counts[1]]


@pytest.mark.parametrize(
    ("order", "entries_per_shard"), [(1, 10**6), (3, 900), (5, 4000)]
)
def test_scores_match_reference_model(spark, tmp_path, order, entries_per_shard):
    model_dir = str(tmp_path / "model")
    model = KneserNeyModel.train(
        documents(spark, TRAINING_ROWS), model_dir, order, entries_per_shard
    )
    probability, vocab = build_reference_model(
        [text for _, text in TRAINING_ROWS], order
    )
    for ngram in ngrams(TRAINING_ROWS[-1][1], order)[:6]:
        assert sum(
            probability((*ngram[:-1], word)) for word in [*vocab, "?"]
        ) == pytest.approx(1)

    unseen_texts = [
        generate_text(random.Random(i), 30, "bb" if i < 3 else "aa") for i in range(20)
    ]
    texts = [
        *(text for _, text in TRAINING_ROWS[:40]),
        *unseen_texts,
        generate_long_text(),
    ]
    assert KneserNeyModel.load(model_dir) == model
    scores = sorted(model.score(documents(spark, enumerate(texts))).collect())
    unigrams = Counter(token for _, text in TRAINING_ROWS for token in ngrams(text, 1))
    add_one_total = unigrams.total() + len(unigrams) + 1
    for row, text in zip(scores, texts, strict=True):
        train_counts = [unigrams[token] for token in ngrams(text, 1)]
        score = sum(math.log10(probability(ngram)) for ngram in ngrams(text, order))
        base_score = sum(
            math.log10((count + 1) / add_one_total) for count in train_counts
        )
        expected = (
            len(train_counts),
            sum(map(bool, train_counts)),
            base_score,
            score,
            10 ** (-score / len(train_counts)),
        )
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert estimate_discounts(100, 0, 20, 10) == list(DEFAULT_DISCOUNTS)
    assert estimate_discounts(100, 1, 50, 10) == list(DEFAULT_DISCOUNTS)


def test_long_text_of_one_repeated_word_is_fully_counted(spark, tmp_path):
    rows = [(None, "again " * 1_200_000), (None, "again and")]
    model = KneserNeyModel.train(documents(spark, rows), str(tmp_path))
    probability, _ = build_reference_model([text for _, text in rows], 3)
    (row,) = model.score(documents(spark, rows[1:])).collect()
    assert (model.counts.tokens, row.doc_id) == (1_200_004, None)
    assert 10**row.score == pytest.approx(
        math.prod(map(probability, ngrams("again and", 3)))
    )
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(documents(spark, rows), str(tmp_path))


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark, tmp_path):
    model = KneserNeyModel.train(documents(spark, []), str(tmp_path))
    assert collect_tuples(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert collect_tuples(model.score(documents(spark, []))) == []
