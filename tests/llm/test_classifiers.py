"""Test the quality classifier and language identification on held-out texts and edge cases."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_long_text,
    generate_text,
)
from tests.support.rows import make_df, collect_tuples
from tillhouse.llm import quality
from tillhouse.llm.language import LanguageModel, train_language_model
from tillhouse.llm.quality import (
    FtrlParams,
    QualityModel,
    hash_ngram_features,
    train_quality_model,
)
from tillhouse.llm.support.texts import Texts
from tillhouse.llm.word_crf import forward_backward


def generate_quality_text(rng: random.Random, is_good: bool, lang: str = "aa") -> str:
    """Generate synthetic prose, corrupted in one of three ways unless `is_good` is true."""
    words = generate_text(rng, rng.randint(20, 120), lang).split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ]
    return " ".join(words).capitalize() + "." if is_good else rng.choice(corrupted)


def make_labeled_tables(spark, partitions: int = 3):
    rng = random.Random(1)
    rows = [(i, generate_quality_text(rng, i % 4 > 0)) for i in range(300)]
    labels = [(i, int(i % 4 > 0)) for i in range(320)]
    labels += [(None, 1), (-1, 0), (-4, None), (-5, 7), (1, 1)]
    return (
        documents(spark, rows + EDGE_CASE_ROWS, partitions=partitions),
        make_df(spark, "doc_id bigint, quality int", labels),
    )


def values(spark, column_fn, texts) -> list:
    df = documents(spark, enumerate(texts)).select("doc_id", column_fn(F.col("text")))
    return [value for _, value in sorted(collect_tuples(df))]


@pytest.fixture(scope="module")
def rater(spark) -> QualityModel:
    return train_quality_model(*make_labeled_tables(spark))


def test_quality_model_generalizes_to_unseen_texts_and_words(spark, rater):
    rng = random.Random(2)
    texts = [
        generate_quality_text(rng, i % 2 == 0, "aa" if i < 100 else "bb")
        for i in range(200)
    ]
    is_correct = (np.array(values(spark, rater.score, texts)) >= 0.5) == (
        np.arange(200) % 2 == 0
    )
    assert is_correct[:100].mean() >= 0.99 and is_correct[100:].mean() >= 0.9


def test_scores_edge_cases_and_long_texts_without_truncation(spark, rater):
    corrupted_with_clean_prefix = generate_long_text()[
        :50_000
    ] + generate_long_text().replace(" ", " | ")
    texts = [
        generate_long_text(),
        corrupted_with_clean_prefix,
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    good, bad, null, empty, blank, *others = values(spark, rater.score, texts)
    assert bad < 0.5 < good
    assert null == empty == blank
    assert all(0 < score < 1 for score in (null, *others))


def test_training_does_not_depend_on_partitioning(spark, rater):
    retrained = train_quality_model(*make_labeled_tables(spark, partitions=7))
    assert np.array_equal(retrained.weights.value, rater.weights.value)


def test_sharded_model_with_strong_l1_is_sparse_and_accurate(spark, rater, monkeypatch):
    monkeypatch.setattr(quality, "DOCUMENTS_PER_SHARD", 100)
    sparse_model = train_quality_model(
        *make_labeled_tables(spark), max_documents=250, settings=FtrlParams(l1=1.0)
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights.value)
        < np.count_nonzero(rater.weights.value) / 5
    )
    rng = random.Random(3)
    scores = values(
        spark,
        sparse_model.score,
        [generate_quality_text(rng, i < 20) for i in range(40)],
    )
    assert [score >= 0.5 for score in scores] == [i < 20 for i in range(40)]


def test_features_do_not_depend_on_batching():
    texts = ["so so", "so Good!!", "", "so"]
    batched = hash_ngram_features(Texts.of(pa.array(texts)))
    per_text = [hash_ngram_features(Texts.of(pa.array([text]))) for text in texts]
    assert batched.features.tolist() == [
        feature for vector in per_text for feature in vector.features
    ]
    assert batched.values.tolist() == [
        value for vector in per_text for value in vector.values
    ]


@pytest.fixture(scope="module")
def linguist(spark) -> LanguageModel:
    rng = random.Random(4)
    langs = ["aa"] * 400 + ["bb"] * 30 + ["cc"] * 5
    rows = [(i, generate_text(rng, 80, lang), lang) for i, lang in enumerate(langs)]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (None, None, "dd"),
        (1, "12 + 3", "dd"),
        rows[0],
    ]
    return train_language_model(documents(spark, rows, "lang string"), max_documents=60)


def test_identifies_rare_languages_case_insensitively(spark, linguist):
    rng = random.Random(5)
    langs = list(SYLLABLES) * 40
    texts = [
        rng.choice([str.upper, str.title])(generate_text(rng, 6, lang))
        for lang in langs
    ]
    assert linguist.languages == ("aa", "bb", "cc")
    assert [
        prediction.lang for prediction in values(spark, linguist.identify, texts)
    ] == langs


def test_detects_language_switches_at_exact_word_offsets(spark, linguist):
    rng = random.Random(6)
    expected_spans = [(0, 10, "bb"), (10, 25, "aa"), (35, 5, "cc"), (40, 10, "bb")]
    text = ", 12 - ".join(
        generate_text(rng, num_words, lang) for _, num_words, lang in expected_spans
    )
    (prediction,) = values(spark, linguist.identify, [text])
    assert [tuple(span) for span in prediction.spans] == expected_spans
    assert (prediction.lang, prediction.score) == ("aa", pytest.approx(0.5, abs=0.03))
    transitions = linguist.field.value.transitions
    assert transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, linguist
):
    mixed_text = generate_long_text("aa")[:100_000] + generate_long_text("bb")[:400_000]
    *undetermined, long_prediction = values(
        spark, linguist.identify, [None, "", "12 + ٣ 😀 \0", mixed_text]
    )
    assert [tuple(prediction) for prediction in undetermined] == [("und", 0.0, [])] * 3
    assert long_prediction.lang == "bb" and 0.6 < long_prediction.score < 0.9


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(7)
    offsets = np.array([0, 3, 3, 4, 9])
    potentials = rng.uniform(0.01, 1, (9, 3))
    transitions = rng.uniform(0.1, 4, (3, 3))
    actual = np.multiply(*forward_backward(potentials, transitions, offsets))
    expected = np.zeros_like(actual)
    for start, stop in itertools.pairwise(offsets):
        for labels in map(list, itertools.product(range(3), repeat=stop - start)):
            indices = np.arange(start, stop), np.array(labels, int)
            expected[indices] += (
                potentials[indices].prod() * transitions[labels[:-1], labels[1:]].prod()
            )
    assert actual / actual.sum(1, keepdims=True) == pytest.approx(
        expected / expected.sum(1, keepdims=True)
    )


def test_models_trained_on_empty_input_return_neutral_predictions(spark):
    empty_df = documents(spark, [], "lang string")
    score = train_quality_model(
        empty_df, make_df(spark, "doc_id bigint, quality int", [])
    ).score
    identify = train_language_model(empty_df).identify
    assert values(spark, score, ["some text"]) == [0.5]
    assert [tuple(prediction) for prediction in values(spark, identify, ["text"])] == [
        ("und", 0.0, [])
    ]
    assert collect_tuples(empty_df, score(F.col("text")), identify(F.col("text"))) == []
