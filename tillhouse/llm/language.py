"""Word-level language identification for texts that may mix languages.

A conditional random field (CRF) is fitted on a bounded, class-balanced sample of excerpts selected
with Spark. The executors then run forward-backward over every word of every text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.support.arrays import (
    list_sums,
    offsets_to_parent_indices,
    run_starts,
    to_list_array,
)
from tillhouse.llm.support.frames import hash_partition_id
from tillhouse.llm.support.texts import Texts, select_id_and_text
from tillhouse.llm.support.workers import map_texts
from tillhouse.llm.word_crf import WordCrf, extract_words
from tillhouse.operators.dedup import top_n_per_key

UNDETERMINED = "und"
TRAINING_DOCUMENTS = 3_000
# The model takes half a megabyte per language.
MAX_LANGUAGES = 256

# Each language is downsampled per hash bucket, so at most 1,000 of its rows end up in one task.
_BUCKETS_PER_LANGUAGE = 250
_DOCUMENTS_PER_BUCKET = 4
_EXCERPTS_PER_DOCUMENT = 8
_EXCERPT_CHARACTERS = 160
# Task memory scales with words times languages, so more languages require smaller blocks.
_BLOCK_BYTES_TIMES_LANGUAGES = 1 << 24
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double,"
    " spans: array<struct<first_word: long, words: long, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast CRF (`field`) and the languages it was trained on, in label order."""

    spark: SparkSession
    languages: tuple[str, ...]
    field: Broadcast

    def identify(self, text: Column) -> Column:
        """Return a struct of `lang`, `score` and `spans` for each text, without truncating it.

        `lang` is the language with the largest expected share of words, with ties broken by label
        order, and `score` is that share. `spans` lists runs of words with the same most likely
        language. The result is `und` with score 0 and no spans if the text is null or has no
        letters, or if the model has no languages.
        """
        predict = partial(_predict_languages, self.languages, self.field)
        block_bytes = _BLOCK_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)
        return map_texts(self.spark, text, predict, _PREDICTION_SCHEMA, block_bytes)


def train_language_model(
    docs: DataFrame, *, max_documents: int = TRAINING_DOCUMENTS
) -> LanguageModel:
    """Train a `lang` classifier on at most `max_documents` texts, with up to eight excerpts each.

    Languages are sampled round-robin so that rare ones are represented. Sampling is based on a
    hash of the text, so ids have no effect and duplicate texts count once. Rows with a null
    language or no letters are ignored. Raises ValueError if the sample has more than
    `MAX_LANGUAGES` languages.
    """
    spark = docs.sparkSession
    sample = (
        _sample_excerpts(docs, max_documents)
        .toArrow()
        .sort_by("lang")
        .sort_by("excerpt")
    )
    names, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if len(names) > MAX_LANGUAGES:
        raise ValueError(
            f"The sample has {len(names)} languages; the limit is {MAX_LANGUAGES}"
        )
    excerpts = sample["excerpt"].combine_chunks()
    crf = WordCrf.fit(excerpts, labels, len(names)) if len(names) else None
    return LanguageModel(
        spark, tuple(names.tolist()), spark.sparkContext.broadcast(crf)
    )


def _sample_excerpts(docs: DataFrame, max_documents: int) -> DataFrame:
    """Sample texts and return evenly spaced excerpts from each. Only text hashes are ranked."""
    labelled = select_id_and_text(
        docs, F.col("lang").cast("string"), F.xxhash64("text").alias("draw")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    bucketed = labelled.select(
        "lang", "draw", hash_partition_id(_BUCKETS_PER_LANGUAGE, "draw").alias("lot")
    )
    candidates = top_n_per_key(
        bucketed.distinct(), ["lang", "lot"], ["draw"], _DOCUMENTS_PER_BUCKET
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = (
        candidates.withColumn("turn", rank)
        .orderBy("turn", "draw", "lang")
        .limit(max_documents)
    )
    length = F.length("text")
    stride = F.greatest(
        F.ceil(length / _EXCERPTS_PER_DOCUMENT), F.lit(_EXCERPT_CHARACTERS)
    )
    excerpts = F.transform(
        F.sequence(F.lit(1), length, stride.cast("int")),
        lambda start: F.substring("text", start, _EXCERPT_CHARACTERS),
    )
    return (
        labelled.join(F.broadcast(sampled), ["lang", "draw"], "left_semi")
        .select("lang", "draw", excerpts.alias("excerpts"))
        .dropDuplicates(["lang", "draw"])
        .select("lang", F.explode("excerpts").alias("excerpt"))
    )


def _predict_languages(
    languages: tuple[str, ...], field: Broadcast, texts: Texts
) -> pa.Array:
    names = pa.array([*languages, UNDETERMINED])
    if languages:
        words = extract_words(texts)
        marginals, offsets = field.value.marginals(words), words.offsets
    else:
        marginals, offsets = np.empty((0, 1)), np.zeros_like(texts.offsets)
    word_counts = np.diff(offsets)
    text_indices = offsets_to_parent_indices(offsets)
    totals = np.column_stack(
        [list_sums(column.astype(float), offsets) for column in marginals.T]
    )
    shares = totals / word_counts.clip(1)[:, None]

    labels = marginals.argmax(axis=1)
    span_starts = run_starts(text_indices * len(names) + labels)
    spans = _to_struct_array(
        first_word=span_starts - offsets[text_indices[span_starts]],
        words=np.diff(span_starts, append=len(labels)),
        lang=names.take(labels[span_starts]),
    )
    return _to_struct_array(
        lang=names.take(
            np.where(word_counts > 0, shares.argmax(axis=1), len(languages))
        ),
        score=shares.max(axis=1).clip(0, 1),
        spans=to_list_array(spans, np.searchsorted(span_starts, offsets)),
    )


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
