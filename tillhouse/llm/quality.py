"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Text is tokenized into words and runs of punctuation. Features are n-grams of the tokens and of
their shapes: case, length and whether a word repeats the previous one. Shapes generalise to words
and languages not seen in training. A feature's value is the square root of its term frequency.

Training uses FTRL-Proximal (McMahan et al., 2013) on a bounded sample of the labelled
documents. Each task fits one shard of the sample, and Spark averages the sparse weights.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.support.arrays import (
    chain,
    list_sums,
    mix64,
    offsets_to_parent_indices,
    run_starts,
)
from tillhouse.llm.support.frames import (
    bounded_sample,
    broadcast_if_small,
    hash_partition_id,
    deduplicate_by_id,
    get_num_partitions,
)
from tillhouse.llm.support.texts import (
    Spans,
    Texts,
    select_id_and_text,
    iter_text_blocks,
)
from tillhouse.llm.support.workers import map_groups, map_texts
from tillhouse.runtime.scratch import Scratch

FEATURE_BITS = 20
TRAINING_DOCUMENTS = 20_000
DOCUMENTS_PER_SHARD = 2_000

_WORD_ORDER, _SHAPE_ORDER = 2, 3
_BIAS = 0
_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_KINDS = bytes(
    (
        _WORD
        if byte > 127 or chr(byte).isalnum()
        else _SPACE if byte <= 32 else _PUNCTUATION
    )
    for byte in range(256)
)
_LENGTH_CLASSES = np.digitize(np.arange(21), [2, 4, 7, 12, 20])


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate `alpha` and `beta`, L1/L2 penalties, and passes per shard."""

    alpha: float = 0.3
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 1.0
    passes: int = 5


class SparseRows(NamedTuple):
    """One sparse vector per text in CSR layout: distinct feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature (4 MB), broadcast to the executors."""

    spark: SparkSession
    weights: Broadcast

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for each full text. Null and empty texts use only the bias."""
        return map_texts(
            self.spark, text, partial(_probabilities, self.weights), "double"
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_documents: int = TRAINING_DOCUMENTS,
    settings: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a text classifier for the `label` column of `labels` on up to `max_documents` documents.

    Sampling is deterministic, based on a hash of `doc_id`. Labels other than 0 and 1, and rows with
    a null id or no match in the other table, are ignored. Rows are deduplicated by id, keeping the
    minimum label and the minimum text. If there are no training examples, every score is 0.5.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    valid_labels_df = labels.filter(F.col(label).cast("double").isin(0, 1))
    valid_labels_df = deduplicate_by_id(
        valid_labels_df.select("doc_id", F.col(label).cast("int").alias("target")),
        "doc_id",
    )
    with Scratch(spark) as scratch:
        matched_labels_df = valid_labels_df.join(texts_df, "doc_id", "left_semi")
        sample_df = scratch.save(
            bounded_sample(matched_labels_df, max_documents, "doc_id")
        )
        num_shards = get_num_partitions(sample_df.count(), DOCUMENTS_PER_SHARD)
        train_df = deduplicate_by_id(
            texts_df.join(broadcast_if_small(sample_df), "doc_id"), "doc_id"
        )
        train_df = train_df.withColumn("shard", hash_partition_id(num_shards, "doc_id"))
        avg_weights = (
            map_groups(
                train_df,
                ["shard"],
                partial(_fit, settings),
                "feature long, weight double",
            )
            .groupBy("feature")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
        )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(spark, spark.sparkContext.broadcast(weights))


def hash_ngram_features(texts: Texts) -> SparseRows:
    """Return each text's hashed feature vector, including the bias term. N-grams never span texts."""
    byte_kinds = np.frombuffer(texts.data.tobytes().translate(_BYTE_KINDS), np.uint8)
    tokens = texts.ascii_lower().runs(byte_kinds)
    words = tokens.hashes()
    text_indices = offsets_to_parent_indices(tokens.offsets)
    shapes = np.where(
        byte_kinds[tokens.starts] == _WORD,
        _compute_token_shapes(texts, tokens, words, text_indices),
        words,
    )

    num_texts = len(texts.offsets) - 1
    key_type = np.min_scalar_type(num_texts << FEATURE_BITS)
    text_prefixes = np.arange(num_texts + 1, dtype=key_type) << FEATURE_BITS
    keys = [text_prefixes[:-1] | _BIAS]
    token_prefixes = text_prefixes[text_indices]
    for unigrams, max_order in ((words, _WORD_ORDER), (mix64(shapes), _SHAPE_ORDER)):
        ngrams = unigrams
        for shift in range(max_order):
            ngrams = chain(ngrams[:-1], unigrams[shift:]) if shift else ngrams
            features = np.maximum(
                (ngrams >> 64 - FEATURE_BITS).astype(key_type), _BIAS + 1
            )
            keys.append(
                (token_prefixes[shift:] | features)[
                    token_prefixes[shift:] == token_prefixes[: len(ngrams)]
                ]
            )
    keys = np.sort(np.concatenate(keys))
    run_offsets = run_starts(keys)
    counts = np.diff(run_offsets, append=len(keys)).astype(np.float32)
    keys = keys[run_offsets]
    offsets = np.searchsorted(keys, text_prefixes)
    token_counts = np.diff(tokens.offsets).clip(1).astype(np.float32)
    values = np.sqrt(counts / np.repeat(token_counts, np.diff(offsets)))
    values[offsets[:-1]] = 1
    return SparseRows(
        (keys & (1 << FEATURE_BITS) - 1).astype(np.int32), values, offsets
    )


def _compute_token_shapes(
    texts: Texts, tokens: Spans, words: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    first_byte = texts.data[tokens.starts]
    last_byte = texts.data[tokens.starts + tokens.lengths - 1]
    is_repeat = np.zeros(len(words), bool)
    is_repeat[1:] = (words[1:] == words[:-1]) & (text_indices[1:] == text_indices[:-1])
    shapes = _LENGTH_CLASSES.take(tokens.lengths, mode="clip").astype(np.uint8)
    for flag in (
        first_byte - ord("A") < 26,
        last_byte - ord("A") < 26,
        first_byte - ord("0") < 10,
        is_repeat,
    ):
        shapes = shapes * 2 + flag
    return shapes


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _probabilities(weights: Broadcast, texts: Texts) -> pa.Array:
    vectors = hash_ngram_features(texts)
    weighted_values = np.multiply(
        weights.value.take(vectors.features), vectors.values, dtype=np.float64
    )
    return pa.array(_sigmoid(list_sums(weighted_values, vectors.offsets)))


def _fit(settings: FtrlParams, shard: pa.Table) -> pa.Table:
    """Fit one shard with per-example FTRL updates and return the non-zero weights."""
    shard = shard.sort_by("doc_id")
    examples = []
    for _, texts in iter_text_blocks(shard.to_batches()):
        features, values, offsets = hash_ngram_features(texts)
        examples += zip(
            np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1])
        )
    targets = shard["target"].to_numpy()
    linear_terms, grad_sq_sums = np.zeros((2, 1 << FEATURE_BITS))

    def compute_weights(linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        quadratic = (
            settings.beta + np.sqrt(grad_sq_sum)
        ) / settings.alpha + settings.l2
        return (linear.clip(-settings.l1, settings.l1) - linear) / quadratic

    rng = np.random.default_rng(0)
    for _ in range(settings.passes):
        for index in rng.permutation(len(examples)):
            features, values = examples[index]
            linear, grad_sq_sum = linear_terms[features], grad_sq_sums[features]
            weights = compute_weights(linear, grad_sq_sum)
            gradient = (_sigmoid((weights * values).sum()) - targets[index]) * values
            grad_sq_sums[features] = new_grad_sq_sum = grad_sq_sum + gradient**2
            sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / settings.alpha
            linear_terms[features] = linear + gradient - sigma * weights
    weights = compute_weights(linear_terms, grad_sq_sums)
    return pa.table(
        {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )
