"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

The model consists of the unpruned counts from `ngram_counts` and three discounts per order. Workers
memory-map the sorted hash arrays and compute probabilities on the fly, so scoring needs neither a
shuffle nor a broadcast. The arrays take about seven bytes per distinct n-gram and must be
accessible to every worker, so train on a curated corpus, then score any amount of text with it.

Each text is treated as one sentence. It is tokenized on ASCII whitespace, with A to Z lowercased
and an end-of-sentence token appended. The lowest order is interpolated with a uniform distribution
over the vocabulary plus one unknown token.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.ngram_counts import (
    ENTRIES_PER_SHARD,
    NgramCounts,
    Sentences,
    count_ngrams,
    to_sentences,
)
from tillhouse.llm.support.arrays import chain, list_sums, mix64
from tillhouse.llm.support.hash_tables import MemoryMappedTable
from tillhouse.llm.support.task_files import create_file, open_file
from tillhouse.llm.support.texts import select_id_and_text, iter_text_blocks
from tillhouse.llm.support.workers import Batches, map_batches
from tillhouse.runtime.files import list_names

# Fallback discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney model backed by persisted count tables.

    `discounts` holds three values per order, starting with unigrams. `empty_context` holds the
    same four statistics for the empty context that the tables store for every other context.
    """

    counts: NgramCounts
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        entries_per_shard: int = ENTRIES_PER_SHARD,
    ) -> Self:
        """Train on all texts and save to `folder`, which must be empty and shared by the executors.

        Every row is counted, including duplicates, regardless of id. A null or empty text
        contributes only an end-of-sentence token.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        if list_names(docs.sparkSession, folder):
            raise FileExistsError(f"{folder} is not empty")
        counts = count_ngrams(docs, folder, order, entries_per_shard)
        histograms = _compute_count_histograms(docs.sparkSession, counts)
        total, n1, n2, *higher_bins = histograms[0]
        discounts = [estimate_discounts(*histogram[1:5]) for histogram in histograms]
        model = cls(counts, discounts, [total, n1, n2, sum(higher_bins)])
        with create_file(f"{folder}/model.json") as stream:
            stream.write(json.dumps(asdict(model)).encode())
        return model

    @classmethod
    def load(cls, folder: str) -> Self:
        """Load the model from `folder`, which may differ from where it was originally saved."""
        with open_file(f"{folder}/model.json") as source:
            metadata = json.loads(source.read())
        return cls(
            **metadata
            | {"counts": NgramCounts(**metadata["counts"] | {"folder": folder})}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each input row. Null and duplicate ids are passed through.

        `n_tokens` includes the end-of-sentence token, so it is 1 for a null or empty text.
        `n_known` counts the tokens seen in training. `score` is the text's log10 probability, and
        `perplexity` is derived from it. `base_score` is the log10 probability under a unigram
        baseline with add-one smoothing. A model trained on empty input has only the unknown token
        and assigns every text probability 1.
        """
        scores = map_batches(
            select_id_and_text(docs), self._score_batches, _SCORES_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score_batches(self, batches: Batches) -> Batches:
        counts = self.counts
        vocabulary = MemoryMappedTable(counts.vocabulary)
        tables = [
            MemoryMappedTable(counts.table(order))
            for order in range(1, counts.order + 1)
        ]
        for rows, texts in iter_text_blocks(batches):
            sentences = to_sentences(texts, vocabulary, counts.order)
            offsets = sentences.offsets
            unigram_probs = (sentences.counts + 1) / (counts.tokens + counts.words + 1)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": list_sums(sentences.counts > 0, offsets),
                    "base_score": list_sums(np.log10(unigram_probs), offsets),
                    "score": list_sums(
                        np.log10(self._probabilities(sentences, tables)), offsets
                    ),
                }
            )

    def _probabilities(
        self, sentences: Sentences, tables: list[MemoryMappedTable]
    ) -> np.ndarray:
        """Compute each token's probability, interpolating from the lowest order up.

        Only one lookup per order is needed, because the n-gram ending at a token is also the next
        token's context at the order above. Unseen contexts back off to the lower-order estimate.
        """
        ids = sentences.ids
        positions = sentences.positions
        probs = np.full(len(positions), 1 / (self.counts.words + 1))
        contexts, hashes = np.array([self.empty_context]), mix64(ids)
        for table, discounts in zip(tables, self.discounts):
            rows = table.look_up(hashes)
            adjusted_counts = rows[positions, 0]
            totals = contexts[:, 0]
            discounted = adjusted_counts - np.take(
                [0, *discounts], adjusted_counts, mode="clip"
            )
            backoff_mass = sum(
                n * discount for n, discount in zip(contexts.T[1:], discounts)
            )
            np.divide(
                discounted + backoff_mass * probs, totals, out=probs, where=totals > 0
            )
            contexts = rows.take(positions - 1, axis=0)[:, 1:]
            hashes = chain(np.roll(hashes, 1), ids)
        return probs


def estimate_discounts(*histogram: int) -> list[float]:
    """Estimate an order's three discounts from the number of its n-grams with counts 1 to 4."""
    if not all(histogram):
        return list(DEFAULT_DISCOUNTS)
    ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = [
        k - (k + 1) * ratio * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else list(DEFAULT_DISCOUNTS)


def _compute_count_histograms(
    spark: SparkSession, counts: NgramCounts
) -> list[list[int]]:
    """Return, per order, the sum of adjusted counts followed by how many are 1, 2, 3, 4 and 5+."""

    def compute_shard_histograms(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for order in range(1, counts.order + 1):
                _, codes, rows = counts.table(order).map_shard(shard)
                adjusted = rows[:, 0].astype(np.int64)[codes]
                stats = [
                    adjusted.sum(),
                    *np.bincount(adjusted.clip(max=5), minlength=6)[1:],
                ]
                yield pa.record_batch({"order": [order], "figures": [stats]})

    shards = spark.range(counts.table(1).shards)
    histograms = (
        map_batches(shards, compute_shard_histograms, "order long, figures array<long>")
        .groupBy("order")
        .agg(F.array(*(F.sum(F.col("figures")[i]) for i in range(6))))
    )
    return [stats for _, stats in sorted(histograms.collect())]
