"""Compute exact token counts per document, encoding each distinct pre-token only once.

A tokenizer first splits a text into pre-tokens, roughly words, and then splits each into subwords
independently. A document's token count is therefore the sum of frequency times subword count over
its pre-tokens, so its token ids never need to be materialized.

Word frequencies are heavily skewed, so the join of frequencies to subword counts has two parts.
The most common pre-tokens, up to a fixed limit, are broadcast and joined map-side. The rest use a
shuffle join on the pre-token text; they are rare, so none of them is a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.support.arrays import distinct, list_sums, offsets_to_parent_indices
from tillhouse.llm.support.encoder import encoder_for, broadcast_tokenizer
from tillhouse.llm.support.hash_index import HashIndex
from tillhouse.llm.support.texts import (
    BLOCK_BYTES,
    select_id_and_text,
    iter_text_blocks,
)
from tillhouse.llm.support.workers import Batches, map_batches
from tillhouse.runtime.scratch import Scratch

# At 13 bytes per pre-token, the broadcast stays under 14 MB.
COMMON_PRE_TOKENS = 1 << 20

_FREQUENCY_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, pre_token string, amount long"
)


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    common_pre_tokens: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens` for each input row.

    Counts match the `tokenizers` library on the untruncated text, without adding special tokens.
    A special token that appears in a text counts as one token. Null and empty texts have zero
    tokens. Null and duplicate ids are preserved, and empty input produces empty output.
    `common_pre_tokens` limits the broadcast size and has no effect on the result.
    """
    spark = docs_df.sparkSession
    scratch = Scratch(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts_df = select_id_and_text(docs_df)
    vocab_df = scratch.save(_count_subwords(texts_df, tokenizer))
    common = spark.sparkContext.broadcast(
        _index_most_common(vocab_df, common_pre_tokens)
    )

    hashed_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    count_frequencies = partial(_document_frequencies, tokenizer, common)
    frequencies_df = scratch.save(
        map_batches(hashed_df, count_frequencies, _FREQUENCY_SCHEMA)
    )
    key_cols = ["doc_id", "text_hash", "n_bytes"]
    common_counts_df = frequencies_df.filter(F.col("pre_token").isNull()).select(
        *key_cols, F.col("amount").alias("tokens"), F.lit(1).alias("copies")
    )
    rare_counts_df = frequencies_df.join(
        vocab_df.select("pre_token", "pieces"), "pre_token"
    ).select(
        *key_cols,
        (F.col("amount") * F.col("pieces")).alias("tokens"),
        F.lit(0).alias("copies")
    )
    return (
        common_counts_df.unionByName(rare_counts_df)
        .groupBy(*key_cols)
        .agg(F.sum("tokens").alias("tokens"), F.sum("copies").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_bytes", F.expr("tokens div copies").alias("n_tokens"))
    )


def _count_subwords(texts_df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct pre-token with its corpus frequency, hash and subword count."""

    def count_occurrences(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer.value)
        for _, block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            pre_tokens = encoder.pre_tokens(block)
            codes, unique_indices = distinct(pre_tokens.hashes())
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.strings(unique_indices),
                    "n": np.bincount(codes),
                }
            )

    def add_subword_counts(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer.value)
        for batch, block in iter_text_blocks(batches, column="pre_token"):
            _, counts = encoder.encode_parts(batch["pre_token"].to_pylist())
            batch = batch.append_column(
                "hash", pa.array(block.whole().hashes().view(np.int64))
            )
            yield batch.append_column("pieces", pa.array(counts, pa.int32()))

    totals_df = (
        map_batches(
            texts_df.select("text"), count_occurrences, "pre_token string, n long"
        )
        .groupBy("pre_token")
        .agg(F.sum("n").alias("occurrences"))
    )
    return map_batches(
        totals_df,
        add_subword_counts,
        "pre_token string, occurrences long, hash long, pieces int",
    )


def _index_most_common(vocab_df: DataFrame, limit: int) -> tuple[HashIndex, np.ndarray]:
    """Return an index of up to `limit` of the most common pre-tokens, and their subword counts.

    The counts end with an extra zero for lookup misses. The frequency threshold comes from a
    histogram with a few hundred buckets, which avoids a global sort.
    """
    frequency_bucket = F.floor(4 * F.log2("occurrences"))
    min_bucket, cumulative_count = float("inf"), 0
    for bucket, size in sorted(
        vocab_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_count += size
        if cumulative_count <= limit:
            min_bucket = bucket
    common = (
        vocab_df.filter(frequency_bucket >= min_bucket)
        .select("hash", "pieces")
        .toArrow()
    )
    hashes = common["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return HashIndex.of_sorted(hashes[order]), np.pad(
        common["pieces"].to_numpy()[order], (0, 1)
    )


def _document_frequencies(
    tokenizer: Broadcast, common: Broadcast, batches: Batches
) -> Batches:
    """Yield the frequency of each rare pre-token in each document.

    Each document also gets a row with a null `pre_token` for its common pre-tokens' token total.
    """
    encoder = encoder_for(tokenizer.value)
    index, subword_counts = common.value
    for batch, block in iter_text_blocks(batches):
        keys = batch.select(["doc_id", "text_hash"])
        keys = keys.append_column("n_bytes", pa.array(np.diff(block.offsets)))
        pre_tokens = encoder.pre_tokens(block)
        hashes = pre_tokens.hashes()
        codes, unique_indices = distinct(hashes)
        positions = index.find(hashes[unique_indices])[codes]
        subtotals = list_sums(
            subword_counts[positions].astype(np.int64), pre_tokens.offsets
        )
        yield _build_frequency_batch(keys, pa.nulls(len(keys), pa.string()), subtotals)

        rare_indices = np.flatnonzero(positions < 0)
        pairs = (
            offsets_to_parent_indices(pre_tokens.offsets)[rare_indices] << 32
            | codes[rare_indices]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        yield _build_frequency_batch(
            keys.take(pairs >> 32),
            pre_tokens.strings(unique_indices[pairs & 0xFFFFFFFF]),
            counts,
        )


def _build_frequency_batch(
    keys: pa.RecordBatch, pre_tokens: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return keys.append_column("pre_token", pre_tokens).append_column(
        "amount", pa.array(counts)
    )
