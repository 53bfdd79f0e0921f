"""Count all n-grams in a corpus, along with the statistics needed for Kneser-Ney smoothing.

Words are counted first and assigned ids, with smaller ids for frequent words. N-grams are then
counted from the highest order down, with one shuffle per order. Each task aggregates and writes one
shard of an order, then emits two things for the order below: a count of 1 for each n-gram's suffix,
which sums to the continuation count, and each n-gram's count keyed by its context.

Counts are pre-aggregated map-side before every shuffle, so no word or context becomes a hot key.
The partial sums for a shard are shuffled as one compressed payload, at about four bytes per n-gram.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.support.arrays import distinct, ranges, run_starts
from tillhouse.llm.support.frames import get_num_partitions, eager_shuffle_cleanup
from tillhouse.llm.support.hash_tables import HashTable, MemoryMappedTable, hash_columns
from tillhouse.llm.support.texts import (
    BLOCK_BYTES,
    Texts,
    select_id_and_text,
    iter_text_blocks,
)
from tillhouse.llm.support.workers import Batches, map_batches
from tillhouse.runtime.scratch import Scratch

ENTRIES_PER_SHARD = 1 << 20

# Id 0 is reserved for unknown words, since a vocabulary lookup returns 0 for a missing key.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = 0
_PACKED_COUNTS_SCHEMA = (
    "shard int, is_context boolean, size int, widths binary, planes binary"
)
_PACKED_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "is_context": pa.bool_(),
        "size": pa.int32(),
        "widths": pa.binary(),
        "planes": pa.binary(),
    }
)


@dataclass(frozen=True)
class NgramCounts:
    """Count tables in `folder`, with the total token count and vocabulary size (`words`)."""

    folder: str
    order: int
    tokens: int
    words: int
    entries_per_shard: int

    @property
    def vocabulary(self) -> HashTable:
        """The table mapping each word's hash to its id and count."""
        return HashTable(
            f"{self.folder}/words",
            get_num_partitions(self.words, self.entries_per_shard),
            2,
        )

    def table(self, order: int) -> HashTable:
        """Return the table mapping the hash of an n-gram's ids to five counts.

        The first is its adjusted count: the raw count at the highest order, and the number of
        distinct preceding words at lower orders. The other four describe it as a context: the sum
        of the adjusted counts of the n-grams that extend it, and how many of those are 1, 2 and 3+.
        """
        n_shards = get_num_partitions(self.tokens, self.entries_per_shard)
        return HashTable(f"{self.folder}/{order}-grams", n_shards, 5)


class Sentences(NamedTuple):
    """Token `ids` for a batch of texts, each left-padded with start tokens.

    `positions` indexes the non-padding tokens, `offsets` marks the text boundaries among them, and
    `counts` holds each token's frequency in the training corpus.
    """

    ids: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray


def to_sentences(texts: Texts, vocabulary: MemoryMappedTable, order: int) -> Sentences:
    """Encode each text as `order` - 1 start tokens, its word ids and an end-of-sentence token."""
    hashes, offsets = _hash_tokens(texts)
    word_ids, counts = vocabulary.look_up(hashes).T
    cumulative_padding = (order - 1) * np.arange(1, len(offsets))
    positions = ranges(offsets[:-1] + cumulative_padding, np.diff(offsets))
    ids = np.full(len(hashes) + cumulative_padding[-1], _START_ID, np.uint32)
    ids[positions] = word_ids
    return Sentences(ids, positions, offsets, counts)


def count_ngrams(
    docs: DataFrame, folder: str, order: int, entries_per_shard: int = ENTRIES_PER_SHARD
) -> NgramCounts:
    """Count all n-grams up to `order`, without pruning, and write the tables to `folder`."""
    texts = select_id_and_text(docs).select("text")
    with eager_shuffle_cleanup(docs.sparkSession):
        counts = _count_words(texts, folder, order, entries_per_shard)
        payloads = map_batches(
            texts, partial(_count_highest_order, counts), _PACKED_COUNTS_SCHEMA
        )
        for n in range(order, 0, -1):
            store_shard = partial(_store_ngrams, counts, n)
            payloads = _map_shards(
                payloads, counts.table(n), store_shard, _PACKED_COUNTS_SCHEMA
            )
        payloads.write.format("noop").mode("append").save()
    return counts


def _map_shards(
    df: DataFrame, table: HashTable, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run one task per shard. A placeholder row of nulls ensures empty shards are written too."""
    shards = df.sparkSession.range(table.shards).select(
        F.col("id").cast("int").alias("shard")
    )
    df = df.unionByName(shards, allowMissingColumns=True)
    return map_batches(df.repartitionById(table.shards, "shard"), function, schema)


def _hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.ascii_lower().words()
    hashes = np.insert(words.hashes(), words.offsets[1:], _END_HASH)
    return hashes, words.offsets + np.arange(len(words.offsets))


def _count_words(
    texts: DataFrame, folder: str, order: int, entries_per_shard: int
) -> NgramCounts:
    def count_tokens(batches: Batches) -> Batches:
        for _, block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            hashes, frequencies = np.unique(_hash_tokens(block)[0], return_counts=True)
            yield pa.record_batch(
                {"hash": hashes.view(np.int64), "amount": frequencies}
            )

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            shards = counts.vocabulary.shard_of(
                batch["hash"].to_numpy().view(np.uint64)
            )
            yield batch.append_column("shard", pa.array(shards, pa.int32()))

    with Scratch(texts.sparkSession) as scratch:
        words = map_batches(texts, count_tokens, "hash long, amount long").groupBy(
            "hash"
        )
        words = scratch.save(words.agg(F.sum("amount").alias("amount")))
        n_tokens, vocab_size = words.agg(F.sum("amount"), F.count("*")).first()
        counts = NgramCounts(
            folder, order, n_tokens or 0, vocab_size, entries_per_shard
        )
        sharded = map_batches(words, assign_shards, "hash long, amount long, shard int")
        max_ids = _map_shards(
            sharded, counts.vocabulary, partial(_store_words, counts), "last long"
        )
        if max_ids.agg(F.max("last")).first()[0] >> 32:
            raise ValueError("The corpus has too many different words for 32-bit ids")
    return counts


def _store_words(counts: NgramCounts, batches: Batches) -> Batches:
    """Write one vocabulary shard, interleaving ids across shards to approximate global rank."""
    words = pa.Table.from_batches(batches)
    shard = words["shard"][0].as_py()
    words = words.drop_null().sort_by([("amount", "descending"), ("hash", "ascending")])
    ids = _FIRST_WORD_ID + shard + counts.vocabulary.shards * np.arange(len(words))
    hashes = words["hash"].to_numpy().view(np.uint64)
    counts.vocabulary.write(
        shard, hashes, np.stack([ids, words["amount"].to_numpy()]), np.uint64
    )
    yield pa.record_batch({"last": [ids.max(initial=0)]})


def _count_highest_order(counts: NgramCounts, batches: Batches) -> Batches:
    vocabulary = MemoryMappedTable(counts.vocabulary)
    for _, block in iter_text_blocks(batches, 3 * BLOCK_BYTES):
        ids, positions, _, _ = to_sentences(block, vocabulary, counts.order)
        ngrams = np.stack(
            [ids[positions - lag] for lag in reversed(range(counts.order))]
        )
        yield _pack_counts(counts.table(counts.order), ngrams, [None], is_context=False)


def _store_ngrams(counts: NgramCounts, order: int, batches: Batches) -> Batches:
    """Aggregate and write one shard's counts, then emit payloads for the next lower order."""
    payloads = [row for batch in batches for row in batch.to_pylist()]
    shard = payloads[0]["shard"]
    ngram_cols = _unpack_counts(
        [row for row in payloads if row["is_context"] is False], order + 1
    )
    context_cols = _unpack_counts(
        [row for row in payloads if row["is_context"]], order + 4
    )
    ngrams = np.hstack([ngram_cols[:order], context_cols[:order]], dtype=np.uint32)
    hashes = hash_columns(ngrams)
    codes, unique_idx = distinct(hashes)
    ngram_codes, context_codes = np.split(codes, [len(ngram_cols[0])])
    sums = np.empty((5, len(unique_idx)), np.int64)
    sums[0] = np.bincount(ngram_codes, ngram_cols[order], len(unique_idx))
    for i, weights in enumerate(context_cols[order:], start=1):
        sums[i] = np.bincount(context_codes, weights, len(unique_idx))
    counts.table(order).write(shard, hashes[unique_idx], sums, np.uint32)

    if order > 1:
        seen = np.flatnonzero(sums[0])
        ngrams = ngrams[:, unique_idx[seen]]
        weights = sums[0, seen]
        lower_table = counts.table(order - 1)
        yield _pack_counts(lower_table, ngrams[1:], [None], is_context=False)
        count_masks = [weights == 1, weights == 2, weights >= 3]
        yield _pack_counts(
            lower_table, ngrams[:-1], [weights, *count_masks], is_context=True
        )


def _pack_counts(
    table: HashTable,
    ngrams: np.ndarray,
    weights: Sequence[np.ndarray | None],
    is_context: bool,
) -> pa.RecordBatch:
    """Sum `weights` by n-gram, treating None as all ones, and build one payload per shard.

    Each payload is sorted by first word id, and that column is delta-encoded. Each byte plane of
    each column is compressed separately, since the high bytes of ids and counts are mostly zero.
    """
    hashes = hash_columns(ngrams)
    codes, unique_idx = distinct(hashes)
    shards = table.shard_of(hashes[unique_idx])
    sort_idx = np.argsort(shards << 32 | ngrams[0, unique_idx])
    shards, unique_idx = shards[sort_idx], unique_idx[sort_idx]
    columns = [word_ids[unique_idx] for word_ids in ngrams]
    columns += [
        np.bincount(codes, weight).astype("<u8")[sort_idx] for weight in weights
    ]

    params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, window_log=17
    )
    compressor = zstandard.ZstdCompressor(compression_params=params)
    payloads = []
    starts = run_starts(shards).tolist()
    for start, stop in zip(starts, [*starts[1:], len(shards)]):
        first_col, *other_cols = (column[start:stop] for column in columns)
        stream = compressor.compressobj()
        widths = []
        blocks = []
        for column in (np.diff(first_col, prepend=np.uint32(0)), *other_cols):
            widths.append((int(column.max()).bit_length() + 7) // 8)
            for byte in range(widths[-1]):
                blocks.append(stream.compress((column >> 8 * byte).astype(np.uint8)))
                blocks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        planes = b"".join([*blocks, stream.flush()])
        values = int(shards[start]), is_context, stop - start, bytes(widths), planes
        payloads.append(dict(zip(_PACKED_COUNTS_ARROW_SCHEMA.names, values)))
    return pa.RecordBatch.from_pylist(payloads, _PACKED_COUNTS_ARROW_SCHEMA)


def _unpack_counts(payloads: list[dict], column_count: int) -> list[np.ndarray]:
    """Decompress the payloads and concatenate their columns.

    The first column is delta-encoded, so its dtype must be wide enough for the decoded ids.
    """
    size, offset = sum(payload["size"] for payload in payloads), 0
    min_widths = [4] + [1] * (column_count - 1)
    max_widths = np.max(
        [min_widths, *(list(payload["widths"]) for payload in payloads)], axis=0
    )
    columns = [
        np.zeros(size, np.min_scalar_type(256 ** int(width) - 1))
        for width in max_widths
    ]
    decompressor = zstandard.ZstdDecompressor()
    for payload in payloads:
        content = decompressor.decompressobj().decompress(payload["planes"])
        planes = iter(np.frombuffer(content, np.uint8).reshape(-1, payload["size"]))
        views = [column[offset : offset + payload["size"]] for column in columns]
        for view, width in zip(views, payload["widths"]):
            for byte in range(width):
                view |= next(planes).astype(view.dtype) << 8 * byte
        np.cumsum(views[0], out=views[0])
        offset += payload["size"]
    return columns
