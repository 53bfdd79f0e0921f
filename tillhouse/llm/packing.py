"""Pack documents into training sequences using shortest-pack-first histogram packing (SPFHP).

Follows Krell, Kosec, Perez and Fitzgibbon (2021). The packing plan is computed from the histogram
of chunk lengths rather than from individual chunks, and stores identical packs as counts. The
histogram has at most one row per possible length, regardless of corpus size. Each chunk is then
assigned to a slot in the plan by its rank among chunks of the same length.
"""

import heapq
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_binary_array,
    to_list_array,
)
from tillhouse.llm.support.bit_packing import pack_bits, unpack_bits
from tillhouse.llm.support.encoder import encoder_for, id_bits, broadcast_tokenizer
from tillhouse.llm.support.frames import BROADCAST_ROWS, compute_shuffled_offsets
from tillhouse.llm.support.texts import select_id_and_text, iter_text_blocks
from tillhouse.llm.support.workers import Batches, map_batches
from tillhouse.operators.frames import create_local_df
from tillhouse.runtime.scratch import Scratch

_CHUNKS_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, id_bits int, ids binary"
_SEQUENCES_SCHEMA = "sequence_id long, ids array<int>, boundaries array<long>"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, repeats long, sequence long, position long"


class Pattern(NamedTuple):
    """A layout shared by `packs` sequences of `used` tokens, stored as (length, repeats) runs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def plus(self, length: int, num_packs: int) -> "Pattern":
        """Return a pattern for `num_packs` packs with one chunk of `length` tokens appended."""
        *leading_runs, (last_length, repeats) = self.runs
        tail = (
            [(last_length, repeats + 1)]
            if last_length == length
            else [(last_length, repeats), (length, 1)]
        )
        return Pattern(self.used + length, (*leading_runs, *tail), num_packs)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, *, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of up to `max_length` tokens.

    Each chunk has a `doc_id`, its token offset in the document (`start`), its `length`, the CRC-32
    of its token ids as little-endian 32-bit integers, the document's token count (`doc_tokens`),
    and its `ids`, bit-packed at `id_bits` bits each. Null or empty text yields only `end_id`.
    Every input row is chunked independently, even if its `doc_id` is null or duplicated.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    bit_width = id_bits(tokenizer_path, end_id)

    def chunk_batches(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer.value)
        for rows, texts in iter_text_blocks(batches):
            ids, offsets = encoder.encode(texts, end_id)
            doc_tokens = np.diff(offsets)
            chunk_offsets = lengths_to_offsets(-(-doc_tokens // max_length))
            doc_indices = offsets_to_parent_indices(chunk_offsets)
            starts = (
                np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
            ) * max_length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(chunk)
                        for chunk in np.split(ids, lengths.cumsum()[:-1])
                    ],
                    "doc_tokens": doc_tokens[doc_indices],
                    "id_bits": np.full(len(doc_indices), bit_width, np.int32),
                    "ids": _bit_pack_chunks(ids, lengths, bit_width),
                }
            )

    return map_batches(select_id_and_text(docs), chunk_batches, _CHUNKS_SCHEMA)


def pack_chunks(chunks: DataFrame, *, max_length: int) -> DataFrame:
    """Assign each chunk a `sequence_id` (consecutive from 0) and an `offset` in that sequence.

    Only the `length` column is required; null values or values outside 1 to `max_length` raise
    ValueError. Other columns pass through, except that existing `sequence_id` and `offset` columns
    are replaced. Chunks are contiguous within a sequence. Ties between chunks of equal length are
    broken by a hash of their columns, so the result is deterministic. Duplicate rows each get
    their own slot, and empty input produces empty output.
    """
    spark = chunks.sparkSession
    scratch = Scratch(spark)
    chunks = chunks.drop("sequence_id", "offset")
    hash_cols = [
        F.col("piece")[name] for name, dtype in chunks.dtypes if "map<" not in dtype
    ]
    length = F.col("length").cast("long").alias("length")
    materialized = scratch.save(chunks.select(length, F.struct("*").alias("piece")))
    ranked, histogram = compute_shuffled_offsets(
        materialized, "length", F.lit(1), hash_cols, scratch
    )
    length_counts = dict(histogram.limit(max_length + 1).collect())

    slot_rows = list(_slots(plan_patterns(length_counts, max_length)))
    slots = create_local_df(spark, slot_rows, _SLOTS_SCHEMA)
    rank = F.col("before")
    rank_in_run = rank - F.col("first_rank")
    return (
        ranked.join(
            F.broadcast(slots) if len(slot_rows) <= BROADCAST_ROWS else slots, "length"
        )
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(
            "piece.*",
            (F.col("sequence") + F.call_function("div", rank_in_run, "repeats")).alias(
                "sequence_id"
            ),
            (
                F.col("position") + rank_in_run % F.col("repeats") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, *, max_length: int, pad_id: int
) -> DataFrame:
    """Concatenate packed chunks into sequences with `sequence_id`, `ids` and chunk `boundaries`.

    Each sequence is padded to `max_length` unless its length is already a power of two.
    """

    def assemble_batches(batches: Batches) -> Batches:
        for batch in batches:
            sequences = [
                _build_sequence(row.as_py(), max_length, pad_id)
                for row in batch["pieces"]
            ]
            offsets = lengths_to_offsets(np.array([len(ids) for ids in sequences]))
            ids = to_list_array(np.concatenate(sequences).astype(np.int32), offsets)
            yield batch.set_column(1, "ids", ids)

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "id_bits", "ids"))
    )
    grouped = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    grouped = grouped.withColumn("boundaries", F.col("pieces.offset"))
    return map_batches(grouped, assemble_batches, _SEQUENCES_SCHEMA)


def plan_patterns(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Build the packing plan by assigning chunks, longest first, to the shortest existing packs.

    If no pack has room, new packs are opened and filled with as many chunks as fit. Each length
    splits at most one pattern or creates two, so there are at most `2 * max_length` patterns.
    """
    if not all(
        length is not None and 1 <= length <= max_length for length in histogram
    ):
        raise ValueError(f"Every piece needs a length from 1 to {max_length}")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.plus(length, num_assigned))
            if num_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_assigned)
                )
            remaining -= num_assigned
        num_full_packs, remainder = divmod(remaining, max_length // length)
        for repeats, num_packs in (
            (max_length // length, num_full_packs),
            (remainder, 1),
        ):
            if repeats and num_packs:
                heapq.heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), num_packs)
                )
    return sorted(patterns, reverse=True)


def _slots(patterns: list[Pattern]) -> Iterator[dict[str, int]]:
    """Yield one row per pattern run, with the rank range of the same-length chunks that fill it."""
    next_rank_by_length: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        position = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + repeats * pattern.packs
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank_by_length[length],
                "repeats": repeats,
                "sequence": sequence_id,
                "position": position,
            }
            position += length * repeats
        sequence_id += pattern.packs


def _bit_pack_chunks(ids: np.ndarray, lengths: np.ndarray, bit_width: int) -> pa.Array:
    """Bit-pack each chunk separately, padding it to a multiple of 8 ids for byte alignment."""
    group_offsets = lengths_to_offsets(-(-lengths // 8))
    padded = np.zeros(8 * group_offsets[-1], np.uint32)
    padded[ranges(8 * group_offsets[:-1], lengths)] = ids
    return to_binary_array(
        np.frombuffer(pack_bits(padded, bit_width), np.uint8), group_offsets * bit_width
    )


def _build_sequence(chunks: list[dict], max_length: int, pad_id: int) -> np.ndarray:
    ids = np.concatenate(
        [
            unpack_bits(chunk["ids"], chunk["id_bits"], chunk["length"])
            for chunk in chunks
        ]
    )
    padding = 0 if len(ids).bit_count() == 1 else max_length - len(ids)
    return np.pad(ids, (0, padding), constant_values=pad_id)
