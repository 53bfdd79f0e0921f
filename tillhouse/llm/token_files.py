"""Read and write a tokenized corpus, with ids bit-packed to the vocabulary's minimum bit width.

A corpus folder holds one `.tokens` file per `doc_id` range and a Parquet `manifest`. Each task
attempt writes to a unique file name and Spark commits the manifest, so files from failed or
duplicate attempts are never read. The file layout is as follows, all little-endian:

    blocks             `block_ids` bit-packed token ids each; the last block may have fewer
    block offsets      int64: the byte offset of each block, then the end of the last block
    document offsets   int64: the token offset of each document, then the total token count
    document ids       int64, ascending; documents with a null id come last and have no entry
    trailer            int64: bits, block_ids, and the number of blocks, documents and document
                       ids; followed by the magic bytes
"""

import itertools
import struct
import uuid
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.support.arrays import (
    bounded_slices,
    lengths_to_offsets,
    to_binary_array,
)
from tillhouse.llm.support.bit_packing import pack_bits, unpack_bits
from tillhouse.llm.support.encoder import encoder_for, id_bits, broadcast_tokenizer
from tillhouse.llm.support.task_files import create_file, open_file
from tillhouse.llm.support.texts import select_id_and_text, iter_text_blocks
from tillhouse.llm.support.workers import Batches, map_batches

IDS_PER_BLOCK = 1 << 14

_IDS_PER_READ = 1 << 20
_MAGIC_BYTES = b"TILLTOK1"
_TRAILER = struct.Struct("<5q8s")
_MANIFEST_SCHEMA = "part int, file string, documents long, ids long"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each full text, append `end_id`, and write the ids in ascending `doc_id` order.

    `folder` must be shared by the executors and must not already contain a corpus. A null or empty
    text is stored as just `end_id`, and a long text spans as many blocks as it needs. Rows with
    duplicate ids are all kept, ordered by text hash; rows with a null id come last. Empty input
    produces a corpus with no token files.
    """
    if block_ids <= 0 or block_ids % 8:
        raise ValueError(
            "block_ids must be a positive multiple of 8, so that blocks fill bytes"
        )
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    sort_cols = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = (
        select_id_and_text(docs_df, F.xxhash64("text").alias("text_hash"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    bits = id_bits(tokenizer_path, end_id)
    write_partition = partial(_write_file, folder, tokenizer, end_id, bits, block_ids)
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's `part`, `file`, `documents` and `ids` counts, and token offset `start`."""
    start = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumn("start", start)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Batches) -> Batches:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with TokenFile(f"{folder}/{entry['file']}") as token_file:
                yield from _read_documents(token_file, entry["start"])

    manifest_df = read_manifest(spark, folder)
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_batches(
        files_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file. Reads only the index and the requested blocks."""

    def __init__(self, path: str) -> None:
        self._source = open_file(path)
        index_end = self._source.size() - _TRAILER.size
        trailer = self._source.read_at(_TRAILER.size, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_MAGIC_BYTES):
            self._source.close()
            raise ValueError(f"{path} is not a whole token file")
        self.bits, self._block_ids, num_blocks, num_docs, num_doc_ids, _ = (
            _TRAILER.unpack(trailer)
        )
        sizes = [num_blocks + 1, num_docs + 1, num_doc_ids]
        index = np.frombuffer(
            self._source.read_at(8 * sum(sizes), index_end - 8 * sum(sizes)), "<i8"
        )
        self._block_offsets, self.offsets, self.doc_ids = np.split(
            index, np.cumsum(sizes[:2])
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._source.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`) in this file."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        first_block, offset_in_block = divmod(int(start), self._block_ids)
        byte_start, byte_stop = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ]
        packed = self._source.read_at(byte_stop - byte_start, byte_start)
        return unpack_bits(packed, self.bits, offset_in_block + int(stop - start))[
            offset_in_block:
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with `doc_id`."""
        position = np.searchsorted(self.doc_ids, doc_id)
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.offsets[position : position + 2])


def _write_file(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    bits: int,
    block_ids: int,
    batches: Batches,
) -> Batches:
    """Stream one sorted partition to a token file and yield its manifest row."""
    blocks = iter_text_blocks(batches)
    block = next(blocks, None)
    if block is None:
        return
    encoder = encoder_for(tokenizer.value)
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.tokens"
    doc_ids = []
    lengths = []
    buffered_ids = np.empty(0, np.uint32)
    with create_file(f"{folder}/{file_name}") as stream:
        while block is not None:
            batch, texts = block
            ids, offsets = encoder.encode(texts, end_id)
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            lengths.append(np.diff(offsets))
            buffered_ids = np.concatenate([buffered_ids, ids])
            full_blocks, buffered_ids = np.split(
                buffered_ids, [len(buffered_ids) // block_ids * block_ids]
            )
            stream.write(pack_bits(full_blocks, bits))
            block = next(blocks, None)
        stream.write(pack_bits(buffered_ids, bits))
        offsets = lengths_to_offsets(np.concatenate(lengths))
        stream.write(
            _build_footer(
                stream.tell(), bits, block_ids, offsets, np.concatenate(doc_ids)
            )
        )
    entry = {"file": [file_name], "documents": [len(offsets) - 1], "ids": offsets[-1:]}
    yield pa.record_batch({"part": pa.array([partition_id], pa.int32()), **entry})


def _build_footer(
    data_size: int, bits: int, block_ids: int, offsets: np.ndarray, doc_ids: np.ndarray
) -> bytes:
    """Serialize the index and trailer that follow `data_size` bytes of blocks."""
    block_starts = np.arange(0, data_size, block_ids * bits // 8)
    index = np.concatenate([block_starts, [data_size], offsets, doc_ids], dtype="<i8")
    counts = len(block_starts), len(offsets) - 1, len(doc_ids)
    return index.tobytes() + _TRAILER.pack(bits, block_ids, *counts, _MAGIC_BYTES)


def _read_documents(token_file: TokenFile, base_offset: int) -> Batches:
    null_doc_ids = pa.nulls(
        len(token_file.offsets) - 1 - len(token_file.doc_ids), pa.int64()
    )
    doc_ids = pa.concat_arrays([pa.array(token_file.doc_ids), null_doc_ids])
    for doc_slice in bounded_slices(token_file.offsets, _IDS_PER_READ):
        offsets = token_file.offsets[doc_slice.start : doc_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_slice],
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
