"""Token encoding with the `tokenizers` library, cached so recurring words are encoded once."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.support.arrays import (
    distinct,
    lengths_to_offsets,
    ranges,
    bucket_hashes,
)
from tillhouse.llm.support.pre_tokens import get_pre_tokenizer
from tillhouse.llm.support.texts import Texts

CACHED_WORDS = 1 << 21
CACHED_IDS = 1 << 23
_PARTS_PER_CALL = 2048


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file. The broadcast size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def id_bits(path: str, end_id: int) -> int:
    """Return the minimum bit width for `end_id` and every id of the tokenizer at `path`."""
    return max(end_id, 1, *Tokenizer.from_file(path).get_vocab().values()).bit_length()


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> "Encoder":
    """Return this worker's encoder, whose cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Caching encoder that matches `tokenizers` without special tokens, truncation or padding.

    Token ids of recent words are cached in a pool, indexed by a direct-mapped table keyed on 64-bit
    hashes. Both have a fixed size, about 50 MB in total, and are reset when the pool is full.
    """

    def __init__(
        self, definition: bytes, words: int = CACHED_WORDS, ids: int = CACHED_IDS
    ) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.pre_tokens = get_pre_tokenizer(self._tokenizer)
        self._slots = np.zeros(
            words, [("hash", "u8"), ("start", "u4"), ("count", "u4")]
        )
        self._pool = np.empty(
            ids, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._used = 0

    def encode_parts(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each string separately and return the concatenated ids and per-string counts."""
        ids = [np.empty(0, self._pool.dtype)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(pre_tokens), _PARTS_PER_CALL):
            batch = pre_tokens[start : start + _PARTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._pool.dtype))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and per-text offsets, with `end_id` after each text."""
        pre_tokens = self.pre_tokens(texts)
        hashes = pre_tokens.hashes()
        codes, unique_indices = distinct(hashes)
        hashes = hashes[unique_indices]
        slots = self._slots.take(bucket_hashes(hashes, len(self._slots)))
        is_cached = slots["hash"] == hashes
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)

        counts = slots["count"].astype(np.int64)
        cached_ids = self._pool[ranges(slots["start"][hits], counts[hits])]
        new_ids, counts[misses] = self.encode_parts(
            pre_tokens.strings(unique_indices[misses]).to_pylist()
        )
        self._remember(hashes[misses], new_ids, counts[misses])

        order = np.concatenate([hits, misses])
        starts = np.empty_like(counts)
        starts[order] = lengths_to_offsets(counts[order])[:-1]
        counts = counts[codes]
        ids = np.concatenate([cached_ids, new_ids], dtype="<u4")[
            ranges(starts[codes], counts)
        ]
        offsets = lengths_to_offsets(counts)[pre_tokens.offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        if len(ids) > len(self._pool):
            return
        if self._used + len(ids) > len(self._pool):
            self._slots, self._used = np.zeros_like(self._slots), 0
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["count"] = hashes, counts
        entries["start"] = self._used + lengths_to_offsets(counts)[:-1]
        self._slots.put(bucket_hashes(hashes, len(self._slots)), entries)
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
