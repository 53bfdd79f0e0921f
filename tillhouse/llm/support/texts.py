"""Vectorized word splitting and hashing on Arrow buffers, without a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.support.arrays import (
    bounded_slices,
    chain,
    mix64,
    lengths_to_offsets,
    ranges,
    to_binary_array,
)

# Bytes of text a task processes at a time. Intermediate arrays take about 20x as much memory.
BLOCK_BYTES = 1 << 21

_MAX_VECTORISED_SPAN = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LENGTH_SEEDS = mix64(np.arange(_MAX_VECTORISED_SPAN + 1))


def sanitize_text(text: Column) -> Column:
    """Convert a column to valid UTF-8 and replace nulls with empty strings, as tasks expect."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` cast to long, the sanitized `text` and any extra columns."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs_df.select(
        doc_id, sanitize_text(F.col("text")).alias("text"), *extra_cols
    )


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, padded with eight zero bytes for 64-bit reads at any offset."""

    padded: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        """Build from an Arrow string array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0])

    @property
    def data(self) -> np.ndarray:
        """The bytes of all texts, without the padding."""
        return self.padded[:-8]

    @property
    def longs(self) -> np.ndarray:
        """A sliding view of the little-endian uint64 that starts at each byte offset."""
        return np.ndarray(len(self.data) + 1, "<u8", self.padded, strides=(1,))

    def ascii_lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.padded + (self.padded - ord("A") < 26) * np.uint8(32), self.offsets
        )

    def is_word_byte(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or TAB through CR)."""
        return (self.data != ord(" ")) & (self.data - ord("\t") > ord("\r") - ord("\t"))

    def words(self) -> "Spans":
        """Split the texts on ASCII whitespace."""
        return self.runs(self.is_word_byte())

    def runs(
        self, char_classes: np.ndarray, split_points: np.ndarray | None = None
    ) -> "Spans":
        """Return runs of bytes with the same nonzero class, also split at `split_points`."""
        is_boundary = np.zeros(len(char_classes) + 1, bool)
        np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        if split_points is not None:
            is_boundary[split_points] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(char_classes[boundaries[:-1]])
        return self.spans(boundaries[nonzero_runs], boundaries[nonzero_runs + 1])

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> "Spans":
        """Build spans from ascending, non-empty byte ranges that do not cross text boundaries."""
        return Spans(
            self, starts, stops - starts, np.searchsorted(starts, self.offsets)
        )

    def whole(self) -> "Spans":
        """Return each text as a single span."""
        return Spans(
            self, self.offsets[:-1], np.diff(self.offsets), np.arange(len(self.offsets))
        )


@dataclass(frozen=True)
class Spans:
    """Byte ranges within `texts`. `offsets` delimits the spans that belong to each text."""

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        return hash_bytes(self.texts, self.starts, self.lengths)

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected spans as an Arrow string array."""
        lengths = self.lengths[indices]
        data = self.texts.data[ranges(self.starts[indices], lengths)]
        return to_binary_array(data, lengths_to_offsets(lengths)).view(pa.string())


def hash_bytes(texts: Texts, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    longs = texts.longs
    seeds = _LENGTH_SEEDS.take(lengths, mode="clip")
    hashes = chain(seeds, longs[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_SPAN, 8):
        remaining = lengths[pending] - offset
        chunks = longs[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = chain(hashes[pending], chunks)
        pending = pending[remaining > 8]
    for index, start, length in zip(pending, starts[pending], lengths[pending]):
        hashes[index] = xxhash.xxh3_64_intdigest(texts.padded[start : start + length])
    return hashes


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield rows and their texts in size-limited blocks. An oversized text gets its own block."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for row_slice in bounded_slices(lengths_to_offsets(sizes), block_bytes):
            yield batch[row_slice], Texts.of(batch[column][row_slice])


class CharacterClassifier:
    """Maps characters to small integer classes, caching the result for each code point."""

    _UNSEEN = 255

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._kind_of = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")
        self._known = np.full(0x110000, self._UNSEEN, np.uint8)

    def of_bytes(self, texts: Texts) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(texts.data).translate(self._ascii), np.uint8
        )
        lead_offsets = np.flatnonzero(texts.data >= 0xC0)
        widths = (
            2
            + (texts.data[lead_offsets] >= 0xE0).astype(np.int8)
            + (texts.data[lead_offsets] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = (texts.data[starts] & (0x7F >> width)).astype(np.int32)
            for i in range(1, width):
                code_points = code_points << 6 | texts.data[starts + i] & 0x3F
            for code_point in np.unique(
                code_points[self._known[code_points] == self._UNSEEN]
            ):
                self._known[code_point] = self._kind_of(chr(code_point))
            for i in range(width):
                char_classes[starts + i] = self._known[code_points]
        return char_classes
