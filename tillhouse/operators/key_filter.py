"""Bloom-style prefiltering that drops rows with non-matching keys before a shuffle.

Keys are hashed into a bounded bitmap, which is safe to broadcast at any key count. A row whose
bit is unset cannot match. The remaining rows are candidates for the exact join or window, so
false positives cost time but never change a result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.sizes import fits_broadcast

# A bitmap has at most 2^20 64-bit words. A million keys give a 1.5% false positive rate.
WORD_BITS = 20


def build_key_bitmap(keys: DataFrame) -> DataFrame:
    """Build a bitmap using all columns as a composite key. Null is treated as a regular value."""
    word, bit = _bitmap_position(keys.columns)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    return keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def split_by_bitmap(
    rows: DataFrame, keys: Sequence[str], bitmap_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and non-matches. Key types must match the bitmap's."""
    word, bit = _bitmap_position(keys)
    is_set = (word == F.col("_word")) & (F.bit_get("_bits", bit) == 1)
    bitmap_df = F.broadcast(bitmap_df)
    return rows.join(bitmap_df, is_set, "left_semi"), rows.join(
        bitmap_df, is_set, "left_anti"
    )


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `wanted`, plus false positives. Small inputs are not filtered."""
    if fits_broadcast(rows):
        return rows
    return split_by_bitmap(rows, [key], build_key_bitmap(wanted.select(key)))[0]


def _bitmap_position(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    return F.shiftrightunsigned(key_hash, 64 - WORD_BITS), key_hash.bitwiseAND(63).cast(
        "int"
    )
