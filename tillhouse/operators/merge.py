"""Merges as pure functions of a stored table and its changes, since Parquet has no `MERGE`."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import Scratch

# A block covers 2^6 consecutive keys, one per bit of a long.
_BLOCK_BITS = 6
# Maximum zones in the min/max map of lookup blocks, and maximum ranges pushed down to the scan.
ZONES = 4096
SCAN_RANGES = 32


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Insert or overwrite whole rows by key, nulls included. Keys must be unique on each side."""
    return target_df.join(updates_df.select(key), key, "left_anti").unionByName(
        updates_df
    )


def block_and_bit(key: Column) -> tuple[Column, Column]:
    """Return the index of a bigint key's 64-key block and its bitmask within that block."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key, 64).cast("int")
    )
    return F.shiftright(key, _BLOCK_BITS), mask


def build_bitmap_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Encode an integer key column as a bitmap, with one `present` bitmask per 64-key `block`.

    Bitmaps from several tables can be appended without merging them.
    """
    value = F.col(key).cast("bigint")
    block, mask = block_and_bit(value)
    by_block = rows.filter(value.isNotNull()).groupBy(block.alias("block"))
    return by_block.agg(F.bit_or(mask).alias("present"))


def known_keys(
    incoming_df: DataFrame, history_df: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Return the distinct keys of `incoming_df` that already exist in `history_df`.

    `history_df` is the stored output of `build_bitmap_blocks`, and its scan is pruned to the ranges
    covering the incoming keys. If keys increase over time, almost nothing passes the filter, and a
    redelivered old key adds only its own block.
    """
    lookup_df = scratch.save(build_bitmap_blocks(incoming_df, key)).toDF(
        "block", "wanted"
    )
    matched_bits = F.bit_or(F.col("present").bitwiseAND(F.col("wanted")))
    return (
        history_df.filter(_block_range_filter(lookup_df))
        .join(lookup_df, "block")
        .groupBy("block")
        .agg(matched_bits.alias("shared"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("shared", "bit") == 1)
        .select((F.shiftleft("block", _BLOCK_BITS) + F.col("bit")).alias(key))
    )


def _block_range_filter(blocks_df: DataFrame) -> Column:
    """Build a predicate that covers all blocks with a few ranges, skipping the widest gaps."""
    for zone_bits in count(0, 6):
        zones_df = blocks_df.groupBy(F.shiftright("block", zone_bits)).agg(
            F.min("block"), F.max("block")
        )
        bounds = sorted(zone[1:] for zone in zones_df.limit(ZONES + 1).collect())
        if len(bounds) <= ZONES:
            break
    if not bounds:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = sorted(indices_by_gap[: SCAN_RANGES - 1])
    ranges = [
        (bounds[a][0], bounds[b - 1][1])
        for a, b in zip([0, *splits], [*splits, len(bounds)])
    ]
    return F.expr(
        " OR ".join(f"block >= {low} AND block <= {high}" for low, high in ranges)
    )
