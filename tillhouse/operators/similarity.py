"""An exact similarity join for strings within edit distance 2, without an all-pairs comparison.

When a string is split into segments, two edits affect at most two of them. The rest appear
unchanged in the other string at a known offset. Strings are therefore joined on signatures that
omit each pair of segments (the pigeonhole filter of Li, Deng, Wang and Feng, VLDB 2011), and only
those sharing a signature are compared. The number of signatures is independent of string length.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import Scratch

MAX_EDITS = 2
# Segments per string, keyed by minimum block size. More segments generate more signatures, but
# make each one more selective, which large blocks need.
SEGMENTS_FROM_BLOCK_SIZE = {1_000_000: 12, 500: 6, 2: 3}
# Rows with the same string are paired in slices of about this size to spread the work over tasks.
SLICE_ROWS = 1000
# A signature is hot if more strings than this share it on one join side. This is also the
# approximate limit on strings per side in a join tile.
CROWD = 500


class Alignment(NamedTuple):
    """An edit alignment between a string and another that is at least as long.

    `first` and `second` are the indices of the edited segments, out of `segments` in total. `gain`
    is the total increase in length, of which the first edited segment contributes `shift`.
    """

    segments: int
    first: int
    second: int
    gain: int
    shift: int


def find_similar_pairs(
    rows: DataFrame, id_col: str, text: str, block: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Find row pairs with equal, non-null `block` columns and `text` within edit distance 2.

    Output columns: `id_a` (the lower ID), `id_b`, the blocking columns and `distance`.
    """
    rows = scratch.save(
        rows.select(F.col(id_col).alias("id"), F.col(text).alias("text"), *block)
    )
    num_slices = F.ceil(F.count("*") / SLICE_ROWS).alias("slices")
    texts_df = scratch.save(
        rows.groupBy(*block, "text").agg(F.count("*").alias("holders"), num_slices)
    )

    exact_matches_df = texts_df.filter(F.col("holders") > 1).select(
        *block, "text", "slices", "text", "slices", F.lit(0)
    )
    pairs_df = _find_similar_texts(texts_df, block, scratch).union(exact_matches_df)

    salted_ids_df = lookup_join(rows, texts_df, [*block, "text"], "inner").select(
        *block, "text", F.pmod(F.xxhash64("id"), F.col("slices")), "id"
    )
    for side in "ab":
        join_keys = [*block, f"text_{side}", f"slice_{side}"]
        pairs_df = pairs_df.withColumn(
            f"slice_{side}",
            F.explode(F.sequence(F.lit(0), F.col(f"slices_{side}") - 1)),
        ).join(salted_ids_df.toDF(*join_keys, f"id_{side}"), join_keys)
    return pairs_df.filter(
        (F.col("distance") > 0) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        *block,
        "distance",
    )


def _find_similar_texts(
    texts_df: DataFrame, block: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return each block's unique pairs of non-identical strings within edit distance 2."""
    text_a, text_b = F.col("text_a"), F.col("text_b")
    distance = F.levenshtein(text_a, text_b, MAX_EDITS)
    return (
        generate_candidate_pairs(texts_df, block, scratch)
        .filter(
            ((F.length(text_a) < F.length(text_b)) | (text_a < text_b)) & (distance > 0)
        )
        .select(
            *block, text_a, "slices_a", text_b, "slices_b", distance.alias("distance")
        )
        .distinct()
    )


def generate_candidate_pairs(
    texts_df: DataFrame, block: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Generate candidate pairs from distinct `text` and `slices` rows; `text_a` is never longer.

    Each string appears on both join sides, as the shorter and as the longer of a pair. Strings
    sharing a hot signature form a sub-block, in which only the `rest` omitted from the signature is
    segmented again. Iteration stops once `rest` is so short that every pair is within the limit.
    """
    block_sizes_df = texts_df.groupBy(*block).agg(F.count("*").alias("block_size"))
    passthrough_cols = [*block, "text", "slices"]
    pending_df = lookup_join(
        texts_df, block_sizes_df.filter(F.col("block_size") > 1), block, "inner"
    ).select(
        *(
            *passthrough_cols,
            "block_size",
            F.col("text").alias("rest"),
            F.xxhash64(*block).alias("scope"),
        ),
        F.explode(F.lit([True, False])).alias("is_shorter"),
    )
    is_shorter = F.col("is_shorter")
    block_size = F.col("block_size")
    candidate_dfs = []
    exact_alignments = _alignments_for_block(0)
    edit_alignments = _alignments_for_block(MAX_EDITS)
    while True:
        signatures_df = pending_df.select(
            "*",
            F.inline(F.when(is_shorter, exact_alignments).otherwise(edit_alignments)),
        )
        signatures_df = signatures_df.select(
            *passthrough_cols,
            is_shorter,
            block_size,
            *_split_by_alignment(F.col("rest")),
        )
        hot_signatures_df = scratch.save(
            signatures_df.filter(block_size > CROWD)
            .groupBy("scope")
            .agg(
                F.count_if(is_shorter).alias("shorter"),
                F.count_if(~is_shorter).alias("longer"),
            )
            .filter(F.least("shorter", "longer") > 0)
            .select("scope", F.greatest("shorter", "longer").alias("crowd"))
            .filter(F.col("crowd") > CROWD)
        )
        if hot_signatures_df.isEmpty():
            return union_all(
                [*candidate_dfs, _join_on_signature(signatures_df, block, F.lit(1))]
            )
        signatures_df = lookup_join(
            signatures_df.drop(block_size), hot_signatures_df, ["scope"]
        )
        needs_split = F.col("crowd").isNotNull() & (F.col("shorter_rest") > MAX_EDITS)
        num_salts = F.coalesce(F.ceil(F.col("crowd") / CROWD), F.lit(1))
        candidate_dfs.append(
            _join_on_signature(signatures_df.filter(~needs_split), block, num_salts)
        )
        sub_blocks_df = signatures_df.filter(needs_split).withColumnRenamed(
            "crowd", "block_size"
        )
        pending_df = scratch.save(sub_blocks_df.drop("shorter_rest").distinct())


def _join_on_signature(
    signatures_df: DataFrame, block: Sequence[str], num_salts: Column
) -> DataFrame:
    """Join shorter to longer strings on signature, salted into `num_salts` x `num_salts` tiles."""

    def salt_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            *(*block, "scope"),
            *(F.col(name).alias(f"{name}_{side}") for name in ("text", "slices")),
            F.pmod(F.xxhash64("text"), num_salts).alias(f"part_{side}"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1)).alias(
                f"part_{other_side}"
            ),
        )

    # Prevent a broadcast: Spark's size estimate ignores that each string explodes into many rows.
    shorter_df = salt_join_side(signatures_df.filter("is_shorter"), "a", "b").hint(
        "merge"
    )
    longer_df = salt_join_side(signatures_df.filter("NOT is_shorter"), "b", "a")
    return longer_df.join(shorter_df, ["scope", "part_a", "part_b", *block])


def _enumerate_alignments(num_segments: int, max_edits: int) -> list[Alignment]:
    """List all alignments within `max_edits`. A shift matters only for non-adjacent segments."""
    return [
        Alignment(num_segments, first, second, gain, shift)
        for first, second in combinations(range(num_segments), 2)
        for gain in range(max_edits + 1)
        for shift in (range(-max_edits, max_edits + 1) if second > first + 1 else [0])
        if abs(shift) + abs(gain - shift) <= max_edits
    ]


def _alignments_for_block(max_edits: int) -> Column:
    fields = ", ".join(f"{name} int" for name in Alignment._fields)
    cases = []
    for min_block_size, num_segments in sorted(
        SEGMENTS_FROM_BLOCK_SIZE.items(), reverse=True
    ):
        values_sql = ", ".join(
            str(tuple(alignment))
            for alignment in _enumerate_alignments(num_segments, max_edits)
        )
        literal = F.expr(f"array({values_sql})").cast(f"array<struct<{fields}>>")
        cases.append(F.when(F.col("block_size") >= min_block_size, literal))
    return F.coalesce(*cases)


def _split_by_alignment(text: Column) -> list[Column]:
    """Return an alignment's signature as the new `scope` and its edited segments as `rest`.

    The signature hashes the previous scope with the unedited segments. `shorter_rest` is the
    length of `rest` in the shorter string of a pair.
    """
    num_segments, first, second, gain, shift = map(F.col, Alignment._fields)
    shorter_length = F.length(text) - gain

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * shorter_length / num_segments).cast("int")

    boundaries = [
        get_offset(first),
        get_offset(first + 1) + shift,
        get_offset(second) + shift,
        get_offset(second + 1) + gain,
    ]
    prefix, first_edited, middle, second_edited, suffix = (
        F.substr(text, start + 1, stop - start)
        for start, stop in pairwise([F.lit(0), *boundaries, F.length(text)])
    )
    return [
        F.xxhash64(
            "scope", shorter_length, first, second, prefix, middle, suffix
        ).alias("scope"),
        F.concat(first_edited, second_edited).alias("rest"),
        (boundaries[1] - boundaries[0] + boundaries[3] - boundaries[2] - gain).alias(
            "shorter_rest"
        ),
    ]
