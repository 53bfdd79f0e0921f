"""Read records from CSV files of any size, with support for multiline quoted fields.

Spark's `multiLine` option reads each file in a single task, and its parser silently repairs
malformed records. This module instead reads files as lines, using normal input splits. Whether a
line ends its record depends on the preceding quote state, which is unknown within a chunk of lines.
Each chunk is therefore scanned for both starting states (inside and outside quotes), and a pass
over one summary row per chunk resolves the actual state. Only the lines of multiline records are
then grouped and concatenated.

Lines are delimited by line feeds, and one trailing carriage return is stripped from each record.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import ends_inside_quotes, strip_carriage_return
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import Scratch

# A chunk has at most 2^12 lines.
CHUNK_BITS = 12

_SPLIT_KEYS = ["path", "split"]
_RECORD_KEYS = ["path", "line_no"]


def read_records(
    spark: SparkSession, paths: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return one row per record, with its file `path`, starting `line_no` and `record_text`.

    The header starts at line 0. A record of any length is returned in full if its quotes are
    closed. If a quote is still open at end of file, only the record's first line is returned,
    which is enough to identify it as malformed.
    """
    lines_df = scratch.save(_read_lines(spark, paths))
    chunks_df = scratch.save(
        _resolve_chunk_boundaries(_summarise_quote_transitions(lines_df))
    )
    splits_df, multiline_df = run_concurrently(
        spark,
        partial(scratch.save, chunks_df.select(*_SPLIT_KEYS, "shift").distinct()),
        partial(scratch.save, _get_multiline_record_lines(chunks_df)),
    )
    single_line_df = lines_df.join(multiline_df, "id", "left_anti")
    single_line_df = lookup_join(
        single_line_df, splits_df, _SPLIT_KEYS, skew_like=lines_df
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("id", "value")))
    return (
        lines_df.join(multiline_df.filter("is_wanted"), "id")
        .groupBy(*_RECORD_KEYS)
        .agg(F.array_join(sorted_lines["value"], "\n").alias("value"))
        .union(single_line_df.select("path", F.col("id") + F.col("shift"), "value"))
        .select(
            *_RECORD_KEYS, strip_carriage_return(F.col("value")).alias("record_text")
        )
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with quote transition flags and an `id` that is sequential within each split."""
    text = F.col("value")
    return spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        text,
        ends_inside_quotes(text, starts_inside=False).alias("opens"),
        (~ends_inside_quotes(text, starts_inside=True)).alias("closes"),
    )


def _summarise_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Collect the line ids where each chunk's quote state changes, for both starting states."""
    quote_event = F.when(
        F.col("opens") | F.col("closes"), F.struct("id", "opens", "closes")
    )

    def find_transitions(starts_inside: bool) -> Column:
        def accumulate(acc: Column, line: Column) -> Column:
            is_inside = _has_odd_length(acc) != starts_inside
            is_transition = F.when(is_inside, line["closes"]).otherwise(line["opens"])
            return F.when(is_transition, F.array_append(acc, line["id"])).otherwise(acc)

        return F.aggregate("steps", F.array().cast("array<bigint>"), accumulate)

    return (
        lines_df.groupBy(*_SPLIT_KEYS, F.shiftright("id", CHUNK_BITS))
        .agg(
            F.min("id").alias("first"),
            F.max("id").alias("last"),
            F.sort_array(F.collect_list(quote_event)).alias("steps"),
        )
        .withColumns(
            {
                "outside": find_transitions(starts_inside=False),
                "inside": find_transitions(starts_inside=True),
            }
        )
        .select(*_SPLIT_KEYS, "first", "last", "outside", "inside")
    )


def _resolve_chunk_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's quote transitions (`turns`) and id-to-line-number offset (`shift`).

    `open_since` is the starting line of a record that continues from an earlier chunk.
    `never_closed` is the starting line of a record that is unterminated at end of file.
    """
    window = Window.partitionBy("path").orderBy("split", "first")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_inside = F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    last_transition = F.max(F.array_max("turns") + F.col("shift")).over(running_window)
    return (
        _add_end_quote_state(chunks_df, running_window)
        .withColumn("starts_inside", F.lag(ends_inside, 1, False).over(window))
        .withColumn(
            "shift",
            F.sum(F.expr("last - first + 1")).over(running_window) - F.col("last") - 1,
        )
        .withColumn(
            "turns", F.when(starts_inside, F.col("inside")).otherwise(F.col("outside"))
        )
        .withColumn("left_open", F.when(ends_inside, last_transition))
        .select(
            *(
                *_SPLIT_KEYS,
                "first",
                "last",
                "shift",
                "turns",
                starts_inside,
                ends_inside,
            ),
            F.lag("left_open").over(window).alias("open_since"),
            F.last("left_open").over(file_window).alias("never_closed"),
        )
    )


def _add_end_quote_state(chunks_df: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Add the quote state at the end of each chunk, assuming the file starts outside quotes.

    A chunk preserves the state, toggles it, or resets it to a fixed value. The end state is thus
    the latest reset value (or the initial state) with all subsequent toggles applied.
    """
    end_if_outside = _has_odd_length(F.col("outside"))
    end_if_inside = ~_has_odd_length(F.col("inside"))
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside != flipped), True
    ).over(running_window)
    chunks_df = chunks_df.withColumn(
        "flipped",
        F.count_if(end_if_outside & ~end_if_inside).over(running_window) % 2 == 1,
    )
    return chunks_df.withColumn(
        "ends_inside", F.coalesce(base_state, F.lit(False)) != flipped
    )


def _get_multiline_record_lines(chunks_df: DataFrame) -> DataFrame:
    """Map the `id` of each line in a multiline record to the record's starting `line_no`."""
    boundaries = F.array_compact(
        F.concat(
            F.array(F.when(F.col("starts_inside"), F.col("first"))),
            "turns",
            F.array(F.when(F.col("ends_inside"), F.col("last"))),
        )
    )
    pos = F.col("at")
    line_no = F.col("line_no")
    offset = F.col("shift")
    open_record_start = F.when(pos == 0, F.col("open_since"))
    should_keep = ~line_no.eqNullSafe(F.col("never_closed")) | (
        F.col("id") + offset == line_no
    )
    return (
        chunks_df.withColumn("edges", boundaries)
        .select("*", F.posexplode("edges").alias("at", "begin"))
        .filter(pos % 2 == 0)
        .withColumn("line_no", F.coalesce(open_record_start, F.col("begin") + offset))
        .withColumn("id", F.explode(F.sequence("begin", F.get("edges", pos + 1))))
        .select("id", line_no, should_keep.alias("is_wanted"))
    )


def _has_odd_length(transitions: Column) -> Column:
    return F.size(transitions) % 2 == 1
