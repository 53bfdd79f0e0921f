"""Validate delivered CSV files individually and parse the valid ones into raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import (
    field_count,
    get_field_value,
    is_well_formed,
    split_fields,
    strip_byte_order_mark,
)
from tillhouse.functions.forms import ISO
from tillhouse.functions.text import first_matching_label, is_non_empty
from tillhouse.model.feeds import FEEDS, LOAD, Feed
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.deliveries import Deliveries

PROCESSED = "processed"
JUNK = "junk"
REFUSED = "refused"

COLUMN_MISMATCH = "column_mismatch"
LOAD_FAILED = "load_failed"

# A file's records are numbered in chunks of up to 2^16 ids, so the work is spread across tasks.
CHUNK_BITS = 16

# A re-uploaded file counts as a new delivery.
FILE_IDENTITY = ["folder", "file_name", "modified_at"]


def parse_folder_date() -> Column:
    """Parse the batch date from a file's folder name; null if it is not a valid date."""
    return ISO.read(F.col("folder"), "date")


def get_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the CSV files not yet recorded in the ledger."""
    return files.filter(_is_csv()).join(ledger, FILE_IDENTITY, "left_anti")


def get_pending_folders(deliveries: Deliveries) -> DataFrame:
    """Return the folders containing CSV files, with date-named folders numbered oldest first."""
    record_counts = deliveries.records.groupBy("file_id").count()
    folders = (
        deliveries.files.filter(_is_csv())
        .join(record_counts, "file_id", "left")
        .groupBy("folder", parse_folder_date().alias(LOAD))
        .agg(
            F.count("*").alias("csv_files"),
            F.count(_expected_columns()).alias("feed_files"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("records"),
        )
    )
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last(LOAD)))
    run_order = F.when(F.col(LOAD).isNotNull(), position).alias("run_order")
    return folders.select(
        "folder", LOAD, run_order, "csv_files", "feed_files", "records"
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Check that each feed file's header matches the feed's columns, in any order."""
    return (
        _with_header(files)
        .filter(F.col("expected").isNotNull())
        .select(
            "folder",
            "file_name",
            "header_ok",
            F.array_join(F.sort_array("missing"), ",").alias("missing_columns"),
            F.array_join(F.sort_array("extra"), ",").alias("extra_columns"),
        )
    )


def validate_files(deliveries: Deliveries) -> DataFrame:
    """Return each CSV file with its `outcome`, rejection `reason` if any, and `rows_loaded`.

    One malformed record invalidates a file, so every record is checked. Records are aggregated
    per file before any join, so skewed file sizes do not affect the join.
    """
    text = F.col("record_text")
    file_stats = deliveries.records.groupBy("file_id").agg(
        F.count_if(text != "").alias("filled_records"),
        F.bool_and(is_well_formed(text)).alias("well_formed"),
        F.max(F.size(split_fields(text))).alias("most_fields"),
    )
    reason = first_matching_label(
        {
            "bad_folder": parse_folder_date().isNull(),
            "unknown_file": F.col("expected").isNull(),
            "unreadable": F.size("header") == 0,
            COLUMN_MISMATCH: ~F.col("header_ok"),
            LOAD_FAILED: ~F.col("well_formed")
            | (F.col("most_fields") > F.size("header")),
        }
    )
    is_valid = F.col("reason").isNull()
    return (
        _with_header(deliveries.files.filter(_is_csv()))
        .join(file_stats, "file_id", "left")
        .withColumn("reason", reason)
        .select(
            "file_id",
            *FILE_IDENTITY,
            parse_folder_date().alias(LOAD),
            *("header", "missing", "extra"),
            F.when(is_valid, PROCESSED).otherwise(JUNK).alias("outcome"),
            "reason",
            F.coalesce(F.when(is_valid, F.col("filled_records")), F.lit(0)).alias(
                "rows_loaded"
            ),
        )
    )


def file_faults(records: DataFrame, file_results: DataFrame) -> DataFrame:
    """List each invalid file's errors: one row per bad column or record, otherwise a single row."""
    file_cols = ["file_id", *FILE_IDENTITY, "reason"]
    reason = F.col("reason")
    mismatched = file_results.filter(reason == COLUMN_MISMATCH)
    failed = file_results.filter(reason == LOAD_FAILED).select(
        *file_cols, F.size("header").alias("columns")
    )
    error_type = first_matching_label(
        {
            "broken_record": F.col("field_count").isNull(),
            "long_record": F.col("field_count") > F.col("columns"),
        }
    )
    errors = (
        _add_record_numbers(lookup_join(records, failed, ["file_id"], "inner"))
        .withColumn("field_count", field_count(F.col("record_text")))
        .select(
            *file_cols,
            error_type.alias("fault"),
            "record_no",
            "field_count",
            "record_text",
        )
        .filter(F.col("fault").isNotNull())
    )
    for kind in ("missing", "extra"):
        error_cols = F.lit(f"{kind}_column").alias("fault"), F.explode(kind).alias(
            "column_name"
        )
        errors = errors.unionByName(
            mismatched.select(*file_cols, *error_cols), allowMissingColumns=True
        )
    other_invalid = file_results.filter(~reason.isin(COLUMN_MISMATCH, LOAD_FAILED))
    return errors.unionByName(
        other_invalid.select(*file_cols, reason.alias("fault")),
        allowMissingColumns=True,
    )


def extract_raw_rows(
    records: DataFrame, file_results: DataFrame, feed: Feed
) -> DataFrame:
    """Extract raw rows from a feed's valid files, mapping fields to columns by header name."""
    positions = [
        F.array_position("header", name).cast("int").alias(name)
        for name in feed.columns
    ]
    valid_files = file_results.filter(
        (F.col("outcome") == PROCESSED) & (F.col("file_name") == feed.file_name)
    )
    non_empty = records.filter(F.col("record_text") != "")
    values = (
        get_field_value(F.col("fields"), F.col(name)).alias(name)
        for name in feed.columns
    )
    return (
        lookup_join(
            non_empty,
            valid_files.select("file_id", LOAD, *positions),
            ["file_id"],
            "inner",
        )
        .withColumn("fields", split_fields(F.col("record_text")))
        .select(*values, LOAD)
    )


def _add_record_numbers(records: DataFrame) -> DataFrame:
    """Add a 1-based `record_no` per file, in chunks so no task processes a whole large file."""
    chunk_keys = ["file_id", "stretch"]
    records = records.withColumn("stretch", F.shiftright("record_id", CHUNK_BITS))
    offset = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("stretch")
    ) - F.col("count")
    offsets = (
        records.groupBy(*chunk_keys)
        .count()
        .select(*chunk_keys, offset.alias("earlier"))
    )
    row_num = F.row_number().over(Window.partitionBy(*chunk_keys).orderBy("record_id"))
    return records.join(offsets, chunk_keys).withColumn(
        "record_no", F.col("earlier") + row_num
    )


def _is_csv() -> Column:
    return F.col("file_name").endswith(".csv")


def _expected_columns() -> Column:
    """Return the columns of the feed matching the file name; null if no feed matches."""
    name = F.col("file_name")
    return F.coalesce(
        *(F.when(name == feed.file_name, F.lit(list(feed.columns))) for feed in FEEDS)
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add the parsed header (empty if unreadable) and its differences from the feed's columns."""
    text = strip_byte_order_mark(F.col("header_text"))
    names = F.when(
        is_non_empty(text) & is_well_formed(text), split_fields(text)
    ).otherwise(F.array())
    header = F.col("header")
    expected = F.col("expected")
    duplicates = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    return (
        files.withColumns({"header": names, "expected": _expected_columns()})
        .withColumns(
            {
                "missing": F.array_except(expected, header),
                "extra": F.array_union(F.array_except(header, expected), duplicates),
            }
        )
        .withColumn("header_ok", F.size("missing") + F.size("extra") == 0)
    )
