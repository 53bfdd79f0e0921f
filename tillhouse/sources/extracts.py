"""Full CSV extracts. A feed's extract is a file, or a folder of files, named `<table name>.csv`.

The same parsing rules apply regardless of file size. Fields map to columns by position. A record
with too few fields is padded with nulls. A file is invalid if a record is malformed or has too many
fields, or if its header has the wrong number of fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import (
    field_count,
    get_field_value,
    is_well_formed,
    split_fields,
    strip_byte_order_mark,
)
from tillhouse.model.feeds import LOAD, Feed
from tillhouse.runtime.files import list_entries
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.csv_records import read_records

_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(raw_df: DataFrame, feed: Feed, extract_dir: str) -> None:
    """Write raw rows as CSV files with headers, so the text round-trips through `read_extract`."""
    raw_df.selectExpr(*feed.columns).write.csv(
        f"{extract_dir}/{feed.file_name}", **_VERBATIM_CSV_OPTIONS
    )


def read_extract(
    spark: SparkSession, feed: Feed, extract_dir: str, scratch: Scratch
) -> DataFrame:
    """Read an extract as raw rows of the initial load.

    Empty fields become null and all other text is preserved. Since a full extract cannot be
    skipped, an invalid file fails the read, reporting its name and line number. This includes files
    that are not UTF-8 and files with CR-only line endings, which parse as a single overlong header.
    """
    path = f"{extract_dir}/{feed.file_name}"
    if not any(entry.size for entry in list_entries(spark, path)):
        raise FileNotFoundError(f"{path} is missing or has not even a header")
    records_df = read_records(spark, [path], scratch)
    text = F.col("record_text")
    fields = F.col("fields")
    is_header = F.col("line_no") == 0
    is_data_row = ~is_header & (text != "")
    min_fields = F.when(is_header, len(feed.columns)).otherwise(1)
    is_valid = is_well_formed(text) & F.size(fields).between(
        min_fields, len(feed.columns)
    )
    error_message = F.format_string(
        "Malformed record in line %d of %s", F.col("line_no") + 1, "path"
    )
    # Using explode prevents the optimizer from filtering out headers before they are validated.
    rows = F.when(~is_valid, F.raise_error(error_message)).when(
        is_data_row, F.array(fields)
    )
    validated_df = records_df.withColumn("fields", split_fields(text)).withColumn(
        "fields", F.explode(rows)
    )
    return map_fields_by_position(validated_df, feed).withColumn(
        LOAD, F.lit(None).cast("date")
    )


def is_valid_header(header: Column, expected_count: Column) -> Column:
    """Check that a header is well formed and has the expected field count. Names are ignored."""
    return field_count(strip_byte_order_mark(header)).eqNullSafe(expected_count)


def map_fields_by_position(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Map the `fields` array to the feed's string columns by position."""
    positions = enumerate(feed.columns, start=1)
    return records_df.select(
        [get_field_value(F.col("fields"), pos).alias(name) for pos, name in positions]
    )
