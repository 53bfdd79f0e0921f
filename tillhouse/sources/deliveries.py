"""Read daily CSV deliveries, `<incoming folder>/<batch date>/<table name>.csv`, as two tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.forms import ISO
from tillhouse.model.feeds import FEEDS
from tillhouse.operators.frames import create_local_df, create_empty_df
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.files import list_entries
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.feeds import read_table

_LISTING_SCHEMA = (
    "file_id bigint, folder string, file_name string, modified_at timestamp_ntz"
)
_FILES_SCHEMA = f"{_LISTING_SCHEMA}, header_text string"
_RECORDS_SCHEMA = "record_id bigint, file_id bigint, record_text string"


@dataclass(frozen=True)
class Deliveries:
    """Delivered files (metadata and header lines) and their data records."""

    files: DataFrame
    records: DataFrame


def read_delivery_tables(spark: SparkSession, data_dir: str) -> Deliveries:
    """Read deliveries that an upload service has already stored as tables."""
    return Deliveries(
        read_table(spark, data_dir, "incoming_files", _FILES_SCHEMA),
        read_table(spark, data_dir, "incoming_records", _RECORDS_SCHEMA),
    )


def list_incoming(spark: SparkSession, incoming_dir: str) -> DataFrame:
    """Return one row per file in each immediate subfolder, including empty files.

    The result is empty if `incoming_dir` does not exist.
    """
    files = [
        {"folder": folder.name, "file_name": file.name, "modified_at": file.modified_at}
        for folder in list_entries(spark, incoming_dir)
        if folder.is_folder
        for file in list_entries(spark, folder.path)
        if not file.is_folder
    ]
    return create_local_df(
        spark, [{"file_id": i, **file} for i, file in enumerate(files)], _LISTING_SCHEMA
    )


def read_listed_files(
    listing_df: DataFrame, incoming_dir: str, scratch: Scratch
) -> Deliveries:
    """Read the listed files, opening only those whose path matches a batch date and a feed."""
    spark = listing_df.sparkSession
    is_feed_file = F.col("file_name").isin([feed.file_name for feed in FEEDS])
    feed_files_df = listing_df.filter(is_feed_file & ISO.holds(F.col("folder")))
    feed_files_df = feed_files_df.select(
        "file_id", F.concat_ws("/", "folder", "file_name").alias("path")
    )
    paths = [f"{incoming_dir}/{file.path}" for file in feed_files_df.collect()]
    if not paths:
        headerless_df = listing_df.withColumn("header_text", F.lit(None).cast("string"))
        return Deliveries(headerless_df, create_empty_df(spark, _RECORDS_SCHEMA))

    records_df = scratch.save(
        read_records(spark, paths, scratch).withColumn(
            "path", F.substring_index("path", "/", -2)
        )
    )
    records_df = lookup_join(records_df, feed_files_df, ["path"], "inner").select(
        F.col("line_no").alias("record_id"), "file_id", "record_text"
    )
    is_header = F.col("record_id") == 0
    headers_df = records_df.filter(is_header).select(
        "file_id", F.col("record_text").alias("header_text")
    )
    return Deliveries(
        listing_df.join(headers_df, "file_id", "left"), records_df.filter(~is_header)
    )
