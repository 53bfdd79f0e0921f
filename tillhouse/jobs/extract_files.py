"""Overwrite raw tables from delivered files, each a full extract of its feed."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import field_count, split_fields
from tillhouse.model.feeds import FEEDS, LOAD, Feed
from tillhouse.model.tables import RAW
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.extracts import map_fields_by_position, is_valid_header
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "refused"

_FEED_BY_FILE_NAME = {feed.file_name: feed for feed in FEEDS}


def reload_from_files(
    warehouse: Warehouse, deliveries: Deliveries
) -> Iterator[tuple[Feed, Row]]:
    """Process files named after a feed, oldest first, yielding the feed and result after each.

    A file is validated in full before it overwrites its table. An invalid file leaves the table
    unchanged and does not block the others.
    """
    record_text = F.col("record_text")
    for file in (
        validate_extracts(deliveries).orderBy("modified_at", "file_id").collect()
    ):
        feed = _FEED_BY_FILE_NAME[file.file_name]
        if file.status == LOADED:
            records = deliveries.records.filter(
                (F.col("file_id") == file.file_id) & (record_text != "")
            )
            raw_df = map_fields_by_position(
                records.select(split_fields(record_text).alias("fields")), feed
            )
            with warehouse.run() as run:
                run.replace(RAW[feed], raw_df.withColumn(LOAD, F.lit(None)))
        log.info("File %d for %s was %s", file.file_id, feed.name, file.status)
        yield feed, file


def validate_extracts(deliveries: Deliveries) -> DataFrame:
    """Return the `status` and count of `short_records` to pad for each file named after a feed."""
    file_name = F.col("file_name")
    record_text = F.col("record_text")
    num_fields = F.col("fields")
    num_columns = F.coalesce(
        *(F.when(file_name == feed.file_name, len(feed.columns)) for feed in FEEDS)
    )
    non_empty_records = deliveries.records.filter(record_text != "")
    field_counts = non_empty_records.groupBy(
        "file_id", field_count(record_text).alias("fields")
    ).count()
    is_malformed = F.col("count").isNotNull() & (
        num_fields.isNull() | (num_fields > num_columns)
    )
    is_valid = F.bool_and(
        is_valid_header(F.col("header_text"), num_columns) & ~is_malformed
    )
    short_record_count = F.sum(
        F.when(num_fields < num_columns, F.col("count")).otherwise(0)
    )
    return (
        deliveries.files.filter(num_columns.isNotNull())
        .join(field_counts, "file_id", "left")
        .groupBy("file_id", file_name, "modified_at")
        .agg(
            F.when(is_valid, LOADED).otherwise(REJECTED).alias("status"),
            F.when(is_valid, short_record_count).otherwise(0).alias("short_records"),
        )
    )
