"""The landing folder, where complete loads are published for streaming ingestion.

    <landing folder>/drop=<name>/feed=<table name>/*.parquet

Each drop is written to a hidden folder and then renamed, so streams never see a partial drop.
This requires a file system with atomic renames, such as HDFS or a hierarchical object store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.feeds import FEEDS, LOAD, Feed
from tillhouse.operators.frames import create_empty_df
from tillhouse.runtime.files import rename
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.feeds import RawFeeds

FOLDER = "folder"


def write_to_landing(
    spark: SparkSession, feeds: RawFeeds, landing_dir: str, name: str
) -> None:
    """Atomically publish the raw rows of one or more complete loads to the landing folder."""
    temp_dir = f"{landing_dir}/.{name}"
    writes = (
        partial(df.write.parquet, f"{temp_dir}/feed={feed.name}")
        for feed, df in feeds.items()
    )
    run_concurrently(spark, *writes)
    rename(spark, temp_dir, f"{landing_dir}/drop={name}")


def stream_landing_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all feeds as one stream, with the union of their columns and each row's `feed` name."""
    column_names = dict.fromkeys(name for feed in FEEDS for name in feed.columns)
    text_schema = ", ".join(f"{name} string" for name in column_names)
    schema = f"{text_schema}, {LOAD} date, drop string, feed string"
    return spark.readStream.schema(schema).parquet(landing_dir)


def select_feed_rows(landing_df: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's raw rows from `stream_landing_rows` or one of its micro-batches."""
    return landing_df.filter(F.col("feed") == feed.name).selectExpr(*feed.columns, LOAD)


def stream_landing_folders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a metadata-only stream with the `feed` and `folder` of each new file."""
    schema = (
        "path string, modificationTime timestamp, length long, content binary, "
        "drop string, feed string"
    )
    files_df = spark.readStream.format("binaryFile").schema(schema).load(landing_dir)
    return files_df.select(
        "feed", F.regexp_replace("path", "/[^/]*$", "").alias(FOLDER)
    )


def read_micro_batch_feeds(spark: SparkSession, batch_df: DataFrame) -> RawFeeds:
    """Read the raw feeds in a micro-batch of `stream_landing_rows` or `stream_landing_folders`.

    Folders listed in the batch are read in place, so a step scans only its own feed and columns.
    """
    if FOLDER not in batch_df.columns:
        return {feed: select_feed_rows(batch_df, feed) for feed in FEEDS}
    folders_by_feed = dict(
        batch_df.groupBy("feed").agg(F.collect_set(FOLDER)).collect()
    )

    def read_feed_folders(feed: Feed) -> DataFrame:
        if feed.name not in folders_by_feed:
            return create_empty_df(spark, feed.raw_schema)
        reader = spark.read.schema(feed.raw_schema).option("recursiveFileLookup", True)
        return reader.parquet(*sorted(folders_by_feed[feed.name]))

    return {feed: read_feed_folders(feed) for feed in FEEDS}
