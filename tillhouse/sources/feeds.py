"""Read landed feeds stored as Parquet, with one `<table name>.parquet` file or folder per feed."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.model.feeds import FEEDS, LOAD, Feed, BatchDate, load_order
from tillhouse.model.tables import BATCH_COUNTERS, BATCH_EVENTS
from tillhouse.operators.frames import union_all

RawFeeds = Mapping[Feed, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows from all loads."""
    return read_table(spark, data_dir, feed.name, feed.raw_schema)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> RawFeeds:
    """Read the raw rows of the given feeds (all four by default)."""
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows as a file stream."""
    # A file stream requires a plain path to be a folder; a glob also matches a single file.
    return spark.readStream.schema(feed.raw_schema).parquet(
        f"{data_dir}/{{{feed.name}}}.parquet"
    )


def read_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch log stored alongside the feeds, with one row per load attempt."""
    columns = {**BATCH_EVENTS.columns, **dict.fromkeys(BATCH_COUNTERS, "int")}
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return read_table(spark, data_dir, "etl_batch_log", schema)


def list_loads(feeds: RawFeeds) -> list[BatchDate]:
    """List the loads present in any feed, oldest first. There is at most one per day."""
    return list(count_rows_per_load(feeds))


def count_rows_per_load(feeds: RawFeeds) -> dict[BatchDate, int]:
    """Count the rows in each load across all feeds, oldest load first."""
    counts_df = (
        union_all(df.select(LOAD) for df in feeds.values()).groupBy(LOAD).count()
    )
    return dict(sorted(counts_df.collect(), key=lambda row: load_order(row[LOAD])))


def is_in_loads(loads: Sequence[BatchDate]) -> Column:
    """Return a predicate matching rows in the given loads. It can be pushed down to the scan."""
    matches_date = F.col(LOAD).isin(
        [date_literal(load) for load in loads if load is not None]
    )
    return matches_date | F.col(LOAD).isNull() if None in loads else matches_date


def filter_by_loads(feeds: RawFeeds, loads: Sequence[BatchDate]) -> RawFeeds:
    """Filter each feed to the given loads."""
    predicate = is_in_loads(loads)
    return {feed: df.filter(predicate) for feed, df in feeds.items()}


def filter_initial_extract(feeds: RawFeeds) -> RawFeeds:
    """Filter each feed to the initial load."""
    return {feed: df.filter(F.col(LOAD).isNull()) for feed, df in feeds.items()}


def filter_daily_batches(feeds: RawFeeds) -> RawFeeds:
    """Filter each feed to the daily batches that follow the initial load."""
    return {feed: df.filter(F.col(LOAD).isNotNull()) for feed, df in feeds.items()}


def split_initial_and_daily(feeds: RawFeeds) -> tuple[RawFeeds, RawFeeds]:
    """Split the feeds into the initial extract and the daily batches, in load order."""
    return filter_initial_extract(feeds), filter_daily_batches(feeds)
