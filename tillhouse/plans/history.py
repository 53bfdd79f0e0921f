"""Compute the warehouse tables directly from raw feeds, without persisting anything.

Used for ad hoc queries on feeds that have no warehouse yet, and to reconcile the stored tables.
Recurring reports are cheaper on a stored warehouse, where the same plans apply.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensions import Dimension
from tillhouse.model.feeds import LOAD, SALES, Feed
from tillhouse.plans import dimensions, facts, staging
from tillhouse.plans.calendar import build_sales_lines
from tillhouse.sources.feeds import read_feed


@dataclass(frozen=True)
class FeedHistory:
    """All loads in a folder of raw feeds. Only the feeds that a result needs are read."""

    spark: SparkSession
    data_dir: str

    def raw(self, feed: Feed) -> DataFrame:
        """Read the feed's raw rows as landed."""
        return read_feed(self.spark, self.data_dir, feed)

    def valid(self, feed: Feed) -> DataFrame:
        """Return the feed's valid, typed rows, including duplicates."""
        return staging.get_valid_rows(self.raw(feed), feed)

    def kept(self, feed: Feed) -> DataFrame:
        """Return the feed's valid, typed rows after deduplication."""
        return staging.kept_rows(self.raw(feed), feed)

    def latest(self, feed: Feed) -> DataFrame:
        """Return the latest deduplicated record for each entity in a master feed."""
        return staging.get_latest_master_records(self.kept(feed), feed)

    def known_keys(self, feed: Feed) -> DataFrame:
        """Return the distinct keys of a master feed that have a valid row in any load."""
        return self.valid(feed).select(feed.key).distinct()

    def lines(self) -> DataFrame:
        """Return the deduplicated sales lines within the calendar's date range."""
        return build_sales_lines(self.kept(SALES))

    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's known members or versions, without surrogate keys."""
        build = (
            dimensions.new_versions
            if dimension.keeps_history
            else dimensions.latest_members
        )
        return build(self.kept(dimension.feed), dimension).drop(dimensions.REPLACES)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Build a dimension, including its unknown member.

        Surrogate keys are strings built from the load and the natural key. They identify a version
        as well as numeric keys do, and need no extra pass over the data.
        """
        load = F.coalesce(F.col(LOAD).cast("string"), F.lit("initial"))
        surrogate_key = F.concat_ws("/", load, dimension.natural_key)
        unknown = dimensions.build_unknown_member(self.spark, dimension)
        return (
            self.members(dimension)
            .withColumn(dimension.key, surrogate_key)
            .unionByName(
                unknown.withColumn(dimension.key, F.col(dimension.key).cast("string"))
            )
        )

    def facts(self, members: facts.Members) -> DataFrame:
        """Return sales lines with their keys in the given dimensions, resolved as of load time."""
        return facts.resolve_keys(
            self.lines(), members, known_by=F.col(LOAD), skew_like=self.raw(SALES)
        )

    def lines_with(
        self, dimension: Dimension, columns: Sequence[Column | str]
    ) -> DataFrame:
        """Return sales lines that matched a known member at load time, with its `columns`."""
        return facts.lookup_dimension(
            self.lines(),
            self.members(dimension),
            dimension,
            columns,
            how="inner",
            known_by=F.col(LOAD),
            skew_like=self.raw(SALES),
        )
