"""Slowly changing dimensions.

A *state* is a snapshot of an entity's attributes, with one row per entity and load. The operators
process any number of loads at once, with the same result as applying them sequentially.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"
PREVIOUS = "previous"

OPEN_END_DATE = date(9999, 12, 31)


def detect_changes(
    states_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    load_col: str,
    baseline_df: DataFrame | None = None,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return new or changed states, with the prior tracked values in `previous`.

    `baseline_df` holds each entity's latest state before these loads. The comparison is null-safe
    and uses values rather than hashes. `previous` is null for a new entity. Rows are partitioned by
    `partition_cols` if given, otherwise by the key. These columns must exist in both tables and be
    functionally dependent on the key.
    """
    history_df = states_df.withColumn("_incoming", F.lit(True))
    if baseline_df is not None:
        matched_df = baseline_df.join(states_df.select(key), key, "left_semi")
        matched_df = matched_df.select(
            *partition_cols, key, *tracked_cols, F.lit(False).alias("_incoming")
        )
        history_df = history_df.unionByName(matched_df, allowMissingColumns=True)
    values = F.struct(*tracked_cols)
    previous = F.lag(values).over(
        Window.partitionBy(*partition_cols, key).orderBy("_incoming", load_col)
    )
    # Repartition first; the window's own shuffle would send each value twice (column and struct).
    return (
        history_df.repartition(*(partition_cols or [key]))
        .withColumn(PREVIOUS, previous)
        .filter(F.col("_incoming") & ~values.eqNullSafe(F.col(PREVIOUS)))
        .drop("_incoming")
    )


def add_validity_ranges(
    changes_df: DataFrame,
    key: str,
    load_col: str,
    valid_from: Column,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive validity range to each version, ending the day before the next one starts.

    A version superseded before it takes effect has `valid_to < valid_from` and matches no date.
    See `detect_changes` for `partition_cols`.
    """
    next_start = F.lead(valid_from).over(
        Window.partitionBy(*partition_cols, key).orderBy(load_col)
    )
    return changes_df.withColumns(
        {
            VALID_FROM: valid_from,
            VALID_TO: F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END_DATE)),
            IS_CURRENT: next_start.isNull(),
        }
    )


def close_versions(
    dimension_df: DataFrame, new_versions_df: DataFrame, key: str
) -> DataFrame:
    """Expire each current version on the day before its entity's earliest new version."""
    end_dates_df = new_versions_df.groupBy(key).agg(
        F.date_sub(F.min(VALID_FROM), 1).alias("_end")
    )
    should_close = F.col(IS_CURRENT) & F.col("_end").isNotNull()
    return (
        dimension_df.join(end_dates_df, key, "left")
        .withColumns(
            {
                VALID_TO: F.when(should_close, F.col("_end")).otherwise(
                    F.col(VALID_TO)
                ),
                IS_CURRENT: F.col(IS_CURRENT) & ~should_close,
            }
        )
        .drop("_end")
    )


def get_latest_states(
    states_df: DataFrame, key: str, load_col: str, first_load: str
) -> DataFrame:
    """Return each entity's latest state, with its earliest load in the `first_load` column."""
    load_window = Window.partitionBy(key).orderBy(load_col)
    window_cols = {
        "_is_last": F.lead(key).over(load_window).isNull(),
        first_load: F.first(load_col).over(load_window),
    }
    return states_df.withColumns(window_cols).filter("_is_last").drop("_is_last")


def is_valid_on(as_of_date: Column) -> Column:
    """Check whether `as_of_date` falls within a version's validity range."""
    return as_of_date.between(F.col(VALID_FROM), F.col(VALID_TO))
