"""Build the customer, product and store dimensions from valid, deduplicated master rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensions import (
    UNKNOWN_ID,
    UNKNOWN_KEY,
    UNKNOWN_VALID_FROM,
    Dimension,
)
from tillhouse.model.feeds import LOAD
from tillhouse.model.tables import CURRENT_MEMBERS
from tillhouse.operators import scd
from tillhouse.operators.frames import explode_labelled_rows, create_local_df, union_all
from tillhouse.operators.key_filter import build_key_bitmap, split_by_bitmap
from tillhouse.operators.merge import upsert
from tillhouse.operators.numbering import (
    BUCKET,
    assign_surrogate_keys,
    assign_ranked_surrogate_keys,
    rank_in_buckets,
    with_bucket,
)

REPLACES = "replaces"


def build_unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the unknown member row for unmatched sales, using the dimension table's schema."""
    values = {
        dimension.key: UNKNOWN_KEY,
        dimension.natural_key: UNKNOWN_ID,
        dimension.label: dimension.unknown_label,
        scd.VALID_FROM: UNKNOWN_VALID_FROM,
        scd.VALID_TO: scd.OPEN_END_DATE,
        scd.IS_CURRENT: True,
    }
    return create_local_df(spark, [values], CURRENT_MEMBERS[dimension].schema)


def is_known_member(dimension: Dimension) -> Column:
    """Return a condition that excludes the dimension's unknown member."""
    return F.col(dimension.natural_key) != UNKNOWN_ID


def new_versions(
    kept: DataFrame,
    dimension: Dimension,
    current: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the SCD Type 2 versions that `kept` adds to `current`, without surrogate keys.

    Versions from the initial extract start on the entity's own start date; all others start on
    their batch date. `replaces` flags versions that close an earlier one. The `within` columns
    work as in `scd.detect_changes` and are included in the output.
    """
    key = dimension.natural_key
    changes = scd.detect_changes(kept, key, dimension.attributes, LOAD, current, within)
    versions = scd.add_validity_ranges(
        changes, key, LOAD, F.coalesce(LOAD, dimension.starts_on), within
    )
    versions = versions.withColumn(REPLACES, F.col(scd.PREVIOUS).isNotNull())
    return versions.selectExpr(*_non_key_columns(dimension), REPLACES, *within)


def rank_new_versions(
    kept: DataFrame, dimension: Dimension, current: DataFrame | None = None
) -> DataFrame:
    """Compute `new_versions` and rank them for surrogate key assignment in the same shuffle."""
    key_cols = [dimension.natural_key]
    bucketed_current = None if current is None else with_bucket(current, key_cols)
    versions = new_versions(
        with_bucket(kept, key_cols), dimension, bucketed_current, [BUCKET]
    )
    return rank_in_buckets(versions, LOAD, key_cols)


def assign_version_keys(
    current: DataFrame,
    ranked_df: DataFrame,
    dimension: Dimension,
    loads: int | None = None,
) -> DataFrame:
    """Assign surrogate keys above those in `current` to the output of `rank_new_versions`.

    `loads` is the number of loads covered. A version's successor always has a higher key, so the
    maximum existing key always belongs to a current version.
    """
    return assign_ranked_surrogate_keys(
        ranked_df.drop(REPLACES), current, dimension.key, LOAD, loads
    )


def merge_versions(
    current: DataFrame, ranked_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Close superseded `current` versions and append the `rank_new_versions` output with keys."""
    key = dimension.natural_key
    keyed_df = assign_version_keys(current, ranked_df, dimension)
    candidates, unchanged = split_by_bitmap(
        current, [key], build_key_bitmap(ranked_df.select(key))
    )
    return union_all(
        [scd.close_versions(candidates, ranked_df, key), unchanged, keyed_df]
    )


def latest_members(kept: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each SCD Type 1 member's latest attributes and first load, without surrogate keys."""
    latest = scd.get_latest_states(kept, dimension.natural_key, LOAD, first_load=LOAD)
    return latest.selectExpr(*_non_key_columns(dimension))


def upsert_members(
    existing: DataFrame, latest: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert `latest_members` into an SCD Type 1 dimension, preserving existing surrogate keys."""
    key = dimension.natural_key
    updates = latest.drop(LOAD).join(existing.select(key, dimension.key, LOAD), key)
    inserts = assign_surrogate_keys(
        latest.join(existing, key, "left_anti"), existing, dimension.key, LOAD, [key]
    )
    return union_all([upsert(existing, updates, key), inserts])


def list_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select each member's keys, name and validity, using column names common to all dimensions."""
    validity_types = {
        scd.VALID_FROM: "date",
        scd.VALID_TO: "date",
        scd.IS_CURRENT: "boolean",
    }
    if not dimension.keeps_history:
        members = members.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in validity_types.items()}
        )
    return members.select(
        F.col(dimension.natural_key).alias("natural_key"),
        F.col(dimension.key).alias("member_key"),
        F.col(dimension.label).alias("member_name"),
        *validity_types,
    )


def get_attribute_changes(kept: DataFrame, dimension: Dimension) -> DataFrame:
    """Return old and new values as strings, one row per entity, load and changed attribute."""
    changes = scd.detect_changes(
        kept, dimension.natural_key, dimension.attributes, LOAD
    )
    previous = F.col(scd.PREVIOUS)
    values = {
        name: {
            "old_value": previous[name].cast("string"),
            "new_value": F.col(name).cast("string"),
        }
        for name in dimension.attributes
    }
    return (
        changes.filter(previous.isNotNull())
        .select(
            F.col(dimension.natural_key).alias("natural_key"),
            LOAD,
            explode_labelled_rows("attribute", values),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def count_conflicts_per_load(
    kept: DataFrame, current: DataFrame, dimension: Dimension
) -> DataFrame:
    """Count each load's `conflicts` independently: rows that would create a new version now."""
    key = dimension.natural_key
    attributes = F.struct(*dimension.attributes)
    joined = kept.join(current.select(key, attributes.alias("_current")), key, "left")
    is_changed = ~attributes.eqNullSafe(F.col("_current"))
    return joined.groupBy(LOAD).agg(F.count_if(is_changed).alias("conflicts"))


def _non_key_columns(dimension: Dimension) -> list[str]:
    return [
        name for name in CURRENT_MEMBERS[dimension].columns if name != dimension.key
    ]
