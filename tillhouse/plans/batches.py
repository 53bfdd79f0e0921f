"""Validation of late-arriving batches and diffs between warehouse states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import first_matching_label
from tillhouse.model.dimensions import Dimension
from tillhouse.model.feeds import LOAD, SALES
from tillhouse.model.tables import FAILED, SUCCESS
from tillhouse.operators.frames import union_all, union_labelled
from tillhouse.operators.scd import VALID_FROM, VALID_TO
from tillhouse.plans.dimensions import count_conflicts_per_load, is_known_member
from tillhouse.plans.facts import VERSION_NAMES, Members
from tillhouse.plans.staging import kept_rows
from tillhouse.sources.feeds import RawFeeds


def late_batch_verdicts(late: RawFeeds, current: Members) -> DataFrame:
    """Validate each load in `late` independently against current customer and product versions.

    A backdated version would overlap newer ones, so any load that would create one is rejected.
    Stores and sales are not versioned and never cause a rejection.
    """
    loads_df = union_all(df.select(LOAD) for df in late.values()).distinct()
    conflict_cols = [f"{dimension.name}_conflicts" for dimension in current]
    for name, (dimension, versions_df) in zip(
        conflict_cols, current.items(), strict=True
    ):
        valid_df = kept_rows(late[dimension.feed], dimension.feed)
        conflicts_df = count_conflicts_per_load(valid_df, versions_df, dimension).toDF(
            LOAD, name
        )
        loads_df = loads_df.unionByName(conflicts_df, allowMissingColumns=True)

    has_conflicts = F.greatest(F.lit(0), *conflict_cols) > 0
    message = F.format_string(
        "Batch %s would change history behind newer batches. Deliver it under a later date.",
        F.coalesce(F.col(LOAD).cast("string"), F.lit("of the initial extract")),
    )
    return (
        loads_df.groupBy(LOAD)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conflict_cols))
        .withColumn("status", F.when(has_conflicts, FAILED).otherwise(SUCCESS))
        .withColumn("error_message", F.when(has_conflicts, message))
    )


def diff_warehouse_states(
    before: Members, after: Members, new_facts_df: DataFrame
) -> DataFrame:
    """Return the dimension rows that changed between two warehouse states, plus the new facts."""
    changes = {
        f"dim_{dim.name}": _diff_members(before[dim], after[dim], dim) for dim in after
    }
    changes["fact_sales"] = new_facts_df.select(
        F.lit("inserted").alias("action"),
        F.col(SALES.key).cast("string").alias("natural_key"),
        *_null_validity_columns(),
    )
    return union_labelled("target", changes)


def diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return sales that differ between two denormalized fact tables, with their `change` type."""
    versions = F.struct(*VERSION_NAMES).alias("versions")
    before, after = F.col("before"), F.col("after")
    old_df, new_df = (
        facts_df.select(SALES.key, F.struct(LOAD, "net_amount", versions).alias(side))
        for facts_df, side in ((old_df, "before"), (new_df, "after"))
    )
    change_type = first_matching_label(
        {
            "removed": after.isNull(),
            "added": before.isNull(),
            "replaced": ~before[LOAD].eqNullSafe(after[LOAD]),
            "rekeyed": before["versions"] != after["versions"],
        }
    )
    comparison_cols = [
        side[name].alias(f"{prefix}_{name}")
        for name in (LOAD, "net_amount")
        for prefix, side in (("old", before), ("new", after))
    ]
    return (
        old_df.join(new_df, SALES.key, "full")
        .select(
            SALES.key, change_type.alias("change"), *comparison_cols, "after.versions.*"
        )
        .filter(F.col("change").isNotNull())
    )


def _diff_members(
    before_df: DataFrame, after_df: DataFrame, dimension: Dimension
) -> DataFrame:
    if dimension.keeps_history:
        change_type = "closed"
        values = F.struct(VALID_TO)
        validity_cols = [VALID_FROM, VALID_TO]
    else:
        change_type = "updated"
        values = F.struct(*dimension.attributes)
        validity_cols = _null_validity_columns()
    old_values = F.col("old")
    action = first_matching_label(
        {"inserted": old_values.isNull(), change_type: ~values.eqNullSafe(old_values)}
    )
    return (
        after_df.filter(is_known_member(dimension))
        .join(
            before_df.select(dimension.key, values.alias("old")), dimension.key, "left"
        )
        .select(
            action.alias("action"),
            F.col(dimension.natural_key).alias("natural_key"),
            *validity_cols,
        )
        .filter(F.col("action").isNotNull())
    )


def _null_validity_columns() -> list[Column]:
    return [F.lit(None).cast("date").alias(name) for name in (VALID_FROM, VALID_TO)]
