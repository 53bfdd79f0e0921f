"""Reports that reconcile rows between layers and explain discrepancies."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.money import percent, total
from tillhouse.functions.text import first_matching_label, is_blank, is_non_empty
from tillhouse.model.dimensions import DIMENSIONS, Dimension
from tillhouse.model.feeds import LOAD, SALES, Feed
from tillhouse.model.tables import DQ_FLAG
from tillhouse.operators.constraints import (
    count_foreign_key_violations,
    count_primary_key_violations,
)
from tillhouse.operators.frames import explode_labelled_rows, sum_by_key, union_labelled
from tillhouse.operators.gate import REJECT_REASON
from tillhouse.operators.profiling import COLUMN_NAME
from tillhouse.operators.key_filter import build_key_bitmap, split_by_bitmap
from tillhouse.operators.scd import IS_CURRENT, VALID_FROM, VALID_TO
from tillhouse.operators.skew import lookup_join
from tillhouse.plans import staging
from tillhouse.plans.calendar import SALE_DATE, in_calendar, with_sale_date
from tillhouse.plans.dimensions import is_known_member
from tillhouse.plans.facts import Members, is_unknown
from tillhouse.plans.validation import feed_gate, is_initial
from tillhouse.sources.feeds import RawFeeds


def count_expected_outcomes(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the expected row count `n` per load and staging `outcome`; some counts may be 0.

    The counts do not depend on which duplicate is retained, so only keys are shuffled.
    """
    reason = F.col(REJECT_REASON)
    row_count = F.col("count")
    is_new = F.col("is_new")
    key = F.when(reason.isNull(), staging.staged_value(feed, feed.key)).alias("key")
    key_counts = feed_gate(feed).tag(raw).groupBy(key, LOAD, reason).count()
    has_staged_row = reason.isNull()
    if feed is SALES:
        # There is now one row per key and load, and a sales ID is staged only by its first load.
        has_staged_row &= (
            F.row_number().over(Window.partitionBy("key").orderBy(LOAD)) == 1
        )

    # Split each group's count into the staged row, if any, and the excluded rows.
    staged_count = is_new.cast("bigint")
    duplicate_outcome = F.when(is_new, staging.duplicate_reason(feed)).otherwise(
        staging.ALREADY_LOADED
    )
    staged = (F.lit(staging.STAGED), staged_count)
    excluded = (F.coalesce(reason, duplicate_outcome), row_count - staged_count)
    outcome_counts = F.stack(F.lit(2), *staged, *excluded).alias(staging.OUTCOME, "n")
    outcomes = key_counts.withColumn("is_new", has_staged_row).select(
        LOAD, outcome_counts
    )
    return outcomes.groupBy(LOAD, staging.OUTCOME).agg(F.sum("n").alias("n"))


def count_rejects(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected row count `n` per load and reject reason."""
    rejected = count_expected_outcomes(raw, feed).filter(
        staging.is_rejected() & (F.col("n") > 0)
    )
    return rejected.withColumnRenamed(staging.OUTCOME, REJECT_REASON)


def reconcile_row_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Split each load's raw row count into staged, invalid, duplicate and already loaded rows."""
    outcome = F.col(staging.OUTCOME)
    row_count = F.col("n")
    is_duplicate = outcome.isin(*staging.DUPLICATE_REASONS)
    return (
        count_expected_outcomes(raw, feed)
        .groupBy(LOAD)
        .agg(
            F.sum(row_count).alias("raw_rows"),
            _sum_if(outcome == staging.STAGED, row_count).alias("staged_rows"),
            _sum_if(staging.is_rejected() & ~is_duplicate, row_count).alias(
                "invalid_rows"
            ),
            _sum_if(is_duplicate, row_count).alias("duplicate_rows"),
            _sum_if(outcome == staging.ALREADY_LOADED, row_count).alias(
                "already_loaded_rows"
            ),
            percent(_sum_if(staging.is_rejected(), row_count), F.sum(row_count)).alias(
                "reject_pct"
            ),
        )
    )


def count_staging_outcomes(staged: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count stored rows and inconsistent sales by `outcome` (`staged` or a reject reason)."""
    dq_flag = F.col(DQ_FLAG) if DQ_FLAG in staged.columns else F.lit(staging.CONSISTENT)
    outcomes = staged.select(F.lit(staging.STAGED), dq_flag).union(
        rejects.select(REJECT_REASON, F.lit(staging.CONSISTENT))
    )
    return (
        outcomes.toDF(staging.OUTCOME, DQ_FLAG)
        .groupBy(staging.OUTCOME)
        .agg(
            F.count("*").alias("n"),
            F.count_if(_is_inconsistent()).alias("inconsistent_rows"),
        )
    )


def resent_sales_conflicts(raw: DataFrame) -> DataFrame:
    """Find valid resent sales that differ from the staged row. Staging silently ignores them."""
    compare_columns = [name for name in SALES.columns if name != SALES.key]
    first = F.col("first")
    staged = staging.kept_rows(raw, SALES).select(
        SALES.key, F.struct(LOAD, *compare_columns).alias("first")
    )
    resent = lookup_join(
        staging.get_valid_rows(raw.filter(~is_initial()), SALES),
        staged,
        [SALES.key],
        "inner",
        condition=~F.col(LOAD).eqNullSafe(first[LOAD]),
        skew_like=raw,
    )
    changed_columns = (
        F.when(~F.col(name).eqNullSafe(first[name]), name) for name in compare_columns
    )
    return resent.select(
        SALES.key,
        LOAD,
        first[LOAD].alias("first_batch_date"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        first["order_status"].alias("staged_status"),
        F.col("order_status").alias("resent_status"),
        (F.col("net_amount") - first["net_amount"]).alias("net_difference"),
    ).filter(F.col("changed_columns") != "")


def fact_reconciliation(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare independently computed staging and fact row counts and net totals for each load."""
    in_calendar_count = F.count_if(in_calendar(F.col(SALE_DATE)))
    staging_totals = (
        with_sale_date(staged)
        .groupBy(LOAD)
        .agg(
            F.count("*").alias("staged_rows"),
            (F.count("*") - in_calendar_count).alias("outside_calendar"),
            total("net_amount").alias("staging_total"),
        )
    )
    unknown_checks = {
        f"unknown_{dim.name}s": is_unknown(facts, dim) for dim in DIMENSIONS
    }
    dq_checks = {
        "ok_rows": ~_is_inconsistent(),
        "inconsistent_rows": _is_inconsistent(),
    }
    fact_totals = facts.groupBy(LOAD).agg(
        F.count("*").alias("fact_rows"),
        total("net_amount").alias("fact_total"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in (unknown_checks | dq_checks).items()
        ),
    )
    metric_columns = [
        "staged_rows",
        "fact_rows",
        "outside_calendar",
        "staging_total",
        "fact_total",
    ]
    return sum_by_key([staging_totals, fact_totals], LOAD).select(
        LOAD, *metric_columns, *unknown_checks, *dq_checks
    )


def check_dimension_integrity(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row with a dimension's size and its SCD violation counts.

    Violations are keys with multiple current rows and versions with an empty validity range.
    """
    is_current, is_empty = F.lit(True), F.lit(False)
    if dimension.keeps_history:
        is_current = F.col(IS_CURRENT)
        is_empty = F.col(VALID_TO) < F.col(VALID_FROM)
    entity_counts = members.groupBy(dimension.natural_key).agg(
        F.count("*").alias("rows"),
        F.count_if(is_current).alias("current"),
        F.count_if(is_empty).alias("empty"),
    )
    return entity_counts.agg(
        F.sum("rows").alias("total_rows"),
        F.count("*").alias("entities"),
        F.sum("current").alias("current_rows"),
        F.count_if(F.col("current") > 1).alias("multi_current_keys"),
        F.sum("empty").alias("empty_versions"),
    ).fillna(0)


def count_constraint_violations(
    feed_tables: Mapping[Feed, DataFrame],
    sales: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Count `violations` per `rule` for the feeds' primary keys and the foreign keys of `sales`.

    `parents` maps each foreign key column to its table. Its two rules are named after the first
    word of the column: `store_id` and `store_key` both give `store_not_null` and `store_fk`.
    """
    pk_violations = {
        f"{feed.entity}_pk": count_primary_key_violations(df, feed.key)
        for feed, df in feed_tables.items()
    }
    entity = F.substring_index(COLUMN_NAME, "_", 1)
    fk_violations = count_foreign_key_violations(sales, parents).select(
        F.stack(
            F.lit(2),
            F.concat(entity, F.lit("_not_null")),
            "null_rows",
            F.concat(entity, F.lit("_fk")),
            "unmatched_rows",
        )
    )
    return union_labelled("rule", pk_violations).union(fk_violations)


def count_raw_constraint_violations(feeds: RawFeeds, calendar: DataFrame) -> DataFrame:
    """Count constraint violations in valid raw rows, before deduplication and key lookup."""
    valid = {feed: staging.get_valid_rows(raw, feed) for feed, raw in feeds.items()}
    sales = with_sale_date(valid[SALES]).withColumn(
        "date_key", date_key(F.col(SALE_DATE))
    )
    parents = {dim.natural_key: valid[dim.feed] for dim in DIMENSIONS}
    return count_constraint_violations(valid, sales, {"date_key": calendar, **parents})


def unknown_member_causes(facts: DataFrame, masters: RawFeeds) -> DataFrame:
    """Report why facts map to an unknown member, with line counts and revenue per cause.

    The facts must still include the natural keys from the source sales.
    """
    key = F.col("natural_key")
    dimension_refs = {
        dim.name: {
            "natural_key": F.col(dim.natural_key),
            "unknown": is_unknown(facts, dim),
        }
        for dim in DIMENSIONS
    }
    unmatched = (
        facts.select(
            LOAD, "net_amount", explode_labelled_rows("dimension", dimension_refs)
        )
        .filter("unknown")
        .groupBy("dimension", key, LOAD)
        .agg(F.count("*").alias("num_lines"), total("net_amount").alias("net_amount"))
    )
    arrivals = union_labelled(
        "dimension",
        {
            dim.name: _summarize_key_arrivals(masters[dim.feed], dim.feed)
            for dim in DIMENSIONS
        },
    )
    first_valid_day = F.col("first_valid_day")
    cause = first_matching_label(
        {
            "blank_reference": is_blank(key),
            "never_delivered": F.col("deliveries").isNull(),
            "master_rejected": first_valid_day.isNull(),
            "master_arrived_later": first_valid_day > _load_ordinal(),
        }
    ).otherwise("before_first_version")
    return (
        unmatched.join(arrivals, ["dimension", "natural_key"], "left")
        .groupBy("dimension", cause.alias("cause"))
        .agg(
            F.sum("num_lines").alias("num_lines"),
            total("net_amount").alias("net_amount"),
            F.count_distinct(F.when(is_non_empty(key), key)).alias("distinct_keys"),
        )
    )


def find_key_changes(
    existing: DataFrame, rebuilt: DataFrame, members: Members
) -> DataFrame:
    """Return one row per sale and dimension whose surrogate key differs between two fact builds."""
    keys = [dim.key for dim in members]
    old_keys = F.col("old")
    joined = rebuilt.join(
        existing.select(SALES.key, F.struct(*keys).alias("old")), SALES.key
    )
    key_pairs = {
        dim.name: {"old_key": old_keys[dim.key], "new_key": F.col(dim.key)}
        for dim in members
    }
    changes = joined.select(
        SALES.key, "net_amount", explode_labelled_rows("dimension", key_pairs)
    )
    return changes.filter(F.col("old_key") != F.col("new_key"))


def apply_key_changes(
    facts: DataFrame, changes: DataFrame, members: Members
) -> DataFrame:
    """Return all facts with the stored output of `find_key_changes` applied.

    Almost all unaffected facts bypass the shuffle.
    """
    new_keys = [
        F.max(F.when(F.col("dimension") == dim.name, F.col("new_key"))).alias(dim.key)
        for dim in members
    ]
    changes_by_sale = changes.groupBy(SALES.key).agg(F.struct(*new_keys).alias("new"))
    candidates, unaffected = split_by_bitmap(
        facts, [SALES.key], build_key_bitmap(changes.select(SALES.key))
    )
    updated_keys = {
        dim.key: F.coalesce(F.col("new")[dim.key], dim.key) for dim in members
    }
    rekeyed = (
        candidates.join(changes_by_sale, SALES.key, "left")
        .withColumns(updated_keys)
        .drop("new")
    )
    return unaffected.unionByName(rekeyed)


def describe_key_changes(changes: DataFrame, members: Members) -> DataFrame:
    """Describe the stored output of `find_key_changes` with natural keys and version start dates.

    Each change is either `resolved` from the unknown member or `moved` to another version.
    """
    valid_from = {
        dim: F.col(VALID_FROM) if dim.keeps_history else F.lit(None).cast("date")
        for dim in members
    }
    versions = union_labelled(
        "dimension",
        {
            dim.name: df.filter(is_known_member(dim))
            .select(dim.key, valid_from[dim], dim.natural_key)
            .toDF("new_key", "new_valid_from", "natural_key")
            for dim, df in members.items()
        },
    )
    old_versions = versions.toDF("dimension", "old_key", "old_valid_from", "old_member")
    enriched = lookup_join(changes, versions, ["dimension", "new_key"])
    enriched = lookup_join(
        enriched, old_versions, ["dimension", "old_key"], skew_like=changes
    )
    return enriched.select(
        SALES.key,
        "dimension",
        "natural_key",
        F.when(F.col("old_member").isNull(), "resolved")
        .otherwise("moved")
        .alias("change"),
        "old_valid_from",
        "new_valid_from",
        "net_amount",
    )


def _summarize_key_arrivals(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the row count and first valid load for each raw key in a master feed."""
    return raw.groupBy(F.col(feed.key).alias("natural_key")).agg(
        F.count("*").alias("deliveries"),
        F.min(F.when(feed_gate(feed).passes, _load_ordinal())).alias("first_valid_day"),
    )


def _load_ordinal() -> Column:
    """Return the load date as a non-null integer that sorts the initial extract first."""
    return F.coalesce(F.unix_date(LOAD), F.lit(-(2**31)))


def _is_inconsistent() -> Column:
    return F.col(DQ_FLAG) == staging.INCONSISTENT


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
