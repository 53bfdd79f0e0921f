"""Cast and deduplicate raw rows for staging, and record the outcome of every excluded row.

Master feeds keep the valid row with the lowest source row number per key and load. Sales keep the
valid row from the earliest load per numeric ID. Remaining ties are broken by the raw column
values, so results never depend on input order.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.forms import DMY
from tillhouse.functions.logic import with_pushdown_barrier
from tillhouse.functions.text import first_matching_label, is_blank, is_non_empty
from tillhouse.model.feeds import (
    CUSTOMERS,
    DELIVERED,
    LOAD,
    RETURN_STATUSES,
    SALES,
    Feed,
    BatchDate,
)
from tillhouse.model.tables import (
    DQ_FLAG,
    LAST_BATCH_DATE,
    STAGING_COLUMN_RENAMES,
    Table,
)
from tillhouse.operators.dedup import (
    FIRST_VALUE,
    IS_FIRST,
    keep_first,
    flag_first_per_key,
)
from tillhouse.operators.gate import REJECT_REASON
from tillhouse.operators.key_filter import build_key_bitmap, split_by_bitmap
from tillhouse.operators.skew import is_small, lookup_join
from tillhouse.plans.validation import feed_gate, is_initial
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.feeds import is_in_loads

OUTCOME = "outcome"
STAGED = "staged"
ALREADY_LOADED = "already_loaded"

# Reject reasons for duplicate keys.
DUPLICATE_KEY = "duplicate_key_in_batch"
DUPLICATE_CUSTOMER = "duplicate_customer_id"
DUPLICATE_CUSTOMER_IN_BATCH = "duplicate_customer_id_in_batch"
DUPLICATE_REASONS = (DUPLICATE_KEY, DUPLICATE_CUSTOMER, DUPLICATE_CUSTOMER_IN_BATCH)

CONSISTENT = "OK"
INCONSISTENT = "INCONSISTENT"

_KEY = "_key"


def is_return() -> Column:
    """Return whether a sale was returned or cancelled; null for a null status."""
    return F.col("order_status").isin(*RETURN_STATUSES)


@cache
def return_reason_flag() -> Column:
    """Flag deliveries with a return reason and returns without one as `INCONSISTENT`, else `OK`."""
    reason = F.col("return_reason")
    has_unexpected_reason = (F.col("order_status") == DELIVERED) & is_non_empty(reason)
    return F.when(
        has_unexpected_reason | (is_return() & is_blank(reason)), INCONSISTENT
    ).otherwise(CONSISTENT)


def staged_value(feed: Feed, name: str) -> Column:
    """Cast and cleanse a raw column for staging. Assumes the row is valid."""
    raw_value = F.col(name)
    if typed_column := feed.typed_column(name):
        return typed_column.form.convert(raw_value, typed_column.data_type)
    if name == "phone":
        return F.replace(raw_value, F.lit("-"))
    if name == "gdpr_opt_out":
        return F.when(raw_value.isin("Y", "N"), raw_value == "Y")
    return raw_value


def typed_key(feed: Feed) -> Column:
    """Return the comparison key of any raw row, valid or not; null if it cannot be parsed."""
    typed_column = feed.typed_column(feed.key)
    return (
        typed_column.form.read(F.col(feed.key), typed_column.data_type)
        if typed_column
        else F.col(feed.key)
    )


def duplicate_reason(feed: Feed) -> Column:
    """Return the reject reason for a valid row dropped as a duplicate within its load."""
    if feed is CUSTOMERS:
        return F.when(is_initial(), DUPLICATE_CUSTOMER).otherwise(
            DUPLICATE_CUSTOMER_IN_BATCH
        )
    return F.lit(DUPLICATE_KEY)


def cast_to_staging_schema(valid: DataFrame, feed: Feed) -> DataFrame:
    """Cast and cleanse valid raw rows to the feed's staging schema, keeping the load column."""
    return valid.select(*_build_staging_columns(feed))


def get_valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return all valid rows, including duplicates, cast to the staging schema."""
    return cast_to_staging_schema(feed_gate(feed).accept(raw), feed)


def kept_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid, deduplicated rows of all loads in `raw`, cast to the staging schema."""
    valid = feed_gate(feed).accept(raw).withColumn(_KEY, staged_value(feed, feed.key))
    return cast_to_staging_schema(
        keep_first(valid, _get_dedup_keys(feed), _get_dedup_order(feed)), feed
    )


def get_latest_master_records(
    deduped: DataFrame, feed: Feed, load_sizes: Mapping[BatchDate, int] | None = None
) -> DataFrame:
    """Return the latest deduplicated master record for each entity.

    Entities are unique within a load. When `load_sizes` is given for all loads, entities that
    appear only in the largest load can therefore bypass the shuffle.
    """
    if load_sizes and len(load_sizes) == 1:
        return deduped
    if not load_sizes or is_small(deduped):
        return keep_first(deduped, [feed.key], [F.desc_nulls_last(LOAD)])
    other_loads = deduped.filter(
        ~is_in_loads([max(load_sizes, key=load_sizes.get)]).eqNullSafe(True)
    )
    candidates, unique_rows = split_by_bitmap(
        deduped, [feed.key], build_key_bitmap(other_loads.select(feed.key))
    )
    return unique_rows.unionByName(get_latest_master_records(candidates, feed))


def filter_superseded_rows(
    deduped: DataFrame, staged: DataFrame, feed: Feed
) -> DataFrame:
    """Drop deduplicated master rows whose entity was already staged from a newer load."""
    staged_keys = staged.select(F.col(feed.key).alias(_KEY), LAST_BATCH_DATE).dropna()
    is_older = is_initial() | (F.col(LOAD) < F.col(LAST_BATCH_DATE))
    return deduped.join(
        staged_keys, (F.col(feed.key) == F.col(_KEY)) & is_older, "left_anti"
    )


def pad_day_first_dates(raw: DataFrame, feed: Feed) -> DataFrame:
    """Zero-pad day-first dates such as `7-4-1986` in raw rows so that they can be parsed."""
    single_digit_pattern = r"(?<!\d)(?=\d-)"
    date_columns = (column.name for column in feed.typed if column.form is DMY)
    return raw.withColumns(
        {
            name: F.regexp_replace(name, single_digit_pattern, "0")
            for name in date_columns
        }
    )


def screen(
    raw: DataFrame, feed: Feed, scratch: Scratch, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Tag every raw row with its `outcome`: `staged`, `already_loaded` or a reject reason.

    A valid sale is already loaded if its ID appears in an earlier load in `raw` or in
    `existing_keys`. The first write wins, so such a row is neither staged nor rejected.
    """
    candidates, unique_rows = split_duplicate_candidates(
        raw, feed, scratch, existing_keys
    )
    classified = _classify_duplicate_candidates(
        candidates, feed, scratch, existing_keys
    )
    if unique_rows is None:
        return classified
    outcome = F.coalesce(REJECT_REASON, F.lit(STAGED)).alias(OUTCOME)
    return (
        feed_gate(feed)
        .tag(unique_rows)
        .select(*feed.columns, LOAD, outcome)
        .unionByName(classified)
    )


def split_duplicate_candidates(
    raw: DataFrame, feed: Feed, scratch: Scratch, existing_keys: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split raw rows into duplicate candidates and unique rows, which need no shuffle.

    A candidate's key may be duplicated or in `existing_keys`. Only keys are shuffled to make the
    split. For a small input, every row is treated as a candidate.
    """
    if is_small(raw):
        return raw, None
    keyed_rows = raw.withColumn(_KEY, typed_key(feed))
    keys = _get_dedup_keys(feed)
    candidate_keys = (
        keyed_rows.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    if existing_keys is not None:
        candidate_keys = candidate_keys.union(existing_keys)
    candidates, unique_rows = split_by_bitmap(
        keyed_rows, keys, scratch.save(build_key_bitmap(candidate_keys))
    )
    return scratch.save(candidates.drop(_KEY)), unique_rows.drop(_KEY)


def is_rejected() -> Column:
    """Return whether a classified row should be quarantined."""
    return ~F.col(OUTCOME).isin(STAGED, ALREADY_LOADED)


def staged_rows(classified: DataFrame, feed: Feed) -> DataFrame:
    """Return rows with the `staged` outcome, cast to the staging schema."""
    return cast_to_staging_schema(classified.filter(F.col(OUTCOME) == STAGED), feed)


def cast_and_preserve_raw(
    classified: DataFrame, feed: Feed, raw_column: str
) -> DataFrame:
    """Cast all classified rows, preserving the raw record in `raw_column` for those not staged."""
    raw_record = F.when(F.col(OUTCOME) != STAGED, F.struct("*"))
    return classified.select(
        *_build_staging_columns(feed), raw_record.alias(raw_column)
    )


def get_rejected_rows(classified: DataFrame, reject_table: Table) -> DataFrame:
    """Return rejected rows with columns renamed to match the reject table.

    If the table has a `<column>_raw` column, the value moves there and `<column>` is set to null.
    """
    raw_renames = {
        name.removesuffix("_raw"): name
        for name in reject_table.columns
        if name.endswith("_raw")
    }
    return (
        classified.filter(is_rejected())
        .withColumnsRenamed({OUTCOME: REJECT_REASON, **raw_renames})
        .withColumns(dict.fromkeys(raw_renames, F.lit(None)))
    )


def _classify_duplicate_candidates(
    raw: DataFrame, feed: Feed, scratch: Scratch, existing_keys: DataFrame | None
) -> DataFrame:
    keyed_rows = feed_gate(feed).tag(raw).withColumn(_KEY, typed_key(feed))
    valid_first_order = [F.col(REJECT_REASON).isNotNull(), *_get_dedup_order(feed)]
    flagged = flag_first_per_key(
        keyed_rows, _get_dedup_keys(feed), valid_first_order, LOAD, scratch
    )

    is_already_loaded = ~F.col(LOAD).eqNullSafe(F.col(FIRST_VALUE))
    if existing_keys is not None:
        existing_keys = existing_keys.toDF(_KEY).withColumn("_known", F.lit(True))
        flagged = lookup_join(flagged, existing_keys, [_KEY], skew_like=keyed_rows)
        is_already_loaded |= F.col("_known")

    dedup_outcome = first_matching_label(
        {ALREADY_LOADED: is_already_loaded, STAGED: F.col(IS_FIRST)}
    )
    outcome = F.coalesce(REJECT_REASON, dedup_outcome.otherwise(duplicate_reason(feed)))
    return flagged.withColumn(OUTCOME, outcome).selectExpr(*feed.columns, LOAD, OUTCOME)


def _get_dedup_keys(feed: Feed) -> list[str]:
    return [_KEY] if feed is SALES else [_KEY, LOAD]


@cache
def _get_dedup_order(feed: Feed) -> tuple[Column, ...]:
    """Return the sort order that determines which valid row is kept for each key."""
    order = [F.asc_nulls_first(LOAD)] if feed is SALES else []
    if feed.sequence:
        order.append(staged_value(feed, feed.sequence).asc_nulls_last())
    return (*order, *map(F.asc_nulls_last, feed.columns))


@cache
def _build_staging_columns(feed: Feed) -> tuple[Column, ...]:
    exprs = {
        STAGING_COLUMN_RENAMES.get(name, name): staged_value(feed, name)
        for name in feed.columns
    }
    if feed is SALES:
        exprs["transaction_ts"] = with_pushdown_barrier(exprs["transaction_ts"])
        exprs[DQ_FLAG] = return_reason_flag()
    return (*(expr.alias(name) for name, expr in exprs.items()), F.col(LOAD))
