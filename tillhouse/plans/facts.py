"""Look up the customer, product and store of each sale and build fact rows.

A lookup never drops or duplicates a sale: an entity's versions do not overlap, and unmatched
sales map to the unknown member.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.model.dimensions import (
    CUSTOMER,
    PRODUCT,
    STORE,
    UNKNOWN_ID,
    UNKNOWN_KEY,
    Dimension,
)
from tillhouse.model.feeds import LOAD
from tillhouse.model.tables import FACT_LABELS
from tillhouse.operators.codebook import Codebook, build_codebook
from tillhouse.operators.scd import VALID_FROM, VALID_TO
from tillhouse.operators.skew import (
    JoinKeyDistribution,
    is_small,
    lookup_join,
    hint_hash_join,
)
from tillhouse.plans.calendar import SALE_DATE
from tillhouse.plans.dimensions import is_known_member
from tillhouse.runtime.sizes import fits_broadcast

Members = Mapping[Dimension, DataFrame]
# The columns to select from each dimension, as {output name: source column}.
MemberColumns = Mapping[Dimension, Mapping[str, str]]

# Columns that identify a fact's dimension member or version without its surrogate key.
VERSION_COLUMNS: MemberColumns = {
    CUSTOMER: {"customer_id": "customer_id", "customer_valid_from": VALID_FROM},
    PRODUCT: {"product_code": "product_code", "product_valid_from": VALID_FROM},
    STORE: {"store_id": "store_id"},
}
VERSION_NAMES = tuple(name for columns in VERSION_COLUMNS.values() for name in columns)

_SINCE = "_member_since"


def lookup_dimension(
    lines: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    columns: Sequence[Column | str],
    *,
    how: str = "left",
    known_by: Column | None = None,
    skew_like: DataFrame | JoinKeyDistribution | None = None,
) -> DataFrame:
    """Add `columns` from the member or version valid on the sale date; null if unmatched.

    With `known_by`, each line joins to the dimension as of the end of that load: later members
    are excluded, and versions closed by a later load are treated as open. A single join can then
    resolve keys for many loads exactly as if they had been applied sequentially.
    """
    validity_cols = [VALID_FROM, VALID_TO] if dimension.keeps_history else []
    lookup_df = members.filter(is_known_member(dimension)).select(
        dimension.natural_key, F.col(LOAD).alias(_SINCE), *validity_cols, *columns
    )
    lookup_df = hint_hash_join(lookup_df)
    condition = _version_match_condition(dimension, known_by)
    joined_df = lookup_join(
        lines,
        lookup_df,
        [dimension.natural_key],
        how,
        condition=condition,
        skew_like=skew_like,
    )
    return joined_df.drop(_SINCE, *validity_cols)


def resolve_keys(
    lines: DataFrame,
    members: Members,
    *,
    known_by: Column | None = None,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Convert sales lines to facts by adding the date key and each dimension's surrogate key."""
    facts, sale_date = lines, F.col(SALE_DATE)
    distribution = _natural_key_distribution(
        lines if skew_like is None else skew_like, members
    )
    for dimension, rows in members.items():
        key = dimension.key
        facts = lookup_dimension(
            facts, rows, dimension, [key], known_by=known_by, skew_like=distribution
        )
        facts = facts.withColumn(key, F.coalesce(key, _unknown_key(rows, dimension)))
    return facts.withColumns(
        {"date_key": date_key(sale_date), "sale_year": F.year(sale_date)}
    )


def build_label_codebook(stored_df: DataFrame, members: Members) -> Codebook:
    """Build a codebook for the labels of stored sales or facts; empty unless lookups may shuffle."""
    if is_small(stored_df) or all(map(fits_broadcast, members.values())):
        return Codebook()
    return build_codebook(stored_df, FACT_LABELS)


def is_unknown(facts: DataFrame, dimension: Dimension) -> Column:
    """Return whether a fact references the dimension's unknown member."""
    return F.col(dimension.key) == _unknown_key(facts, dimension)


def join_dimensions(
    facts: DataFrame,
    members: Members,
    columns: MemberColumns,
    *,
    code_labels: bool = False,
) -> DataFrame:
    """Join stored facts to their dimensions on surrogate keys, adding the requested columns.

    `code_labels` dictionary-encodes the fact labels, reducing shuffle size for callers that keep
    all of them.
    """
    codebook = build_label_codebook(facts, members) if code_labels else Codebook()
    joined_df = codebook.encode(facts)
    distribution = JoinKeyDistribution(facts, [dim.key for dim in columns])
    for dimension, aliases in columns.items():
        lookup_df = hint_hash_join(
            members[dimension].select(dimension.key, *_alias_columns(aliases))
        )
        joined_df = lookup_join(
            joined_df, lookup_df, [dimension.key], "inner", skew_like=distribution
        )
    return codebook.decode(joined_df)


def enrich(
    lines: DataFrame,
    members: Members,
    columns: MemberColumns,
    *,
    known_by: Column | None = None,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Add dimension columns to sales lines, with one join per dimension and no surrogate keys.

    Unmatched lines get the unknown member's id and name, and null attributes.
    """
    distribution = _natural_key_distribution(
        lines if skew_like is None else skew_like, columns
    )
    for dimension, aliases in columns.items():
        lookup_cols = [F.lit(True).alias("_found"), *_alias_columns(aliases)]
        lines = lookup_dimension(
            lines,
            members[dimension],
            dimension,
            lookup_cols,
            known_by=known_by,
            skew_like=distribution,
        )
        fallbacks = {dimension.natural_key: UNKNOWN_ID}
        if dimension.label in aliases:
            fallbacks[dimension.label] = dimension.unknown_label
        is_matched = F.col("_found")
        resolved_cols = {
            name: F.when(is_matched, F.col(name)).otherwise(fallback)
            for name, fallback in fallbacks.items()
        }
        lines = lines.withColumns(resolved_cols).drop("_found")
    return lines


def _natural_key_distribution(
    rows: DataFrame, dimensions: Iterable[Dimension]
) -> JoinKeyDistribution:
    return JoinKeyDistribution(
        rows, [dimension.natural_key for dimension in dimensions]
    )


def _alias_columns(columns: Mapping[str, str]) -> list[Column]:
    return [F.col(source).alias(name) for name, source in columns.items()]


def _unknown_key(rows: DataFrame, dimension: Dimension) -> Column:
    return F.lit(UNKNOWN_KEY).cast(rows.schema[dimension.key].dataType)


def _version_match_condition(dimension: Dimension, known_by: Column | None) -> Column:
    sale_date = F.col(SALE_DATE)
    member_load = F.col(_SINCE)
    is_visible = (
        F.lit(True)
        if known_by is None
        else member_load.isNull() | (member_load <= known_by)
    )
    if not dimension.keeps_history:
        return is_visible
    is_open = sale_date <= F.col(VALID_TO)
    if known_by is not None:
        # The load that closed a version is dated one day after the version's end date.
        is_open |= known_by.isNull() | (known_by <= F.col(VALID_TO))
    return is_visible & (F.col(VALID_FROM) <= sale_date) & is_open
