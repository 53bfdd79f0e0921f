"""Validation rules and reject reasons for raw rows.

A row is valid if its key is neither blank nor `UNKNOWN` and every typed column can be parsed.
Columns marked as lenient have relaxed rules in the initial extract.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.forms import SIGNED_FORMATS
from tillhouse.functions.logic import all_of, any_of
from tillhouse.functions.text import first_matching_label, is_blank, is_non_empty
from tillhouse.model.dimensions import UNKNOWN_ID
from tillhouse.model.feeds import (
    CUSTOMERS,
    LOAD,
    PRODUCTS,
    SALES,
    STORES,
    Feed,
    TypedColumn,
)
from tillhouse.operators.gate import ValidationRule

# Reject reasons for malformed values. Daily batches have one per feed; the initial extract has a
# dedicated reason only for the tax and net amounts of sales.
MALFORMED_IN_BATCH = {
    STORES: "invalid_date_or_coordinates",
    PRODUCTS: "invalid_numeric_or_date",
    CUSTOMERS: "invalid_date_or_sk",
    SALES: "invalid_numeric_or_date_field",
}
MALFORMED_INITIAL_AMOUNT = "invalid_tax_or_net_amount"
MISSING_VALUE = "missing_required_value"
UNCASTABLE_VALUE = "uncastable_value"
RESERVED_KEY = "reserved_key"

BLANK = "blank"
MALFORMED = "malformed"
UNREADABLE = "unreadable"


def is_initial() -> Column:
    """Return whether a row belongs to the initial extract."""
    return F.col(LOAD).isNull()


@cache
def defect(column: TypedColumn) -> Column:
    """Classify a value as `blank`, `malformed` or `unreadable`; null if it parses.

    The same strict rules apply to every load, including the initial extract.
    """
    raw_value = F.col(column.name)
    return first_matching_label(
        {
            BLANK: is_blank(raw_value),
            MALFORMED: ~column.form.holds(raw_value),
            UNREADABLE: column.form.convert(raw_value, column.data_type).isNull(),
        }
    )


@cache
def feed_gate(feed: Feed) -> ValidationRule:
    """Build the validation rule for a feed's raw rows, covering initial and daily loads."""
    is_initial_load = is_initial()
    key = F.col(feed.key)
    typed_values_valid = all_of(_is_valid(column) for column in feed.typed)

    reasons = {
        MALFORMED_IN_BATCH[feed]: ~is_initial_load
        & any_of(map(_is_malformed, feed.typed))
    }
    if feed is SALES:
        amount_columns = map(feed.typed_column, ("tax_amount", "net_amount"))
        reasons[MALFORMED_INITIAL_AMOUNT] = is_initial_load & any_of(
            map(_is_malformed, amount_columns)
        )
    reasons[MISSING_VALUE] = is_blank(key) | any_of(map(_is_missing, feed.typed))

    if feed.typed_column(feed.key):
        return ValidationRule(typed_values_valid, reasons, UNCASTABLE_VALUE)
    reasons[RESERVED_KEY] = (key == UNKNOWN_ID) & typed_values_valid
    return ValidationRule(
        is_non_empty(key) & (key != UNKNOWN_ID) & typed_values_valid,
        reasons,
        UNCASTABLE_VALUE,
    )


def _is_valid(column: TypedColumn) -> Column:
    raw_value = F.col(column.name)
    if not column.lenient:
        return column.form.read(raw_value, column.data_type).isNotNull()
    is_initial_load = is_initial()
    is_parseable = (
        SIGNED_FORMATS.get(column.form, column.form)
        .read(raw_value, column.data_type)
        .isNotNull()
    )
    if column.form in SIGNED_FORMATS:
        is_parseable &= is_initial_load | ~raw_value.startswith("-")
    return is_parseable | (is_initial_load & is_blank(raw_value))


def _is_malformed(column: TypedColumn) -> Column:
    raw_value = F.col(column.name)
    return (raw_value != "") & ~column.form.holds(raw_value)


def _is_missing(column: TypedColumn) -> Column:
    is_blank_value = is_blank(F.col(column.name))
    return is_blank_value & ~is_initial() if column.lenient else is_blank_value
