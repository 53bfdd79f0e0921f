"""Exact decimal arithmetic for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
PERCENT_TYPE = "decimal(5,2)"


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount column, returning zero if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column, data_type: str) -> Column:
    """Divide to two decimals, rounding half away from zero; null unless `denominator` is positive.

    Decimal division and `avg` already round their result, and double rounding can be off by a cent.
    Integer division in hundredths is exact.
    """
    hundredths = F.call_function(
        "div", F.abs(numerator) * 200 + denominator, denominator * 2
    )
    signed = hundredths * F.when(numerator < 0, -1).otherwise(1)
    return F.when(denominator > 0, signed.cast("decimal(20,0)") / 100).cast(data_type)


def percent(part: Column, whole: Column, data_type: str = PERCENT_TYPE) -> Column:
    """Return `part` as a percentage of `whole`, with the same rounding as `ratio`."""
    return ratio(part * 100, whole, data_type)
