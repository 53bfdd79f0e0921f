"""Calendar attributes of a date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_YEAR_FIRST_MONTH = 4


def date_literal(value: date) -> Column:
    """Build a date literal. Plain `lit` fails on years before 1000, which data typos can produce."""
    return F.lit(value.isoformat()).cast("date")


def date_key(date_col: Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)


def fiscal_year(date_col: Column) -> Column:
    """Return the April-to-March fiscal year, identified by the calendar year in which it ends."""
    return F.year(date_col) + (F.month(date_col) >= FISCAL_YEAR_FIRST_MONTH).cast("int")


def year_month(date_col: Column) -> Column:
    """Format a date as YYYY-MM, independent of the session time zone."""
    return F.substring(date_col.cast("string"), 1, 7)


def month_index(date_col: Column) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def is_weekend(date_col: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5
