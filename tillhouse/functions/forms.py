"""Text formats for validating and parsing typed values in the feeds.

A string *matches* a format if it matches its regex, and *parses* if it also casts to the target
type: `2024-02-30` matches the ISO format but does not parse. These expressions never raise on
invalid input, regardless of the session's ANSI setting.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches


@dataclass(frozen=True)
class TextFormat:
    """A regex and an optional rewrite that normalizes matching text for casting or returns null."""

    pattern: str
    rewrite: Callable[[Column], Column] | None = None

    def holds(self, text: Column) -> Column:
        """Return whether the text matches this format, or null for null input."""
        return matches(text, self.pattern)

    def convert(self, text: Column, data_type: str) -> Column:
        """Cast text already known to match this format, returning null if the cast fails."""
        return (self.rewrite(text) if self.rewrite else text).try_cast(data_type)

    def read(self, text: Column, data_type: str) -> Column:
        """Parse text, returning null if it does not match this format or the cast fails."""
        return F.when(self.holds(text), self.convert(text, data_type))


def _reject_year_zero(text: Column) -> Column:
    """Return null for year 0000, which Spark accepts but is not a valid calendar year."""
    return F.when(text >= "0001", text)


def _dmy_to_iso(text: Column) -> Column:
    day = F.substring(text, 1, 2)
    month = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    return F.when(year >= "0001", F.concat_ws("-", year, month, day))


def _strip_timezone(text: Column) -> Column:
    """Strip a time zone suffix. The only other suffix allowed is fractional seconds."""
    without_zone = F.regexp_extract(
        text, r"\A(.{19}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?\z", 1
    )
    return F.when(
        text >= "0001", F.when(F.octet_length(text) == 19, text).otherwise(without_zone)
    )


# Number, date and timestamp formats used by the source systems.
UINT = TextFormat(r"\d+")
SINT = TextFormat(r"-?\d+")
UDEC = TextFormat(r"\d+(\.\d+)?")
SDEC = TextFormat(r"-?\d+(\.\d+)?")
ISO = TextFormat(r"\d{4}-\d{2}-\d{2}", _reject_year_zero)
DMY = TextFormat(r"\d{2}-\d{2}-\d{4}", _dmy_to_iso)
TIMESTAMP = TextFormat(
    r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?s:.*)", _strip_timezone
)

SIGNED_FORMATS = {UINT: SINT, UDEC: SDEC}


def to_comparable_number(text: Column) -> Column:
    """Convert decimal text of any length to a proxy value for exact comparison with integers.

    Any nonzero fraction becomes 0.5, so `50.000...01` stays above 50 where a cast would lose
    precision. Returns null unless the text is a decimal number.
    """
    integer_part = F.regexp_extract(text, r"\d+", 0).try_cast("double")
    magnitude = integer_part + F.when(text.rlike(r"\.0*+[1-9]"), 0.5).otherwise(0.0)
    return F.when(
        SDEC.holds(text), magnitude * F.when(text.startswith("-"), -1).otherwise(1)
    )
