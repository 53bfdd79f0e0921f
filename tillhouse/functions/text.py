"""String predicates and transformations. Predicates are case-sensitive and do not trim input."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "REDACTED"


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty. The result is never null."""
    return text.isNull() | (text == "")


def matches(text: Column, pattern: str) -> Column:
    """Return whether the full text, including any trailing newline, matches; null for null input."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Build a `when` chain returning the first matching label. Callers may append `otherwise`."""
    (label, condition), *remaining_cases = cases.items()
    chain = F.when(condition, label)
    for label, condition in remaining_cases:
        chain = chain.when(condition, label)
    return chain


def redact(text: Column, should_redact: Column) -> Column:
    """Mask the text, even if null, where `should_redact` is true. A null flag counts as false."""
    return F.when(should_redact, REDACTED).otherwise(text)
