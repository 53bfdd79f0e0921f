"""Column expressions for strict CSV parsing, used to validate files before loading.

Fields are comma-delimited. A field that starts with a double quote may contain commas, line breaks
and doubled quotes, and must close right before a comma or the end of the record. Elsewhere a quote
is a literal character. Spark's CSV reader silently repairs records that violate these rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches

_QUOTE = '"'
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'


def is_well_formed(record: Column) -> Column:
    """Return whether a record is valid UTF-8 and all its quoted fields are properly closed."""
    has_valid_quoting = ~record.contains(_QUOTE) | matches(
        record, rf"{_FIELD}(?:,{_FIELD})*+"
    )
    return F.is_valid_utf8(record) & has_valid_quoting


def ends_inside_quotes(line: Column, *, starts_inside: bool) -> Column:
    """Return whether a line ends inside a quoted field, continuing the record on the next line."""
    text = F.concat(F.lit(_QUOTE), line) if starts_inside else line
    has_open_quote = matches(text, rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}')
    return F.when(line.contains(_QUOTE), has_open_quote).otherwise(starts_inside)


def strip_carriage_return(line: Column) -> Column:
    """Strip a trailing carriage return. Operates on bytes so invalid UTF-8 stays detectable."""
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def strip_byte_order_mark(header: Column) -> Column:
    """Strip a leading byte order mark (BOM) from a header."""
    return F.when(header.startswith("\N{BOM}"), F.substr(header, F.lit(2))).otherwise(
        header
    )


def split_fields(record: Column) -> Column:
    """Split a well-formed record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit(_QUOTE)
        )
        return F.when(field.startswith(_QUOTE), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains(_QUOTE), F.transform(fields, unquote)).otherwise(
        plain_fields
    )


def field_count(record: Column) -> Column:
    """Return the number of fields in a record, or null if it is malformed."""
    return F.when(is_well_formed(record), F.size(split_fields(record)))


def get_field_value(fields: Column, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range."""
    return F.nullif(F.try_element_at(fields, F.lit(position)), F.lit(""))
