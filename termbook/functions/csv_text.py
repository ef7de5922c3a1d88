"""Parse CSV lines into fields and typed values.

Fields are comma-delimited. A field that starts with a double quote may contain commas, and quotes in it
are escaped by doubling. Backslash is not an escape character. Lines are split by regex because ``from_csv``
needs the column count up front and silently drops extra fields, which the loaders have to report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    try_to_date,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Accepted value formats.
INTEGER = r"-?[0-9]{1,18}"
NUMBER = r"-?[0-9]+(\.[0-9]+)?"
UNSIGNED_ID = r"[0-9]{1,18}"
SEAT_COUNT = r"[0-9]{1,9}"
PRICE = r"[0-9]{1,16}(\.[0-9]{1,2})?"
DATE = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
DATE_FORMAT = "M/d/yyyy"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf"((?:{_QUOTED})?+[^,]*+),"


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf"\A{_QUOTED}", "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of strings, unquoted but not trimmed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(trim(text))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it matches ``pattern``, else return null. Stricter than a plain cast."""
    return when(matches_pattern(text, pattern), text).cast(data_type)


def parse_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date, returning null if it is malformed or invalid."""
    return try_to_date(when(matches_pattern(text, DATE), text), DATE_FORMAT)
