"""Parsers for raw string columns. Each returns null for unparseable input.

Spark's casts are too permissive for the exports ('1e3', '2020-1', padded dates), so each parser
validates the format first and leaves range and calendar checks to the cast. Timestamps are parsed
as `timestamp_ntz`, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

from tallyhouse.functions.text import matches_fully

MONEY_TYPE = "decimal(12,2)"

# Accepted formats for exported values. Year 0000 is not a valid calendar year.
INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
AMOUNT_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = ISO_DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}(?::[0-9]{2})?Z?"
MONTH_FIRST_TIMESTAMP_PATTERN = r"[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}"

# Two-digit years at or above the pivot map to the 1900s; lower ones map to the 2000s.
CENTURY_PIVOT = "70"


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null on overflow."""
    return when(matches_fully(text, INTEGER_PATTERN), text.try_cast(data_type))


def money(text: Column) -> Column:
    """Parse a plain decimal, rounding half away from zero to cents. Return null on overflow."""
    return when(matches_fully(text, AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return when(matches_fully(text, ISO_DATE_PATTERN), text.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm with optional seconds and Z, without time zone conversion."""
    local_time = substring_index(text, "Z", 1)
    return when(
        matches_fully(text, ISO_TIMESTAMP_PATTERN), local_time.try_cast("timestamp_ntz")
    )


def month_first_time(text: Column) -> Column:
    """Parse a valid timestamp in strict MM/dd/yy HH:mm format."""
    month = text.substr(1, 2)
    day = text.substr(4, 2)
    year = text.substr(7, 2)
    century = when(year < CENTURY_PIVOT, "20").otherwise("19")
    dash = lit("-")
    iso_text = concat(century, year, dash, month, dash, day, text.substr(9, 6))
    return when(
        matches_fully(text, MONTH_FIRST_TIMESTAMP_PATTERN),
        iso_text.try_cast("timestamp_ntz"),
    )
