"""DuckDB SQL equivalents of the column expressions, used to validate each query's results."""

from __future__ import annotations

import string
from collections.abc import Mapping


def trim_spaces(text: str) -> str:
    """Build SQL to trim spaces only. DuckDB's default trim also removes non-breaking spaces."""
    return f"trim({text}, ' ')"


def ascii_lower(text: str) -> str:
    """Build SQL to lowercase ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def normalize_label(text: str) -> str:
    """Build SQL to trim, strip accents and lowercase, returning null if empty after trimming."""
    return f"lower(strip_accents(nullif({trim_spaces(text)}, '')))"


def standardize_labels(relation: str, column: str, within: str = "true") -> str:
    """Build a query that replaces each label in the relation with its most frequent variant."""
    return f"""
        SELECT * EXCLUDE (n_alike) REPLACE (first(if({normalize_label(column)} IS NULL, NULL, {column}))
            OVER variants AS {column})
        FROM (SELECT *, count(*) OVER (PARTITION BY {within}, {column}) AS n_alike FROM {relation})
        WINDOW variants AS (
            PARTITION BY {within}, {normalize_label(column)} ORDER BY n_alike DESC, {column})"""


def strip_digits(text: str) -> str:
    """Build SQL to remove ASCII digits."""
    return f"translate({text}, '{string.digits}', '')"


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    """Build SQL to parse a signed integer, returning null if invalid."""
    return f"TRY_CAST(regexp_extract({text}, '^ *([+-]?[0-9]+) *$', 1) AS {data_type})"


def parse_money(text: str) -> str:
    """Build SQL to parse an amount and round it to cents, returning null if invalid.

    Digits beyond the third decimal place cannot affect the result.
    """
    amount = f"regexp_extract({text}, '[+-]?[0-9]+([.][0-9]{{1,3}})?')"
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+([.][0-9]+)? *')
        THEN TRY_CAST(round(TRY_CAST({amount} AS DECIMAL(30, 3)), 2) AS DECIMAL(12, 2)) END"""


def parse_iso_date(text: str) -> str:
    """Build SQL to parse a yyyy-MM-dd date, returning null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
        THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"""


def parse_iso_timestamp(text: str) -> str:
    """Build SQL to parse an ISO timestamp (seconds and Z optional), returning null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d(:\d\d)?Z?')
            AND {text} >= '0001'
        THEN try_strptime(left(rtrim({text}, 'Z') || ':00', 19), '%Y-%m-%dT%H:%M:%S') END"""


def money_sum(amount: str) -> str:
    """Build SQL for the exact sum of monetary amounts."""
    return f"CAST(sum({amount}) AS DECIMAL(38, 2))"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for the unrounded quotient, returning null if the denominator is 0."""
    return f"CAST({numerator} AS DOUBLE) / nullif(CAST({denominator} AS DOUBLE), 0)"


def select_excess_duplicates(relation: str, columns: str, allowed: int) -> str:
    """Build a query that numbers duplicate rows and selects those beyond the first `allowed`."""
    return f"""
        SELECT {columns}, row_number() OVER (PARTITION BY {columns}) AS copy_number
        FROM {relation} QUALIFY copy_number > {allowed}"""


def count_conversion_failures(relation: str, conversions: Mapping[str, str]) -> str:
    """Build a query that counts missing and unparseable values in each converted column."""
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, count(*) AS n_rows,
            count(*) FILTER (coalesce(text, '') = '') AS n_missing,
            count(*) FILTER (text <> '' AND value IS NULL) AS n_unreadable,
            min(text) FILTER (text <> '' AND value IS NULL) AS example
        FROM (SELECT {column} AS text, {expr} AS value FROM {relation})"""
        for column, expr in conversions.items()
    )
