"""Row-level filters and transformations for data cleaning.

None of them shuffles, so a chain of them runs as a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    format_string,
    greatest,
    isnull,
    lit,
    raise_error,
    replace,
    substring_index,
    when,
)

from tallyhouse.functions import parsing, text

Rewrite = Callable[[Column], Column]

MISSING_DATE_LABEL = "NOT GIVEN"

# (mojibake, replacement) pairs for UTF-8 decoded as Windows-1252, applied in order. The first is
# actually a mis-decoded euro sign, but the postings' convention is to show it as a pound sign.
CURRENCY_REPAIRS = (("â‚¬", "£"), ("Â", ""))


class CategoryRule(NamedTuple):
    """Maps names containing `keyword` to `category`, or to their last word if that is None."""

    keyword: str
    category: str | None = None


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true, keeping those where it is null."""
    return rows.filter(coalesce(~condition, lit(True)))


def all_blank(columns: Iterable[str]) -> Column:
    """Check whether all of the given string columns are null or empty."""
    return greatest(*columns, lit("")) == ""


def drop_blank_rows(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where all of `columns` (default: every column) are null or empty."""
    return delete_where(rows, all_blank(columns or rows.columns))


def format_violations(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the non-null values of `column` that do not fully match `pattern`."""
    return rows.filter(~text.matches_fully(col(column), pattern)).select(column)


def drop_malformed(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop the rows that `format_violations` reports."""
    return delete_where(rows, ~text.matches_fully(col(column), pattern))


def exclude_values(rows: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Drop rows where `column` is in `values`."""
    return delete_where(rows, col(column).isin(list(values)))


def exclude_year(rows: DataFrame, column: str, year: int) -> DataFrame:
    """Drop rows dated in the given year, keeping those with a null date."""
    return delete_where(rows, F.year(column) == year)


def rewrite(rows: DataFrame, columns: Iterable[str], change: Rewrite) -> DataFrame:
    """Apply the same transformation to each of `columns`, replacing their values."""
    return rows.withColumns({name: change(col(name)) for name in columns})


def preview_changes(
    rows: DataFrame, changes: Mapping[str, Rewrite], suffix: str = "_new"
) -> DataFrame:
    """Add each transformed column right after its source column, leaving the source unchanged."""
    output_cols = []
    for name in rows.columns:
        output_cols.append(col(name))
        if name in changes:
            output_cols.append(changes[name](col(name)).alias(name + suffix))
    return rows.select(*output_cols)


def strip_digits(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove ASCII digits from the given columns."""
    return rewrite(rows, columns, text.without_digits)


def parse_amounts(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings as monetary amounts. Invalid values become null."""
    return rewrite(rows, columns, parsing.money)


def parse_dates(
    rows: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Parse yyyy-MM-dd dates. Invalid values become null, or fail the job if `strict`."""
    return _parse(rows, columns, parsing.iso_date, strict)


def parse_iso_times(
    rows: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Parse ISO 8601 timestamps. Invalid values become null, or fail the job if `strict`."""
    return _parse(rows, columns, parsing.iso_time, strict)


def parse_order_time(rows: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Parse MM/dd/yy HH:mm timestamps. Invalid values become null, or fail the job if `strict`."""
    return _parse(rows, [column], parsing.month_first_time, strict)


def date_label(raw: Column, label: str = MISSING_DATE_LABEL) -> Column:
    """Return a raw date string for display: `label` if it is blank, null if it is invalid."""
    return when(text.is_blank(raw), label).when(parsing.iso_date(raw).isNotNull(), raw)


def label_missing_dates(
    rows: DataFrame, columns: Iterable[str], label: str = MISSING_DATE_LABEL
) -> DataFrame:
    """Add a `<column>_label` display column after each raw date column."""
    changes = dict.fromkeys(columns, lambda raw: date_label(raw, label))
    return preview_changes(rows, changes, suffix="_label")


def repaired_currency(
    raw: Column, repairs: Iterable[tuple[str, str]] = CURRENCY_REPAIRS
) -> Column:
    """Apply each (mojibake, replacement) pair to the text in order."""
    for mojibake, replacement in repairs:
        raw = replace(raw, lit(mojibake), lit(replacement))
    return raw


def repair_currency_text(
    rows: DataFrame, column: str, repairs: Iterable[tuple[str, str]] = CURRENCY_REPAIRS
) -> DataFrame:
    """Repair mis-decoded currency signs. Pass custom `repairs` to restore euro signs."""
    return rows.withColumn(column, repaired_currency(col(column), repairs))


def city_of(address: Column, trim: bool = True) -> Column:
    """Extract an address's second comma-separated field, or the whole address if it has no comma."""
    city = substring_index(substring_index(address, ",", 2), ",", -1)
    return F.trim(city) if trim else city


def extract_city(rows: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Replace an address column with a `city` column."""
    return rows.withColumn("city", city_of(col(column), trim)).drop(column)


def categorize_products(
    rows: DataFrame, column: str, rules: Sequence[CategoryRule], into: str | None = None
) -> DataFrame:
    """Map each product name to the category of the first matching rule, or null if none matches.

    The category overwrites `column` unless `into` specifies another output column.
    """
    # Use a temporary column so that each name is lowercased once, not once per rule.
    lowercase_name = col("searched_name")
    last_word = substring_index(column, " ", -1)
    category = when(isnull(lowercase_name), lowercase_name)
    for rule in rules:
        rule_category = last_word if rule.category is None else rule.category
        category = category.when(
            contains(lowercase_name, lit(rule.keyword.lower())), rule_category
        )
    return (
        rows.withColumn("searched_name", text.lowercase_for_search(col(column)))
        .withColumn(into or column, category)
        .drop("searched_name")
    )


def _parse(
    rows: DataFrame, columns: Iterable[str], parser: Rewrite, strict: bool
) -> DataFrame:
    def parse_or_fail(raw: Column) -> Column:
        parse_error = raise_error(format_string("Unreadable date or time: '%s'", raw))
        return when(raw.isNotNull(), coalesce(parser(raw), parse_error))

    return rewrite(rows, columns, parse_or_fail if strict else parser)
