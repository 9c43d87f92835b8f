"""Transform raw monthly extracts into clean order lines.

Deduplication runs once, on the raw strings. Lines that only become identical after cleaning, such
as two different cables in one order, are separate sales and are both kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions import parsing
from tallyhouse.operators import cleaning
from tallyhouse.operators.cleaning import CategoryRule
from tallyhouse.operators.duplicates import merge_extracts
from tallyhouse.sources.schemas import SALES_LINE_COLUMNS

# Order timestamps excluded from every analysis.
EXCLUDED_TIMES = ("01/28/19 14:15",)

# The December extract includes orders from this year, which annual metrics exclude.
OUT_OF_SCOPE_YEAR = 2020

# Keyword rules that map product names to categories. The first matching rule applies.
PRODUCT_CATEGORY_RULES = (
    CategoryRule("Headphones"),
    CategoryRule("Monitor"),
    CategoryRule("Batteries", "Batteries"),
    CategoryRule("Cable"),
    CategoryRule("Laptop"),
    CategoryRule("TV"),
    CategoryRule("Phone"),
    CategoryRule("Dryer"),
    CategoryRule("Machine"),
)

# Parsers for the raw columns with non-string types, and the renames applied after parsing.
PARSERS = {
    "order_id": partial(parsing.whole_number, data_type="bigint"),
    "quantity_ordered": parsing.whole_number,
    "price_each": parsing.money,
    "order_date": parsing.month_first_time,
}
COLUMN_RENAMES = {"quantity_ordered": "quantity", "order_date": "order_ts"}


def clean_sales(
    extracts: DataFrame, excluded_times: Sequence[str] = EXCLUDED_TIMES
) -> DataFrame:
    """Return clean lines: order_id, product (the category), quantity, price_each, order_ts, city."""
    return clean_merged(merge_lines(extracts), excluded_times)


def clean_merged(
    merged: DataFrame, excluded_times: Sequence[str] = EXCLUDED_TIMES
) -> DataFrame:
    """Clean the lines of extracts that have already been merged."""
    return classify_lines(parse_lines(merged, excluded_times))


def clean_month(merged: DataFrame, month: int) -> DataFrame:
    """Return the clean lines for one calendar month across all years, using predicate pushdown."""
    month_lines = merged.filter(col("order_date").startswith(f"{month:02d}/"))
    return clean_merged(month_lines).filter(col("order_ts").isNotNull())


def select_raw_lines(extracts: DataFrame) -> DataFrame:
    """Select the six raw string columns of each line, omitting `extract_month`."""
    return extracts.select(*SALES_LINE_COLUMNS)


def merge_lines(*extracts: DataFrame) -> DataFrame:
    """Deduplicate raw lines across the extracts, which may be separate or already unioned."""
    return select_raw_lines(
        merge_extracts([extract.drop("extract_month") for extract in extracts])
    )


def drop_invalid_lines(
    lines: DataFrame, excluded_times: Sequence[str] = EXCLUDED_TIMES
) -> DataFrame:
    """Drop raw lines that are blank or have a malformed or excluded order date."""
    return (
        lines.transform(cleaning.drop_blank_rows, SALES_LINE_COLUMNS)
        .transform(
            cleaning.drop_malformed, "order_date", parsing.MONTH_FIRST_TIMESTAMP_PATTERN
        )
        .transform(cleaning.exclude_values, "order_date", excluded_times)
    )


def parse_lines(
    merged: DataFrame, excluded_times: Sequence[str] = EXCLUDED_TIMES
) -> DataFrame:
    """Drop invalid lines and parse the rest, leaving the product name and address unchanged."""
    return (
        drop_invalid_lines(merged, excluded_times)
        .withColumns({name: parse(col(name)) for name, parse in PARSERS.items()})
        .withColumnsRenamed(COLUMN_RENAMES)
    )


def classify_lines(
    lines: DataFrame, rules: Sequence[CategoryRule] = PRODUCT_CATEGORY_RULES
) -> DataFrame:
    """Replace product names with categories and addresses with cities in the parsed lines."""
    with_city = cleaning.extract_city(lines, "purchase_address")
    return cleaning.categorize_products(with_city, "product", rules)


def in_scope(sales: DataFrame, excluded_year: int = OUT_OF_SCOPE_YEAR) -> DataFrame:
    """Exclude the out-of-scope year from the clean lines. Undated lines are kept."""
    return cleaning.exclude_year(sales, "order_ts", excluded_year)
