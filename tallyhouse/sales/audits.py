"""Read-only data quality checks and previews for sales cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    inline,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tallyhouse.functions import parsing
from tallyhouse.functions.dates import month_start, calendar_months_between
from tallyhouse.functions.text import matches_fully
from tallyhouse.operators import cleaning, quality
from tallyhouse.operators.cleaning import CategoryRule
from tallyhouse.operators.duplicates import (
    count_occurrences,
    duplicate_audit,
    find_duplicate_candidates,
    find_duplicates,
)
from tallyhouse.operators.summaries import with_required_rows
from tallyhouse.sales.cleaning import (
    EXCLUDED_TIMES,
    PARSERS,
    PRODUCT_CATEGORY_RULES,
    drop_invalid_lines,
    parse_lines,
)
from tallyhouse.sales.reports import revenue
from tallyhouse.sources.schemas import SALES_LINE_COLUMNS

DROPPED_OUTCOMES = ("duplicate", "blank", "malformed_date", "excluded_time")
KEPT_OUTCOMES = ("kept_without_time", "kept")


def remaining_copies(merged: DataFrame) -> DataFrame:
    """Return the duplicate rows in a stored merged table, which should have none."""
    return duplicate_audit(find_duplicate_candidates(merged))


def date_format_violations(merged: DataFrame) -> DataFrame:
    """Return the malformed order dates that cause cleaning to drop non-blank lines."""
    lines = cleaning.drop_blank_rows(merged, SALES_LINE_COLUMNS)
    return cleaning.format_violations(
        lines, "order_date", parsing.MONTH_FIRST_TIMESTAMP_PATTERN
    )


def category_preview(
    lines: DataFrame, rules: Sequence[CategoryRule] = PRODUCT_CATEGORY_RULES
) -> DataFrame:
    """Return each product name in the parsed lines with its proposed category and line count."""
    product_counts = lines.groupBy("product").agg(count("*").alias("n_lines"))
    categorized = cleaning.categorize_products(
        product_counts, "product", rules, into="product_new"
    )
    return categorized.select("product", "product_new", "n_lines")


def order_time_preview(merged: DataFrame) -> DataFrame:
    """Return each well-formed or null order date with its parsed timestamp and line count.

    Invalid timestamps parse to null. Excluded times are still listed.
    """
    date_counts = (
        drop_invalid_lines(merged, excluded_times=()).groupBy("order_date").count()
    )
    order_ts = parsing.month_first_time(F.col("order_date")).alias("order_ts")
    return date_counts.select("order_date", order_ts, F.col("count").alias("n_lines"))


def line_outcomes(
    extracts: DataFrame, excluded_times: Sequence[str] = EXCLUDED_TIMES
) -> DataFrame:
    """Classify raw rows by cleaning outcome; return the six raw columns, `outcome` and `n_rows`.

    Each distinct dropped line has one row per outcome. Kept lines, which are most of the input,
    are only counted: their columns are nulled so they aggregate map-side before the second shuffle.
    """
    line_counts = count_occurrences(extracts, SALES_LINE_COLUMNS)
    original = struct(_outcome(excluded_times).alias("outcome"), lit(1).alias("n_rows"))
    n_duplicates = F.col("n_copies") - 1
    duplicates = struct(lit("duplicate").alias("outcome"), n_duplicates.alias("n_rows"))
    outcomes = line_counts.select(
        *SALES_LINE_COLUMNS, inline(array(original, duplicates))
    )
    is_dropped = F.col("outcome").isin(*DROPPED_OUTCOMES)
    return (
        outcomes.filter(F.col("n_rows") > 0)
        .transform(
            cleaning.rewrite, SALES_LINE_COLUMNS, lambda col: when(is_dropped, col)
        )
        .groupBy(*SALES_LINE_COLUMNS, "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def dropped_lines(outcomes: DataFrame) -> DataFrame:
    """Filter the output of `line_outcomes` to dropped lines."""
    return outcomes.filter(F.col("outcome").isin(*DROPPED_OUTCOMES))


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Count the raw rows for each of the six outcomes, with 0 for any that do not occur."""
    totals = outcomes.groupBy("outcome").agg(F.sum("n_rows").alias("n_rows"))
    return with_required_rows(
        totals, ["outcome"], DROPPED_OUTCOMES + KEPT_OUTCOMES, ["n_rows"]
    )


def conversion_losses(extracts: DataFrame) -> DataFrame:
    """Count missing or unparseable raw order ids, quantities, prices and order dates."""
    return quality.count_parse_failures(extracts, PARSERS)


def near_duplicates(merged: DataFrame) -> DataFrame:
    """Find lines that pass cleaning and differ from each other only in padding or case.

    The merge only removes exact duplicates, so each variant counts as a sale. Each group is listed
    once, trimmed and lowercased, with its variant count and the revenue the extra variants add.
    """
    valid_lines = drop_invalid_lines(merged)
    normalized = cleaning.rewrite(
        valid_lines, SALES_LINE_COLUMNS, lambda col: lower(trim(col))
    )
    amount = parsing.whole_number(F.col("quantity_ordered")) * parsing.money(
        F.col("price_each")
    )
    # Limit the precision so that the decimal multiplication keeps enough scale for cents.
    n_extra_variants = (F.col("n_copies") - 1).cast("decimal(14,0)")
    return find_duplicates(normalized).select(
        *SALES_LINE_COLUMNS,
        F.col("n_copies").alias("n_forms"),
        (n_extra_variants * amount).alias("surplus_revenue"),
    )


def late_arrivals(extracts: DataFrame) -> DataFrame:
    """Return line counts and revenue by order month and first-arrival lag in months.

    This shows how long a month's metrics keep changing after its own extract. `months_late` is
    null for lines that only appear in extracts not named yyyy-MM. Undated lines are excluded.
    """
    extract_start = parsing.iso_date(concat("extract_month", lit("-01")))
    first_seen = extracts.groupBy(*SALES_LINE_COLUMNS).agg(
        F.min(extract_start).alias("arrived")
    )
    months_late = calendar_months_between(F.col("order_month"), F.col("arrived")).alias(
        "months_late"
    )
    return (
        parse_lines(first_seen)
        .groupBy(month_start(F.col("order_ts")).alias("order_month"), "arrived")
        .agg(count("order_ts").alias("n_lines"), revenue())
        .filter(F.col("n_lines") > 0)
        .select("order_month", months_late, "n_lines", "revenue")
        .orderBy("order_month", "months_late")
    )


def _outcome(excluded_times: Sequence[str]) -> Column:
    """Return the outcome of a line's first occurrence, applying rules in `parse_lines` order."""
    order_date = F.col("order_date")
    return (
        when(cleaning.all_blank(SALES_LINE_COLUMNS), "blank")
        .when(
            ~matches_fully(order_date, parsing.MONTH_FIRST_TIMESTAMP_PATTERN),
            "malformed_date",
        )
        .when(order_date.isin(list(excluded_times)), "excluded_time")
        .when(parsing.month_first_time(order_date).isNull(), "kept_without_time")
        .otherwise("kept")
    )
