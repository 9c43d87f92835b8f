"""Pipelines that write the merged, clean and report tables for sales."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.duplicates import count_occurrences, explode_duplicates
from tallyhouse.operators.labels import standardize_labels
from tallyhouse.plans import steps
from tallyhouse.sales import audits, cleaning, insights, reports
from tallyhouse.sales.cleaning import in_scope
from tallyhouse.sources.raw import fingerprint
from tallyhouse.sources.schemas import SALES_EXTRACTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import CLEAN_SALES, MERGED_SALES, SALES, Warehouse

AUDITS = {
    "sales_staged_duplicates": audits.remaining_copies,
    "sales_date_format_violations": audits.date_format_violations,
}

# Reports, grouped by the smallest table they can be computed from.
ORDER_REPORTS = {
    "sales_order_totals": reports.order_totals,
    "sales_top_companion": reports.top_companion,
}
HOURLY_REPORTS = {
    "sales_by_hour": reports.by_hour,
    "sales_evening_by_city": reports.evening_by_city,
    "sales_by_day_of_month": reports.by_day_of_month,
    "sales_by_weekday": reports.by_weekday,
    "sales_weekend_split": reports.weekend_split,
    "sales_morning_avg_quantity": reports.morning_avg_quantity,
}
MONTHLY_REPORTS = {
    "sales_revenue_by_city": reports.revenue_by_city,
    "sales_units_by_product": reports.units_by_product,
    "sales_revenue_by_product": reports.revenue_by_product,
    "sales_top_product": reports.top_product,
    "sales_bottom_product": reports.bottom_product,
    "sales_product_share": reports.product_share,
    "sales_bulk_revenue": reports.bulk_revenue,
    "sales_by_month": reports.by_month,
    "sales_top_city_share": reports.top_city_share,
    "sales_lines_by_month": reports.lines_by_month,
}

# These reports exclude the out-of-scope year.
IN_SCOPE_ORDER_REPORTS = {
    "sales_order_totals_max_quantity": reports.order_totals_max_quantity
}
IN_SCOPE_MONTHLY_REPORTS = {
    "sales_best_month": reports.best_month,
    "sales_month_product_city": reports.month_product_city,
    "sales_price_range": reports.price_range,
    "sales_revenue_by_year": reports.revenue_by_year,
    "sales_lines_by_product": reports.lines_by_product,
    "sales_revenue_by_city_in_scope": reports.revenue_by_city,
}


def store_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    note: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Merge, stage, audit and clean the extracts; return the stored clean lines.

    The audits of the staged copy, for duplicates and for malformed dates, are stored before the
    clean table is published with the given `note`.
    """
    extracts, warehouse = _open_extracts_and_warehouse(spark, data_dir, output_dir)
    staged = steps.stage_snapshot(
        warehouse, MERGED_SALES, cleaning.merge_lines(extracts), note
    )
    return steps.audit_and_publish(
        warehouse, CLEAN_SALES, staged, cleaning.clean_merged, AUDITS, note=note
    )


def run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table and its 25 reports; return each report's row count and total revenue.

    All reports use the same version of the clean table for consistency. Control totals are read
    back from the written reports, and revenue must match across reports that cover all lines.
    Only the three order-level reports scan the lines; the others share two pre-aggregated tables.
    """
    warehouse = Warehouse(spark, output_dir, SALES)
    sales = store_clean(spark, data_dir, warehouse.output_dir)
    summaries = reports.hourly_summary(sales), reports.monthly_summary(sales)
    hourly, monthly = steps.run_concurrently(
        spark, [partial(materialize, df) for df in summaries]
    )
    stored_reports = steps.store_reports(
        warehouse,
        (sales, ORDER_REPORTS),
        (in_scope(sales), IN_SCOPE_ORDER_REPORTS),
        (hourly, HOURLY_REPORTS),
        (monthly, MONTHLY_REPORTS),
        (in_scope(monthly), IN_SCOPE_MONTHLY_REPORTS),
    )
    return steps.control_totals(stored_reports, {"revenue_total": ["revenue"]})


def run_standardized_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean lines with standardized city and category labels; write and return their totals.

    The regular reports match labels exactly, which splits a city's revenue across its spellings.
    Here each label is mapped to its most frequent variant, and blank labels become null.
    """
    extracts, warehouse = _open_extracts_and_warehouse(spark, data_dir, output_dir)
    sales = materialize(cleaning.clean_sales(extracts))
    lines = warehouse.table("sales_standardized").replace(
        standardize_labels(sales, ["city", "product"])
    )
    return warehouse.report("sales_standardized").replace(
        insights.city_product_totals(lines)
    )


def store_merged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated raw lines and return a staging copy with its own data files.

    The extracts overlap, so skipping deduplication would inflate every metric. No other filtering
    or casting is applied. An extract with mismatched columns is rejected before any write.
    """
    extracts, warehouse = _open_extracts_and_warehouse(spark, data_dir, output_dir)
    merged = warehouse.table(MERGED_SALES).replace(cleaning.merge_lines(extracts))
    staging_table = warehouse.table(f"{MERGED_SALES}_staged")
    staging_table.start_empty(merged.schema)
    staging_table.append(merged)
    return staging_table.read()


def purge_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = cleaning.OUT_OF_SCOPE_YEAR,
) -> DataFrame:
    """Write a copy of the clean lines, delete one year from it and return the remaining rows.

    The copy is partitioned by year, so the delete is atomic and rewrites no data. Deletes are
    permanent: the copy is rebuilt only when the input changes, and rebuilds exclude deleted years.
    """
    extracts, warehouse = _open_extracts_and_warehouse(spark, data_dir, output_dir)
    table = warehouse.table("sales_in_scope")
    inputs = fingerprint(spark, data_dir, [SALES_EXTRACTS])
    metadata = table.current().note
    deleted = metadata.get("deleted_years", [])
    if metadata.get("inputs") != inputs:
        lines = reduce(in_scope, deleted, cleaning.clean_sales(extracts))
        table.replace(
            lines, F.year("order_ts"), {"inputs": inputs, "deleted_years": deleted}
        )
    return table.drop_part(
        str(year), {"inputs": inputs, "deleted_years": sorted({*deleted, year})}
    )


def audit_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the duplicate rows in the raw extracts after verifying that none survive the merge.

    Checks the stored merged table if it exists. No table is modified.
    """
    extracts, warehouse = _open_extracts_and_warehouse(spark, data_dir, output_dir)
    line_counts = materialize(count_occurrences(cleaning.select_raw_lines(extracts)))
    merged_table = warehouse.table(MERGED_SALES)
    merged = (
        merged_table.read() if merged_table.exists() else line_counts.drop("n_copies")
    )
    if n_duplicates := audits.remaining_copies(merged).count():
        raise ValueError(f"The merged sales table holds {n_duplicates} surplus copies")
    return explode_duplicates(line_counts)


def reconcile_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines dropped by cleaning with their reasons; return raw row counts by outcome.

    Every raw row has exactly one outcome, so the counts fully reconcile the extracts with the
    clean table.
    """
    extracts, warehouse = _open_extracts_and_warehouse(spark, data_dir, output_dir)
    outcomes = materialize(audits.line_outcomes(extracts))
    warehouse.table("sales_dropped_lines").replace(audits.dropped_lines(outcomes))
    return audits.outcome_totals(outcomes)


def _open_extracts_and_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, Warehouse]:
    [extracts] = steps.read_validated(spark, data_dir, [SALES_EXTRACTS])
    return extracts, Warehouse(spark, output_dir, SALES)
