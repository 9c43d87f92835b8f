"""Read-only sales queries, each taking a Spark session and a data directory.

If the directory contains raw tables, a query merges and cleans the extracts first. If it is the
output of a refresh, the query reads the materialized tables instead, avoiding a full shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sales import audits, cleaning, customers, forecast, insights, reports
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.schemas import SALES_EXTRACTS
from tallyhouse.sources.warehouse import CLEAN_SALES, MERGED_SALES, SALES, Warehouse


def merged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw order lines."""
    return Warehouse(spark, data_dir, SALES).stored_or(
        MERGED_SALES,
        [SALES_EXTRACTS],
        lambda: cleaning.merge_lines(read_raw(spark, data_dir, SALES_EXTRACTS)),
    )


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filtered, typed order lines with their original product names and addresses."""
    return cleaning.parse_lines(merged_lines(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines for all years."""
    return Warehouse(spark, data_dir, SALES).stored_or(
        CLEAN_SALES,
        [SALES_EXTRACTS],
        lambda: cleaning.classify_lines(typed_lines(spark, data_dir)),
    )


def in_scope_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines, excluding 2020, which the December extract extends into."""
    return cleaning.in_scope(clean_lines(spark, data_dir))


def date_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order dates that do not match the expected format."""
    return audits.date_format_violations(merged_lines(spark, data_dir))


def category_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the category assigned to each product name."""
    return audits.category_preview(typed_lines(spark, data_dir))


def order_time_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the timestamp parsed from each order date string."""
    return audits.order_time_preview(merged_lines(spark, data_dir))


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values in the raw numeric and date columns."""
    return audits.conversion_losses(read_raw(spark, data_dir, SALES_EXTRACTS))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines that deduplication misses because they differ in padding or case."""
    return audits.near_duplicates(merged_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue arrives in later extracts."""
    return audits.late_arrivals(read_raw(spark, data_dir, SALES_EXTRACTS))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by city."""
    return reports.revenue_by_city(clean_lines(spark, data_dir))


def top_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of each of the top three cities."""
    return reports.top_city_share(clean_lines(spark, data_dir))


def evening_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evening order lines by city and hour."""
    return reports.evening_by_city(clean_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order, highest first."""
    return reports.order_totals(clean_lines(spark, data_dir))


def lines_per_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by order timestamp and address."""
    return reports.lines_per_checkout(typed_lines(spark, data_dir))


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by category."""
    return reports.units_by_product(clean_lines(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category."""
    return reports.revenue_by_product(clean_lines(spark, data_dir))


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which category earns most?"""
    return reports.top_product(clean_lines(spark, data_dir))


def bottom_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the lowest revenue."""
    return reports.bottom_product(clean_lines(spark, data_dir))


def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total revenue."""
    return reports.product_share(clean_lines(spark, data_dir))


def bulk_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from order lines with a quantity greater than one."""
    return reports.bulk_revenue(clean_lines(spark, data_dir))


def top_companion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category most frequently bought together with cables."""
    return reports.top_companion(clean_lines(spark, data_dir))


def by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by hour of day."""
    return reports.by_hour(clean_lines(spark, data_dir))


def morning_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average quantity per morning order line."""
    return reports.morning_avg_quantity(clean_lines(spark, data_dir))


def by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by day of week."""
    return reports.by_weekday(clean_lines(spark, data_dir))


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday revenue."""
    return reports.weekend_split(clean_lines(spark, data_dir))


def by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of month."""
    return reports.by_day_of_month(clean_lines(spark, data_dir))


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month."""
    return reports.by_month(clean_lines(spark, data_dir))


def lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by order line count."""
    return reports.lines_by_month(clean_lines(spark, data_dir))


def in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines for December."""
    return cleaning.clean_month(merged_lines(spark, data_dir), month=12)


def early_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines from the first nine days of each month."""
    return reports.filter_before_day_of_month(clean_lines(spark, data_dir))


def best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest revenue, excluding 2020."""
    return reports.best_month(in_scope_lines(spark, data_dir))


def month_product_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, category and city, excluding 2020."""
    return reports.month_product_city(in_scope_lines(spark, data_dir))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit price range of each category, excluding 2020."""
    return reports.price_range(in_scope_lines(spark, data_dir))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, excluding 2020."""
    return reports.revenue_by_year(in_scope_lines(spark, data_dir))


def lines_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by category, excluding 2020."""
    return reports.lines_by_product(in_scope_lines(spark, data_dir))


def revenue_by_city_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by city, excluding 2020."""
    return reports.revenue_by_city(in_scope_lines(spark, data_dir))


def order_totals_max_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by revenue and include their maximum line quantity, excluding 2020."""
    return reports.order_totals_max_quantity(in_scope_lines(spark, data_dir))


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchasing metrics for each city."""
    return insights.city_profile(clean_lines(spark, data_dir))


def price_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price variability and the correlation between price and quantity."""
    return insights.price_quantity_stats(clean_lines(spark, data_dir))


def underperforming_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories below the median in both units sold and revenue."""
    return insights.underperforming_products(clean_lines(spark, data_dir))


def month_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category and city by revenue in the best and worst months, excluding 2020."""
    return insights.month_drivers(in_scope_lines(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of categories that are bought together."""
    return insights.basket_pairs(clean_lines(spark, data_dir))


def approx_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders and buyers by month."""
    return customers.approx_customers(typed_lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address to one of five customer segments."""
    return customers.customer_segments(typed_lines(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units sold by category for December."""
    return forecast.demand_forecast(clean_lines(spark, data_dir))


def orders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders by category."""
    return insights.orders_by_product(clean_lines(spark, data_dir))


def buyer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average revenue per buyer and per order."""
    return customers.buyer_value(typed_lines(spark, data_dir))


def monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new buyers by month."""
    return customers.monthly_buyers(typed_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer retention, with cohorts defined by first order month."""
    return customers.cohort_retention(typed_lines(spark, data_dir))
