"""Standard sales reports over cleaned order lines or a summary with the required grouping keys.

`product` holds the category. Labels are grouped without normalization, and null is its own group.
Revenue is the exact sum of quantity times price where both are non-null, including returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    dayofweek,
    desc,
    lit,
    make_dt_interval,
    minute,
    second,
    when,
    year,
)

from tallyhouse.functions import dates
from tallyhouse.functions.measures import money_sum, percent, ratio, rounded_percent
from tallyhouse.functions.text import equals_ignoring_case
from tallyhouse.operators.baskets import count_cooccurrences
from tallyhouse.operators.summaries import bottom_k, global_aggregate, top_k

# Inclusive hour ranges: 08:00 to 12:59 and 17:00 to 21:59.
MORNING_HOURS = (8, 12)
EVENING_HOURS = (17, 21)


def line_value() -> Column:
    """Return quantity times unit price, or null if either is null."""
    return col("quantity") * col("price_each")


def revenue() -> Column:
    """Return the aggregate expression for revenue over order lines."""
    return money_sum(line_value()).alias("revenue")


def ordered_during(hours: tuple[int, int]) -> Column:
    """Return whether the order hour is in the inclusive range, or null if `order_ts` is null."""
    return F.hour("order_ts").between(*hours)


def hourly_summary(sales: DataFrame) -> DataFrame:
    """Pre-aggregate order lines by hour and city for the time-of-day reports."""
    offset_in_hour = make_dt_interval(mins=minute("order_ts"), secs=second("order_ts"))
    return _summarize(sales, col("order_ts") - offset_in_hour, "city")


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Pre-aggregate order lines by month, category, city and quantity for reports on those keys."""
    month = dates.month_start(col("order_ts")).cast("timestamp_ntz")
    return _summarize(sales, month, "product", "city", "quantity")


def _summarize(sales: DataFrame, period: Column, *keys: str) -> DataFrame:
    sum_columns = ("value", "units", "n_all", "n_with_quantity", "n_with_id")
    return (
        _ensure_measures(sales)
        .groupBy(period.alias("order_ts"), *keys)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
        )
    )


def _ensure_measures(sales: DataFrame) -> DataFrame:
    """Add the summary measure columns to order lines, or return an existing summary unchanged."""
    if "n_all" in sales.columns:
        return sales
    return sales.withColumns(
        {
            "value": line_value(),
            "units": col("quantity"),
            "n_all": lit(1),
            "n_with_quantity": col("quantity").isNotNull().cast("int"),
            "n_with_id": col("order_id").isNotNull().cast("int"),
            "max_price": col("price_each"),
            "min_price": col("price_each"),
        }
    )


def _revenue() -> Column:
    return money_sum("value").alias("revenue")


def _n_lines(count_column: str = "n_all") -> Column:
    return F.sum(count_column).alias("n_lines")


def _month_number() -> Column:
    return F.month("order_ts").alias("month_number")


def _month_name() -> Column:
    return dates.month_name(col("month_number")).alias("month_name")


def revenue_by_city(sales: DataFrame) -> DataFrame:
    """Return revenue by city. Cities with the same name in different states are combined."""
    return _ensure_measures(sales).groupBy("city").agg(_revenue())


def top_city_share(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return the top k cities by percentage of total revenue."""
    city_revenue = revenue_by_city(sales)
    share = percent(col("revenue"), global_aggregate(city_revenue, F.sum("revenue")))
    return top_k(
        city_revenue.select("city", share.alias("revenue_pct")),
        "revenue_pct",
        "city",
        k,
    )


def evening_by_city(
    sales: DataFrame, hours: tuple[int, int] = EVENING_HOURS
) -> DataFrame:
    """Count evening order lines with a non-null quantity by city and hour."""
    evening_df = _ensure_measures(sales).filter(ordered_during(hours))
    hour = F.hour("order_ts")
    return evening_df.groupBy("city", hour.alias("order_hour")).agg(
        _n_lines("n_with_quantity")
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """Return revenue per order, highest first. Lines with a null order ID form one group."""
    return sales.groupBy("order_id").agg(revenue()).orderBy(desc("revenue"))


def order_totals_max_quantity(sales: DataFrame) -> DataFrame:
    """Return the maximum line quantity and the revenue per order, highest revenue first."""
    orders = sales.groupBy("order_id").agg(
        F.max("quantity").alias("max_quantity"), revenue()
    )
    return orders.orderBy(desc("revenue"))


def lines_per_checkout(typed: DataFrame) -> DataFrame:
    """Count lines with a non-null order ID by timestamp and address. Expects typed order lines."""
    return typed.groupBy("order_ts", "purchase_address").agg(
        count("order_id").alias("n_lines")
    )


def units_by_product(sales: DataFrame) -> DataFrame:
    """Return units sold by category, net of returns."""
    return _ensure_measures(sales).groupBy("product").agg(F.sum("units").alias("units"))


def lines_by_product(sales: DataFrame) -> DataFrame:
    """Count lines with a non-null order ID by category."""
    return _ensure_measures(sales).groupBy("product").agg(_n_lines("n_with_id"))


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Return revenue by category."""
    return _ensure_measures(sales).groupBy("product").agg(_revenue())


def top_product(sales: DataFrame, k: int = 1) -> DataFrame:
    """Return the k categories with the highest revenue."""
    return top_k(revenue_by_product(sales), "revenue", "product", k)


def bottom_product(sales: DataFrame, k: int = 1) -> DataFrame:
    """Return the k categories with the lowest revenue. Null revenue sorts first."""
    return bottom_k(revenue_by_product(sales), "revenue", "product", k)


def product_share(sales: DataFrame) -> DataFrame:
    """Return each category's percentage of total revenue to two decimal places, highest first."""
    product_revenue = revenue_by_product(sales)
    share = rounded_percent(col("revenue"), col("all_revenue"), places=2)
    return (
        product_revenue.withColumn(
            "all_revenue", global_aggregate(product_revenue, F.sum("revenue"))
        )
        .select("product", "revenue", share.alias("revenue_pct"))
        .orderBy(desc("revenue_pct"))
    )


def bulk_revenue(sales: DataFrame, above: int = 1) -> DataFrame:
    """Return revenue by category and quantity for lines with more than `above` units."""
    bulk_df = _ensure_measures(sales).filter(col("quantity") > above)
    return bulk_df.groupBy("product", "quantity").agg(_revenue())


def price_range(sales: DataFrame) -> DataFrame:
    """Return the maximum and minimum unit price by category."""
    return (
        _ensure_measures(sales)
        .groupBy("product")
        .agg(
            F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price")
        )
    )


def top_companion(sales: DataFrame, anchor: str = "Cable", k: int = 1) -> DataFrame:
    """Return the k categories that co-occur most in orders with `anchor` (case-insensitive).

    Frequency counts line pairs: two cable lines and three battery lines in one order give six.
    """
    is_anchor = equals_ignoring_case(col("product"), anchor)
    pairs = count_cooccurrences(sales, "order_id", "product", is_anchor).select(
        lit(anchor).alias("main_product"),
        col("product").alias("associated_product"),
        col("line_pairs").alias("pair_frequency"),
    )
    return top_k(pairs, "pair_frequency", "associated_product", k)


def by_hour(sales: DataFrame) -> DataFrame:
    """Return revenue and line count by hour of day, latest hour first."""
    grouped = _ensure_measures(sales).groupBy(F.hour("order_ts").alias("order_hour"))
    return grouped.agg(_revenue(), _n_lines()).orderBy(desc("order_hour"))


def morning_avg_quantity(
    sales: DataFrame, hours: tuple[int, int] = MORNING_HOURS
) -> DataFrame:
    """Return the average quantity per morning order line."""
    mean = ratio(F.sum("units"), F.sum("n_with_quantity"))
    return (
        _ensure_measures(sales)
        .filter(ordered_during(hours))
        .agg(mean.alias("avg_quantity"))
    )


def by_weekday(sales: DataFrame) -> DataFrame:
    """Count lines with a non-null quantity by day of week, ordered Sunday to Saturday."""
    day = dayofweek("order_ts").alias("day")
    counts = _ensure_measures(sales).groupBy(day).agg(_n_lines("n_with_quantity"))
    return counts.orderBy("day").select(
        dates.day_name(col("day")).alias("day_name"), "n_lines"
    )


def weekend_split(sales: DataFrame) -> DataFrame:
    """Return weekday and weekend revenue. Lines with a null timestamp count as weekday sales."""
    day_type = when(dates.is_weekend(col("order_ts")), "Weekend").otherwise("Weekday")
    return (
        _ensure_measures(sales)
        .groupBy(day_type.alias("day_type"))
        .agg(_revenue())
        .orderBy("day_type")
    )


def by_day_of_month(sales: DataFrame) -> DataFrame:
    """Return revenue and line count by day of month (1 to 31), aggregated across months."""
    day = dayofmonth("order_ts").alias("day_of_month")
    return (
        _ensure_measures(sales)
        .groupBy(day)
        .agg(_revenue(), _n_lines())
        .orderBy("day_of_month")
    )


def by_month(sales: DataFrame) -> DataFrame:
    """Return line count and revenue by month in calendar order, aggregated across years."""
    totals = (
        _ensure_measures(sales).groupBy(_month_number()).agg(_n_lines(), _revenue())
    )
    return totals.orderBy("month_number").select(_month_name(), "n_lines", "revenue")


def lines_by_month(sales: DataFrame) -> DataFrame:
    """Rank months by the number of lines with a non-null order ID."""
    counts = _ensure_measures(sales).groupBy(_month_number()).agg(_n_lines("n_with_id"))
    return counts.select(_month_name(), "n_lines").orderBy(desc("n_lines"))


def best_month(sales: DataFrame, k: int = 1) -> DataFrame:
    """Return the k months with the highest revenue."""
    totals = _ensure_measures(sales).groupBy(_month_number()).agg(_revenue())
    monthly_revenue = totals.select(_month_name(), "revenue")
    return top_k(monthly_revenue, "revenue", "month_name", k)


def month_product_city(sales: DataFrame) -> DataFrame:
    """Return revenue by month, category and city, lowest first."""
    grouped = _ensure_measures(sales).groupBy(_month_number(), "product", "city")
    return grouped.agg(_revenue()).orderBy("revenue")


def revenue_by_year(sales: DataFrame) -> DataFrame:
    """Return revenue by year."""
    return (
        _ensure_measures(sales)
        .groupBy(year("order_ts").alias("order_year"))
        .agg(_revenue())
    )


def filter_before_day_of_month(sales: DataFrame, cutoff_day: int = 10) -> DataFrame:
    """Return order lines whose day of month is before `cutoff_day`."""
    return sales.filter(dayofmonth("order_ts") < cutoff_day)
