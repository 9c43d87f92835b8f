"""Daily demand forecasting per product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallyhouse.functions.dates import epoch_day

HISTORY_START = date(2019, 1, 1)
FORECAST_START = date(2019, 12, 1)
FORECAST_END = date(2019, 12, 31)

# Days more than this many IQRs outside the quartiles are outliers (one-off wholesale orders).
OUTLIER_RANGES = 3


def demand_forecast(
    sales: DataFrame,
    history_start: date = HISTORY_START,
    forecast_start: date = FORECAST_START,
    forecast_end: date = FORECAST_END,
) -> DataFrame:
    """Return forecast and actual daily units for each category.

    The model is a linear trend with multiplicative day-of-week seasonality, fitted per category
    to the days before `forecast_start` after clipping outliers. Lines are aggregated by day
    first, so each fit uses one row per calendar day regardless of category size.
    """
    is_history = col("order_day") < forecast_start
    by_product = Window.partitionBy("product")
    by_weekday = Window.partitionBy("product", dayofweek("order_day"))

    history_units = when(is_history, col("actual_units"))
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = OUTLIER_RANGES * (q3 - q1)
    clipped_units = when(
        is_history, least(greatest(history_units, q1 - margin), q3 + margin)
    )

    day = epoch_day(col("order_day"))
    slope = regr_slope("usual", day)
    intercept = regr_intercept("usual", day)
    trend = greatest(
        intercept.over(by_product) + slope.over(by_product) * day, lit(0.0)
    )
    weekday_factor = try_divide(
        F.sum("usual").over(by_weekday),
        F.sum(when(is_history, col("trend"))).over(by_weekday),
    )
    return (
        _daily_units(sales, history_start, forecast_start, forecast_end)
        .withColumn(
            "quartiles", percentile(history_units, [0.25, 0.75]).over(by_product)
        )
        .withColumn("usual", clipped_units)
        .withColumn("trend", trend)
        .withColumn("forecast_units", greatest(col("trend") * weekday_factor, lit(0.0)))
        .filter(~is_history)
        .select("product", "order_day", "actual_units", "forecast_units")
    )


def _daily_units(
    sales: DataFrame, start: date, forecast_start: date, end: date
) -> DataFrame:
    """Return zero-filled daily units from `start` to `end` for categories with sales history."""
    is_eligible = col("product").isNotNull() & col("order_day").between(start, end)
    daily_sales = (
        sales.withColumn("order_day", col("order_ts").cast("date"))
        .groupBy("product", "order_day")
        .agg(F.sum(when(is_eligible, col("quantity"))).alias("units"))
        .filter(col("units").isNotNull())
    )
    product_series = daily_sales.groupBy("product").agg(
        map_from_entries(collect_list(struct("order_day", "units"))).alias("units_on"),
        F.min("order_day").alias("first_sale"),
    )
    units = coalesce(try_element_at("units_on", "order_day"), lit(0))
    return (
        product_series.filter(col("first_sale") < forecast_start)
        .withColumn("order_day", explode(sequence(lit(start), lit(end))))
        .select("product", "order_day", units.alias("actual_units"))
    )
