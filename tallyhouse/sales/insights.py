"""Detailed sales analytics by city, product and month. Each function takes the clean lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    covar_samp,
    desc,
    expr,
    grouping,
    grouping_id,
    lit,
    median,
    min_by,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.functions.measures import exact_mean, money_sum, ratio
from tallyhouse.operators.baskets import association_rules
from tallyhouse.operators.summaries import global_aggregate, with_required_rows
from tallyhouse.sales.reports import EVENING_HOURS, MORNING_HOURS, revenue


def city_profile(sales: DataFrame) -> DataFrame:
    """Return orders, average order values, evening orders, peak hour and category count per city.

    Lines without an order id are excluded. All metrics come from one pass with two grouping sets:
    by order, with a bitmask of the hours in which the order has a line, and by category and price,
    with the units sold. Revenue is computed only from the second, much smaller set.
    """
    is_morning = col("hour").between(*MORNING_HOURS)
    order_and_product_totals = (
        sales.filter(col("order_id").isNotNull())
        .withColumn("hour", F.hour("order_ts"))
        .groupingSets(
            [["city", "order_id"], ["city", "product", "price_each"]],
            "city",
            "order_id",
            "product",
            "price_each",
        )
        .agg(
            bit_or(expr("shiftleft(1, hour)")).alias("hours"),
            F.sum("quantity").alias("units"),
            F.sum(when(is_morning, col("quantity"))).alias("morning_units"),
        )
    )
    order_hour_mask = when(col("order_id").isNotNull(), col("hours"))

    def count_orders(first_hour: int, last_hour: int) -> Column:
        range_mask = sum(1 << hour for hour in range(first_hour, last_hour + 1))
        return count_if(order_hour_mask.bitwiseAND(range_mask) != 0)

    def avg_order_value(units_col: str, n_orders: Column) -> Column:
        return ratio(F.sum(col(units_col) * col("price_each")), n_orders)

    city_metrics = order_and_product_totals.groupBy("city").agg(
        count("order_id").alias("n_orders"),
        avg_order_value("units", count("order_id")).alias("avg_order_value"),
        avg_order_value("morning_units", count_orders(*MORNING_HOURS)).alias(
            "morning_value"
        ),
        count_orders(*EVENING_HOURS).alias("evening_orders"),
        array(*(count_orders(hour, hour) for hour in range(24))).alias("hourly_orders"),
        count_distinct("product").alias("n_products"),
    )
    peak_orders = array_max("hourly_orders")
    peak_hour = when(peak_orders > 0, array_position("hourly_orders", peak_orders) - 1)
    return city_metrics.select(
        "city",
        "n_orders",
        "avg_order_value",
        col("morning_value").alias("morning_avg_order_value"),
        "evening_orders",
        peak_hour.cast("int").alias("peak_hour"),
        "n_products",
    )


def price_quantity_stats(sales: DataFrame) -> DataFrame:
    """Return mean quantity, price stddev and correlation, per category and overall (`is_total`)."""
    is_complete = col("price_each").isNotNull() & col("quantity").isNotNull()
    pairs = sales.select(
        "product",
        when(is_complete, col("price_each").cast("double")).alias("price"),
        when(is_complete, col("quantity")).alias("quantity"),
    )
    price = col("price")
    quantity = col("quantity")
    # Floating-point error can give a constant column a tiny variance, so compare min and max.
    price_varies = F.min(price) < F.max(price)
    quantity_varies = F.min(quantity) < F.max(quantity)
    price_stddev = when(price_varies, stddev_samp(price)).when(count(price) > 1, 0.0)
    correlation = ratio(
        covar_samp(price, quantity), price_stddev * stddev_samp(quantity)
    )
    stats = (
        pairs.rollup("product")
        .agg(
            (grouping("product") == 1).alias("is_total"),
            count(price).alias("n_lines"),
            exact_mean(quantity).alias("avg_quantity"),
            price_stddev.alias("price_stddev"),
            when(quantity_varies, correlation).alias("price_quantity_corr"),
        )
        .filter(col("n_lines") > 0)
    )
    return with_required_rows(
        stats, ["is_total", "product"], [True], ["n_lines"]
    ).select(
        "is_total",
        "product",
        "n_lines",
        "avg_quantity",
        "price_stddev",
        "price_quantity_corr",
    )


def orders_by_product(sales: DataFrame) -> DataFrame:
    """Rank categories by distinct order count."""
    order_counts = sales.groupBy("product").agg(
        count_distinct("order_id").alias("n_orders")
    )
    return order_counts.orderBy(desc("n_orders"))


def underperforming_products(sales: DataFrame) -> DataFrame:
    """Return the categories whose units and revenue are both below the median across categories."""
    product_totals = (
        sales.groupBy("product")
        .agg(F.sum("quantity").alias("units"), revenue())
        .dropna(subset=["product", "revenue"])
    )
    medians = struct(
        median("units").alias("median_units"), median("revenue").alias("median_revenue")
    )
    return (
        product_totals.withColumn("medians", global_aggregate(product_totals, medians))
        .select("product", "units", "revenue", "medians.*")
        .filter(col("units") < col("median_units"))
        .filter(col("revenue") < col("median_revenue"))
    )


def month_drivers(sales: DataFrame) -> DataFrame:
    """Return the best and worst months by revenue, each with its top category and top city."""
    month = F.month("order_ts").alias("month")
    dated_revenue = when(col("month").isNotNull(), col("revenue"))
    driver_totals = (
        sales.groupBy(month, "product", "city")
        .agg(revenue())
        .unpivot(["month", "revenue"], ["product", "city"], "driver_kind", "driver")
        .groupBy("month", "driver_kind", "driver")
        .agg(money_sum(dated_revenue).alias("driver_revenue"))
        .filter(col("driver_revenue").isNotNull())
    )
    top_driver = min_by(
        struct("driver", "driver_revenue"), struct(-col("driver_revenue"), "driver")
    )
    monthly_totals = driver_totals.groupBy("month", "driver_kind").agg(
        money_sum("driver_revenue").alias("month_revenue"), top_driver.alias("top")
    )
    summary = struct(col("month").alias("month_number"), "month_revenue", "top.*")
    extremes = monthly_totals.groupBy("driver_kind").agg(
        min_by(summary, struct(-col("month_revenue"), "month")).alias("best"),
        min_by(summary, struct("month_revenue", "month")).alias("worst"),
    )
    return extremes.unpivot(
        "driver_kind", ["best", "worst"], "extreme", "summary"
    ).select("extreme", "driver_kind", "summary.*")


def basket_pairs(sales: DataFrame) -> DataFrame:
    """Return all category pairs sold together, in both directions, with confidence and lift."""
    return association_rules(sales, "order_id", "product").withColumnsRenamed(
        {
            "item": "main_product",
            "partner": "associated_product",
            "n_baskets": "n_orders",
            "line_pairs": "pair_frequency",
        }
    )


def city_product_totals(sales: DataFrame) -> DataFrame:
    """Return lines, units and revenue per city and category, with subtotals labeled by `grain`."""
    measures = ["n_lines", "units", "revenue"]
    grain = lit(["city_product", "city", "product", "all"])[grouping_id()]
    totals = (
        sales.groupBy("city", "product")
        .agg(count("*").alias("n_lines"), F.sum("quantity").alias("units"), revenue())
        .cube("city", "product")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
    )
    key_cols = ["grain", "city", "product"]
    return with_required_rows(totals, key_cols, ["all"], ["n_lines"]).select(
        *key_cols, *measures
    )
