"""Customer analytics over parsed order lines. Buyers are identified only by their address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    lit,
    log1p,
    nullif,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from tallyhouse.functions.dates import month_start, calendar_months_between
from tallyhouse.functions.measures import MONEY_SUM_TYPE, percent, ratio
from tallyhouse.operators.cleaning import city_of
from tallyhouse.operators.clustering import assign_clusters
from tallyhouse.sales.reports import line_value
from tallyhouse.sources.scratch import materialize

# Sketches of 2^14 hashes are exact up to that cardinality, and within about 0.8% beyond it.
SKETCH_SIZE_LOG2 = 14

# A clock reset to the epoch writes year 70, or 69 if behind UTC. Such orders have no valid month.
RESET_CLOCK_YEARS = (1970, 2069)


def buyer() -> Column:
    """Return the buyer key: the raw purchase address, or null if it is missing or empty."""
    return nullif(col("purchase_address"), lit(""))


def approx_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers per month, by city and overall (`all_cities`).

    Theta sketches retain the smallest hashes, so estimates are unaffected by duplicates or row
    order. Monthly totals come from the union of the per-city sketches.
    """
    month = month_start(col("order_ts")).alias("order_month")
    city_sketches = (
        lines.groupBy(month, city_of(col("purchase_address")).alias("city"))
        .agg(
            count("order_ts").alias("n_lines"),
            theta_sketch_agg("order_id", SKETCH_SIZE_LOG2).alias("orders"),
            theta_sketch_agg(buyer(), SKETCH_SIZE_LOG2).alias("buyers"),
        )
        .filter(col("n_lines") > 0)
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, SKETCH_SIZE_LOG2))

    return (
        city_sketches.groupingSets(
            [["order_month", "city"], ["order_month"]], "order_month", "city"
        )
        .agg(
            (grouping("city") == 1).alias("all_cities"),
            F.sum("n_lines").alias("n_lines"),
            estimate_distinct("orders").alias("approx_orders"),
            estimate_distinct("buyers").alias("approx_buyers"),
        )
        .select(
            "order_month",
            "all_cities",
            "city",
            "n_lines",
            "approx_orders",
            "approx_buyers",
        )
    )


def buyer_totals(lines: DataFrame) -> DataFrame:
    """Return each buyer's order count and revenue (0 if all line values are null)."""
    return (
        lines.filter(col("order_id").isNotNull() & buyer().isNotNull())
        .groupBy("purchase_address")
        .agg(
            count_distinct("order_id").alias("n_orders"),
            coalesce(F.sum(line_value()), lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
        )
    )


def buyer_value(lines: DataFrame) -> DataFrame:
    """Return one row with the buyer and repeat buyer counts, and revenue per buyer and order."""
    return buyer_totals(lines).agg(
        count("*").alias("n_buyers"),
        count_if(col("n_orders") > 1).alias("n_repeat_buyers"),
        ratio(F.sum("revenue"), count("*")).alias("revenue_per_buyer"),
        ratio(F.sum("revenue"), F.sum("n_orders")).alias("revenue_per_order"),
    )


def _active_months(lines: DataFrame) -> DataFrame:
    """Return one row per buyer and order month, with the buyer's `first_month`.

    Deduplicating by buyer and month first limits each window partition to at most one row per
    calendar month.
    """
    month = month_start(col("order_ts")).alias("order_month")
    valid_lines = lines.filter(~year("order_ts").isin(*RESET_CLOCK_YEARS))
    active = valid_lines.select(buyer().alias("buyer"), month).dropna().distinct()
    return active.withColumn(
        "first_month", F.min("order_month").over(Window.partitionBy("buyer"))
    )


def monthly_buyers(lines: DataFrame) -> DataFrame:
    """Return the exact buyer count per month, split into new and returning buyers."""
    is_new = col("order_month") == col("first_month")
    return (
        _active_months(lines)
        .groupBy("order_month")
        .agg(
            count("*").alias("n_buyers"),
            count_if(is_new).alias("n_new"),
            count_if(~is_new).alias("n_returning"),
        )
        .orderBy("order_month")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute buyer retention by first-order month cohort and months since the first order.

    This separates growth due to acquisition from growth due to retention. Months in which a cohort
    has no orders are omitted.
    """
    months_later = calendar_months_between(
        col("first_month"), col("order_month")
    ).alias("months_later")
    cohort_size = F.max("n_buyers").over(Window.partitionBy("first_month"))
    return (
        _active_months(lines)
        .groupBy("first_month", months_later)
        .agg(count("*").alias("n_buyers"))
        .withColumn("retained_pct", percent(col("n_buyers"), cohort_size))
        .orderBy("first_month", "months_later")
    )


def customer_segments(lines: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster buyers by order frequency and total spend.

    Both features are log-scaled. Segments are numbered from the least to the most valuable.
    """
    log_frequency = log1p("n_orders")
    log_spend = log1p(greatest(col("revenue").cast("double"), lit(0.0)))
    buyers = materialize(buyer_totals(lines))
    return assign_clusters(buyers, [log_frequency, log_spend], n_segments, "segment")
