"""Incrementally update daily revenue per product category as sales lines arrive.

The streaming query is stateless. Processed lines are stored in a history table sorted by day.
Duplicates share the same day, so each micro-batch is deduplicated only against the days it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from tallyhouse.functions.dates import epoch_day
from tallyhouse.functions.measures import money_sum
from tallyhouse.functions.parsing import month_first_time
from tallyhouse.operators.duplicates import find_new_rows
from tallyhouse.sales.cleaning import clean_merged, drop_invalid_lines, select_raw_lines
from tallyhouse.sales.reports import revenue
from tallyhouse.sources.keyed_tables import KeyedTable
from tallyhouse.sources.schemas import SALES_EXTRACTS
from tallyhouse.sources.warehouse import SALES, Warehouse
from tallyhouse.streaming.arrivals import replay_as_stream
from tallyhouse.streaming.running import run_batches

TOTALS = "sales_daily_revenue"
KEY = ("order_day", "product")

# Day number for lines with a null date. Two-digit years start at day 0, so it cannot collide.
_NULL_DAY_SENTINEL = -1


def daily_revenue(deduplicated_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated raw lines into line counts and revenue per day and category."""
    sales = clean_merged(deduplicated_df).withColumn(
        "order_day", col("order_ts").cast("date")
    )
    return sales.groupBy(*KEY).agg(count("*").alias("n_lines"), revenue())


def maintain_daily_revenue(
    extracts: DataFrame, output_dir: str | None = None, poll: str | None = None
) -> DataFrame:
    """Upsert daily totals from a stream of raw extracts and return the stored totals.

    Each commit to the totals records the history version it includes, so a micro-batch that is
    retried after a restart is not counted twice.
    """
    warehouse = Warehouse(extracts.sparkSession, output_dir, SALES)
    history = warehouse.table(f"{TOTALS}_lines")
    totals = KeyedTable(warehouse.table(TOTALS), KEY)
    if not history.exists():
        totals.start_empty(daily_revenue(select_raw_lines(extracts)).schema)
        history.start_empty(_dated_lines(extracts).schema)

    def process_batch(batch_df: DataFrame) -> None:
        lines = _dated_lines(batch_df)
        days = [row.day for row in lines.select("day").distinct().collect()]
        existing = select_raw_lines(history.read().filter(col("day").isin(days)))
        staged = history.prepare(
            find_new_rows(lines, existing, "day").sortWithinPartitions("day")
        )
        if totals.note().get("includes", 0) < staged.number:
            updates = _increment_totals(
                totals.read(), daily_revenue(history.rows_of(staged))
            )
            totals.upsert(updates, {"includes": staged.number})
        history.append_prepared(staged)

    run_batches(extracts, process_batch, warehouse.stream_checkpoint(TOTALS), poll)
    return totals.read()


def replay_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the extracts in `data_dir` and return line counts and revenue per day and category.

    This reproduces the live stream's output for historical data. Rerunning with the same
    `output_dir` resumes from the next micro-batch. Do not use the live stream's `output_dir`.
    """
    warehouse = Warehouse(spark, output_dir, SALES)
    return maintain_daily_revenue(
        replay_as_stream(warehouse, data_dir, SALES_EXTRACTS), warehouse.output_dir
    )


def _dated_lines(extracts: DataFrame) -> DataFrame:
    day = epoch_day(month_first_time(col("order_date")))
    return drop_invalid_lines(select_raw_lines(extracts)).withColumn(
        "day", coalesce(day, lit(_NULL_DAY_SENTINEL))
    )


def _increment_totals(totals: DataFrame, increments: DataFrame) -> DataFrame:
    """Add `increments` to `totals` and return only the updated rows."""
    return (
        increments.withColumn("is_changed", lit(True))
        .unionByName(totals, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            money_sum("revenue").alias("revenue"),
            bool_or("is_changed").alias("is_changed"),
        )
        .filter("is_changed")
        .drop("is_changed")
    )
