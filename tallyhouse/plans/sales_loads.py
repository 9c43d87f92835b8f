"""Incrementally load monthly sales extracts into a deduplicated table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    lit,
    substring,
    when,
)

from tallyhouse.operators.duplicates import find_new_rows
from tallyhouse.plans import steps
from tallyhouse.sales.cleaning import select_raw_lines
from tallyhouse.sources.schemas import SALES_EXTRACTS
from tallyhouse.sources.tables import Table, Version
from tallyhouse.sources.warehouse import SALES, Warehouse

LOADED = "sales_loaded"
LOG_SCHEMA = "extract_month string, n_read bigint, n_inserted bigint, n_skipped bigint, n_stored bigint"

# The "MM/" prefix of a raw order date, for each month.
MONTH_PREFIXES = [f"{month:02d}/" for month in range(1, 13)]


def load_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append pending extracts to the table of distinct lines and return its load log.

    The result equals a full merge of all extracts, but each load processes only its own lines and
    those of the months it overlaps. The log has one row per extract with the number of lines read,
    inserted and skipped, and the table's row count after the load.
    """
    [extracts] = steps.read_validated(spark, data_dir, [SALES_EXTRACTS])
    return load_extracts(Warehouse(spark, output_dir, SALES).table(LOADED), extracts)


def load_extracts(table: Table, extracts: DataFrame, batch_size: int = 1) -> DataFrame:
    """Load the extracts missing from the load log in `extract_month` order and return the log.

    Each extract is committed as a separate version containing its new lines and its log entry, so
    an interrupted load commits nothing and a restart resumes at the first unfinished extract. Each
    job covers `batch_size` extracts; larger batches are faster, but a failure can lose the batch.
    """
    if not table.exists():
        table.start_empty(select_raw_lines(extracts).schema)
    n_stored = table.current().note.get("n_stored", 0)
    for batch in batched(_pending_extracts(table, extracts), batch_size):
        loads = _prepare_loads(table, extracts, batch)
        counts = steps.run_concurrently(
            table.spark, [table.rows_of(load).count for load in loads]
        )
        for extract, load, n_inserted in zip(batch, loads, counts, strict=True):
            n_stored += n_inserted
            log_entry = {
                "extract_month": extract.extract_month,
                "n_read": extract.n_read,
                "n_inserted": n_inserted,
                "n_skipped": extract.n_read - n_inserted,
                "n_stored": n_stored,
            }
            table.append_prepared(load, log_entry)
    return read_load_log(table).orderBy("extract_month")


def read_load_log(table: Table) -> DataFrame:
    """Return one row per completed load."""
    return table.notes(LOG_SCHEMA).filter(col("extract_month").isNotNull())


def _pending_extracts(table: Table, extracts: DataFrame) -> list[Row]:
    """Return the name, row count and order month prefixes of each extract not yet loaded."""
    loaded_months = [entry.extract_month for entry in read_load_log(table).collect()]
    prefix = substring("order_date", 1, 3)
    pending = (
        extracts.filter(~col("extract_month").isin(loaded_months))
        .groupBy(
            "extract_month", when(prefix.isin(MONTH_PREFIXES), prefix).alias("prefix")
        )
        .count()
        .groupBy("extract_month")
        .agg(
            F.sum("count").alias("n_read"),
            collect_list("prefix").alias("month_prefixes"),
        )
    )
    return sorted(pending.collect(), key=lambda extract: extract.extract_month)


def _prepare_loads(
    table: Table, extracts: DataFrame, batch: Sequence[Row]
) -> list[Version]:
    """Write one uncommitted version per extract in the batch, with the lines first seen in it.

    Duplicates share an order date, so existing lines from other months cannot match. They are
    filtered out before the shuffle, and sorting the files by date lets the scan skip whole blocks.
    """
    extract_months = [extract.extract_month for extract in batch]
    incoming = extracts.filter(col("extract_month").isin(extract_months)).withColumn(
        "load", array_position(lit(extract_months), col("extract_month")) - 1
    )
    batch_prefixes = {prefix for extract in batch for prefix in extract.month_prefixes}
    existing = table.read()
    order_date = col("order_date")
    for prefix in sorted(set(MONTH_PREFIXES) - batch_prefixes):
        existing = existing.filter(order_date.isNull() | ~order_date.startswith(prefix))
    new_lines = find_new_rows(incoming, existing, "load").sortWithinPartitions(
        "load", "order_date"
    )
    return table.prepare_series(new_lines, "load", len(batch))
