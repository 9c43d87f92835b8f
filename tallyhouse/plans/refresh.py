"""Refresh the clean tables of multiple domains in one resumable run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.plans import hospital, jobs, sales, steps
from tallyhouse.sources.raw import fingerprint, read_raw
from tallyhouse.sources.schemas import (
    JOB_POSTINGS,
    PROCEDURE_INPUTS,
    SALES_EXTRACTS,
    VISIT_INPUTS,
    RawTable,
)
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.warehouse import (
    CLEAN_ENCOUNTERS,
    CLEAN_POSTINGS,
    CLEAN_PROCEDURES,
    CLEAN_SALES,
    DOMAINS,
    HOSPITAL,
    JOBS,
    SALES,
    Warehouse,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanTable:
    """Definition of a clean table: inputs (primary source first), builder and event time column."""

    domain: str
    name: str
    inputs: Sequence[RawTable]
    build: Callable[..., DataFrame]
    time_column: str


CLEAN_TABLES = (
    CleanTable(SALES, CLEAN_SALES, [SALES_EXTRACTS], sales.store_clean, "order_ts"),
    CleanTable(
        HOSPITAL,
        CLEAN_ENCOUNTERS,
        VISIT_INPUTS,
        hospital.store_clean_encounters,
        "start_ts",
    ),
    CleanTable(
        HOSPITAL,
        CLEAN_PROCEDURES,
        PROCEDURE_INPUTS,
        hospital.store_clean_procedures,
        "start_ts",
    ),
    CleanTable(JOBS, CLEAN_POSTINGS, [JOB_POSTINGS], jobs.store_clean, "date_posted"),
)


def refresh_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domains: Collection[str] = DOMAINS,
    force: bool = False,
) -> DataFrame:
    """Build the clean tables for `domains`; return each table's row counts and date range.

    All inputs are validated before anything is written. Each table is published with a fingerprint
    of its input files and is skipped if the fingerprint is unchanged, unless `force` is set.
    A rerun therefore builds only the tables that are unfinished or whose inputs have changed.
    """
    if not domains or not set(domains) <= set(DOMAINS):
        raise ValueError(f"The domains must be among {DOMAINS}, not {domains}")
    selected = [table for table in CLEAN_TABLES if table.domain in domains]
    inputs = {raw.name: raw for table in selected for raw in table.inputs}
    steps.read_validated(spark, data_dir, list(inputs.values()))
    refresh = partial(
        _refresh_table, spark, data_dir, output_dir or scratch_folder(spark), force
    )
    summaries = steps.run_concurrently(
        spark, [partial(refresh, table) for table in selected]
    )
    return reduce(DataFrame.unionByName, summaries)


def register_views(spark: SparkSession, output_dir: str) -> list[str]:
    """Register each existing clean table as a temp view of the same name; return the names."""
    registered = []
    for clean in CLEAN_TABLES:
        table = Warehouse(spark, output_dir, clean.domain).table(clean.name)
        if table.exists():
            table.read().createOrReplaceTempView(clean.name)
            registered.append(clean.name)
    return registered


def _refresh_table(
    spark: SparkSession, data_dir: str, output_dir: str, force: bool, clean: CleanTable
) -> DataFrame:
    table = Warehouse(spark, output_dir, clean.domain).table(clean.name)
    inputs = fingerprint(spark, data_dir, clean.inputs)
    if force or table.current().note.get("inputs") != inputs:
        raw_count = read_raw(spark, data_dir, clean.inputs[0]).count()
        clean.build(
            spark, data_dir, output_dir, note={"inputs": inputs, "raw_rows": raw_count}
        )
    else:
        log.info("%s is up to date", clean.name)
    event_date = col(clean.time_column).cast("date")
    return table.read().agg(
        lit(clean.name).alias("table_name"),
        lit(table.current().note["raw_rows"]).cast("long").alias("raw_rows"),
        count("*").alias("clean_rows"),
        count_if(event_date.isNull()).alias("undated_rows"),
        F.min(event_date).alias("first_day"),
        F.max(event_date).alias("last_day"),
    )
