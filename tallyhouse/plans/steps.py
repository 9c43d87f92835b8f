"""Pipeline steps shared across all domains."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.summaries import with_required_rows
from tallyhouse.sources.raw import check_columns, read_raw_tables
from tallyhouse.sources.schemas import RawTable
from tallyhouse.sources.warehouse import Warehouse

MAX_CONCURRENT_STEPS = 8

Result = TypeVar("Result")
Transform = Callable[[DataFrame], DataFrame]


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for every step to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def read_validated(
    spark: SparkSession, data_dir: str, tables: Sequence[RawTable]
) -> list[DataFrame]:
    """Validate the columns of all the given raw tables, then read them."""
    run_concurrently(
        spark, [partial(check_columns, spark, data_dir, table) for table in tables]
    )
    return read_raw_tables(spark, data_dir, tables)


def stage_snapshot(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    note: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write `df` to the table `name` and return its staging snapshot, `<name>_staged`."""
    table = warehouse.table(name)
    table.replace(df, note=note)
    return warehouse.table(f"{name}_staged").snapshot_of(table)


def audit_and_publish(
    warehouse: Warehouse,
    name: str,
    staged: DataFrame,
    clean: Transform,
    audits: Mapping[str, Transform],
    note: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write all audit results for a staging table, then publish its cleaned rows as `name`."""
    table = warehouse.table(name)

    def write_audit(audit_name: str) -> DataFrame:
        return warehouse.table(audit_name).replace(audits[audit_name](staged))

    writes = [
        partial(table.prepare, clean(staged)),
        *(partial(write_audit, x) for x in audits),
    ]
    prepared_version, *_ = run_concurrently(warehouse.spark, writes)
    return table.replace_prepared(prepared_version, note)


def store_reports(
    warehouse: Warehouse, *report_groups: tuple[DataFrame, Mapping[str, Transform]]
) -> dict[str, DataFrame]:
    """Write each report to its own table and return the tables read back, keyed by report name.

    Each group pairs a clean source DataFrame with the reports computed from it.
    """

    def write_report(
        name: str, transform: Transform, source: DataFrame
    ) -> tuple[str, DataFrame]:
        return name, warehouse.report(name).replace(transform(source))

    writes = [
        partial(write_report, name, transform, source)
        for source, reports in report_groups
        for name, transform in reports.items()
    ]
    return dict(run_concurrently(warehouse.spark, writes))


def control_totals(
    reports: Mapping[str, DataFrame], totals: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per report with its name, `n_rows` and control totals for reconciliation.

    `totals` maps each total to its candidate source columns. A report may contain at most one of
    them; if it has none, that total is null.
    """

    def select_measures(name: str, report: DataFrame) -> DataFrame:
        measures = [
            col(column).alias(total)
            for total, columns in totals.items()
            for column in columns
            if column in report.columns
        ]
        return report.select(lit(name).alias("report"), *measures)

    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (select_measures(name, report) for name, report in reports.items()),
    )
    summary = unioned.groupBy("report").agg(
        count("*").alias("n_rows"), *(F.sum(total).alias(total) for total in totals)
    )
    return with_required_rows(summary, ["report"], list(reports), ["n_rows"])
