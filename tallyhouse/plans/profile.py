"""Profile the raw tables to find data quality issues without inspecting individual rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.quality import column_profile
from tallyhouse.plans import steps
from tallyhouse.sources.schemas import (
    JOB_POSTINGS,
    PROCEDURES,
    SALES_EXTRACTS,
    VISIT_INPUTS,
)
from tallyhouse.sources.warehouse import Warehouse

PROFILED_TABLES = (SALES_EXTRACTS, *VISIT_INPUTS, PROCEDURES, JOB_POSTINGS)


def profile_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each raw string column's missing and padded counts, cardinality and mode."""
    inputs = steps.read_validated(spark, data_dir, PROFILED_TABLES)
    profiles = [
        column_profile(df).select(lit(table.name).alias("table_name"), "*")
        for table, df in zip(PROFILED_TABLES, inputs)
    ]
    profile_table = Warehouse(spark, output_dir, "profiles").table("raw_columns")
    return profile_table.replace(reduce(DataFrame.union, profiles))
