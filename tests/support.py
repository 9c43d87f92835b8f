"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import schemas
from tallyhouse.sources.folders import Folder

ALL_RAW_TABLES = (
    schemas.SALES_EXTRACTS,
    *schemas.VISIT_INPUTS,
    schemas.PROCEDURES,
    schemas.ENCOUNTER_FILES,
    schemas.JOB_POSTINGS,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def _to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table.schema), path)


def write_raw_table(data_dir, table, rows):
    write_parquet(Path(data_dir) / f"{table.name}.parquet", table, rows)
    return str(data_dir)


def collect_tuples(df):
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df):
    """Collect the rows into a Counter of tuples."""
    return Counter(collect_tuples(df))


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the raw tables in a directory and return (column names, rows)."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""

    def sort_key(row):
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result_df, data_dir, statement):
    columns, expected = run_sql(data_dir, statement)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_same_rows(collect_tuples(result_df), expected)


def get_executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_publishing(table_name, version=None):
    """Inject a failure between writing and publishing a table's files; expect the block to raise."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        is_target_table = folder.uri().endswith(f"/{table_name}/versions")
        if is_target_table and version in (None, int(name.removesuffix(".json"))):
            raise SimulatedJobFailure("stopped for the test")
        return original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
