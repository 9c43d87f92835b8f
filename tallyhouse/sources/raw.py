"""Read raw tables from a data directory.

A table called NAME is read from `NAME.parquet`, falling back to `NAME.csv`, a CSV export with a
header row. Either may be a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.errors import ColumnMismatchError
from tallyhouse.operators.columns import normalize_headers, require_columns
from tallyhouse.sources.folders import Folder, child_path
from tallyhouse.sources.schemas import RawTable

EXTENSIONS = ("parquet", "csv")

# Quotes are escaped by doubling. A malformed record or mismatched header fails the job.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Set to false to skip the scan for multiline records. Only safe if no field contains a line break.
MULTI_LINE_SETTING = "spark.tallyhouse.csvMultiLine"

# Per-type defaults that the reader fills in for a missing column. Each sorts above any real value.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\U0010FFFF absent'",
    "bigint": "9223372036854775783L",
    "timestamp_ntz": "TIMESTAMP_NTZ '+200000-01-01 00:00:00'",
}


def resolve_table_path(spark: SparkSession, data_dir: str, table: RawTable) -> str:
    """Return the path of a raw table, preferring Parquet over CSV."""
    for extension in EXTENSIONS:
        path = child_path(data_dir, f"{table.name}.{extension}")
        if Folder(spark, path).exists():
            return path
    raise FileNotFoundError(
        f"{data_dir} holds neither {table.name}.parquet nor {table.name}.csv"
    )


def is_parquet(path: str) -> bool:
    """Return whether a path from `resolve_table_path` points to Parquet data."""
    return path.endswith(".parquet")


def read_raw(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    """Read a raw table with its declared schema, without type inference."""
    path = resolve_table_path(spark, data_dir, table)
    if is_parquet(path):
        return spark.read.schema(table.schema).parquet(path)
    return ingest_csv(spark, [path], table)


def read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[RawTable]
) -> list[DataFrame]:
    """Read several raw tables and return them in the order given."""
    return [read_raw(spark, data_dir, table) for table in tables]


def check_columns(spark: SparkSession, data_dir: str, table: RawTable) -> None:
    """Raise an error if an input's columns do not match its declared schema.

    Spark fills columns missing from a Parquet file with nulls, so jobs that write results call
    this first. Every file is validated on the executors.
    """
    path = resolve_table_path(spark, data_dir, table)
    if not is_parquet(path):
        _read_files(spark, path, table, multi_line=False)
        return
    require_columns(spark.read.parquet(path, mergeSchema=True), table.schema, path)
    if not Folder(spark, path).is_file():
        _validate_file_columns(spark, path, table)


def ingest_csv(spark: SparkSession, paths: Sequence[str], table: RawTable) -> DataFrame:
    """Read and union a table's CSV exports. Empty fields become null and leading zeros are kept.

    Columns are matched by header, so their order may differ between paths. All files within a
    directory must have the same header.
    """
    return reduce(
        DataFrame.unionByName, (_read_export(spark, path, table) for path in paths)
    )


def fingerprint(spark: SparkSession, data_dir: str, tables: Iterable[RawTable]) -> str:
    """Hash the tables' file metadata to detect changes, without reading file contents."""
    paths = [resolve_table_path(spark, data_dir, table) for table in tables]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(files.agg(digest).first()[0])


def has_tables(spark: SparkSession, data_dir: str, tables: Iterable[RawTable]) -> bool:
    """Return whether all the given raw tables exist in `data_dir`."""
    folder = Folder(spark, data_dir)
    return all(
        any(folder.holds(f"{table.name}.{ext}") for ext in EXTENSIONS)
        for table in tables
    )


def _validate_file_columns(spark: SparkSession, path: str, table: RawTable) -> None:
    """Raise an error if any Parquet file is missing a declared column.

    Predicate pushdown skips valid files using footer statistics, so none of their data is read.
    """
    sentinel_schema = StructType()
    has_missing_column = lit(False)
    for field in table.schema:
        sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        sentinel_schema.add(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
        )
        has_missing_column |= col(field.name) == expr(sentinel)
    invalid_df = (
        spark.read.schema(sentinel_schema).parquet(path).filter(has_missing_column)
    )
    if file := invalid_df.agg(F.min("_metadata.file_path")).first()[0]:
        raise ColumnMismatchError(
            f"{unquote(file)} lacks some of the columns {table.columns}"
        )


def _read_export(spark: SparkSession, path: str, table: RawTable) -> DataFrame:
    """Read a CSV export, using multiline mode only where needed as it prevents file splitting."""
    multi_line_files = _files_with_quoted_line_breaks(spark, path)
    if not multi_line_files:
        return _read_files(spark, path, table, multi_line=False)
    is_multi_line = col("_metadata.file_path").isin(multi_line_files)
    splittable_df = _read_files(
        spark, path, table, multi_line=False, only=~is_multi_line
    )
    return splittable_df.union(
        _read_files(spark, path, table, multi_line=True, only=is_multi_line)
    )


def _files_with_quoted_line_breaks(spark: SparkSession, path: str) -> list[str]:
    """List the files that contain a line break inside a quoted field.

    Such a field leaves a line with an odd number of quotes, which is detectable in any input split.
    """
    if spark.conf.get(MULTI_LINE_SETTING, "true") == "false":
        return []
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    unbalanced_df = spark.read.text(str(path)).filter(n_quotes % 2 == 1)
    return [
        file
        for (file,) in unbalanced_df.select("_metadata.file_path").distinct().collect()
    ]


def _read_files(
    spark: SparkSession,
    path: str,
    table: RawTable,
    multi_line: bool,
    only: Column | None = None,
) -> DataFrame:
    header_mapping = {**{name: name for name in table.columns}, **table.headers}
    df = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(str(path))
    if only is not None:
        df = df.filter(only)
    file_stem = regexp_replace(
        df.metadataColumn("_metadata")["file_name"], r"\.csv.*", ""
    )
    df = normalize_headers(df, header_mapping)
    if table.extract_column and table.extract_column not in df.columns:
        df = df.withColumn(table.extract_column, file_stem)
    for name in table.types.keys() & df.columns:
        df = df.withColumn(name, col(name).cast(table.types[name]))
    return require_columns(df, table.schema, str(path))
