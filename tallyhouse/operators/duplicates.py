"""Deduplication and duplicate detection. Row comparisons are exact and null-safe.

Columns are packed into a single struct before comparison. This makes joins null-safe, and Spark
groups by a struct faster than by several string columns when nearly every key is unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    md5,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tallyhouse.operators.columns import require_columns
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.spreading import explode_range
from tallyhouse.sources.scratch import materialize


def merge_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Union and deduplicate the extracts, raising an error if their columns differ."""
    if not extracts:
        raise ValueError("There are no extracts to merge")
    first, *others = extracts
    aligned = (
        require_columns(extract, first.schema, f"Extract {number}")
        for number, extract in enumerate(others, start=2)
    )
    unioned = reduce(DataFrame.union, aligned, first)
    return unioned.select(_row_struct(unioned.columns)).distinct().select("row.*")


def find_new_rows(rows: DataFrame, existing: DataFrame, arrival_col: str) -> DataFrame:
    """Return the distinct rows not in `existing`, each with its earliest `arrival_col` value.

    `existing` has every column except `arrival_col`. Rows are deduplicated before the join, and
    both steps share one shuffle. `subtract` would send all duplicates of a row to a single task.
    """
    row_key = _row_struct(existing.columns)
    incoming = rows.groupBy(row_key).agg(F.min(arrival_col).alias(arrival_col))
    return incoming.join(existing.select(row_key), "row", "left_anti").select(
        "row.*", arrival_col
    )


def first_copies(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a stream on the full row and select `columns`, keeping only digests in state.

    Streams have no map-side aggregation, so all duplicates of a row would be shuffled to one task.
    To avoid that skew, rows are first deduplicated per input partition.
    """
    digest = unhex(md5(to_json(struct("*")))).alias("digest")
    hashed = rows.select(*columns, digest, spark_partition_id().alias("origin"))
    return (
        hashed.dropDuplicates(["digest", "origin"])
        .dropDuplicates(["digest"])
        .select(*columns)
    )


def duplicate_audit(
    rows: DataFrame, columns: Sequence[str] | None = None, allowed: int = 1
) -> DataFrame:
    """Return the occurrences of each row beyond the first `allowed`, with their `copy_number`.

    Duplicates are counted before the shuffle and numbered afterwards. A window over the columns
    would instead shuffle every occurrence and sort all duplicates of a row in one task.
    """
    return explode_duplicates(count_occurrences(rows, columns), allowed)


def find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Prefilter a table that is expected to be unique to a subset containing all its duplicates.

    Only row hashes are shuffled. If there are too many duplicate hashes to broadcast, the whole
    table is returned.
    """
    row_hash = xxhash64(*rows.columns)
    duplicate_hashes = materialize(
        find_duplicates(rows.select(row_hash.alias("row_hash")))
    )
    if not fits_broadcast(duplicate_hashes):
        return rows
    return rows.join(
        duplicate_hashes, row_hash == duplicate_hashes["row_hash"], "left_semi"
    )


def count_occurrences(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the rows per distinct combination of `columns` (default: all) as `n_copies`."""
    counts = rows.groupBy(_row_struct(columns or rows.columns)).agg(
        count("*").alias("n_copies")
    )
    return counts.select("row.*", "n_copies")


def find_duplicates(
    rows: DataFrame, columns: Sequence[str] | None = None, allowed: int = 1
) -> DataFrame:
    """Return the combinations of `columns` occurring more than `allowed` times, with `n_copies`."""
    return count_occurrences(rows, columns).filter(col("n_copies") > allowed)


def explode_duplicates(counts: DataFrame, allowed: int = 1) -> DataFrame:
    """Explode rows with an `n_copies` count into one row per occurrence beyond `allowed`."""
    duplicates = counts.filter(col("n_copies") > allowed)
    numbered = explode_range(
        duplicates, lit(allowed + 1), col("n_copies"), "copy_number"
    )
    return numbered.drop("n_copies")


def _row_struct(columns: Sequence[str]) -> Column:
    return struct(*columns).alias("row")
