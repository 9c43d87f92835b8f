"""Repartitioning helpers for data that fans out after a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, least, sequence, sqrt


def get_num_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(partitions or spark.sparkContext.defaultParallelism)


def repartition_by_hash(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Hash-partition rows by `columns` so that a subsequent fan-out runs across all tasks.

    The partition count is explicit because adaptive query execution only sees the size before the
    fan-out and would otherwise coalesce the rows into a single partition.
    """
    return df.repartition(get_num_partitions(df.sparkSession), *columns)


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, in `output_col`.

    A range of n values is distributed across tasks in blocks of about sqrt(n). This lets the whole
    cluster expand a range of billions without building large arrays.
    """
    block_size = ceil(sqrt(last - first + 1))
    block_start = col(output_col)
    blocks = df.withColumn(
        output_col, explode(sequence(first.cast("long"), last, block_size))
    )
    numbers = sequence(block_start, least(block_start + block_size - 1, last))
    return repartition_by_hash(blocks, *blocks.columns).withColumn(
        output_col, explode(numbers)
    )
