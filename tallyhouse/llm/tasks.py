"""Run NumPy code inside Spark tasks, slicing the input to bound worker memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, wraps
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import lengths_to_offsets, is_run_start
from tallyhouse.llm.texts import Texts
from tallyhouse.sources.folders import Folder, TemporaryFolder, child_path
from tallyhouse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)

# Target number of text bytes or list items per function call. A longer row is never split.
SLICE_SIZE = 1 << 19

# Arrow batch size used instead of Spark's 64 MB default, unless the session sets its own.
ARROW_BATCH_BYTES = 8 * SLICE_SIZE

# Broadcast threshold for tables with a few numeric columns, equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Arrays summed across tasks are split into one block per core, with at least this many blocks.
MIN_SUMMED_BLOCKS = 8

PARCEL_SCHEMA = "bucket long, records binary"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_arrow_udf(
    function: Callable[..., pa.Array],
    return_type: DataType | str,
    *columns: Column | str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `function` to `columns` as an Arrow UDF, in slices sized by the first column."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = _compute_slices(arrays[0], slice_size)
        return pa.concat_arrays(
            [function(*(array[part] for array in arrays)) for part in slices]
        )

    _prepare_workers(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)(*columns)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `function` to each slice of `rows`. Slices are sized by the last column."""
    _prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: map(function, _slice_batches(batches, slice_size)), schema
    )


def sum_over_slices(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    slice_size: int = SLICE_SIZE,
) -> np.ndarray:
    """Sum all slices into an array of the given shape, using `accumulate` to add each in place.

    Each task computes a partial sum of its slices. The partial sums are split into blocks and
    reduced per block on the executors, so the driver receives one array regardless of task count.
    """
    n_blocks = max(rows.sparkSession.sparkContext.defaultParallelism, MIN_SUMMED_BLOCKS)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in _slice_batches(batches, slice_size):
            accumulate(total, batch)
        if total.any():
            blocks = [
                block.tobytes() for block in np.array_split(total.ravel(), n_blocks)
            ]
            yield pa.record_batch({"block": np.arange(n_blocks), "sums": blocks})

    def sum_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(part.as_py()) for batch in batches for part in batch["sums"]
        )
        yield pa.record_batch({"block": [key[0].as_py()], "sums": [total.tobytes()]})

    _prepare_workers(rows.sparkSession)
    schema = "block long, sums binary"
    with _shuffle_cleanup_scope(rows.sparkSession):
        blocks = (
            rows.mapInArrow(sum_partition, schema)
            .groupBy("block")
            .applyInArrow(sum_block, schema)
        )
        sums = b"".join(block_sums for _, block_sums in sorted(blocks.collect()))
    return np.frombuffer(sums).reshape(shape) if sums else np.zeros(shape)


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Compress records into one PARCEL_SCHEMA row per bucket, far cheaper than a row per record."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(buckets[order]))
    payloads = Texts(
        records.take(order).tobytes(), np.append(starts, len(order)) * records.itemsize
    )
    compressed = Texts.joining(
        map(zstandard.ZstdCompressor(level=1).compress, payloads)
    )
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "records": compressed.to_arrow()}
    )


def map_buckets(
    parcels: DataFrame,
    layout: np.dtype,
    function: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group packed records by bucket, unpack them, and apply `function` to each bucket."""

    def unpack_and_apply(bucket: pa.Table) -> pa.Table:
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, bucket["records"].to_pylist())
        )
        return pa.table(function(np.frombuffer(data, layout)))

    return parcels.groupBy("bucket").applyInArrow(unpack_and_apply, schema)


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` in the shared folder and let Spark clean up the upstream shuffle files."""
    with _shuffle_cleanup_scope(rows.sparkSession):
        return materialize(rows, folder)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        folder = scratch_folder(SparkSession.active())
        with scratch_scope():
            return store(operator(*args, **kwargs), folder)

    return wrapper


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table with few enough rows. Otherwise a join shuffles it."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


@contextmanager
def _shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries both created and executed inside the block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _compute_slices(column: pa.Array, size: int) -> list[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())
    starts = np.flatnonzero(is_run_start(offsets[:-1] // size)).tolist()
    return [
        slice(start, end) for start, end in pairwise([*(starts or [0]), len(column)])
    ]


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[part]
        for batch in batches
        for part in _compute_slices(batch.columns[-1], size)
    )


def _prepare_workers(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    _ship_library(spark.sparkContext)


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship the library's source to the executors once, so they do not need it installed."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    location = TemporaryFolder(spark, shared_folder(spark)).uri()
    Folder(spark, location).write_bytes("tallyhouse-sources.zip", archive.getvalue())
    context.addPyFile(child_path(location, "tallyhouse-sources.zip"))
