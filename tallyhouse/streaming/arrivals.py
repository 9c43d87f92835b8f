"""Read raw tables as streaming sources."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import InputChangedError
from tallyhouse.sources.folders import Folder, child_path
from tallyhouse.sources.raw import check_columns, fingerprint, read_raw
from tallyhouse.sources.schemas import RawTable
from tallyhouse.sources.warehouse import Warehouse

# Maximum Parquet bytes per micro-batch, unless a single file is larger. Configurable per session.
BATCH_BYTES_SETTING = "spark.tallyhouse.streamBatchBytes"
DEFAULT_BATCH_BYTES = 64 << 30

# Approximate minimum number of micro-batches in a replay, even for a small table.
MIN_REPLAY_BATCHES = 3

_MANIFEST = "pieces.txt"


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table: RawTable,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory using the declared schema."""
    reader = spark.readStream.schema(table.schema)
    reader = reader.option("maxBytesPerTrigger", batch_bytes or _max_batch_bytes(spark))
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(str(source_dir))


def replay_as_stream(warehouse: Warehouse, data_dir: str, table: RawTable) -> DataFrame:
    """Replay a raw table as a stream, regardless of its format or file count.

    Micro-batches consist of whole files, so the table is first split into smaller ones. These are
    staged in the warehouse so that a later run can resume. Raises `InputChangedError` if the table
    has changed since it was staged.
    """
    spark = warehouse.spark
    check_columns(spark, data_dir, table)
    input_fingerprint = fingerprint(spark, data_dir, [table])
    staging = Folder(spark, child_path(warehouse.path, "stream_inputs", table.name))
    if not staging.holds(_MANIFEST):
        name = uuid.uuid4().hex
        df = read_raw(spark, data_dir, table)
        rows_per_file = math.ceil(df.count() / MIN_REPLAY_BATCHES)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            child_path(staging.uri(), name)
        )
        staging.publish_text(_MANIFEST, f"{name} {input_fingerprint}")
    name, stored_fingerprint = staging.read_text(_MANIFEST).split()
    if stored_fingerprint != input_fingerprint:
        raise InputChangedError(
            f"{table.name} has changed; replay it into a new output folder"
        )

    source_dir = child_path(staging.uri(), name)
    n_bytes = (
        spark.read.format("binaryFile").load(source_dir).agg(F.sum("length")).first()[0]
    )
    batch_bytes = min(n_bytes // MIN_REPLAY_BATCHES, _max_batch_bytes(spark))
    return read_file_stream(spark, source_dir, table, batch_bytes)


def _max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
