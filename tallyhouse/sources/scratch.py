"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import TemporaryFolder, child_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_folder(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory in shared storage and return its URI.

    It is deleted when the enclosing `scratch_scope` exits or, without one, on application exit.
    """
    folder = TemporaryFolder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.uri()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    A stream would otherwise accumulate intermediate results from every micro-batch. DataFrames
    materialized inside the block must not be used after it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it gives the optimizer
    accurate size statistics, so a later join broadcasts it only if it is small. `folder` is an
    unused scratch directory to write to, such as one created outside the current scope.
    """
    path = child_path(folder or scratch_folder(rows.sparkSession), "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
