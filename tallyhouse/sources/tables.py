"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, and its append mode exposes
files one at a time, so an interrupted job leaves the table inconsistent. Here every write goes to a
new directory and is committed by a small numbered manifest that lists the table's directories:

    <table>/data/<unique name>/...parquet
    <table>/versions/0000000001.json

Files are never overwritten or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import ColumnMismatchError, ConcurrentChangeError
from tallyhouse.sources.folders import Folder, child_path

_DATA = "data/"
_PART = "table_part"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """The manifest of one version. `folders` maps each data directory to its partition, if any."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Mapping[str, str | None] = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table.

    Writers may pass `partition_by`, a low-cardinality expression, to store rows in partitions that
    can be read or dropped independently. A `note` is metadata committed atomically with the data,
    so a job can record progress that is always consistent with the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._versions = Folder(spark, child_path(self.path, "versions"))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._has_version(1)

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if there is none."""
        return self._version(self._latest_number())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later commits."""
        return self.rows_of(self.published(), partitions)

    def published(self) -> Version:
        """Return the latest version, or raise `FileNotFoundError` if there is none."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return version

    def rows_of(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a committed or staged version."""
        paths = [
            self._locate(folder)
            for folder, partition in version.folders.items()
            if partitions is None or partition in partitions
        ]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def added_since(self, version_number: int) -> tuple[DataFrame, int]:
        """Return the rows appended after the given version, and the latest version number."""
        latest = self.published()
        old_folders = self._version(version_number).folders
        added = {
            folder: partition
            for folder, partition in latest.folders.items()
            if folder not in old_folders
        }
        return self.rows_of(replace(latest, folders=added)), latest.number

    def notes(self, schema: str) -> DataFrame:
        """Read the commit metadata with the given schema, one row per version."""
        versions = self.spark.read.schema(f"note struct<{schema}>").json(
            self._versions.uri()
        )
        return versions.select("note.*")

    def replace(
        self,
        df: DataFrame,
        partition_by: Column | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the data read back from storage."""
        return self.replace_prepared(self.prepare(df, partition_by), note)

    def append(
        self,
        df: DataFrame,
        partition_by: Column | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Append `df`, creating the table if it does not exist."""
        self.append_prepared(self.prepare(df, partition_by), note)

    def prepare(self, df: DataFrame, partition_by: Column | None = None) -> Version:
        """Stage `df` by writing its data files without committing them."""
        version_number = self.current().number + 1
        folder = _DATA + uuid.uuid4().hex
        path = self._locate(folder)
        if partition_by is None:
            df.write.parquet(path)
            return Version(version_number, df.schema, {folder: None})
        df.withColumn(_PART, partition_by).write.partitionBy(_PART).parquet(path)
        partitions = {
            child_path(folder, name): unquote(name.removeprefix(f"{_PART}="))
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{_PART}=")
        }
        return Version(version_number, df.schema, partitions)

    def prepare_series(
        self, df: DataFrame, index_col: str, n_appends: int
    ) -> list[Version]:
        """Stage several appends in one job. They must be committed in the order returned.

        `index_col` holds the zero-based index of each row's append. It is not stored in the table.
        """
        first_number = self.current().number + 1
        schema = df.drop(index_col).schema
        folder = _DATA + uuid.uuid4().hex
        df.write.partitionBy(index_col).parquet(self._locate(folder))
        written = Folder(self.spark, self._locate(folder)).names()
        partition_names = [f"{index_col}={index}" for index in range(n_appends)]
        return [
            Version(
                number,
                schema,
                {child_path(folder, name): None} if name in written else {},
            )
            for number, name in enumerate(partition_names, start=first_number)
        ]

    def replace_prepared(
        self, staged: Version, note: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Commit a version staged by `prepare` as an overwrite and return its rows."""
        self._publish(replace(staged, note=note or {}))
        return self.rows_of(staged)

    def append_prepared(
        self, staged: Version, note: Mapping[str, Any] | None = None
    ) -> None:
        """Commit a version staged by `prepare` as an append."""
        current = self.current()
        if staged.number != current.number + 1:
            raise ConcurrentChangeError(
                f"{self.path} is not at the version these rows follow"
            )
        expected = current.schema.simpleString()
        actual = staged.schema.simpleString()
        if current.number and expected != actual:
            raise ColumnMismatchError(
                f"Cannot append {actual} to {self.path}, which has {expected}"
            )
        folders = {**current.folders, **staged.folders}
        self._publish(replace(staged, folders=folders, note=note or {}))

    def start_empty(
        self, schema: StructType, note: Mapping[str, Any] | None = None
    ) -> None:
        """Commit an empty version of the table with the given schema."""
        self._publish(Version(self.current().number + 1, schema, note=note or {}))

    def snapshot_of(self, source: Table) -> DataFrame:
        """Overwrite this table with a shallow clone of `source`, sharing its immutable files."""
        version = source.published()
        root = Folder(self.spark, source.path).uri()
        folders = {
            _locate(root, folder): partition
            for folder, partition in version.folders.items()
        }
        return self.replace_prepared(
            Version(self.current().number + 1, version.schema, folders)
        )

    def drop_part(
        self, partition: str, note: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Drop one partition without rewriting the others and return the remaining rows."""
        version = self.published()
        if None in version.folders.values():
            raise ValueError(f"{self.path} is not stored in parts")
        retained = {
            folder: value
            for folder, value in version.folders.items()
            if value != partition
        }
        return self.replace_prepared(
            Version(version.number + 1, version.schema, retained), note
        )

    def superseded_folders(self) -> list[str]:
        """List the data and partition directories that the latest version does not reference.

        A retention job may delete them once no writer, reader or snapshot needs them.
        """
        referenced = self.current().folders
        parent_folders = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for name in Folder(self.spark, self._locate(_DATA)).names():
            if (folder := _DATA + name) in parent_folders:
                children = Folder(self.spark, self._locate(folder)).names()
                candidates += [
                    child_path(folder, child) for child in children if "=" in child
                ]
            else:
                candidates.append(folder)
        return [
            self._locate(folder) for folder in candidates if folder not in referenced
        ]

    def _publish(self, version: Version) -> None:
        manifest_json = json.dumps(
            {**vars(version), "schema": version.schema.jsonValue()}
        )
        if not self._versions.publish_text(
            _version_file(version.number), manifest_json
        ):
            raise ConcurrentChangeError(f"{self.path} was changed by another writer")
        log.info("Published version %d of %s", version.number, self.path)

    def _version(self, number: int) -> Version:
        if not number:
            return Version()
        manifest = json.loads(self._versions.read_text(_version_file(number)))
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _has_version(self, number: int) -> bool:
        return self._versions.holds(_version_file(number))

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list the thousands a stream creates.
        """
        bound = 1
        while self._has_version(bound):
            bound *= 2
        numbers = range(1, bound)
        return bisect_left(
            numbers, True, lo=bound // 2, key=lambda n: not self._has_version(n)
        )

    def _locate(self, folder: str) -> str:
        return _locate(self.path, folder)


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _locate(table_path: str, folder: str) -> str:
    """Resolve a data directory. A table's own paths are relative; cloned paths are absolute."""
    return child_path(table_path, folder) if folder.startswith(_DATA) else folder
