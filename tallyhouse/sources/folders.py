"""Directory utilities for Hadoop-compatible file systems (HDFS, object stores or local disk)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def child_path(parent: str, *segments: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(parent).rstrip("/"), *segments])


class Folder:
    """Hadoop FileSystem wrapper for directory operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a directory or file exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self._path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small file atomically via a rename. Return False if the target already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        temp_path = self._hadoop_path(self._path, temp_name)
        target_path = self._hadoop_path(self._path, name)
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, child_path(parent, f"tallyhouse-{uuid.uuid4().hex}"))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
