"""File utilities for any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root).toString()

    def url(self, name: str = "") -> str:
        """Return the fully qualified URL of ``name`` for Spark readers and writers."""
        return f"{self._root}/{name}" if name else self._root

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory in name order, excluding the hidden and marker files Spark skips."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._path(name))
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        entries = (
            path.rpartition("/")[2]
            for path in _java_array_to_strings(self.spark, paths)
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._path(name))

    def move(self, name: str, new_name: str, into: Folder | None = None) -> None:
        """Rename an entry without overwriting, optionally ``into`` another directory.

        The target directory must be on the same file system.
        """
        target = into or self
        if target.exists(new_name):
            raise FileExistsError(target.url(new_name))
        if not self._files.rename(self._path(name), target._path(new_name)):
            raise OSError(
                f"could not rename {self.url(name)} to {target.url(new_name)}"
            )

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create(name, json.dumps(content).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}.{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._path(name))
        return Folder(self.spark, self.url(name))

    def _path(self, name: str) -> Any:
        return self._hadoop_path(self.url(name))


def input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files, reusing Spark's parallel file listing."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def input_bytes(df: DataFrame) -> int:
    """Return the total input size in bytes. Unlike Spark's estimate, joins do not inflate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def file_details(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of all files under ``paths``."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def _java_array_to_strings(spark: SparkSession, array: Any) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding a Py4J call per element."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\n")
    return joined.split("\n") if joined else []
