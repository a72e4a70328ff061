"""Table snapshots: the schema and data files of one version of a stored table."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from silverpay.functions.literals import to_ddl, empty_dataframe
from silverpay.session import clone_session
from silverpay.storage.folders import Folder, file_details, input_bytes, input_files

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Unpartitioned tables are written with a constant partition column. Spark then creates no partition
# directory for an empty write, so the manifest alone shows whether the table is empty.
_CONSTANT_PARTITION = "whole_table"

# A file gets its own task unless more than this many files of its size would fit in one task.
_FILES_PER_TASK = 64


@dataclass(frozen=True)
class Snapshot:
    """An immutable table version. Methods return modified copies, which the store can publish.

    Each entry in ``parts`` is a partition directory, ``write=<id>/<partition column>=<value>``, or
    a single file in one. Partition values are dates, integers or ``None``. Within a partition,
    files from the same write hold non-overlapping ranges of the ``cluster_by`` columns.
    """

    root: Folder = field(compare=False, repr=False)
    name: str
    version: int
    columns: dict[str, str]
    partition_by: str | None = None
    cluster_by: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def is_empty(self) -> bool:
        return not self.parts

    @property
    def layout(self) -> list[str]:
        """The partition and clustering columns, which determine each row's output file."""
        return [*filter(None, [self.partition_by]), *self.cluster_by]

    def paths(self) -> list[str]:
        return [self.root.url(self._data(part)) for part in self.parts]

    def rows(self) -> DataFrame:
        """Read this snapshot as a DataFrame. Filters on the partition column prune partitions."""
        if self.is_empty:
            return empty_dataframe(self.root.spark, self.columns)
        reader = self.root.spark.read.schema(to_ddl(self.columns))
        df = reader.load(self.paths(), "parquet", basePath=self.root.url(self._data()))
        return df.selectExpr(*(f"`{name}`" for name in self.columns))

    def rows_by_file(self) -> DataFrame:
        """Read one file per task, preserving the partitioning produced by ``arranged``."""
        split_size = self.root.spark.conf.get("spark.sql.files.maxPartitionBytes")
        session = clone_session(
            self.root.spark, {"spark.sql.files.openCostInBytes": split_size}
        )
        return replace(self, root=Folder(session, self.root.url())).rows()

    def tagged_rows(self) -> DataFrame:
        """Read rows tagged with their ``_partition`` and ``_file``. The table must not be empty."""
        tags = (
            f"{self.partition_by or 0} AS _partition",
            "crc32(_metadata.file_name) AS _file",
        )
        return self.rows().selectExpr("*", *tags)

    def arranged(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Range-partition ``df`` by ``sort_columns``, which must start with the ``layout`` columns.

        Sampling the range bounds evaluates ``df`` twice. Input that fits in one task is instead
        repartitioned without sampling, since each partition becomes a single sorted file anyway.
        """
        if input_bytes(df) > _get_bytes_per_task(df.sparkSession):
            return df.repartitionByRange(*sort_columns)
        return df.repartition(self.partition_by or 1)

    def write(self, df: DataFrame, *, is_arranged: bool = False) -> Snapshot:
        """Write ``df`` in this table's layout and return a snapshot of only the new files.

        Set ``is_arranged`` to skip the shuffle if ``df`` is still partitioned by ``arranged``.
        """
        input_columns = {name.lower(): f"`{name}`" for name in df.columns}
        df = df.selectExpr(
            *(
                f"CAST({input_columns.get(name.lower(), 'NULL')} AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )
        if not self.partition_by:
            df = df.selectExpr("*", f"0 AS {_CONSTANT_PARTITION}")
        partition_column = self.partition_by or _CONSTANT_PARTITION
        if self.cluster_by or is_arranged:
            df = df if is_arranged else self.arranged(df, self.layout)
            df = df.sortWithinPartitions(partition_column, *self.cluster_by)
        elif self.partition_by:
            # Rebalancing splits skewed partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", partition_column)
        write_dir = f"write={uuid.uuid4().hex}"
        df.write.partitionBy(partition_column).parquet(
            self.root.url(self._data(write_dir))
        )
        return self._of_writes([write_dir])

    def partitions(self, values: Iterable[Any]) -> Snapshot:
        """Select the partitions with the given values."""
        selected = set(map(_format_partition_value, values))
        return replace(
            self,
            parts=[
                part for part in self.parts if _parse_partition_value(part) in selected
            ],
        )

    def tagged_files(self, tags: Iterable[tuple[Any, int]]) -> Snapshot:
        """Select the files that match the given ``(_partition, _file)`` pairs."""
        selected = {
            (_format_partition_value(value), file_hash) for value, file_hash in tags
        }

        def is_selected(file: str) -> bool:
            return (
                _parse_partition_value(file),
                zlib.crc32(file.rpartition("/")[2].encode()),
            ) in selected

        return self.partitions(value for value, _ in selected)._files_where(is_selected)

    def files_under(self, size_bytes: int) -> Snapshot:
        """Select the files smaller than ``size_bytes``."""
        if self.is_empty:
            return self
        small_files = file_details(self.root.spark, self.paths()).filter(
            f"length < {size_bytes}"
        )
        return replace(
            self,
            parts=sorted(
                _relative_file_path(file.path) for file in small_files.collect()
            ),
        )

    def large_files(self) -> Snapshot:
        """Select the files large enough for their own task, or none if all fit in one task."""
        task_bytes = _get_bytes_per_task(self.root.spark)
        if input_bytes(self.rows()) <= task_bytes:
            return self.emptied()
        return self.minus(self.files_under(task_bytes // _FILES_PER_TASK))

    def leftovers(self) -> Snapshot:
        """Return the table's files outside this snapshot, from other versions or aborted writes."""
        return self._of_writes(self.root.names(self._data())).minus(self)

    def plus(self, other: Snapshot) -> Snapshot:
        return replace(self, parts=self.parts + other.parts)

    def minus(self, other: Snapshot) -> Snapshot:
        """Exclude the files in ``other``. Partially removed directories are listed file by file."""
        removed = set(other.parts)
        remaining = [part for part in self.parts if _folder(part) not in removed]
        affected_dirs = set(map(_folder, removed))
        affected = replace(
            self, parts=[part for part in remaining if _folder(part) in affected_dirs]
        )
        unaffected = replace(
            self,
            parts=[part for part in remaining if _folder(part) not in affected_dirs],
        )
        return unaffected.plus(affected._files_where(lambda file: file not in removed))

    def emptied(self) -> Snapshot:
        return replace(self, parts=[])

    def with_properties(self, **properties: Any) -> Snapshot:
        """Set small JSON properties, such as ingestion metadata, to publish with the data."""
        return replace(self, properties={**self.properties, **properties})

    def manifest(self) -> dict[str, Any]:
        return {name: value for name, value in vars(self).items() if name != "root"}

    def _files_where(self, predicate: Callable[[str], bool]) -> Snapshot:
        files = [part for part in self.parts if part != _folder(part)]
        if partition_dirs := [part for part in self.parts if part == _folder(part)]:
            files += map(
                _relative_file_path,
                input_files(replace(self, parts=partition_dirs).rows()),
            )
        return replace(self, parts=sorted(filter(predicate, files)))

    def _of_writes(self, write_dirs: Iterable[str]) -> Snapshot:
        partition_dirs = [
            f"{w}/{leaf}" for w in write_dirs for leaf in self.root.names(self._data(w))
        ]
        return replace(self, parts=partition_dirs)

    def _data(self, part: str = "") -> str:
        return f"{self.name}/data/{part}".rstrip("/")


def _get_bytes_per_task(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def _relative_file_path(file_url: str) -> str:
    return "/".join(file_url.split("/")[-3:])


def _folder(part: str) -> str:
    return "/".join(part.split("/")[:2])


def _parse_partition_value(part: str) -> str:
    return _folder(part).rpartition("=")[2]


def _format_partition_value(value: Any) -> str:
    return _NULL_PARTITION if value is None else str(value)
