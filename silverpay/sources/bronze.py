"""Single entry point for reading bronze tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from silverpay.functions.literals import to_ddl, empty_dataframe
from silverpay.operators.versions import get_latest_versions
from silverpay.sources.schemas import SOURCE_COLUMNS, id_column
from silverpay.storage.folders import Folder, file_details
from silverpay.storage.store import TableStore


@dataclass(frozen=True)
class Bronze:
    """Reader for the bronze tables under one path, using their declared schemas.

    A table consists of the file or folder ``<path>/<name>.parquet`` plus any data the extract jobs
    have stored under that name. File listings are cached, so all jobs that share a ``Bronze`` see
    a consistent snapshot while new files land. ``visible`` is a SQL predicate on ``landed_at``
    that lets a simulated run filter out rows.
    """

    spark: SparkSession
    path: str
    visible: str = "true"
    selection: tuple[str, ...] = tuple(SOURCE_COLUMNS)
    _tables: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _files: dict[str, dict[str, str]] = field(
        default_factory=dict, init=False, repr=False
    )
    _listing: Lock = field(default_factory=Lock, init=False, repr=False)

    def landed_before(self, cutoff: datetime) -> Bronze:
        """Return a point-in-time view of the rows that landed before ``cutoff``."""
        return replace(self, visible=f"landed_at < TIMESTAMP_NTZ '{cutoff}'")

    def relisted(self) -> Bronze:
        """Return a copy with no cached file listings, so it picks up newly landed files."""
        return replace(self)

    def only(self, *sources: str) -> Bronze:
        """Return a view in which all other tables are empty, to run on a subset of sources."""
        return replace(self, selection=sources)

    def table(self, source: str) -> DataFrame:
        """Return all rows, including every version and duplicate."""
        with self._listing:
            if source not in self._tables:
                self._tables[source] = self.read(source, self._places(source))
            return self._tables[source]

    def current(self, source: str) -> DataFrame:
        """Return the latest version of each record, including soft-deleted records."""
        return get_latest_versions(self.table(source), id_column(source))

    def live(self, source: str) -> DataFrame:
        """Return the latest version of each record, excluding soft-deleted records."""
        return self.current(source).filter("is_deleted IS NOT TRUE")

    def files(self, source: str) -> dict[str, str]:
        """Map each file of a table to a size and mtime fingerprint that detects replacement."""
        if source not in self._files:
            fingerprint = "concat(length, '@', unix_millis(modificationTime))"
            rows = []
            if paths := self._places(source):
                rows = (
                    file_details(self.spark, paths)
                    .selectExpr("path", fingerprint)
                    .collect()
                )
            self._files.setdefault(source, dict(rows))
        return self._files[source]

    def read(self, source: str, paths: Collection[str]) -> DataFrame:
        """Read the given files or folders of a table, applying the ``visible`` filter."""
        columns = SOURCE_COLUMNS[source]
        base_path = Folder(self.spark, self.path).url(f"{source}.parquet")
        # Files under the table's base path may get partition columns from their directory names.
        subpaths = {path for path in paths if path.startswith(f"{base_path}/")}
        dfs = [
            self.spark.read.load(
                sorted(group), "parquet", to_ddl(columns), **options
            ).selectExpr(*columns)
            for group, options in (
                (subpaths, {"basePath": base_path}),
                (set(paths) - subpaths, {}),
            )
            if group
        ]
        df = (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self.spark, columns)
        )
        return df.filter(self.visible) if "landed_at" in columns else df

    def _places(self, source: str) -> list[str]:
        if source not in self.selection:
            return []
        store = TableStore(self.spark, self.path)
        if not store.root.exists(f"{source}.parquet"):
            return store.snapshot(source).paths()
        extract_paths = [] if store.is_empty(source) else store.snapshot(source).paths()
        return [store.root.url(f"{source}.parquet"), *extract_paths]
