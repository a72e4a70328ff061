"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from silverpay.storage.folders import Folder
from silverpay.storage.store import TableStore


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="silverpay-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty shared directory that is deleted when the application exits."""
    return Folder(spark, get_scratch_root(spark)).new_temporary("silverpay")


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store that is deleted when the application exits."""
    return TableStore(spark, create_scratch_folder(spark).url())


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch and read them back to truncate lineage and provide size statistics."""
    path = create_scratch_folder(rows.sparkSession).url("rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that later actions see the same rows in the same partitions."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
