"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverpay.operators.joins import estimate_size_bytes
from silverpay.storage.scratch import create_scratch_folder

type Batches = Iterable[pa.RecordBatch]

# Target bytes of text per batch within a task. A single long text can exceed it.
SLICE_BYTES = 2 << 20

# An input below this size has too few row groups to keep all cores busy.
_SMALL_INPUT_BYTES = 16 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    with _SHIP_LOCK:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        folder = create_scratch_folder(spark)
        folder.create(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.url(_ARCHIVE))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of rows. Use for expensive per-row work."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def process_partition(batches: Batches) -> Batches:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        buffer, buffer_bytes = [], 0
        for row in func(rows):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes + sum(map(sys.getsizeof, row))
            ) >= SLICE_BYTES:
                yield to_batch(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield to_batch(buffer)

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group in its own task.

    ``group_col`` is an integer column with values from 0 to ``num_groups - 1``. Each group is
    loaded fully into memory, so the caller must bound its size.
    """
    ship_library(df.sparkSession)
    partitioned = df.repartitionById(num_groups, group_col)
    return partitioned.groupBy(group_col).applyInArrow(
        lambda group: func(group), schema
    )


def group_count(num_rows: int, rows_per_group: int) -> int:
    """Return the number of groups needed to average at most ``rows_per_group`` (minimum 1)."""
    return max(1, -(-num_rows // rows_per_group))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before heavy work. Return a large one as is."""
    if estimate_size_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )


def rebatch_by_text_size(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
        for start, num_rows in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, num_rows)


def indices_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(1, len(lists)))


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def as_single_list(values: np.ndarray) -> pa.Array:
    """Flatten all values into a single-row Arrow list array."""
    return as_lists(values.reshape(1, -1))
