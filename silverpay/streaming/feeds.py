"""Streaming readers for landing directories, and helpers shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from silverpay.functions.literals import to_ddl
from silverpay.sources.schemas import SOURCE_COLUMNS
from silverpay.storage.store import TableStore

# Compact periodically, because every batch adds at least one file to each table it changes.
BATCHES_PER_COMPACTION = 50


def read_source_stream(
    spark: SparkSession, path: str, source: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the source's declared schema.

    Overrides ``maxFileAge`` because Spark's default skips files more than a week older than the
    newest one, such as restored files.
    """
    return (
        spark.readStream.schema(to_ddl(SOURCE_COLUMNS[source]))
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .parquet(path)
    )


def create_batch_writer(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    store: TableStore,
    *table_names: str,
) -> DataStreamWriter:
    """Create a writer that applies each micro-batch and periodically compacts the output tables."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for name in table_names:
                store.compact(name)

    return stream.writeStream.foreachBatch(process_batch)


def get_current_batch_key(spark: SparkSession) -> str:
    """Return an idempotency key that is unique to the current batch and stable across replays.

    The key includes the query ID, since batch IDs restart with every new checkpoint.
    """
    query_id, batch_id = map(
        spark.sparkContext.getLocalProperty,
        ("sql.streaming.queryId", "streaming.sql.batchId"),
    )
    if query_id is None or batch_id is None:
        raise RuntimeError("this thread is not applying a streaming batch")
    return f"{query_id}/{batch_id}"


def apply_increments_once(
    store: TableStore,
    table_name: str,
    increments: DataFrame,
    *,
    keys: Sequence[str],
    maxima: Sequence[str] = (),
    keep_if: str = "true",
) -> None:
    """Add the current batch's increments to a small aggregate table, unless already applied.

    The batch key is published atomically with the new totals, giving exactly-once semantics.
    Rows are grouped by ``keys``. Columns in ``maxima`` use ``max``, and the rest are summed.
    """
    totals = store.snapshot(table_name)
    batch_key = get_current_batch_key(store.spark)
    if totals.properties.get("last_batch") == batch_key:
        return
    aggregations = (
        F.expr(f"max({name})" if name in maxima else f"coalesce(sum({name}), 0)").alias(
            name
        )
        for name in totals.columns
        if name not in keys
    )
    updated = (
        totals.rows()
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*aggregations)
        .filter(keep_if)
    )
    store.publish(totals.write(updated), last_batch=batch_key)
