"""Select the latest version of each record from tables that accumulate versions and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverpay.operators.joins import prefilter_by_keys


def get_latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``row_version``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at
    most one row per key, regardless of how many versions or duplicates a record has.
    """
    rank = F.expr(f"row_number() OVER (PARTITION BY {key} ORDER BY row_version DESC)")
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def get_latest_versions_where(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Return ``get_latest_versions(df, key).where(condition)``, optimized for selective filters.

    The condition is pushed down to the scan. For all other rows, only key and version are read.
    """
    filtered_df = df.filter(condition)
    return drop_superseded(
        get_latest_versions(filtered_df, key),
        prefilter_by_keys(df, filtered_df, [key]),
        key,
    )


def drop_superseded(df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Drop records that have a higher version in ``history_df``."""
    max_versions_df = history_df.groupBy(key).agg(
        F.max("row_version").alias("_highest")
    )
    joined_df = df.join(max_versions_df, key, "left")
    return joined_df.filter("(row_version < _highest) IS NOT TRUE").drop("_highest")
