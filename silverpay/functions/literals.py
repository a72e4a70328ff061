"""Literal columns and small DataFrames, built without starting Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` alone would shift it by the system time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def literal_dataframe(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from rows whose values follow the order of ``columns``."""
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{to_ddl(columns)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
