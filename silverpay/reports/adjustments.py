"""Reports on multi-level chains of timecard adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import live_records
from silverpay.functions.money import total
from silverpay.operators.graphs import connected_components, find_roots
from silverpay.sources.bronze import Bronze


def adjustment_chain_roots(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Resolve each adjusting timecard to its root timecard, flagging chains that reach a cycle.

    If a timecard adjusts several others, the one with the smallest id is used as its parent.
    """
    parents = (
        live_records(Bronze(spark, bronze_path))
        .filter("timecard_id <> adjusted_timecard_id")
        .groupBy(F.expr("timecard_id AS node"))
        .agg(F.expr("min(adjusted_timecard_id) AS parent"))
    )
    return find_roots(parents).selectExpr(
        "node AS timecard_id",
        "parent AS parent_id",
        "root AS root_id",
        "int(depth) AS depth",
        "root IS NULL AS in_loop",
    )


def adjustment_family_totals(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return net pay and billing per connected component of timecards linked by adjustments."""
    records = live_records(Bronze(spark, bronze_path))
    edges = records.selectExpr("timecard_id AS a", "adjusted_timecard_id AS b")
    agg_exprs = [total("pay").alias("pay"), total("bill").alias("bill")]
    return (
        connected_components(edges)
        .selectExpr("node AS timecard_id", "root AS family_id")
        .join(records.groupBy("timecard_id").agg(*agg_exprs), "timecard_id", "left")
        .groupBy("family_id")
        .agg(F.expr("count(*) AS timecard_count"), *agg_exprs)
    )
