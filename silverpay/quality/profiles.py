"""Data profiles that guide load and filter settings, and silver-to-source reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import current_entries
from silverpay.functions.dates import month_start
from silverpay.functions.money import total
from silverpay.sources.bronze import Bronze


def validity_flag_profile(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Count entries and sum amounts per flag combination, to show what a report filter excludes."""
    return (
        current_entries(Bronze(spark, bronze_path))
        .groupBy(
            "pay_bill_type", "is_deleted", "is_reportable", "test_flag", "held_back"
        )
        .agg(F.expr("count(*) AS entries"), total("amount").alias("amount"))
    )


def entry_lag_profile(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Profile the shift-to-entry lag in days, to size the lookback window of date-based loads.

    The percentiles are exact. They are computed from a histogram with one row per lag value, so
    the entries themselves are never sorted.
    """

    def percentile(percent: int) -> Column:
        return F.expr(f"min(IF(so_far * 100 >= entries * {percent}, days, NULL))")

    partition_clause = "PARTITION BY pay_bill_type, created_month"
    return (
        current_entries(Bronze(spark, bronze_path))
        .selectExpr(
            "pay_bill_type",
            "created_date",
            "datediff(created_date, shift_date) AS days",
        )
        .filter("days IS NOT NULL")
        .groupBy(
            "pay_bill_type", month_start("created_date").alias("created_month"), "days"
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause}) AS entries",
            f"sum(count) OVER ({partition_clause} ORDER BY days) AS so_far",
        )
        .groupBy("pay_bill_type", "created_month", "entries")
        .agg(
            percentile(50).alias("median_days"),
            percentile(95).alias("p95_days"),
            percentile(99).alias("p99_days"),
            F.expr("max(days) AS max_days"),
            F.expr("sum(IF(days > 14, count, 0)) AS over_14_days"),
        )
    )


def reconcile_entries(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Reconcile stored entries against the source by creation date, to find dates to backfill."""
    join_keys = ["pay_bill_type", "source_id"]

    def tag_side(entries: DataFrame, side: str) -> DataFrame:
        return entries.selectExpr(
            *join_keys,
            f"true AS in_{side}",
            f"created_date AS {side}_date",
            f"amount AS {side}_amount",
        )

    in_both = "in_silver AND in_source"
    amounts_match = "silver_amount <=> source_amount"
    return (
        tag_side(stored, "silver")
        .join(tag_side(source, "source"), join_keys, "full")
        .groupBy(
            "pay_bill_type",
            F.expr("IF(in_source, source_date, silver_date) AS created_date"),
        )
        .agg(
            F.expr("count_if(in_silver IS NULL) AS missing"),
            F.expr("count_if(in_source IS NULL) AS left_over"),
            F.expr(f"count_if({in_both} AND NOT {amounts_match}) AS differing"),
            F.expr(f"count_if({in_both} AND {amounts_match}) AS matching"),
            total("silver_amount").alias("silver_amount"),
            total("source_amount").alias("source_amount"),
        )
    )
