"""Billing reports: revenue, invoices, bill hold aging and restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import (
    live_entries,
    live_with_timecard,
    with_line_type,
    with_timecard,
)
from silverpay.functions.dates import month_start
from silverpay.functions.money import MONEY_TOTAL, round_to_cents, total
from silverpay.model.codes import IS_BILL_LINE
from silverpay.sources.bronze import Bronze

# Maps each aging report column to its predicate on age in days.
AGING_BUCKETS = {
    "up_to_30": "age <= 30",
    "days_31_to_60": "age BETWEEN 31 AND 60",
    "days_61_to_90": "age BETWEEN 61 AND 90",
    "over_90": "age > 90",
    "undated": "age IS NULL",
}


def revenue_rollup(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Roll up gross, contra and net revenue from facility (``depth`` 3) to grand total (0).

    Items are pre-aggregated by brand and facility, so the rollup only expands those subtotals.
    """
    bronze = Bronze(spark, bronze_path)
    regions = bronze.table("facilities").select("facility_id", "region_code")
    return (
        with_timecard(_billed_items(bronze), bronze, "brand_id", "facility_id")
        .groupBy("brand_id", "facility_id", "is_contra_revenue")
        .agg(F.expr("count(*) AS items"), total("amount").alias("amount"))
        .join(regions, "facility_id", "left")
        .rollup("brand_id", "region_code", "facility_id")
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS depth"),
            F.expr("sum(items) AS item_count"),
            total("amount", "is_contra_revenue IS NOT TRUE").alias("gross"),
            total("amount", "is_contra_revenue").alias("contra"),
            total("amount").alias("net"),
        )
        .selectExpr("depth", "* EXCEPT (depth)")
    )


def invoice_register(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return monthly and year-to-date invoiced totals per facility and bill category."""
    bronze = Bronze(spark, bronze_path)
    invoiced = _billed_items(bronze).filter(
        "held_back IS NOT TRUE AND processed_at IS NOT NULL"
    )
    window = "PARTITION BY facility_id, bill_category, year(invoice_month) ORDER BY invoice_month"
    return (
        with_timecard(
            with_line_type(invoiced, bronze, "bill_category"), bronze, "facility_id"
        )
        .filter("facility_id IS NOT NULL")
        .groupBy(
            "facility_id",
            "bill_category",
            month_start("processed_at").alias("invoice_month"),
        )
        .agg(F.expr("count(*) AS item_count"), total("amount").alias("amount"))
        .selectExpr(
            "*", f"CAST(sum(amount) OVER ({window}) AS {MONEY_TOTAL}) AS year_to_date"
        )
    )


def bill_hold_aging(
    spark: SparkSession, bronze_path: str, as_of: date = date(2025, 2, 1)
) -> DataFrame:
    """Sum payments on bill hold per facility, bucketed by their age on ``as_of``."""
    return (
        live_with_timecard(Bronze(spark, bronze_path), "other_payments", "facility_id")
        .filter("bill_hold AND bill_amount IS NOT NULL")
        .select(
            "facility_id",
            round_to_cents("bill_amount").alias("amount"),
            F.datediff(F.lit(as_of), F.col("created_at").cast("date")).alias("age"),
        )
        .groupBy("facility_id")
        .agg(
            F.expr("count(*) AS item_count"),
            *(
                total("amount", predicate).alias(name)
                for name, predicate in AGING_BUCKETS.items()
            ),
            F.expr("max(age) AS oldest_days"),
        )
    )


def billing_restatements(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Report how late-arriving rows changed each work month's billed total at each month end.

    To avoid snapshotting all lines at every month end, each line version is added in the month it
    landed and reversed in the month it was superseded. At most one version is kept per line and
    month, which bounds the size of the window partitions.
    """
    billed = f"{IS_BILL_LINE} AND is_deleted IS NOT TRUE"
    line_window = "PARTITION BY payroll_detail_id ORDER BY known_from"
    monthly_versions = (
        Bronze(spark, bronze_path)
        .table("payroll_details")
        .groupBy("payroll_detail_id", month_start("landed_at").alias("known_from"))
        .agg(
            F.expr("max(row_version) AS version"),
            F.max_by(month_start("shift_date"), "row_version").alias("shift_month"),
            F.max_by(
                round_to_cents(f"IF({billed}, amount, NULL)"), "row_version"
            ).alias("amount"),
        )
        .selectExpr("*", f"max(version) OVER ({line_window}) AS highest_so_far")
        .filter("version = highest_so_far")
        .selectExpr("*", f"lead(known_from) OVER ({line_window}) AS known_until")
    )
    running_total = (
        "sum(restated_by) OVER (PARTITION BY shift_month ORDER BY as_of_month)"
    )
    return (
        monthly_versions.filter("shift_month IS NOT NULL AND amount IS NOT NULL")
        .selectExpr(
            "shift_month",
            "stack(2, known_from, amount, known_until, -amount) AS (as_of_month, booked)",
        )
        .filter("as_of_month IS NOT NULL")
        .groupBy("shift_month", "as_of_month")
        .agg(total("booked").alias("restated_by"))
        .filter("restated_by <> 0")
        .selectExpr(
            "shift_month",
            "as_of_month",
            f"CAST({running_total} AS {MONEY_TOTAL}) AS known_amount",
            "restated_by",
        )
    )


def _billed_items(bronze: Bronze) -> DataFrame:
    return live_entries(bronze).filter(f"{IS_BILL_LINE} AND amount IS NOT NULL")
