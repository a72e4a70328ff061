"""Margin reports comparing billing with pay, by timecard and by facility and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.calendar import calendar_weeks, with_week
from silverpay.conform.entries import live_records, with_timecard
from silverpay.functions.money import MONEY_TOTAL, total
from silverpay.sources.bronze import Bronze


def timecard_totals(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return paid hours, pay, billing and margin for every timecard, including those without facts.

    Facts are aggregated before the join, so the holding timecard is one row and causes no skew.
    """
    bronze = Bronze(spark, bronze_path)
    totals = (
        live_records(bronze)
        .groupBy("timecard_id")
        .agg(
            F.expr("count_if(is_line) AS line_count"),
            F.expr("count_if(NOT is_line) AS payment_count"),
            *(total(name).alias(name) for name in ("paid_hours", "pay", "bill")),
        )
    )
    measures = (f"coalesce({name}, 0) AS {name}" for name in totals.columns[1:])
    return (
        bronze.current("timecards")
        .join(totals, "timecard_id", "left")
        .selectExpr("timecard_id", "facility_id", "clinician_id", *measures)
        .selectExpr("*", f"CAST(bill - pay AS {MONEY_TOTAL}) AS margin")
    )


def facility_week_margin(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Report pay, billing and margin as a fraction of billing per facility and work week."""
    bronze = Bronze(spark, bronze_path)
    records = with_week(live_records(bronze), calendar_weeks(bronze), "shift_date")
    return (
        with_timecard(records, bronze, "facility_id")
        .groupBy("facility_id", "week_id")
        .agg(total("pay").alias("pay"), total("bill").alias("bill"))
        .join(bronze.table("facilities"), "facility_id", "left")
        .selectExpr(
            "facility_id",
            "week_id",
            "facility_name",
            "pay",
            "bill",
            "try_divide(double(bill - pay), double(bill)) AS margin_share",
        )
    )
