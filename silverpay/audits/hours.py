"""Audits that reconcile hours across lines, timecards and weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.calendar import calendar_weeks, with_week
from silverpay.conform.entries import live_with_timecard
from silverpay.functions.dates import week_start_sunday
from silverpay.functions.money import MONEY_TOTAL, round_columns_to_cents, total
from silverpay.model import codes
from silverpay.operators.joins import join_lookup_table
from silverpay.sources.bronze import Bronze


def paid_unbilled_hours(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find days where paid and billed hours differ on ordinary (pay-and-bill) timecards."""
    bronze = Bronze(spark, bronze_path)
    ordinary_timecards = bronze.current("timecards").filter(
        f"record_type = {codes.ORDINARY}"
    )
    return (
        _sum_hours_by(bronze, "timecard_id", "shift_date")
        .filter("shift_date IS NOT NULL AND paid_hours <> billed_hours")
        .join(ordinary_timecards, "timecard_id")
        .selectExpr(
            "timecard_id",
            "shift_date",
            "facility_id",
            "paid_hours",
            "billed_hours",
            f"CAST(paid_hours - billed_hours AS {MONEY_TOTAL}) AS unbilled_hours",
        )
    )


def intercompany_reconciliation(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Reconcile hours paid by one company with hours billed by the other, per contract and week."""
    bronze = Bronze(spark, bronze_path)
    is_pay = f"record_type = {codes.INTERCOMPANY_PAY}"
    is_bill = f"record_type = {codes.INTERCOMPANY_BILL}"
    outcome = """
        CASE
            WHEN pay_cards = 0 THEN 'no_pay_card'
            WHEN bill_cards = 0 THEN 'no_bill_card'
            WHEN paid_hours = billed_hours THEN 'matched'
            ELSE 'hours_differ'
        END"""
    return (
        bronze.current("timecards")
        .filter(
            f"({is_pay} OR {is_bill}) AND contract_id IS NOT NULL AND week_start IS NOT NULL"
        )
        .join(_sum_hours_by(bronze, "timecard_id"), "timecard_id", "left")
        .groupBy("contract_id", "week_start")
        .agg(
            F.expr(f"count_if({is_pay}) AS pay_cards"),
            F.expr(f"count_if({is_bill}) AS bill_cards"),
            total("paid_hours", is_pay).alias("paid_hours"),
            total("billed_hours", is_bill).alias("billed_hours"),
        )
        .selectExpr("*", f"{outcome} AS outcome")
    )


def weekly_overtime_check(
    spark: SparkSession, bronze_path: str, weekly_limit: int = 40
) -> DataFrame:
    """Find weeks where a clinician's regular hours across all timecards exceed the limit."""
    bronze = Bronze(spark, bronze_path)
    lines = live_with_timecard(bronze, "payroll_details", "clinician_id").filter(
        codes.IS_PAY_LINE
    )
    categories = bronze.table("line_item_types").select(
        "line_item_type_id", "pay_category"
    )
    lines = join_lookup_table(lines, categories, "line_item_type_id").withColumns(
        round_columns_to_cents("quantity")
    )
    return (
        with_week(lines, calendar_weeks(bronze), "shift_date")
        .filter("clinician_id IS NOT NULL AND week_id IS NOT NULL")
        .groupBy("clinician_id", "week_id")
        .agg(
            total("quantity", "pay_category = 'Regular'").alias("regular_hours"),
            total("quantity", "pay_category = 'Overtime'").alias("overtime_hours"),
            F.expr("count(DISTINCT timecard_id) AS timecard_count"),
        )
        .filter(f"regular_hours > {weekly_limit}")
        .selectExpr(
            "* EXCEPT (timecard_count)",
            f"CAST(regular_hours - {weekly_limit} AS {MONEY_TOTAL}) AS excess_hours",
            "timecard_count",
        )
    )


def missing_timecard_weeks(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find gaps of one or more weeks between a contract's timecards.

    Weeks are deduplicated first, so each contract's window partition has at most one row per week.
    """
    previous_week = "lag(week) OVER (PARTITION BY contract_id ORDER BY week)"
    return (
        Bronze(spark, bronze_path)
        .current("timecards")
        .filter("contract_id IS NOT NULL AND week_start IS NOT NULL")
        .select("contract_id", week_start_sunday("week_start").alias("week"))
        .distinct()
        .selectExpr("*", f"{previous_week} AS previous_week")
        .selectExpr(
            "contract_id",
            "date_add(previous_week, 7) AS first_missing",
            "date_sub(week, 7) AS last_missing",
            "int(datediff(week, previous_week) DIV 7) - 1 AS missing_weeks",
        )
        .filter("missing_weeks > 0")
    )


def _sum_hours_by(bronze: Bronze, *keys: str) -> DataFrame:
    """Sum paid and billed hours by ``keys``. Pre-aggregating avoids skew in timecard joins."""
    return (
        bronze.live("payroll_details")
        .withColumns(round_columns_to_cents("quantity"))
        .groupBy(*keys)
        .agg(
            total("quantity", codes.IS_PAY_LINE).alias("paid_hours"),
            total("quantity", codes.IS_BILL_LINE).alias("billed_hours"),
        )
    )
