"""Payroll and processing reports by week, pay period, year and timecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.calendar import (
    calendar_days,
    calendar_weeks,
    join_days,
    with_pay_date,
    with_week,
)
from silverpay.conform.entries import (
    live_entries,
    live_with_timecard,
    with_line_type,
    with_timecard,
)
from silverpay.functions.money import round_columns_to_cents, total
from silverpay.model.codes import IS_OWN_PAYROLL
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import VERSIONED_SOURCES


def shift_week_assignment(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Assign each payroll line to its shift's week and report the number of matching weeks."""
    bronze = Bronze(spark, bronze_path)
    days = calendar_days(calendar_weeks(bronze))
    return join_days(bronze.current("payroll_details"), days, "shift_date").selectExpr(
        "payroll_detail_id",
        "shift_date",
        "coalesce(week_count, 0) AS matching_weeks",
        "week_id",
        "processing_date",
    )


def pull_week_totals(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Aggregate entries by processing week and work week to show back pay and late billing."""
    bronze = Bronze(spark, bronze_path)
    weeks = calendar_weeks(bronze)
    entries = with_week(live_entries(bronze), weeks, "processed_at", "pull_week_id")
    return (
        with_week(entries, weeks, "shift_date", "work_week_id")
        .groupBy("pay_bill_type", "pull_week_id", "work_week_id")
        .agg(F.expr("count(*) AS entries"), total("amount").alias("amount"))
    )


def timecard_processing_state(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return the unprocessed line count and last processed line per timecard and record type."""
    processing_info = "struct(processed_at, payroll_detail_id, processed_by)"
    return (
        Bronze(spark, bronze_path)
        .live("payroll_details")
        .filter("timecard_id IS NOT NULL AND record_type IS NOT NULL")
        .groupBy("timecard_id", "record_type")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(processed_at IS NULL) AS open_lines"),
            F.expr("min(processed_at) AS first_processed_at"),
            F.expr(
                f"max({processing_info}) FILTER (WHERE processed_at IS NOT NULL) AS latest"
            ),
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.processed_at AS last_processed_at",
            "latest.payroll_detail_id AS last_line_id",
            "latest.processed_by AS last_processed_by",
        )
    )


def biweekly_pay_periods(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Sum each clinician's payroll per biweekly pay date, split into early and regular pay."""
    bronze = Bronze(spark, bronze_path)
    lines = (
        live_with_timecard(bronze, "payroll_details", "clinician_id")
        .filter(
            f"{IS_OWN_PAYROLL} AND shift_date IS NOT NULL AND clinician_id IS NOT NULL"
        )
        .withColumns(round_columns_to_cents("quantity", "amount"))
    )
    return (
        with_pay_date(lines, calendar_weeks(bronze), "shift_date")
        .groupBy("clinician_id", "pay_date")
        .agg(
            F.expr("count(*) AS line_count"),
            total("quantity").alias("hours"),
            total("amount", "is_early_pay").alias("early_pay"),
            total("amount", "is_early_pay IS NOT TRUE").alias("regular_pay"),
        )
    )


def clinician_taxable_pay(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return each clinician's annual pay, split into quarterly taxable pay and untaxed payments.

    Pay is attributed to its processing date and is taxable unless its payment type is non-taxable.
    """
    bronze = Bronze(spark, bronze_path).only(*VERSIONED_SOURCES, "payment_types")
    items = live_entries(bronze).filter(
        f"{IS_OWN_PAYROLL} AND amount IS NOT NULL AND processed_at IS NOT NULL"
    )
    quarterly_totals = (
        total(
            "amount", f"is_taxable IS NOT FALSE AND quarter(processed_at) = {quarter}"
        ).alias(f"taxable_q{quarter}")
        for quarter in (1, 2, 3, 4)
    )
    return (
        with_timecard(
            with_line_type(items, bronze, "is_taxable"), bronze, "clinician_id"
        )
        .filter("clinician_id IS NOT NULL")
        .groupBy("clinician_id", F.expr("year(processed_at) AS pay_year"))
        .agg(
            *quarterly_totals,
            total("amount", "NOT is_taxable").alias("untaxed"),
            total("amount").alias("total"),
        )
    )
