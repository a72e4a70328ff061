"""Detect gaps and overlaps in the payroll calendar, and timecards that do not match it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.calendar import (
    calendar_days,
    calendar_weeks,
    join_days,
    with_week,
)
from silverpay.operators.joins import join_lookup_table
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import FACT_SOURCES


def calendar_coverage_faults(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find dates not covered by exactly one week, with the record count for each shift date.

    Each date is an ``overlap`` of several weeks, a ``gap`` in the calendar, or ``outside`` its
    range. Out-of-range dates are reported only if they have records.
    """
    bronze = Bronze(spark, bronze_path)
    weeks_df = calendar_weeks(bronze)
    date_range_df = (
        weeks_df.filter("from_date <= to_date")
        .selectExpr("sequence(min(from_date), max(to_date)) AS days")
        .selectExpr("explode(days) AS day", "true AS in_span", "0 AS records")
    )
    shift_date_dfs = (
        bronze.current(source).selectExpr(
            "shift_date AS day", "false AS in_span", "1 AS records"
        )
        for source in FACT_SOURCES
    )
    days_df = (
        reduce(DataFrame.union, shift_date_dfs, date_range_df)
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(F.expr("bool_or(in_span) AS in_span"), F.expr("sum(records) AS records"))
    )
    return (
        join_days(days_df, calendar_days(weeks_df), "day")
        .filter("week_count IS DISTINCT FROM 1")
        .selectExpr(
            "day AS calendar_date",
            "IF(week_count > 1, 'overlap', IF(in_span, 'gap', 'outside')) AS fault",
            "coalesce(week_count, 0) AS week_count",
            "week_id AS min_week_id",
            "max_week_id",
            "records",
        )
    )


def timecard_week_mismatches(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find timecards whose dates do not match their ``week_id``, and suggest the correct week."""
    bronze = Bronze(spark, bronze_path)
    weeks_df = calendar_weeks(bronze)
    fault_expr = """
        CASE
            WHEN week_start IS NULL OR week_end IS NULL THEN 'missing_dates'
            WHEN from_date IS NULL THEN 'unknown_week'
            WHEN week_start NOT BETWEEN from_date AND to_date THEN 'wrong_week'
            WHEN week_start <> from_date OR week_end <> to_date THEN 'shifted_dates'
        END"""
    mismatches_df = (
        join_lookup_table(bronze.current("timecards"), weeks_df, "week_id")
        .selectExpr("timecard_id", f"{fault_expr} AS fault", "week_id", "week_start")
        .filter("fault IS NOT NULL")
    )
    return with_week(mismatches_df, weeks_df, "week_start", "suggested_week_id")
