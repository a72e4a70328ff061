"""Payroll calendar and date-to-week lookups that avoid range joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.sources.bronze import Bronze


def typed_weeks(bronze: Bronze) -> DataFrame:
    """Cast calendar timestamps to dates. Payroll is processed the day after a week ends."""
    return bronze.table("work_week_dates").selectExpr(
        "week_id",
        "work_year",
        "week_number",
        "CAST(from_ts AS date) AS from_date",
        "CAST(to_ts AS date) AS to_date",
        "CAST(from_ts AS date) AS payroll_from_date",
        "CAST(to_ts AS date) AS payroll_to_date",
        "date_add(CAST(to_ts AS date), 1) AS processing_date",
        "is_biweekly_regular",
    )


def calendar_weeks(bronze: Bronze) -> DataFrame:
    """Return the calendar weeks, dropping rows with nulls because they cannot be stored."""
    return typed_weeks(bronze).dropna()


def calendar_days(weeks: DataFrame) -> DataFrame:
    """Explode weeks to one row per ``calendar_date``, using the smallest week id on overlaps."""
    return (
        weeks.filter("from_date <= to_date")
        .selectExpr("explode(sequence(from_date, to_date)) AS calendar_date", "*")
        .groupBy("calendar_date")
        .agg(
            F.expr("min(week_id) AS week_id"),
            F.expr("min_by(processing_date, week_id) AS processing_date"),
            F.expr("max(week_id) AS max_week_id"),
            F.expr("count(*) AS week_count"),
        )
    )


def join_days(df: DataFrame, days: DataFrame, date_expr: str) -> DataFrame:
    """Left join on the date of ``date_expr`` to a lookup table with one row per ``calendar_date``.

    There are only 3.7 million dates up to the year 9999, so the lookup table is always broadcast.
    """
    join_condition = F.expr(f"CAST({date_expr} AS date) = calendar_date")
    return df.join(F.broadcast(days), join_condition, "left").drop("calendar_date")


def with_week(
    df: DataFrame, weeks: DataFrame, date_expr: str, alias: str = "week_id"
) -> DataFrame:
    """Add the id of the week containing a date or timestamp, or null. Preserves the row count."""
    days = calendar_days(weeks).selectExpr("calendar_date", f"week_id AS {alias}")
    return join_days(df, days, date_expr)


def with_pay_date(df: DataFrame, weeks: DataFrame, date_expr: str) -> DataFrame:
    """Add ``pay_date``, the first biweekly processing date after a date, or null if none exists."""
    pay_dates = weeks.filter("is_biweekly_regular").selectExpr(
        "processing_date AS pay_date"
    )
    # collect_set deduplicates the pay dates. Each covers the range [previous pay date, pay date).
    days = (
        pay_dates.selectExpr("sort_array(collect_set(pay_date)) AS dates")
        .selectExpr("posexplode(dates) AS (place, opens)", "dates")
        .selectExpr("opens", "get(dates, place + 1) AS pay_date")
        .selectExpr(
            "explode(sequence(opens, date_sub(pay_date, 1))) AS calendar_date",
            "pay_date",
        )
    )
    first_date = pay_dates.agg(F.min("pay_date")).scalar()
    return join_days(df, days, date_expr).withColumn(
        "pay_date",
        F.when(F.expr(date_expr) < first_date, first_date).otherwise(F.col("pay_date")),
    )
