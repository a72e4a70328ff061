"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverpay.functions.literals import timestamp_ntz_literal

SECONDS_PER_DAY = 86_400


def month_start(date_expr: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({date_expr} AS date), 'month')")


def week_start_sunday(date_expr: str) -> Column:
    """Return the Sunday on or before a date."""
    return F.expr(f"date_sub({date_expr}, dayofweek({date_expr}) - 1)")


def in_date_range(ts: str, start: date, end: date) -> Column:
    """Check that a timestamp is in an inclusive date range. Supports Parquet predicate pushdown."""
    return F.expr(ts).between(
        timestamp_ntz_literal(str(start)),
        timestamp_ntz_literal(f"{end} 23:59:59.999999"),
    )


def seconds_of_day(ts: str) -> Column:
    """The time of day in whole seconds, halves going up, so that 23:59:59.997 is midnight."""
    seconds = (
        f"hour({ts}) * 3600 + minute({ts}) * 60 + round(extract(SECOND FROM {ts}))"
    )
    return F.expr(f"pmod(CAST({seconds} AS int), {SECONDS_PER_DAY})")


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock duration from ``start`` to a later ``end``, in whole seconds."""
    return F.expr(f"CAST({end} - {start} AS bigint)")
