"""Rounding and exact sums for amounts and hours, at two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def round_to_cents(expr: str) -> Column:
    """Round a SQL expression to two decimal places, with ties rounded away from zero."""
    return F.expr(f"CAST({expr} AS {MONEY})")


def round_columns_to_cents(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that rounds each given column to two decimal places."""
    return {column: round_to_cents(column) for column in columns}


def total(expr: str, where: str = "true") -> Column:
    """Sum ``expr`` over the rows matching ``where``. Nulls are ignored and an empty sum is 0."""
    return F.expr(f"CAST(coalesce(sum(IF({where}, {expr}, NULL)), 0) AS {MONEY_TOTAL})")
