"""Payroll lines and other payments in a common schema, with lookups to their related tables.

These views are wide, but column pruning limits reads and shuffles to the columns a caller uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.conform.lists import conformed_line_types
from silverpay.functions.money import round_columns_to_cents
from silverpay.model import codes
from silverpay.operators.joins import join_lookup_table, lookup
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import FACT_SOURCES, content_columns, id_column

_SHARED_COLUMNS = (
    "timecard_id",
    "shift_date",
    "CAST(created_at AS date) AS created_date",
    "is_contra_revenue",
    "is_deleted",
    "is_reportable",
    "test_flag",
)


def current_entries(bronze: Bronze) -> DataFrame:
    """Return one entry per payroll line and one per populated side (pay or bill) of a payment.

    Pay sides use the payroll record type and bill sides use the invoice record type. Amounts and
    quantities are rounded to two decimals. Soft-deleted records are included.
    """
    lines = bronze.current("payroll_details").selectExpr(
        f"{codes.PAYROLL_LINE}S AS pay_bill_type",
        "payroll_detail_id AS source_id",
        "line_item_type_id AS source_type_id",
        "record_type",
        "quantity",
        "amount",
        "processed_at",
        "exclude_from_pay_bill AS held_back",
        *_SHARED_COLUMNS,
    )
    return lines.withColumns(round_columns_to_cents("quantity", "amount")).unionByName(
        payment_entries(bronze.current("other_payments")), allowMissingColumns=True
    )


def entry_keys(bronze: Bronze) -> DataFrame:
    """Compute the ``pay_bill_type`` and ``source_id`` of every current entry by aggregation."""
    line_keys = bronze.table("payroll_details").selectExpr(
        f"{codes.PAYROLL_LINE}S AS pay_bill_type", "payroll_detail_id AS source_id"
    )
    side_exprs = ", ".join(
        f"IF(max(row_version) = max(IF({amount_col} IS NULL, NULL, row_version)), {side}S, NULL)"
        for side, amount_col in (
            (codes.PAY_SIDE, "pay_amount"),
            (codes.BILL_SIDE, "bill_amount"),
        )
    )
    payments = bronze.table("other_payments").groupBy("other_payment_id")
    payment_keys = payments.agg(F.expr(f"array({side_exprs}) AS sides")).selectExpr(
        "explode(sides) AS pay_bill_type", "other_payment_id"
    )
    return line_keys.distinct().union(payment_keys.filter("pay_bill_type IS NOT NULL"))


def live_entries(bronze: Bronze) -> DataFrame:
    """Return the current entries, excluding soft-deleted records."""
    return current_entries(bronze).filter("is_deleted IS NOT TRUE")


def payment_entries(payments: DataFrame) -> DataFrame:
    """Unpivot payments into pay and bill entries in a single pass, dropping null amounts."""
    is_pay = f"pay_bill_type = {codes.PAY_SIDE}"
    exploded_sides = F.expr(f"explode(array({codes.PAY_SIDE}S, {codes.BILL_SIDE}S))")
    entries = payments.withColumn("pay_bill_type", exploded_sides).selectExpr(
        "pay_bill_type",
        "other_payment_id AS source_id",
        "payment_type_id AS source_type_id",
        f"IF({is_pay}, {codes.PAYROLL}, {codes.INVOICE}) AS record_type",
        f"IF({is_pay}, pay_amount, bill_amount) AS amount",
        f"IF({is_pay}, pay_processed_at, bill_processed_at) AS processed_at",
        "bill_hold AS held_back",
        *_SHARED_COLUMNS,
    )
    return entries.filter("amount IS NOT NULL").withColumns(
        round_columns_to_cents("amount")
    )


def live_records(bronze: Bronze) -> DataFrame:
    """Return one row per non-deleted line or payment, with any ``pay`` and ``bill`` amounts."""
    shared_columns = ("timecard_id", "adjusted_timecard_id", "shift_date")
    lines = bronze.live("payroll_details").selectExpr(
        "true AS is_line",
        "payroll_detail_id AS source_id",
        *shared_columns,
        f"IF({codes.IS_PAY_LINE}, amount, NULL) AS pay",
        f"IF({codes.IS_BILL_LINE}, amount, NULL) AS bill",
        f"IF({codes.IS_PAY_LINE}, quantity, NULL) AS paid_hours",
    )
    payments = bronze.live("other_payments").selectExpr(
        "false AS is_line",
        "other_payment_id AS source_id",
        *shared_columns,
        "pay_amount AS pay",
        "bill_amount AS bill",
    )
    records = lines.unionByName(payments, allowMissingColumns=True)
    return records.withColumns(round_columns_to_cents("pay", "bill", "paid_hours"))


def with_line_type(entries: DataFrame, bronze: Bronze, *columns: str) -> DataFrame:
    """Add columns from each entry's line item type or payment type."""
    join_keys = ["is_line_item_type", "source_type_id"]
    flagged = entries.withColumn(
        join_keys[0], F.expr(f"pay_bill_type = {codes.PAYROLL_LINE}")
    )
    return join_lookup_table(
        flagged,
        conformed_line_types(bronze).selectExpr(*join_keys, *columns),
        join_keys,
    )


def with_timecard(df: DataFrame, bronze: Bronze, *columns: str) -> DataFrame:
    """Add timecard or facility columns to entries or records from both fact sources."""
    return _with_header_columns(df, bronze, columns, FACT_SOURCES, "source_id")


def live_with_timecard(bronze: Bronze, source: str, *columns: str) -> DataFrame:
    """Return a source's non-deleted records, enriched with timecard or facility columns."""
    return _with_header_columns(
        bronze.live(source), bronze, columns, [source], id_column(source)
    )


def _with_header_columns(
    df: DataFrame,
    bronze: Bronze,
    columns: Sequence[str],
    sources: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Join header columns, detecting skew from the raw key columns instead of the joined rows."""
    headers = bronze.current("timecards")
    if set(columns) & set(content_columns("facilities")):
        headers = lookup(
            headers,
            bronze.table("facilities"),
            "facility_id",
            spread_by="timecard_id",
            usage=bronze.table("timecards"),
        )
    source_keys = reduce(
        DataFrame.union, (bronze.table(s).select("timecard_id") for s in sources)
    )
    headers = headers.selectExpr("timecard_id", *columns)
    return lookup(df, headers, "timecard_id", spread_by=id_col, usage=source_keys)
