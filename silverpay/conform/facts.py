"""Convert source records into typed rows for the timecard table and the three fact tables.

Typed rows keep their comment text and the natural keys of their status and line type. The load
step resolves these to surrogate keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverpay.functions.dates import month_start, seconds_of_day
from silverpay.functions.money import round_to_cents, round_columns_to_cents
from silverpay.functions.text import fingerprint
from silverpay.model import codes
from silverpay.sources.schemas import content_columns


@dataclass(frozen=True)
class PaymentSide:
    """Source column names and type codes for the pay or bill side of ``other_payments``."""

    amount: str
    status_id: str
    processed_at: str
    status_type: int
    record_type: int


PAY = PaymentSide(
    "pay_amount",
    "expense_status_id",
    "pay_processed_at",
    codes.EXPENSE_STATUS,
    codes.PAYROLL,
)
BILL = PaymentSide(
    "bill_amount",
    "invoice_status_id",
    "bill_processed_at",
    codes.INVOICE_STATUS,
    codes.INVOICE,
)

# Invoices and reverse invoices have their own status tables; other lines are approved manually.
_LINE_STATUS_TYPE = f"""
    CASE record_type
        WHEN {codes.INVOICE} THEN {codes.INVOICE_STATUS}
        WHEN {codes.REVERSE_INVOICE} THEN {codes.REVERSE_STATUS}
        ELSE {codes.MANUAL_STATUS}
    END"""
_LINE_STATUS_ID = f"""
    CASE
        WHEN record_type IN ({codes.INVOICE}, {codes.REVERSE_INVOICE}) THEN status_id
        WHEN is_approved THEN {codes.APPROVED}
        WHEN NOT is_approved THEN {codes.UNAPPROVED}
        ELSE {codes.NO_STATUS}
    END"""


def typed_timecards(timecards: DataFrame) -> DataFrame:
    return timecards.withColumns(
        {
            "fingerprint": fingerprint(content_columns("timecards")),
            "week_month": month_start("week_start"),
            "status_type": F.lit(codes.TIMECARD_STATUS),
            "source_status_id": F.col("status_id"),
        }
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Conform payroll lines. The fingerprint uses unrounded values to detect any source change."""
    return lines.withColumns(
        {
            **_shared_fact_columns(),
            **round_columns_to_cents("quantity", "lunch", "rate", "amount"),
            "fingerprint": fingerprint(content_columns("payroll_details")),
            "start_seconds": seconds_of_day("shift_start"),
            "end_seconds": seconds_of_day("shift_end"),
            "status_type": F.expr(_LINE_STATUS_TYPE),
            "source_status_id": F.expr(_LINE_STATUS_ID),
            "is_line_item_type": F.lit(True),
            "source_type_id": F.col("line_item_type_id"),
        }
    )


def typed_side(payments: DataFrame, side: PaymentSide) -> DataFrame:
    """Conform the pay or bill side of each payment. ``amount`` is null if that side is missing.

    The fingerprint ignores changes that affect only the opposite side.
    """
    opposite = BILL if side == PAY else PAY
    excluded_columns = (opposite.amount, opposite.status_id, opposite.processed_at)
    tracked_columns = [
        c for c in content_columns("other_payments") if c not in excluded_columns
    ]
    return payments.withColumns(
        {
            **_shared_fact_columns(),
            "fingerprint": fingerprint(tracked_columns),
            "amount": round_to_cents(side.amount),
            "processed_at": F.col(side.processed_at),
            "record_type": F.lit(side.record_type),
            "status_type": F.lit(side.status_type),
            "source_status_id": F.col(side.status_id),
            "is_line_item_type": F.lit(False),
            "source_type_id": F.col("payment_type_id"),
        }
    )


def _shared_fact_columns() -> dict[str, Column]:
    return {
        "bronze_created_date": F.expr("CAST(created_at AS date)"),
        "created_month": month_start("created_at"),
    }
