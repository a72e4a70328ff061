"""Audits that detect payroll and billing errors, and change histories that help explain them."""

from silverpay.audits.history import (
    contract_rate_changes,
    edits_after_processing,
    payroll_change_log,
    timecard_status_at_processing,
    timecard_status_history,
)
from silverpay.audits.hours import (
    intercompany_reconciliation,
    missing_timecard_weeks,
    paid_unbilled_hours,
    weekly_overtime_check,
)
from silverpay.audits.lines import (
    duplicate_lines,
    hours_and_amount_audit,
    overlapping_shifts,
    payment_side_violations,
)

__all__ = [
    "contract_rate_changes",
    "duplicate_lines",
    "edits_after_processing",
    "hours_and_amount_audit",
    "intercompany_reconciliation",
    "missing_timecard_weeks",
    "overlapping_shifts",
    "paid_unbilled_hours",
    "payment_side_violations",
    "payroll_change_log",
    "timecard_status_at_processing",
    "timecard_status_history",
    "weekly_overtime_check",
]
