"""Pay, billing and margin reports computed from the current state of the source records."""

from silverpay.reports.adjustments import (
    adjustment_chain_roots,
    adjustment_family_totals,
)
from silverpay.reports.billing import (
    bill_hold_aging,
    billing_restatements,
    invoice_register,
    revenue_rollup,
)
from silverpay.reports.estimates import approx_rate_quantiles, approx_working_clinicians
from silverpay.reports.export import payroll_export
from silverpay.reports.ledger import pay_bill_ledger
from silverpay.reports.margin import facility_week_margin, timecard_totals
from silverpay.reports.payroll import (
    biweekly_pay_periods,
    clinician_taxable_pay,
    pull_week_totals,
    shift_week_assignment,
    timecard_processing_state,
)

__all__ = [
    "adjustment_chain_roots",
    "adjustment_family_totals",
    "approx_rate_quantiles",
    "approx_working_clinicians",
    "bill_hold_aging",
    "billing_restatements",
    "biweekly_pay_periods",
    "clinician_taxable_pay",
    "facility_week_margin",
    "invoice_register",
    "pay_bill_ledger",
    "payroll_export",
    "pull_week_totals",
    "revenue_rollup",
    "shift_week_assignment",
    "timecard_processing_state",
    "timecard_totals",
]
