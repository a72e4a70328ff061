"""Static code lists for the silver layer, and named constants for the ids that jobs use."""

# Spine entry types: (pay_bill_type, name).
PAYROLL_LINE, PAY_SIDE, BILL_SIDE = 0, 1, 2
PAY_BILL_TYPES = (
    (PAYROLL_LINE, "PayrollDetails"),
    (PAY_SIDE, "OtherPayments Pay Side"),
    (BILL_SIDE, "OtherPayments Bill Side"),
)

# Payroll line and timecard types: (record_type, name, class, pays, bills, intercompany).
PAYROLL, REVERSE_INVOICE, INVOICE = 1, 2, 3
INTERCOMPANY_PAY = 4
INTERCOMPANY_BILL = 5
ORDINARY = 6
RECORD_TYPES = (
    (PAYROLL, "Payroll", "TransactionType", True, False, False),
    (REVERSE_INVOICE, "Reverse Invoice", "TransactionType", True, False, False),
    (INVOICE, "Invoice", "TransactionType", False, True, False),
    (INTERCOMPANY_PAY, "Intercompany Payroll", "TimecardType", True, False, True),
    (INTERCOMPANY_BILL, "Intercompany Billing", "TimecardType", False, True, True),
    (ORDINARY, "Non-Intercompany", "TimecardType", True, True, False),
)

# Status types, identifying the code list each status comes from: (status_type, name).
TIMECARD_STATUS = 1
EXPENSE_STATUS = 2
INVOICE_STATUS = 3
REVERSE_STATUS = 4
MANUAL_STATUS = 5
STATUS_TYPES = (
    (TIMECARD_STATUS, "TimeCard"),
    (EXPENSE_STATUS, "Expenses"),
    (INVOICE_STATUS, "Invoice"),
    (REVERSE_STATUS, "Reverse Invoice"),
    (MANUAL_STATUS, "Manual"),
)

# Statuses for manually approved lines, which have no source lookup table: (source_status_id, name).
UNAPPROVED, APPROVED, NO_STATUS = 0, 1, 2
MANUAL_STATUSES = (
    (UNAPPROVED, "Unapproved"),
    (APPROVED, "Approved"),
    (NO_STATUS, "No Status"),
)

# SQL predicates for payroll lines. A reverse invoice pays a clinician through an agency.
IS_PAY_LINE = f"record_type IN ({PAYROLL}, {REVERSE_INVOICE})"
IS_BILL_LINE = f"record_type = {INVOICE}"
IS_PAY_OR_BILL_LINE = f"record_type IN ({PAYROLL}, {REVERSE_INVOICE}, {INVOICE})"
IS_OWN_PAYROLL = f"record_type = {PAYROLL}"
