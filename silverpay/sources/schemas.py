"""Declared schemas for the bronze tables. The first column of each table is its record ID."""

from __future__ import annotations

_ID = "bigint"
_TEXT = "string"
_FLAG = "boolean"
_TIME = "timestamp_ntz"
_HOURS, _MONEY = "decimal(9,4)", "decimal(19,4)"

# Extracts are appended to these tables. A record's highest row_version is its current state, and
# rows with the same ID and version are duplicates.
FACT_SOURCES = ("payroll_details", "other_payments")
VERSIONED_SOURCES = (*FACT_SOURCES, "timecards")

# The status name column of each status lookup table.
STATUS_NAME_COLUMNS = {
    "timecard_statuses": "status_name",
    "expense_statuses": "expense_status_name",
    "invoice_statuses": "invoice_status_name",
    "reverse_invoice_statuses": "reverse_status_name",
}

# Version and ingestion metadata. These columns are excluded from change detection.
VERSION_COLUMNS = {"row_version": _ID, "changed_at": _TIME, "landed_at": _TIME}

_FACT_FLAGS = {
    "is_contra_revenue": _FLAG,
    "is_early_pay": _FLAG,
    "migration_flag": _FLAG,
    "is_deleted": _FLAG,
    "is_reportable": _FLAG,
    "test_flag": _FLAG,
}

_TYPE_LABELS = {
    "description": _TEXT,
    "bill_category": _TEXT,
    "pay_category": _TEXT,
    "payroll_code": _TEXT,
    "locums_payroll_code": _TEXT,
}

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "payroll_details": {
        "payroll_detail_id": _ID,
        **VERSION_COLUMNS,
        "created_at": _TIME,
        "timecard_id": _ID,
        "adjusted_timecard_id": _ID,
        "line_item_type_id": _ID,
        "unit_id": _ID,
        "record_type": "int",
        "shift_date": "date",
        "shift_start": _TIME,
        "shift_end": _TIME,
        "quantity": _HOURS,
        "lunch": _HOURS,
        "rate": _MONEY,
        "amount": _MONEY,
        "status_id": _ID,
        "is_approved": _FLAG,
        "processed_at": _TIME,
        "processed_by": _TEXT,
        "comments": _TEXT,
        "exclude_from_pay_bill": _FLAG,
        **_FACT_FLAGS,
    },
    "other_payments": {
        "other_payment_id": _ID,
        **VERSION_COLUMNS,
        "created_at": _TIME,
        "timecard_id": _ID,
        "adjusted_timecard_id": _ID,
        "payment_type_id": _ID,
        "unit_id": _ID,
        "shift_date": "date",
        "pay_amount": _MONEY,
        "expense_status_id": _ID,
        "pay_processed_at": _TIME,
        "bill_amount": _MONEY,
        "invoice_status_id": _ID,
        "bill_processed_at": _TIME,
        "bill_hold": _FLAG,
        "processed_by": _TEXT,
        "comments": _TEXT,
        **_FACT_FLAGS,
    },
    "timecards": {
        "timecard_id": _ID,
        **VERSION_COLUMNS,
        "brand_id": _ID,
        "facility_id": _ID,
        "clinician_id": _ID,
        "contract_id": _ID,
        "week_start": "date",
        "week_end": "date",
        "week_id": _ID,
        "status_id": _ID,
        "record_type": "int",
        "migration_flag": _FLAG,
        "is_reportable": _FLAG,
    },
    "facilities": {
        "facility_id": _ID,
        "facility_name": _TEXT,
        "facility_kind": _TEXT,
        "region_code": _TEXT,
        "bed_count": "int",
    },
    "work_week_dates": {
        "week_id": _ID,
        "work_year": "int",
        "week_number": "int",
        "from_ts": _TIME,
        "to_ts": _TIME,
        "is_biweekly_regular": _FLAG,
        "landed_at": _TIME,
    },
    "line_item_types": {"line_item_type_id": _ID, **_TYPE_LABELS, "landed_at": _TIME},
    "payment_types": {
        "payment_type_id": _ID,
        **_TYPE_LABELS,
        "sort_order": "int",
        "is_taxable": _FLAG,
        "is_billable": _FLAG,
        "is_payable": _FLAG,
        "contract_subtype_id": _ID,
        "contract_subtype": _TEXT,
        "contract_subtype_code": _TEXT,
        "external_name_id": _ID,
        "external_name": _TEXT,
        "landed_at": _TIME,
    },
    "timecard_statuses": {
        "id": _ID,
        "status_name": _TEXT,
        "active": _FLAG,
        "landed_at": _TIME,
    },
    "expense_statuses": {
        "expense_status_id": _ID,
        "expense_status_name": _TEXT,
        "landed_at": _TIME,
    },
    "invoice_statuses": {"id": _ID, "invoice_status_name": _TEXT, "landed_at": _TIME},
    "reverse_invoice_statuses": {
        "id": _ID,
        "reverse_status_name": _TEXT,
        "landed_at": _TIME,
    },
}


def id_column(source: str) -> str:
    return next(iter(SOURCE_COLUMNS[source]))


def content_columns(source: str) -> list[str]:
    """Return a source's data columns, excluding its ID and the version metadata columns."""
    return [
        name for name in list(SOURCE_COLUMNS[source])[1:] if name not in VERSION_COLUMNS
    ]
