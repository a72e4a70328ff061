"""Definitions of the thirteen silver tables.

All ids are 64-bit, times of day are seconds since midnight, and timestamps have no time zone.
String lengths are measured in code points.
"""

from __future__ import annotations

from silverpay.functions.money import MONEY
from silverpay.model.codes import BILL_SIDE, PAY_SIDE, PAYROLL_LINE
from silverpay.model.spec import LOAD_TIME, Field, Table

COMMENT_LENGTH = 888

# The facility dimension is maintained elsewhere; this layer only adds a flag column to it.
FACILITIES = "facilities"
FACILITY_FLAG = Field("is_nova_pay", "boolean")

_AUDIT_TIMES = (
    Field("etl_created", "timestamp_ntz", required=True, default=LOAD_TIME),
    Field("etl_modified", "timestamp_ntz", required=True, default=LOAD_TIME),
)

# The row's source version, a hash of that version's content, and the table version in which the
# row was last updated.
_VERSION_TRACKING = (
    Field("row_version", "bigint", bookkeeping=True),
    Field("fingerprint", "bigint", bookkeeping=True),
    Field("changed_in", "bigint", bookkeeping=True),
)

# Natural keys of a row's status and line type, kept so that surrogate ids can be backfilled.
_STATUS_KEY = (
    Field("status_type", "int", bookkeeping=True),
    Field("source_status_id", "bigint", bookkeeping=True),
)
_LINE_TYPE_KEY = (
    Field("is_line_item_type", "boolean", bookkeeping=True),
    Field("source_type_id", "bigint", bookkeeping=True),
)

# Trailing columns shared by all three fact tables.
_COMMON_FACT_FIELDS = (
    Field("amount", MONEY),
    Field("pay_bill_status_id", "bigint", points_at="statuses"),
    Field("processed_at", "timestamp_ntz"),
    Field("processed_by", "string", max_length=450),
    Field("comment_id", "bigint", points_at="comments"),
    Field("is_deleted", "boolean"),
    Field("is_reportable", "boolean"),
    Field("test_flag", "boolean"),
    *_AUDIT_TIMES,
    *_VERSION_TRACKING,
    *_STATUS_KEY,
    *_LINE_TYPE_KEY,
    Field("created_month", "date", bookkeeping=True),
)

TYPES = Table(
    "types",
    key="pay_bill_type",
    fields=(
        Field("pay_bill_type", "smallint", required=True),
        Field("type_name", "string", max_length=50),
        Field("etl_created", "date", required=True, default=LOAD_TIME),
    ),
)

RECORD_TYPES = Table(
    "record_types",
    key="record_type",
    fields=(
        Field("record_type", "int", required=True),
        Field("record_type_name", "string", required=True, max_length=100),
        Field("record_class", "string", required=True, max_length=50),
        Field("is_pay", "boolean", required=True, default="false"),
        Field("is_bill", "boolean", required=True, default="false"),
        Field("is_intercompany", "boolean", required=True, default="false"),
    ),
)

STATUS_TYPES = Table(
    "status_types",
    key="status_type",
    fields=(
        Field("status_type", "int", required=True),
        Field("status_type_name", "string", max_length=20),
    ),
)

STATUSES = Table(
    "statuses",
    key="pay_bill_status_id",
    natural_key=("status_type", "source_status_id"),
    fields=(
        Field("pay_bill_status_id", "bigint", required=True),
        Field("source_status_id", "bigint", required=True),
        Field("status_type", "int", required=True, points_at="status_types"),
        Field("status_name", "string", max_length=50),
    ),
)

LINE_TYPES = Table(
    "line_types",
    key="line_type_id",
    natural_key=("is_line_item_type", "source_type_id"),
    fields=(
        Field("line_type_id", "bigint", required=True),
        Field("description", "string", required=True, max_length=100),
        Field("line_item_type_id", "bigint"),
        Field("is_line_item_type", "boolean"),
        Field("payment_type_id", "bigint"),
        Field("bill_category", "string", max_length=50),
        Field("pay_category", "string", max_length=50),
        Field("payroll_code", "string", max_length=20),
        Field("locums_payroll_code", "string", max_length=20),
        Field("sort_order", "int"),
        Field("is_taxable", "boolean"),
        Field("is_billable", "boolean"),
        Field("is_payable", "boolean"),
        Field("contract_subtype_id", "bigint"),
        Field("contract_subtype", "string", max_length=50),
        Field("contract_subtype_code", "string", max_length=20),
        Field("external_name_id", "bigint"),
        Field("external_name", "string", max_length=50),
        Field("source_type_id", "bigint", required=True, bookkeeping=True),
    ),
)

SPINE = Table(
    "spine",
    key="pay_bill_id",
    natural_key=("pay_bill_type", "source_id"),
    fields=(
        Field("pay_bill_id", "bigint", required=True),
        Field("pay_bill_type", "smallint", required=True, points_at="types"),
        Field("source_id", "bigint", required=True),
    ),
)

WORK_WEEKS = Table(
    "work_weeks",
    key="week_id",
    fields=(
        Field("week_id", "bigint", required=True),
        Field("work_year", "int", required=True),
        Field("week_number", "int", required=True),
        Field("from_date", "date", required=True),
        Field("to_date", "date", required=True),
        Field("payroll_from_date", "date", required=True),
        Field("payroll_to_date", "date", required=True),
        Field("processing_date", "date", required=True),
        Field("is_biweekly_regular", "boolean", required=True),
    ),
)

TIMECARDS = Table(
    "timecards",
    key="timecard_id",
    partition_by="week_month",
    cluster_by=("timecard_id",),
    fields=(
        Field("timecard_id", "bigint", required=True),
        Field("brand_id", "bigint"),
        Field("facility_id", "bigint"),
        Field("clinician_id", "bigint"),
        Field("week_start", "date"),
        Field("week_end", "date"),
        Field("week_id", "bigint", points_at="work_weeks"),
        Field("contract_id", "bigint"),
        Field("pay_bill_status_id", "bigint", points_at="statuses"),
        Field("record_type", "int", points_at="record_types"),
        Field("migration_flag", "boolean"),
        Field("is_reportable", "boolean"),
        *_AUDIT_TIMES,
        *_VERSION_TRACKING,
        *_STATUS_KEY,
        Field("week_month", "date", bookkeeping=True),
    ),
)

PAYROLL_DETAILS = Table(
    "payroll_details",
    key="payroll_detail_id",
    partition_by="bronze_created_date",
    cluster_by=("payroll_detail_id",),
    fields=(
        Field(
            "pay_bill_type", "smallint", default=str(PAYROLL_LINE), points_at="types"
        ),
        Field("payroll_detail_id", "bigint", required=True),
        Field("timecard_id", "bigint", points_at="timecards"),
        Field("line_type_id", "bigint", points_at="line_types"),
        Field("unit_id", "bigint"),
        Field("exclude_from_pay_bill", "boolean"),
        Field("adjusted_timecard_id", "bigint", points_at="timecards"),
        Field("record_type", "int", points_at="record_types"),
        Field("is_contra_revenue", "boolean"),
        Field("migration_flag", "boolean"),
        Field("is_early_pay", "boolean"),
        Field("shift_date", "date"),
        Field("bronze_created_date", "date"),
        Field("start_seconds", "int"),
        Field("end_seconds", "int"),
        Field("quantity", MONEY),
        Field("lunch", MONEY),
        Field("rate", MONEY),
        *_COMMON_FACT_FIELDS,
    ),
)


def _payment_side_table(name: str, pay_bill_type: int) -> Table:
    return Table(
        name,
        key="other_payment_id",
        partition_by="bronze_created_date",
        cluster_by=("other_payment_id",),
        fields=(
            Field(
                "pay_bill_type",
                "smallint",
                default=str(pay_bill_type),
                points_at="types",
            ),
            Field("other_payment_id", "bigint", required=True),
            Field("timecard_id", "bigint", points_at="timecards"),
            Field("line_type_id", "bigint", points_at="line_types"),
            Field("unit_id", "bigint"),
            Field("bill_hold", "boolean"),
            Field("adjusted_timecard_id", "bigint", points_at="timecards"),
            Field("record_type", "int", points_at="record_types"),
            Field("is_contra_revenue", "boolean"),
            Field("is_early_pay", "boolean"),
            Field("migration_flag", "boolean"),
            Field("shift_date", "date"),
            Field("bronze_created_date", "date"),
            *_COMMON_FACT_FIELDS,
        ),
    )


OTHER_PAYMENTS_PAY = _payment_side_table("other_payments_pay", PAY_SIDE)
OTHER_PAYMENTS_BILL = _payment_side_table("other_payments_bill", BILL_SIDE)

COMMENTS = Table(
    "comments",
    key="comment_id",
    natural_key=("comment_hash",),
    rejects_overlong=True,
    fields=(
        Field("comment_id", "bigint", required=True),
        Field("comments", "string", max_length=COMMENT_LENGTH),
        Field("comment_hash", "binary"),
    ),
)

PAY_DETAILS = Table(
    "pay_details",
    key="pay_bill_id",
    partition_by="pull_week_id",
    cluster_by=("pay_bill_id",),
    fields=(
        Field("pay_bill_id", "bigint", required=True, points_at="spine"),
        Field("pull_week_id", "bigint", points_at="work_weeks"),
        *_AUDIT_TIMES,
    ),
)

# The fact tables whose rows are registered in the spine.
ENTRY_TABLES = (PAYROLL_DETAILS, OTHER_PAYMENTS_PAY, OTHER_PAYMENTS_BILL)

ALL_TABLES = (
    TYPES,
    RECORD_TYPES,
    STATUS_TYPES,
    STATUSES,
    LINE_TYPES,
    SPINE,
    WORK_WEEKS,
    TIMECARDS,
    *ENTRY_TABLES,
    COMMENTS,
    PAY_DETAILS,
)
