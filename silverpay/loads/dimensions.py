"""Dimension loads. Dimensions are append-only, so ids referenced by facts stay valid."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from silverpay.conform.calendar import typed_weeks
from silverpay.conform.comments import distinct_comments
from silverpay.conform.lists import conformed_line_types, conformed_statuses
from silverpay.functions.literals import literal_dataframe
from silverpay.model import codes, tables
from silverpay.model.spec import LOAD_TIME, Table
from silverpay.operators.constraints import add_default_columns
from silverpay.operators.inserts import insert_missing, get_or_create_table, with_rows
from silverpay.sources.bronze import Bronze
from silverpay.sources.receipts import read_unprocessed_rows, write_manifests
from silverpay.sources.schemas import FACT_SOURCES
from silverpay.storage.store import TableStore

CODE_LISTS = {
    tables.TYPES: codes.PAY_BILL_TYPES,
    tables.RECORD_TYPES: codes.RECORD_TYPES,
    tables.STATUS_TYPES: codes.STATUS_TYPES,
}


def refresh_statuses(bronze: Bronze, silver: TableStore) -> None:
    """Insert new statuses, matching on status type and source id."""
    insert_missing(silver, tables.STATUSES, conformed_statuses(bronze))


def refresh_line_types(bronze: Bronze, silver: TableStore) -> None:
    """Insert new line item types and payment types, quarantining those without a description."""
    insert_missing(silver, tables.LINE_TYPES, conformed_line_types(bronze))


def refresh_work_weeks(bronze: Bronze, silver: TableStore) -> None:
    """Insert work weeks with new ids, quarantining rows that contain nulls."""
    insert_missing(silver, tables.WORK_WEEKS, typed_weeks(bronze))


def refresh_comments(bronze: Bronze, silver: TableStore) -> None:
    """Insert new comments from all unprocessed source rows, regardless of row version."""
    processed = get_or_create_table(silver, tables.COMMENTS).properties.get(
        "receipts", {}
    )
    manifests = write_manifests(bronze, silver, FACT_SOURCES)
    if manifests != processed:
        lines_df, payments_df = (
            read_unprocessed_rows(bronze, silver, source, processed).select("comments")
            for source in FACT_SOURCES
        )
        add_comments(silver, lines_df.union(payments_df), receipts=manifests)


def add_comments(silver: TableStore, rows: DataFrame, **properties: Any) -> None:
    """Insert ``comments`` values whose hash is not yet stored, quarantining overlong ones."""
    comments_df = distinct_comments(rows, hash_encoding(silver))
    insert_missing(silver, tables.COMMENTS, comments_df, **properties)


def hash_encoding(silver: TableStore) -> str:
    """Return the encoding used to hash comments. A migrated comment dimension keeps its own."""
    return get_or_create_table(silver, tables.COMMENTS).properties.get(
        "hash_encoding", "UTF-8"
    )


REFRESH_JOBS: dict[Table, Callable[[Bronze, TableStore], None]] = {
    tables.STATUSES: refresh_statuses,
    tables.WORK_WEEKS: refresh_work_weeks,
    tables.LINE_TYPES: refresh_line_types,
    tables.COMMENTS: refresh_comments,
}


def seed_dimension(bronze: Bronze, silver: TableStore, table: Table) -> None:
    """Create a dimension if missing and load it if empty. A populated one is left unchanged."""
    if get_or_create_table(silver, table).is_empty:
        REFRESH_JOBS[table](bronze, silver)


def seed_code_list(silver: TableStore, table: Table, load_time: datetime) -> None:
    """Create a static code list table if missing and load it if empty."""
    snapshot = get_or_create_table(silver, table)
    if snapshot.is_empty:
        schema = {
            field.name: field.kind
            for field in table.fields
            if field.default != LOAD_TIME
        }
        codes_df = literal_dataframe(silver.spark, schema, CODE_LISTS[table])
        silver.publish(
            with_rows(snapshot, table, add_default_columns(codes_df, table, load_time))
        )


def add_facility_flag(
    silver: TableStore, name: str = tables.FACILITY_FLAG.name
) -> bool:
    """Add the flag column to the existing facility table if missing, initialized to null."""
    return silver.add_column(tables.FACILITIES, name, tables.FACILITY_FLAG.kind)
