"""Streaming join of payroll lines to their timecard headers, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from silverpay.functions.dates import month_start
from silverpay.functions.money import MONEY, round_to_cents
from silverpay.model.spec import Field, Table
from silverpay.operators.inserts import get_or_create_table
from silverpay.operators.joins import lookup, prefilter_by_keys, sized
from silverpay.operators.merge import IS_NEWER, stage_merge
from silverpay.operators.versions import get_latest_versions
from silverpay.storage.store import TableStore
from silverpay.streaming.feeds import create_batch_writer

# The latest version received for each timecard.
HEADERS = Table(
    "timecard_headers",
    key="timecard_id",
    partition_by="month",
    cluster_by=("timecard_id",),
    fields=(
        Field("timecard_id", "bigint", required=True),
        Field("row_version", "bigint", required=True),
        Field("facility_id", "bigint"),
        Field("clinician_id", "bigint"),
        Field("month", "date"),
    ),
)

LINES_WITH_HEADERS = Table(
    "lines_with_timecards",
    key="payroll_detail_id",
    partition_by="month",
    cluster_by=("timecard_id", "payroll_detail_id"),
    fields=(
        Field("payroll_detail_id", "bigint", required=True),
        Field("timecard_id", "bigint"),
        Field("amount", MONEY),
        Field("timecard_version", "bigint"),
        Field("facility_id", "bigint"),
        Field("clinician_id", "bigint"),
        Field("row_version", "bigint", required=True, bookkeeping=True),
        Field("month", "date", bookkeeping=True),
    ),
)

_LINE_COLUMNS = ["payroll_detail_id", "row_version", "timecard_id", "amount", "month"]


def header_join_writer(
    store: TableStore, lines: DataFrame, timecards: DataFrame
) -> DataStreamWriter:
    """Create a writer that joins each line's latest version to its timecard's latest version.

    Spark's built-in stream-stream join cannot do this because it never updates emitted rows.
    """
    table_names = [
        get_or_create_table(store, table).name
        for table in (HEADERS, LINES_WITH_HEADERS)
    ]
    combined = _union_lines_and_headers(lines, timecards)
    return create_batch_writer(
        combined, partial(_apply_header_join, store), store, *table_names
    )


def _union_lines_and_headers(lines: DataFrame, timecards: DataFrame) -> DataFrame:
    """Union the two streams. Header rows have a null ``payroll_detail_id``."""
    lines = lines.withColumns(
        {"amount": round_to_cents("amount"), "month": month_start("created_at")}
    )
    headers = timecards.withColumn("month", month_start("week_start")).select(
        *HEADERS.columns
    )
    return lines.select(_LINE_COLUMNS).unionByName(headers, allowMissingColumns=True)


def _apply_header_join(store: TableStore, batch: DataFrame) -> None:
    """Upsert the batch's headers, then join its lines and any stored lines with stale headers."""
    incoming_headers = get_latest_versions(
        batch.filter("payroll_detail_id IS NULL"), HEADERS.key
    )
    headers = store.publish(
        stage_merge(
            get_or_create_table(store, HEADERS),
            HEADERS,
            incoming_headers,
            replace_if=IS_NEWER,
        )
    )

    target = get_or_create_table(store, LINES_WITH_HEADERS)
    header_versions = incoming_headers.selectExpr(
        "timecard_id", "row_version AS arrived_version"
    )
    affected_lines = prefilter_by_keys(target.rows(), header_versions, ["timecard_id"])
    stale_lines = lookup(
        affected_lines, header_versions, "timecard_id", spread_by="payroll_detail_id"
    ).filter(
        "arrived_version IS NOT NULL AND (timecard_version >= arrived_version) IS NOT TRUE"
    )
    lines = batch.filter("payroll_detail_id IS NOT NULL").select(_LINE_COLUMNS)
    lines_to_join = get_latest_versions(
        lines.union(stale_lines.select(_LINE_COLUMNS)), "payroll_detail_id"
    )
    latest_headers = (
        headers.rows()
        .drop("month")
        .withColumnRenamed("row_version", "timecard_version")
    )
    header_changed = "new.timecard_version IS DISTINCT FROM old.timecard_version"
    replace_if = (
        f"{IS_NEWER} OR (new.row_version = old.row_version AND {header_changed})"
    )
    with sized(lines_to_join, against=latest_headers):
        joined = lookup(
            lines_to_join, latest_headers, "timecard_id", spread_by="payroll_detail_id"
        )
        store.publish(
            stage_merge(target, LINES_WITH_HEADERS, joined, replace_if=replace_if)
        )
