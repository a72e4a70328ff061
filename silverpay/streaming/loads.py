"""Micro-batch loads for the silver layer. They share their code and tables with the batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from silverpay.conform.entries import payment_entries
from silverpay.functions.dates import month_start
from silverpay.loads.dimensions import add_comments
from silverpay.loads.facts import (
    BILL_SIDES,
    PAY_SIDES,
    PAYROLL_DETAILS,
    FactSpec,
    repair_fact_ids,
    to_typed_rows,
    upserted,
)
from silverpay.loads.spine import ENTRY_KEY, extend_spine
from silverpay.model import tables
from silverpay.model.codes import PAYROLL_LINE
from silverpay.model.spec import Field, Table
from silverpay.operators.inserts import get_or_create_table
from silverpay.operators.joins import prefilter_by_keys
from silverpay.operators.merge import IS_NEWER, stage_merge
from silverpay.operators.versions import get_latest_versions
from silverpay.plans.refresh import refresh_dimensions
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.sources.receipts import write_manifests
from silverpay.sources.schemas import STATUS_NAME_COLUMNS
from silverpay.storage.scratch import cached
from silverpay.storage.store import TableStore
from silverpay.streaming.feeds import create_batch_writer

# Returns the load timestamp for each batch.
Clock = Callable[[], datetime]

_LOOKUP_SOURCES = (*STATUS_NAME_COLUMNS, "line_item_types", "payment_types")

# The latest version of each other_payments record, even if it no longer has a pay or bill side.
PAYMENT_VERSIONS = Table(
    "other_payment_versions",
    key="other_payment_id",
    partition_by="created_month",
    cluster_by=("other_payment_id",),
    fields=(
        Field("other_payment_id", "bigint", required=True),
        Field("row_version", "bigint", required=True),
        Field("created_month", "date"),
    ),
)


def comment_writer(
    silver: TableStore, lines: DataFrame, payments: DataFrame
) -> DataStreamWriter:
    """Create a writer that inserts new comments from both streams into the comment dimension."""
    get_or_create_table(silver, tables.COMMENTS)
    comments = lines.select("comments").union(payments.select("comments"))
    return create_batch_writer(
        comments, partial(add_comments, silver), silver, tables.COMMENTS.name
    )


def spine_writer(
    silver: TableStore, lines: DataFrame, payments: DataFrame
) -> DataStreamWriter:
    """Create a writer that assigns each entry a spine ID when it first appears in any version."""
    get_or_create_table(silver, tables.SPINE)
    entries = lines.selectExpr(
        f"{PAYROLL_LINE}S AS pay_bill_type", "payroll_detail_id AS source_id"
    ).union(payment_entries(payments).select(ENTRY_KEY))
    return create_batch_writer(
        entries,
        lambda batch: extend_spine(silver, batch.distinct()),
        silver,
        tables.SPINE.name,
    )


def payroll_writer(
    silver: TableStore, lines: DataFrame, *, lists: Bronze, clock: Clock
) -> DataStreamWriter:
    """Create a writer that upserts each line's latest version into the payroll fact table.

    Statuses and line types are refreshed from the ``lists`` bronze layer as new files arrive.
    """
    table_names = [
        get_or_create_table(silver, table).name
        for table in (tables.PAYROLL_DETAILS, tables.COMMENTS)
    ]
    return create_batch_writer(
        lines,
        _with_lookup_refresh(apply_lines, silver, lists, clock),
        silver,
        *table_names,
    )


def payment_writer(
    silver: TableStore, payments: DataFrame, *, lists: Bronze, clock: Clock
) -> DataStreamWriter:
    """Create a writer that upserts each payment's latest version into the pay and bill facts.

    Statuses and line types are refreshed from the ``lists`` bronze layer as new files arrive.
    """
    output_tables = (
        PAY_SIDES.table,
        BILL_SIDES.table,
        PAYMENT_VERSIONS,
        tables.COMMENTS,
    )
    table_names = [get_or_create_table(silver, table).name for table in output_tables]
    apply_batch = _with_lookup_refresh(apply_payments, silver, lists, clock)
    return create_batch_writer(payments, apply_batch, silver, *table_names)


def apply_lines(silver: TableStore, batch: DataFrame, load_time: datetime) -> None:
    """Insert a batch's new comments, then upsert its payroll rows."""
    add_comments(silver, batch)
    typed_df = to_typed_rows(silver, PAYROLL_DETAILS, batch)
    _upsert_fact(
        silver,
        PAYROLL_DETAILS,
        get_latest_versions(typed_df, "payroll_detail_id"),
        typed_df,
        load_time,
    )


def apply_payments(silver: TableStore, batch: DataFrame, load_time: datetime) -> None:
    """Merge a batch of other payments into both fact tables, deleting sides that became null.

    A deleted side leaves no tombstone to reject stale rows, so versions are also tracked in a
    separate table. Rows at the tracked version are still accepted, which lets a replay after a
    failure complete any of the three writes that did not finish.
    """
    key = PAYMENT_VERSIONS.key
    version_snapshot = get_or_create_table(silver, PAYMENT_VERSIONS)
    stored_versions = prefilter_by_keys(
        version_snapshot.rows().selectExpr(key, "row_version AS noted_version"),
        batch,
        [key],
    )
    latest_payments = (
        get_latest_versions(batch, key)
        .join(stored_versions, key, "left")
        .filter("noted_version IS NULL OR row_version >= noted_version")
    )
    with cached(latest_payments) as payments:
        versions = payments.withColumn("created_month", month_start("created_at"))
        versions = versions.select(*PAYMENT_VERSIONS.columns)
        run_concurrently(
            silver.spark,
            lambda: silver.publish(
                stage_merge(
                    version_snapshot, PAYMENT_VERSIONS, versions, replace_if=IS_NEWER
                )
            ),
            lambda: add_comments(silver, batch),
        )
        fact_dfs = {
            fact: to_typed_rows(silver, fact, payments)
            for fact in (PAY_SIDES, BILL_SIDES)
        }
        upserts = (
            partial(_upsert_fact, silver, fact, df, df, load_time)
            for fact, df in fact_dfs.items()
        )
        run_concurrently(silver.spark, *upserts)


def _with_lookup_refresh(
    apply_batch: Callable[[TableStore, DataFrame, datetime], None],
    silver: TableStore,
    lists: Bronze,
    clock: Clock,
) -> Callable[[DataFrame], None]:
    """Wrap ``apply_batch`` to refresh statuses and line types first if they have new files."""
    processed_manifests: dict[str, str] = {}

    def process_batch(batch: DataFrame) -> None:
        bronze = lists.relisted()
        if (
            manifests := write_manifests(bronze, silver, _LOOKUP_SOURCES)
        ) != processed_manifests:
            refresh_dimensions(bronze, silver, [tables.STATUSES, tables.LINE_TYPES])
            processed_manifests.update(manifests)
        apply_batch(silver, batch, clock())

    return process_batch


def _upsert_fact(
    silver: TableStore,
    fact: FactSpec,
    records: DataFrame,
    usage: DataFrame,
    load_time: datetime,
) -> None:
    target = repair_fact_ids(silver, fact, load_time)
    silver.publish(upserted(silver, target, fact, records, load_time, usage=usage))
