"""Streaming aggregates: weekly hours and amounts, and ingestion health metrics.

Each job compares a batch with its state table, applies the delta to its totals, and only then
updates the state table. If the job fails between the two writes, the replayed batch skips the
totals it already applied and completes the second write.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from silverpay.conform.calendar import with_week
from silverpay.functions.dates import month_start
from silverpay.functions.money import MONEY, MONEY_TOTAL, round_to_cents
from silverpay.model.codes import IS_PAY_OR_BILL_LINE
from silverpay.model.spec import Field, Table
from silverpay.model.tables import WORK_WEEKS
from silverpay.operators.inserts import get_or_create_table
from silverpay.operators.joins import prefilter_by_keys
from silverpay.operators.merge import IS_NEWER, stage_merge
from silverpay.operators.versions import get_latest_versions
from silverpay.storage.snapshot import Snapshot
from silverpay.storage.store import TableStore
from silverpay.streaming.feeds import apply_increments_once, create_batch_writer

WEEKLY_TOTALS = "weekly_totals"
_WEEKLY_COLUMNS = {
    "week_id": "bigint",
    "record_type": "int",
    "line_count": "bigint",
    "hours": MONEY_TOTAL,
    "amount": MONEY_TOTAL,
}

# The latest version of each line. It contributes to the weekly totals only if ``counts`` is true.
WEEKLY_LINES = Table(
    "weekly_total_lines",
    key="payroll_detail_id",
    partition_by="created_month",
    cluster_by=("payroll_detail_id",),
    fields=(
        Field("payroll_detail_id", "bigint", required=True),
        Field("row_version", "bigint", required=True),
        Field("counts", "boolean"),
        Field("week_id", "bigint"),
        Field("record_type", "int"),
        Field("hours", MONEY),
        Field("amount", MONEY),
        Field("created_month", "date"),
    ),
)

LANDING_COUNTS = "landing_counts"
_LANDING_COLUMNS = {
    "change_date": "date",
    "delivered_rows": "bigint",
    "versions": "bigint",
    "replayed_rows": "bigint",
    "late_versions": "bigint",
    "last_landed_at": "timestamp_ntz",
}

# Every record version received so far.
LANDED_VERSIONS = "landed_versions"
_VERSION_KEY = ["payroll_detail_id", "row_version"]
_VERSION_COLUMNS = {
    "payroll_detail_id": "bigint",
    "row_version": "bigint",
    "change_date": "date",
    "is_late": "boolean",
    "change_month": "date",
}


def weekly_totals_writer(
    store: TableStore, lines: DataFrame, weeks: DataFrame | None = None
) -> DataStreamWriter:
    """Create a writer that maintains line counts, hours and amounts per work week and record type.

    If ``weeks`` is omitted, each batch uses the store's calendar as of processing time.
    """
    store.create(WEEKLY_TOTALS, _WEEKLY_COLUMNS)
    contributions = lines.select(
        "payroll_detail_id",
        "row_version",
        "record_type",
        "shift_date",
        F.expr(f"{IS_PAY_OR_BILL_LINE} AND is_deleted IS NOT TRUE AS counts"),
        round_to_cents("quantity").alias("hours"),
        round_to_cents("amount").alias("amount"),
        month_start("created_at").alias("created_month"),
    )
    apply_batch = partial(_update_weekly_totals, store, weeks)
    return create_batch_writer(contributions, apply_batch, store, WEEKLY_LINES.name)


def landing_monitor_writer(
    store: TableStore, lines: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Create a writer that counts rows, duplicates and late versions per source change date."""
    store.create(LANDING_COUNTS, _LANDING_COLUMNS)
    store.create(LANDED_VERSIONS, _VERSION_COLUMNS, "change_month", _VERSION_KEY)
    late_threshold = f"INTERVAL {late_after.total_seconds()} SECONDS"
    deliveries = lines.select(
        "payroll_detail_id",
        "row_version",
        "landed_at",
        F.expr("CAST(changed_at AS date) AS change_date"),
        month_start("changed_at").alias("change_month"),
        F.expr(f"landed_at - changed_at > {late_threshold} AS is_late"),
    )
    return create_batch_writer(
        deliveries, partial(_update_landing_counts, store), store, LANDED_VERSIONS
    )


def _update_weekly_totals(
    store: TableStore, weeks: DataFrame | None, batch: DataFrame
) -> None:
    """Merge the batch and update the totals by the delta between the added and removed files."""
    before = get_or_create_table(store, WEEKLY_LINES)
    weeks = store.read(WORK_WEEKS.name) if weeks is None else weeks
    lines = with_week(get_latest_versions(batch, WEEKLY_LINES.key), weeks, "shift_date")
    after = stage_merge(before, WEEKLY_LINES, lines, replace_if=IS_NEWER)
    if after != before:
        deltas = _signed_contributions(after.minus(before), 1).union(
            _signed_contributions(before.minus(after), -1)
        )
        keys = ["week_id", "record_type"]
        apply_increments_once(
            store, WEEKLY_TOTALS, deltas, keys=keys, keep_if="line_count > 0"
        )
        store.publish(after)


def _signed_contributions(lines: Snapshot, sign: int) -> DataFrame:
    return (
        lines.rows()
        .filter("counts")
        .selectExpr(
            "week_id",
            "record_type",
            f"{sign} AS line_count",
            f"{sign} * hours AS hours",
            f"{sign} * amount AS amount",
        )
    )


def _update_landing_counts(store: TableStore, batch: DataFrame) -> None:
    """Count every row as a duplicate, then reclassify one row per unseen version as new.

    Duplicates share the original's change time, so only the batch's month partitions are scanned.
    """
    version_snapshot = store.snapshot(LANDED_VERSIONS)
    months = [month for (month,) in batch.select("change_month").distinct().collect()]
    batch_versions = batch.drop("landed_at").distinct()
    stored_versions = prefilter_by_keys(
        version_snapshot.partitions(months).rows(), batch, _VERSION_KEY
    )
    new_versions = version_snapshot.write(
        batch_versions.join(stored_versions, _VERSION_KEY, "left_anti")
    )

    row_counts = batch.selectExpr(
        "change_date",
        "1 AS delivered_rows",
        "1 AS replayed_rows",
        "landed_at AS last_landed_at",
    )
    version_counts = new_versions.rows().selectExpr(
        "change_date",
        "1 AS versions",
        "-1 AS replayed_rows",
        "int(is_late) AS late_versions",
    )
    increments = row_counts.unionByName(version_counts, allowMissingColumns=True)
    apply_increments_once(
        store,
        LANDING_COUNTS,
        increments,
        keys=["change_date"],
        maxima=["last_landed_at"],
    )
    store.publish(version_snapshot.plus(new_versions))
