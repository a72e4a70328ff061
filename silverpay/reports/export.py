"""Export earnings files for the external payroll system."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.calendar import calendar_weeks, with_week
from silverpay.conform.entries import live_entries, with_line_type, with_timecard
from silverpay.functions.literals import to_ddl
from silverpay.functions.money import MONEY_TOTAL, total
from silverpay.model import codes
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.sources.delimited import WRITE_OPTIONS, read_options
from silverpay.storage.folders import Folder
from silverpay.storage.scratch import (
    cached,
    create_scratch_folder,
    create_scratch_store,
)
from silverpay.storage.store import TableStore

EXPORT_REJECTS = "payroll_export_rejects"

_EARNING_KEY = ("pull_week_id", "clinician_id", "payroll_code")
_EARNING_COLUMNS = {
    "pull_week_id": "bigint",
    "clinician_id": "bigint",
    "payroll_code": "string",
    "item_count": "bigint",
    "hours": MONEY_TOTAL,
    "amount": MONEY_TOTAL,
}
_WEEK_PARTITION_PREFIX = "pull_week_id="
_REJECT_REASON = """
    CASE
        WHEN processed_at IS NULL THEN 'not processed yet'
        WHEN pull_week_id IS NULL THEN 'processed on a date that no week covers'
        WHEN clinician_id IS NULL THEN 'no clinician'
        WHEN payroll_code IS NULL THEN 'no earning code'
    END"""


def payroll_export(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Export all pull weeks to a scratch folder and return the exported rows."""
    outbox = create_scratch_folder(spark).url()
    export_earnings(Bronze(spark, bronze_path), outbox, create_scratch_store(spark))
    return read_earnings(spark, outbox)


def payable_items(bronze: Bronze) -> DataFrame:
    """Return items payable by the firm's own payroll, with a reject ``reason`` if not exportable.

    Lines excluded from pay are filtered out. For other payments, a hold only affects billing.
    """
    items = live_entries(bronze).filter(
        f"{codes.IS_OWN_PAYROLL} AND amount IS NOT NULL"
        f" AND (pay_bill_type = {codes.PAY_SIDE} OR held_back IS NOT TRUE)"
    )
    items = with_timecard(
        with_line_type(items, bronze, "payroll_code"), bronze, "clinician_id"
    )
    return with_week(
        items, calendar_weeks(bronze), "processed_at", "pull_week_id"
    ).selectExpr(
        "pay_bill_type",
        "source_id",
        *_EARNING_KEY,
        "quantity",
        "amount",
        f"{_REJECT_REASON} AS reason",
    )


def export_earnings(
    bronze: Bronze,
    outbox: str,
    archive: TableStore,
    weeks: Collection[int] | None = None,
) -> list[str]:
    """Write earnings per clinician and code as CSV, and return one partition path per pull week.

    The outbox holds only the latest partition for each week, which prevents duplicate payments.
    The export replaces the partitions for ``weeks`` (all weeks by default), even those for which it
    has no rows. Replaced partitions move to the archive, which must be on the same file system.
    Rejected items in these weeks, or with no week, are also archived along with their reason.

    The outbox is only modified once the files and rejects reconcile with the input items. An
    interruption during the partition swap can leave a week missing until the export is rerun.
    """
    items = payable_items(bronze)
    if weeks is not None:
        items = items.filter(
            F.col("pull_week_id").isin(*weeks) | F.col("pull_week_id").isNull()
        )

    run_dir = Folder(bronze.spark, archive.root.url(f"exports/{uuid.uuid4().hex}"))
    with cached(items):
        earnings = (
            items.filter("reason IS NULL")
            .groupBy(*_EARNING_KEY)
            .agg(
                F.expr("count(*) AS item_count"),
                total("quantity").alias("hours"),
                total("amount").alias("amount"),
            )
        )
        sorted_df = earnings.hint("rebalance", "pull_week_id").sortWithinPartitions(
            *_EARNING_KEY
        )
        writer = sorted_df.write.partitionBy("pull_week_id").options(**WRITE_OPTIONS)
        rejects = archive.create(EXPORT_REJECTS, dict(items.dtypes), "pull_week_id")
        _, new_rejects = run_concurrently(
            bronze.spark,
            lambda: writer.csv(run_dir.url("staged")),
            lambda: rejects.write(items.filter("reason IS NOT NULL")),
        )
        _reconcile_export(
            items,
            read_earnings(bronze.spark, run_dir.url("staged")),
            new_rejects.rows(),
        )

    stale_rejects = rejects if weeks is None else rejects.partitions([*weeks, None])
    archive.publish(rejects.minus(stale_rejects).plus(new_rejects))
    return _replace_week_partitions(Folder(bronze.spark, outbox), run_dir, weeks)


def read_earnings(spark: SparkSession, outbox: str) -> DataFrame:
    """Read all earnings files in an outbox."""
    reader = spark.read.schema(to_ddl(_EARNING_COLUMNS)).options(**read_options())
    return reader.csv(outbox).select(*_EARNING_COLUMNS)


def _replace_week_partitions(
    outbox: Folder, run_dir: Folder, weeks: Collection[int] | None
) -> list[str]:
    """Archive the outbox partitions for ``weeks`` and replace them with the run's staged ones."""
    staged, replaced = (
        Folder(run_dir.spark, run_dir.url(name)) for name in ("staged", "replaced")
    )
    new = staged.names()
    old = {name for name in outbox.names() if name.startswith(_WEEK_PARTITION_PREFIX)}
    if weeks is not None:
        old &= {f"{_WEEK_PARTITION_PREFIX}{week}" for week in weeks}
    outbox.make()
    replaced.make()
    for name in sorted(old.union(new)):
        if name in old:
            outbox.move(name, name, into=replaced)
        if name in new:
            staged.move(name, name, into=outbox)
    return [outbox.url(name) for name in new]


def _reconcile_export(
    items: DataFrame, exported: DataFrame, rejects: DataFrame
) -> None:
    count_diff, pay_diff = (
        items.selectExpr("1 AS item_count", "amount")
        .union(exported.selectExpr("-item_count", "-amount"))
        .union(rejects.selectExpr("-1", "-amount"))
        .agg(F.sum("item_count"), F.sum("amount"))
        .first()
    )
    if count_diff or pay_diff:
        raise ArithmeticError(
            f"the export is short of {count_diff} items and {pay_diff} in pay"
        )
