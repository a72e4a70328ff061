"""Change history for payroll lines, timecard statuses and contract rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import live_with_timecard
from silverpay.conform.lists import status_list
from silverpay.functions.money import round_to_cents
from silverpay.model.codes import IS_PAY_OR_BILL_LINE
from silverpay.operators.joins import join_lookup_table
from silverpay.operators.ordering import add_running_aggregate, running_by_counter
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import content_columns


def payroll_change_log(spark: SparkSession, bronze_path: str) -> DataFrame:
    """List the changed columns and amount delta for each update to a payroll line.

    A deleted line counts as an amount of 0, so a line's deltas sum to its net change.
    """
    lines = Bronze(spark, bronze_path).table("payroll_details")
    tracked_columns = sorted(content_columns("payroll_details"))
    versions = running_by_counter(
        lines.distinct(),
        "max",
        # Include changed_at so current and previous versions share a projection and reuse a shuffle.
        F.expr(f"struct(row_version, {', '.join(tracked_columns)}, changed_at)"),
        "previous",
        key="payroll_detail_id",
        counter="row_version",
        usage=lines,
    )
    diff_exprs = ", ".join(
        f"IF({c} <=> previous.{c}, NULL, '{c}')" for c in tracked_columns
    )
    current_amount = "IF(is_deleted, 0, coalesce(amount, 0))"
    previous_amount = "IF(previous.is_deleted, 0, coalesce(previous.amount, 0))"
    return versions.filter("previous.row_version < row_version").selectExpr(
        "payroll_detail_id",
        "row_version",
        "previous.row_version AS previous_version",
        "changed_at",
        f"concat_ws(',', {diff_exprs}) AS changed_columns",
        f"{current_amount} - {previous_amount} AS amount_change",
    )


def edits_after_processing(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find lines whose current amount differs from the amount first processed by a pay or bill run.

    A deleted line or null amount counts as 0. Unless the line was ``reprocessed`` later, the
    ``difference`` has been neither paid nor billed.
    """
    amount = round_to_cents("IF(is_deleted, 0, coalesce(amount, 0))")
    processed_version = F.expr("IF(processed_at IS NULL, NULL, row_version)")
    return (
        Bronze(spark, bronze_path)
        .table("payroll_details")
        .groupBy("payroll_detail_id")
        .agg(
            F.min_by("processed_at", processed_version).alias("first_processed_at"),
            F.min_by(amount, processed_version).alias("processed_amount"),
            F.max_by(amount, "row_version").alias("current_amount"),
            F.max_by("processed_at", "row_version").alias("processed_at"),
        )
        .filter("processed_amount <> current_amount")
        .selectExpr(
            "* EXCEPT (processed_at)",
            "current_amount - processed_amount AS difference",
            "(processed_at > first_processed_at) IS TRUE AS reprocessed",
        )
    )


def timecard_status_history(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Collapse each timecard's versions into numbered status periods (SCD Type 2)."""
    bronze = Bronze(spark, bronze_path)
    df = bronze.table("timecards").select(
        "timecard_id", "row_version", "changed_at", "status_id"
    )
    running_agg = partial(running_by_counter, key="timecard_id", counter="row_version")

    versions = running_agg(
        df.distinct(), "max", F.struct("row_version", "status_id"), "previous"
    )
    is_new_period = F.expr(
        "int(previous IS NULL OR previous.status_id IS DISTINCT FROM status_id)"
    )
    periods = (
        running_agg(
            versions.withColumn("opens", is_new_period), "sum", F.col("opens"), "opened"
        )
        .groupBy(
            "timecard_id", F.expr("int(coalesce(opened, 0) + opens) AS period_number")
        )
        .agg(
            F.expr("max(status_id) AS status_id"),
            F.expr("min_by(changed_at, row_version) AS valid_from"),
            F.expr("count(*) AS version_count"),
        )
        .withColumn("backwards", F.expr("-period_number"))
    )
    period_start = F.struct("backwards", "valid_from")
    periods = running_agg(
        periods, "max", period_start, "successor", counter="backwards"
    )
    return join_lookup_table(
        periods, status_list(bronze, "timecard_statuses"), "status_id"
    ).selectExpr(
        "timecard_id",
        "period_number",
        "status_id",
        "status_name",
        "valid_from",
        "successor.valid_from AS valid_to",
        "version_count",
        "successor IS NULL AS is_current",
    )


def timecard_status_at_processing(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return each processed line with its timecard's status as of the processing time.

    This as-of join unions header changes with lines and runs one ordered pass per timecard instead
    of joining every line to every version. On equal timestamps, the header change sorts first.
    """
    bronze = Bronze(spark, bronze_path)
    lines = (
        bronze.live("payroll_details")
        .filter("processed_at IS NOT NULL")
        .selectExpr(
            "timecard_id",
            "processed_at AS moment",
            "true AS is_line",
            "payroll_detail_id AS id",
        )
    )
    header_changes = (
        bronze.table("timecards")
        .selectExpr(
            "timecard_id", "changed_at AS moment", "row_version AS id", "status_id"
        )
        .distinct()
        .withColumn("is_line", F.lit(False))
    )
    timeline = add_running_aggregate(
        lines.unionByName(header_changes, allowMissingColumns=True),
        "max",
        F.expr("IF(is_line, NULL, struct(id, status_id))"),
        "header",
        keys=["timecard_id"],
        order=["moment", "is_line", "id"],
    )
    line_statuses = timeline.filter("is_line").selectExpr(
        "id AS payroll_detail_id",
        "timecard_id",
        "moment AS processed_at",
        "header.id AS timecard_version",
        "header.status_id",
    )
    joined = join_lookup_table(
        line_statuses, status_list(bronze, "timecard_statuses"), "status_id"
    )
    return joined.select(*line_statuses.columns, "status_name")


def contract_rate_changes(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find changes in the maximum daily rate per contract, record type and line item type.

    Lines are aggregated to one row per day first, which bounds the size of each window partition.
    """
    partition_keys = ["contract_id", "record_type", "line_item_type_id"]
    window_spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY shift_date"
    return (
        live_with_timecard(Bronze(spark, bronze_path), "payroll_details", "contract_id")
        .filter(f"{IS_PAY_OR_BILL_LINE} AND contract_id IS NOT NULL")
        .filter(
            "line_item_type_id IS NOT NULL AND shift_date IS NOT NULL AND rate IS NOT NULL"
        )
        .groupBy(*partition_keys, "shift_date")
        .agg(F.max(round_to_cents("rate")).alias("new_rate"))
        .selectExpr(
            "*",
            f"lag(shift_date) OVER ({window_spec}) AS previous_date",
            f"lag(new_rate) OVER ({window_spec}) AS previous_rate",
        )
        .filter("new_rate <> previous_rate")
    )
