"""Row-level audits of payroll lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import live_with_timecard, payment_entries
from silverpay.functions.dates import SECONDS_PER_DAY, seconds_between, seconds_of_day
from silverpay.functions.money import round_columns_to_cents
from silverpay.model.codes import IS_PAY_LINE
from silverpay.operators.joins import join_lookup_table, lookup
from silverpay.operators.ordering import add_running_aggregate
from silverpay.sources.bronze import Bronze

# Lines that match on all of these columns are considered duplicates.
DUPLICATE_KEY_COLUMNS = (
    "timecard_id",
    "shift_date",
    "amount",
    "record_type",
    "line_item_type_id",
    "shift_start",
    "shift_end",
    "quantity",
)

# Maximum allowed difference between the clocked duration and the hours entered.
CLOCK_TOLERANCE_SECONDS = 60


def duplicate_lines(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find duplicate lines and link each to its original, the smallest id in its group.

    Groups are aggregated and joined back instead of compared pairwise, so they can be any size.
    """
    lines = (
        Bronze(spark, bronze_path)
        .live("payroll_details")
        .filter(
            "timecard_id IS NOT NULL AND shift_date IS NOT NULL AND amount IS NOT NULL"
        )
        .select("payroll_detail_id", F.struct(*DUPLICATE_KEY_COLUMNS).alias("work"))
    )
    groups = lines.groupBy("work").agg(
        F.expr("min(payroll_detail_id) AS original_id"), F.expr("count(*) AS set_size")
    )
    joined = lookup(
        lines, groups.filter("set_size > 1"), "work", spread_by="payroll_detail_id"
    )
    return joined.filter("payroll_detail_id <> original_id").selectExpr(
        "* EXCEPT (work)", "work.timecard_id", "work.shift_date", "work.amount"
    )


def overlapping_shifts(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find paid shifts that overlap an earlier shift of the same clinician.

    A running max of end times, ordered by start time, avoids pairwise comparison. It is computed
    in blocks because the data is heavily skewed toward the holding timecard's clinician.
    """
    shifts = (
        live_with_timecard(
            Bronze(spark, bronze_path), "payroll_details", "clinician_id"
        )
        .filter(f"{IS_PAY_LINE} AND quantity > 0 AND shift_end > shift_start")
        .filter("clinician_id IS NOT NULL")
        .select("payroll_detail_id", "clinician_id", "shift_start", "shift_end")
    )
    with_max_end = add_running_aggregate(
        shifts,
        "max",
        F.col("shift_end"),
        "busy_until",
        keys=["clinician_id"],
        order=["shift_start", "payroll_detail_id"],
    )
    overlap = seconds_between("shift_start", "least(shift_end, busy_until)")
    return with_max_end.filter("shift_start < busy_until").withColumn(
        "overlap_seconds", overlap
    )


def hours_and_amount_audit(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find lines whose hours do not match their clock times, or whose amount is not hours * rate.

    Values are rounded as in the fact table, so the amount check tolerates the error from rounding
    each factor to two decimals. A check passes if a required value is null.
    """
    duration = F.pmod(
        seconds_of_day("shift_end") - seconds_of_day("shift_start"), SECONDS_PER_DAY
    )
    clock_diff = "abs(clock_seconds - (abs(quantity) + coalesce(lunch, 0)) * 3600)"
    amount_diff = "abs(amount - quantity * rate)"
    return (
        Bronze(spark, bronze_path)
        .live("payroll_details")
        .withColumns(
            {
                "clock_seconds": duration,
                **round_columns_to_cents("quantity", "lunch", "rate", "amount"),
            }
        )
        .selectExpr(
            "payroll_detail_id",
            "clock_seconds",
            "quantity",
            "rate",
            "amount",
            f"({clock_diff} > {CLOCK_TOLERANCE_SECONDS}) IS TRUE AS hours_wrong",
            f"({amount_diff} > 0.01 * (1 + abs(quantity) + abs(rate))) IS TRUE AS amount_wrong",
        )
        .filter("hours_wrong OR amount_wrong")
    )


def payment_side_violations(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find payments that are paid or billed although their type does not allow it."""
    bronze = Bronze(spark, bronze_path)
    entries = payment_entries(bronze.live("other_payments")).withColumnRenamed(
        "source_type_id", "payment_type_id"
    )
    return (
        join_lookup_table(entries, bronze.table("payment_types"), "payment_type_id")
        .filter(f"NOT IF({IS_PAY_LINE}, is_payable, is_billable)")
        .selectExpr(
            "source_id AS other_payment_id",
            f"IF({IS_PAY_LINE}, 'pay', 'bill') AS side",
            "payment_type_id",
            "timecard_id",
            "description",
            "amount",
        )
    )
