"""Dry runs of the spine and pay details loads, using entries read directly from bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from silverpay.conform.entries import current_entries
from silverpay.loads.dimensions import refresh_work_weeks
from silverpay.loads.spine import ENTRY_KEY, extend_spine, merge_pay_details
from silverpay.model.tables import PAY_DETAILS, SPINE
from silverpay.rehearsals.runs import DEFAULT_LOAD_TIMES, LoadTimes, compare_runs
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.storage.scratch import materialize, create_scratch_store
from silverpay.storage.store import TableStore


def spine_load(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Assign a spine id to every current pay or bill entry."""
    silver = create_scratch_store(spark)
    extend_spine(silver, current_entries(Bronze(spark, bronze_path)))
    return silver.read(SPINE.name).select(*ENTRY_KEY, "pay_bill_id")


def spine_refresh(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Extend the spine twice, showing each run's inserts and that surrogate keys are stable."""
    bronze = Bronze(spark, bronze_path)
    silver = create_scratch_store(spark)
    snapshots = runs.play(
        bronze,
        silver,
        SPINE,
        lambda bronze_view, _: extend_spine(silver, current_entries(bronze_view)),
    )
    return compare_runs(SPINE, *snapshots).select(
        *ENTRY_KEY, "added_in_run", "first_id", "pay_bill_id"
    )


def pay_details_load(
    spark: SparkSession,
    bronze_path: str,
    load_time: datetime = DEFAULT_LOAD_TIMES.second,
) -> DataFrame:
    """Load each entry's pull week and return it with the processed date it is derived from."""
    silver = create_scratch_store(spark)
    entries = _load_pay_details(Bronze(spark, bronze_path), silver, load_time)
    return (
        silver.read(PAY_DETAILS.name)
        .join(silver.read(SPINE.name), "pay_bill_id")
        .join(entries, ENTRY_KEY)
        .selectExpr(
            *ENTRY_KEY,
            "pay_bill_id",
            "date(processed_at) AS processed_date",
            "pull_week_id",
        )
    )


def pay_details_refresh(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Upsert pull weeks twice, showing changes from reprocessing and late-arriving work weeks."""
    bronze = Bronze(spark, bronze_path)
    silver = create_scratch_store(spark)
    initial_df, final_df = runs.play(
        bronze,
        silver,
        PAY_DETAILS,
        lambda bronze_view, load_time: _load_pay_details(
            bronze_view, silver, load_time
        ),
    )
    initial_weeks = initial_df.selectExpr(
        "pay_bill_id", "pull_week_id AS first_week_id"
    )
    return (
        final_df.join(silver.read(SPINE.name), "pay_bill_id")
        .join(initial_weeks, "pay_bill_id", "left")
        .select(
            *ENTRY_KEY, "first_week_id", "pull_week_id", "etl_created", "etl_modified"
        )
    )


def _load_pay_details(
    bronze: Bronze, silver: TableStore, load_time: datetime
) -> DataFrame:
    """Refresh the calendar, spine and pay details, and return the input entries."""

    def load_spine_entries() -> DataFrame:
        entries = materialize(
            current_entries(bronze).select(*ENTRY_KEY, "processed_at")
        )
        extend_spine(silver, entries)
        return entries

    entries, _ = run_concurrently(
        silver.spark, load_spine_entries, lambda: refresh_work_weeks(bronze, silver)
    )
    merge_pay_details(silver, entries, load_time)
    return entries
