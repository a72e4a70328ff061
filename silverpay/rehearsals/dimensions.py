"""Dry runs of the dimension loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverpay.functions.text import to_hex
from silverpay.loads.dimensions import REFRESH_JOBS, add_facility_flag, seed_dimension
from silverpay.model.spec import Table
from silverpay.model.tables import (
    COMMENTS,
    FACILITIES,
    FACILITY_FLAG,
    LINE_TYPES,
    STATUSES,
    WORK_WEEKS,
)
from silverpay.rehearsals.runs import DEFAULT_LOAD_TIMES, LoadTimes, compare_runs
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import content_columns
from silverpay.storage.scratch import create_scratch_store


def statuses_seed(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Seed the status dimension from four source lookup tables and the manual statuses."""
    return _simulate_seed(spark, bronze_path, STATUSES).select(
        "status_type", "source_status_id", "status_name", "pay_bill_status_id"
    )


def statuses_refresh(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Refresh the statuses twice, showing late-arriving rows and that surrogate keys are stable."""
    return _simulate_incremental_load(spark, bronze_path, STATUSES, runs).select(
        *STATUSES.natural_key,
        "status_name",
        "added_in_run",
        "first_id",
        "pay_bill_status_id",
    )


def work_weeks_seed(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Seed the payroll calendar."""
    return _simulate_seed(spark, bronze_path, WORK_WEEKS)


def work_weeks_refresh(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Refresh the calendar twice, showing which weeks each run added."""
    return _simulate_incremental_load(spark, bronze_path, WORK_WEEKS, runs).select(
        "week_id", "from_date", "to_date", "processing_date", "added_in_run"
    )


def line_types_refresh(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Refresh the line types twice, showing the merged dimension and which types each run added."""
    return _simulate_incremental_load(spark, bronze_path, LINE_TYPES, runs).select(
        *LINE_TYPES.natural_key,
        "line_type_id",
        *content_columns("payment_types"),
        "added_in_run",
    )


def comments_seed(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Seed the comment dictionary and return it with hex-encoded hashes."""
    return _simulate_seed(spark, bronze_path, COMMENTS).select(
        to_hex("comment_hash").alias("comment_hash"), "comments", "comment_id"
    )


def comments_refresh(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Refresh the comments twice, showing each run's inserts and that surrogate keys are stable."""
    return _simulate_incremental_load(spark, bronze_path, COMMENTS, runs).select(
        to_hex("comment_hash").alias("comment_hash"),
        "comments",
        "added_in_run",
        "first_id",
        "comment_id",
    )


def facilities_add_flag(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Add the flag column to a facilities copy, then repeat in upper case to show idempotency."""
    silver = create_scratch_store(spark)
    silver.save(FACILITIES, Bronze(spark, bronze_path).table("facilities"))
    add_facility_flag(silver)
    add_facility_flag(silver, FACILITY_FLAG.name.upper())
    return silver.read(FACILITIES)


def _simulate_seed(spark: SparkSession, bronze_path: str, table: Table) -> DataFrame:
    silver = create_scratch_store(spark)
    seed_dimension(Bronze(spark, bronze_path), silver, table)
    return silver.read(table.name)


def _simulate_incremental_load(
    spark: SparkSession, bronze_path: str, table: Table, runs: LoadTimes
) -> DataFrame:
    bronze = Bronze(spark, bronze_path)
    silver = create_scratch_store(spark)
    snapshots = runs.play(
        bronze,
        silver,
        table,
        lambda bronze_view, _: REFRESH_JOBS[table](bronze_view, silver),
    )
    return compare_runs(table, *snapshots)
