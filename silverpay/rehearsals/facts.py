"""Dry runs of the timecard and fact loads."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import current_entries
from silverpay.functions.literals import timestamp_ntz_literal
from silverpay.loads.facts import (
    ALL_FACTS,
    BILL_SIDES,
    ENTRY_FACTS,
    PAY_SIDES,
    PAYROLL_DETAILS,
    TIMECARDS,
    FactSpec,
    backfill_created_dates,
    get_dimensions,
    refresh_fact,
)
from silverpay.loads.timecard_index import lines_of_timecards, refresh_timecard_index
from silverpay.model.tables import COMMENTS, LINE_TYPES, STATUSES
from silverpay.operators.inserts import violations_table_name
from silverpay.operators.joins import lookup, prefilter_by_keys
from silverpay.operators.ordering import add_running_aggregate
from silverpay.plans.refresh import refresh_dimensions, refresh_facts, repair_late_ids
from silverpay.quality.profiles import reconcile_entries
from silverpay.rehearsals.runs import (
    DEFAULT_LOAD_TIMES,
    LoadTimes,
    create_monthly_store,
)
from silverpay.reports.stored import read_entries, read_with_comments, with_labels
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import FACT_SOURCES
from silverpay.storage.scratch import create_scratch_store
from silverpay.storage.store import TableStore


def payroll_details_load(
    spark: SparkSession,
    bronze_path: str,
    load_time: datetime = DEFAULT_LOAD_TIMES.second,
) -> DataFrame:
    """Load the payroll fact and its dimensions, and join them on the stored foreign keys."""
    bronze = Bronze(spark, bronze_path).only(
        "payroll_details",
        "line_item_types",
        "invoice_statuses",
        "reverse_invoice_statuses",
    )
    silver = _create_store_with_dimensions(bronze, PAYROLL_DETAILS)
    refresh_fact(bronze, silver, PAYROLL_DETAILS, load_time)
    return with_labels(
        read_with_comments(silver, PAYROLL_DETAILS.table), silver
    ).select(
        "payroll_detail_id",
        "pay_bill_type",
        "timecard_id",
        "record_type",
        "shift_date",
        "bronze_created_date",
        "start_seconds",
        "end_seconds",
        "quantity",
        "lunch",
        "rate",
        "amount",
        "processed_at",
        "is_deleted",
        "line_type",
        "status_name",
        "comments",
    )


def payroll_details_upsert(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Upsert the payroll lines twice and derive each row's run 2 outcome from audit timestamps."""
    bronze = Bronze(spark, bronze_path).only("payroll_details")
    lines = _simulate_upserts(
        bronze,
        _create_store_with_dimensions(bronze, PAYROLL_DETAILS),
        PAYROLL_DETAILS,
        runs,
    )
    outcome = (
        F.when(F.col("etl_created") == timestamp_ntz_literal(runs.second), "inserted")
        .when(F.col("etl_modified") == timestamp_ntz_literal(runs.second), "updated")
        .otherwise("unchanged")
    )
    return lines.select(
        "payroll_detail_id",
        outcome.alias("outcome"),
        "timecard_id",
        "shift_date",
        "processed_at",
        "is_deleted",
        "quantity",
        "amount",
        "etl_created",
        "etl_modified",
    )


def other_payments_pay_upsert(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Upsert the pay side of other payments twice and return it with type and status labels."""
    bronze = Bronze(spark, bronze_path).only(
        "other_payments", "payment_types", "expense_statuses"
    )
    return _simulate_other_payment_upserts(bronze, PAY_SIDES, runs)


def other_payments_bill_upsert(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Upsert the bill side of other payments twice and return it with type and status labels."""
    bronze = Bronze(spark, bronze_path).only(
        "other_payments", "payment_types", "invoice_statuses"
    )
    return _simulate_other_payment_upserts(bronze, BILL_SIDES, runs)


def timecards_upsert(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Upsert the timecards twice and return them with status labels."""
    bronze = Bronze(spark, bronze_path).only("timecards", "timecard_statuses")
    timecards = _simulate_upserts(
        bronze, _create_store_with_dimensions(bronze, TIMECARDS), TIMECARDS, runs
    )
    return timecards.select(
        "timecard_id",
        "brand_id",
        "facility_id",
        "clinician_id",
        "contract_id",
        "week_start",
        "week_end",
        "week_id",
        "record_type",
        "migration_flag",
        "is_reportable",
        "status_name",
        "etl_created",
        "etl_modified",
    )


def created_date_backfill(
    spark: SparkSession,
    bronze_path: str,
    start_date: date = date(2024, 8, 1),
    end_date: date = date(2024, 10, 31),
    runs: LoadTimes = DEFAULT_LOAD_TIMES,
) -> DataFrame:
    """Load the payroll fact as of the first run, then backfill a range of creation dates."""
    bronze = Bronze(spark, bronze_path).only("payroll_details")
    silver = create_scratch_store(spark)
    initial_bronze = bronze.landed_before(runs.first)
    refresh_dimensions(initial_bronze, silver, get_dimensions(PAYROLL_DETAILS))
    refresh_fact(initial_bronze, silver, PAYROLL_DETAILS, runs.first)
    backfilled_keys = backfill_created_dates(
        bronze, silver, PAYROLL_DETAILS, start_date, end_date, runs.second
    )
    lines = silver.read(PAYROLL_DETAILS.table.name)
    flagged_keys = backfilled_keys.selectExpr("*", "1 AS placed")
    return lines.join(flagged_keys, "payroll_detail_id", "left").selectExpr(
        "payroll_detail_id",
        "row_version",
        "bronze_created_date",
        "amount",
        "placed IS NOT NULL AS backfilled",
    )


def late_dimension_repair(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Load facts and timecards, then repair foreign keys to late-arriving statuses and types."""
    bronze = Bronze(spark, bronze_path)
    silver = create_monthly_store(spark)
    initial_bronze = bronze.landed_before(runs.first)
    refresh_dimensions(initial_bronze, silver, get_dimensions(PAYROLL_DETAILS))
    refresh_facts(initial_bronze, silver, runs.first)
    before_repair = {fact: silver.read(fact.table.name) for fact in ALL_FACTS}
    repair_late_ids(bronze, silver, runs.second)

    def join_initial_ids(fact: FactSpec) -> DataFrame:
        foreign_keys = [
            name
            for name in (LINE_TYPES.key, STATUSES.key)
            if name in fact.table.columns
        ]
        key = fact.table.key
        initial_id_exprs = (f"{name} AS first_{name}" for name in foreign_keys)
        after_repair = silver.read(fact.table.name).select(
            key, *foreign_keys, "etl_created", "etl_modified"
        )
        joined = after_repair.join(
            before_repair[fact].selectExpr(key, *initial_id_exprs), key
        )
        return joined.selectExpr(
            f"'{fact.table.name}' AS table_name", f"{key} AS source_id", "*"
        )

    fact_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(join_initial_ids, ALL_FACTS),
    )
    return with_labels(fact_rows, silver).selectExpr(
        "table_name",
        "source_id",
        "line_type",
        "status_name",
        "line_type_id IS DISTINCT FROM first_line_type_id AS line_type_repaired",
        "pay_bill_status_id IS DISTINCT FROM first_pay_bill_status_id AS status_repaired",
        "etl_created",
        "etl_modified",
    )


def fact_load_findings(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Load the three facts twice and list logged length violations with the stored text length."""
    bronze = Bronze(spark, bronze_path).only(*FACT_SOURCES)
    silver = create_monthly_store(spark)
    for bronze_view, load_time in runs.views(bronze):
        refresh_dimensions(bronze_view, silver, [COMMENTS])
        refresh_facts(bronze_view, silver, load_time, ENTRY_FACTS)

    def join_violations_to_fact(fact: FactSpec) -> DataFrame:
        key = fact.table.key
        violations = silver.read(violations_table_name(fact.table))
        fact_columns = [key, "pay_bill_type", "processed_by", "comment_id"]
        fact_rows = prefilter_by_keys(
            silver.read(fact.table.name).select(fact_columns), violations, [key]
        )
        return violations.join(fact_rows, key).withColumnRenamed(key, "source_id")

    all_violations = reduce(
        DataFrame.unionByName, map(join_violations_to_fact, ENTRY_FACTS)
    )
    return lookup(
        all_violations, silver.read(COMMENTS.name), COMMENTS.key, spread_by="source_id"
    ).select(
        "pay_bill_type",
        "source_id",
        "column_name",
        F.when(F.col("found_at") == timestamp_ntz_literal(runs.first), 1)
        .otherwise(2)
        .alias("found_in_run"),
        F.col("length").alias("found_length"),
        F.expr(
            "length(IF(column_name = 'comments', comments, processed_by)) AS stored_length"
        ),
    )


def timecard_lines_lookup(
    spark: SparkSession,
    bronze_path: str,
    changed_since: datetime = datetime(2025, 1, 1),
    runs: LoadTimes = DEFAULT_LOAD_TIMES,
) -> DataFrame:
    """Upsert the payroll fact twice, then look up the lines of recently changed timecards."""
    bronze = Bronze(spark, bronze_path).only("payroll_details", "timecards")
    silver = _create_store_with_dimensions(bronze, PAYROLL_DETAILS)
    for bronze_view, load_time in runs.views(bronze):
        refresh_fact(bronze_view, silver, PAYROLL_DETAILS, load_time)
        refresh_timecard_index(silver)

    changed_timecards = bronze.table("timecards").filter(
        F.col("landed_at") >= timestamp_ntz_literal(changed_since)
    )
    detail_columns = [
        "record_type",
        "processed_at",
        "shift_date",
        "quantity",
        "amount",
        "is_deleted",
    ]
    id_columns = ["payroll_detail_id", "timecard_id"]
    lines = lines_of_timecards(silver, changed_timecards).select(
        *id_columns, *detail_columns
    )
    sort_columns = ["record_type", "processed_at", "payroll_detail_id"]
    numbered_lines = add_running_aggregate(
        lines, "sum", F.lit(1), "earlier", keys=["timecard_id"], order=sort_columns
    )
    return numbered_lines.selectExpr(
        *id_columns, "coalesce(earlier, 0) + 1 AS line_number", *detail_columns
    )


def silver_source_reconciliation(
    spark: SparkSession,
    bronze_path: str,
    load_time: datetime = DEFAULT_LOAD_TIMES.first,
) -> DataFrame:
    """Load the three facts as of an earlier time and reconcile them against current bronze."""
    bronze = Bronze(spark, bronze_path).only(*FACT_SOURCES)
    silver = create_monthly_store(spark)
    initial_bronze = bronze.landed_before(load_time)
    refresh_dimensions(initial_bronze, silver, [COMMENTS])
    refresh_facts(initial_bronze, silver, load_time, ENTRY_FACTS)
    return reconcile_entries(read_entries(silver), current_entries(bronze))


def _create_store_with_dimensions(bronze: Bronze, fact: FactSpec) -> TableStore:
    """Create a scratch store and fully load the dimensions that the fact references."""
    silver = create_monthly_store(bronze.spark)
    refresh_dimensions(bronze, silver, get_dimensions(fact))
    return silver


def _simulate_upserts(
    bronze: Bronze, silver: TableStore, fact: FactSpec, runs: LoadTimes
) -> DataFrame:
    for bronze_view, load_time in runs.views(bronze):
        refresh_fact(bronze_view, silver, fact, load_time)
    return with_labels(silver.read(fact.table.name), silver)


def _simulate_other_payment_upserts(
    bronze: Bronze, fact: FactSpec, runs: LoadTimes
) -> DataFrame:
    return _simulate_upserts(
        bronze, _create_store_with_dimensions(bronze, fact), fact, runs
    ).select(
        "other_payment_id",
        "pay_bill_type",
        "timecard_id",
        "shift_date",
        "bronze_created_date",
        "amount",
        "processed_at",
        "line_type",
        "status_name",
        "bill_hold",
        "is_deleted",
        "etl_created",
        "etl_modified",
    )
