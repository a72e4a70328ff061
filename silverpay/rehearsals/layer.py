"""Dry runs of the layer-wide entry points, including failure and restart scenarios."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from silverpay.functions.literals import literal_dataframe
from silverpay.functions.money import MONEY_TOTAL
from silverpay.loads.dimensions import CODE_LISTS
from silverpay.loads.facts import ENTRY_FACTS
from silverpay.loads.spine import ENTRY_KEY
from silverpay.model.tables import ALL_TABLES, ENTRY_TABLES, FACILITIES, SPINE
from silverpay.plans.build import (
    SEED_BUILDERS,
    build_all,
    create_tables,
    seed_dimensions_strict,
)
from silverpay.plans.catalog import column_counts, row_counts, schema_catalog
from silverpay.plans.integrity import integrity_report
from silverpay.plans.refresh import REFRESHED_TABLES, refresh_all, refresh_facts
from silverpay.plans.reload import ID_MAP, drop_and_rebuild, full_reload
from silverpay.plans.views import register_views
from silverpay.rehearsals.runs import (
    DEFAULT_LOAD_TIMES,
    LoadTimes,
    FaultInjectingStore,
    compare_runs,
    create_monthly_store,
)
from silverpay.reports.stored import read_entries, status_totals
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import FACT_SOURCES
from silverpay.storage.scratch import create_scratch_store
from silverpay.storage.store import TableStore


def silver_build_all(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Copy the facilities, build twice, and report each table's size and rows added by build 2."""
    bronze = Bronze(spark, bronze_path)
    silver = create_scratch_store(spark)
    table_names = [FACILITIES, *(table.name for table in ALL_TABLES)]
    silver.save(FACILITIES, bronze.table("facilities"))
    build_all(bronze, silver, runs.first)
    initial_counts = row_counts(silver, table_names, "rows_first")
    build_all(bronze, silver, runs.second)
    return (
        row_counts(silver, table_names)
        .join(initial_counts, "table_name")
        .join(column_counts(silver, table_names), "table_name")
        .selectExpr("* EXCEPT (rows_first)", "row_count - rows_first AS rows_added")
    )


def silver_build_resume(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Fail the first build while it writes the comments table, then resume with a second build."""
    bronze = Bronze(spark, bronze_path)
    silver = create_scratch_store(spark)
    table_names = [table.name for table in (*CODE_LISTS, *SEED_BUILDERS)]
    FaultInjectingStore(silver, "comments").run_until_stopped(
        lambda store: build_all(bronze.landed_before(runs.first), store, runs.first)
    )
    counts_at_failure = row_counts(silver, table_names, "rows_at_stop")
    build_all(bronze, silver, runs.second)
    return counts_at_failure.join(
        row_counts(silver, table_names, "rows_final"), "table_name"
    ).selectExpr("*", "IF(rows_at_stop = 0, 'seeded', 'kept') AS outcome")


def silver_refresh_all(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Refresh twice, restarting run 2 after it commits the payroll fact, and return row counts."""
    bronze = Bronze(spark, bronze_path)
    silver = create_monthly_store(spark)
    table_names = [table.name for table in REFRESHED_TABLES]
    refresh_all(bronze.landed_before(runs.first), silver, runs.first)
    initial_counts = row_counts(silver, table_names, "rows_first")
    FaultInjectingStore(silver, "payroll_details", published=True).run_until_stopped(
        lambda store: refresh_all(bronze, store, runs.second)
    )
    refresh_all(bronze, silver, runs.second)
    return initial_counts.join(
        row_counts(silver, table_names, "rows_final"), "table_name"
    )


def silver_full_reload(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Load and then fully reload the facts and spine, showing that retained entries keep their id."""
    bronze = Bronze(spark, bronze_path).only(*FACT_SOURCES)
    silver = create_monthly_store(spark)
    snapshots = runs.play(
        bronze,
        silver,
        SPINE,
        lambda bronze_view, load_time: full_reload(bronze_view, silver, load_time),
    )
    return (
        compare_runs(SPINE, *snapshots)
        .join(read_entries(silver), ENTRY_KEY)
        .selectExpr(
            *ENTRY_KEY,
            "amount",
            "first_id IS NOT NULL AS was_loaded",
            "first_id",
            "pay_bill_id",
            "etl_created",
        )
    )


def silver_drop_rebuild(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Load, drop and rebuild the layer, and return the mapping from old to new spine ids."""
    bronze = Bronze(spark, bronze_path).only(*FACT_SOURCES)
    silver = create_monthly_store(spark)
    refresh_all(bronze.landed_before(runs.first), silver, runs.first)
    drop_and_rebuild(bronze, silver, runs.second)
    return silver.read(ID_MAP)


def silver_sql_views(
    spark: SparkSession, bronze_path: str, runs: LoadTimes = DEFAULT_LOAD_TIMES
) -> DataFrame:
    """Refresh with one landing month excluded, then included, and count rows through SQL views.

    The query runs in a new Spark session, so it depends only on persisted state.
    """
    bronze = Bronze(spark, bronze_path)
    silver = create_monthly_store(spark)
    bronze_with_gap = replace(
        bronze, visible=f"trunc(landed_at, 'month') <> DATE '{runs.first:%Y-%m}-01'"
    )
    silver.save(FACILITIES, bronze.table("facilities"))
    build_all(bronze_with_gap, silver, runs.first)
    refresh_all(bronze_with_gap, silver, runs.first)
    refresh_all(bronze, silver, runs.second)

    query_store = TableStore(spark.newSession(), silver.root.url())
    register_views(query_store)
    amount_exprs = {table.name: "coalesce(sum(amount), 0)" for table in ENTRY_TABLES}
    count_queries = (
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   CAST({amount_exprs.get(name, "NULL")} AS {MONEY_TOTAL}) AS amount FROM {name}"""
        for name in (FACILITIES, *(table.name for table in ALL_TABLES))
    )
    query_store.save(
        "table_counts", query_store.spark.sql(" UNION ALL ".join(count_queries))
    )
    return silver.read("table_counts")


def strict_seed_verdict(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Run an all-or-nothing seed to show which tables enforced constraints would leave empty."""
    silver = create_scratch_store(spark)
    seed_results = literal_dataframe(
        spark,
        {
            "table_name": "string",
            "candidate_rows": "bigint",
            "offending_rows": "bigint",
        },
        [
            (result.table_name, result.candidate_rows, sum(result.offences.values()))
            for result in seed_dimensions_strict(Bronze(spark, bronze_path), silver)
        ],
    )
    stored_counts = row_counts(
        silver, [table.name for table in SEED_BUILDERS], "stored_rows"
    )
    return seed_results.join(stored_counts, "table_name")


def silver_schema_catalog(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Copy the facilities, create the empty tables, and list all stored columns."""
    silver = create_scratch_store(spark)
    silver.save(FACILITIES, Bronze(spark, bronze_path).table("facilities"))
    create_tables(silver)
    return schema_catalog(silver)


def silver_integrity_report(
    spark: SparkSession,
    bronze_path: str,
    load_time: datetime = DEFAULT_LOAD_TIMES.second,
) -> DataFrame:
    """Build and refresh the layer, then count the rows that violate each declared constraint."""
    bronze = Bronze(spark, bronze_path)
    silver = create_monthly_store(spark)
    build_all(bronze, silver, load_time)
    refresh_all(bronze, silver, load_time)
    return integrity_report(silver)


def silver_status_totals(
    spark: SparkSession,
    bronze_path: str,
    load_time: datetime = DEFAULT_LOAD_TIMES.second,
) -> DataFrame:
    """Build the layer, load the three facts, and aggregate their entries by decoded status."""
    bronze = Bronze(spark, bronze_path)
    silver = create_monthly_store(spark)
    build_all(bronze, silver, load_time)
    refresh_facts(bronze, silver, load_time, ENTRY_FACTS)
    return status_totals(silver)
