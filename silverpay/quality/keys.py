"""Data quality checks for duplicate primary keys and orphaned foreign keys in the sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.lists import status_list
from silverpay.model import codes
from silverpay.operators.ordering import range_bucket
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import (
    FACT_SOURCES,
    SOURCE_COLUMNS,
    STATUS_NAME_COLUMNS,
    VERSIONED_SOURCES,
    id_column,
)

# Maps each foreign key column to a SQL expression for the name of the referenced table.
_TIMECARD_FOREIGN_KEYS = {
    "timecard_id": "'timecards'",
    "adjusted_timecard_id": "'timecards'",
}
_FOREIGN_KEYS = {
    "payroll_details": {
        **_TIMECARD_FOREIGN_KEYS,
        "line_item_type_id": "'line_item_types'",
        "status_id": f"""CASE record_type WHEN {codes.INVOICE} THEN 'invoice_statuses'
                         WHEN {codes.REVERSE_INVOICE} THEN 'reverse_invoice_statuses' END""",
    },
    "other_payments": {
        **_TIMECARD_FOREIGN_KEYS,
        "payment_type_id": "'payment_types'",
        "expense_status_id": "'expense_statuses'",
        "invoice_status_id": "'invoice_statuses'",
    },
    "timecards": {
        "facility_id": "'facilities'",
        "week_id": "'work_week_dates'",
        "status_id": "'timecard_statuses'",
    },
}


def key_violations(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find source ids that would violate a primary key if loaded without deduplication."""
    bronze = Bronze(spark, bronze_path)
    return find_duplicate_keys(
        {source: bronze.table(source) for source in VERSIONED_SOURCES}
    )


def find_duplicate_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per duplicated id, counting exact duplicates and distinct versions.

    ``out_of_order`` flags ids where a lower version landed after a higher one, so deduplicating by
    arrival time would keep the wrong row. Rows are aggregated in stages (by version, then version
    bucket, then id), so no task has to hold all rows of an id.
    """
    record_key = ["source_id", "table_name"]
    source_rows = reduce(
        DataFrame.union,
        (
            df.selectExpr(
                f"'{source}' AS table_name",
                f"{id_column(source)} AS source_id",
                "row_version AS span",
                "landed_at",
            )
            for source, df in sources.items()
        ),
    )
    version_stats = source_rows.groupBy(*record_key, "span").agg(
        F.expr("count(*) AS row_count"),
        F.expr("1L AS version_count"),
        F.expr("min(landed_at) AS first_landed"),
        F.expr("max(landed_at) AS last_landed"),
        F.expr("false AS out_of_order"),
    )
    is_out_of_order = F.expr(
        "first_landed < max(last_landed) OVER (PARTITION BY source_id, table_name, wider"
        " ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    for bucket in (range_bucket("span"), F.lit(0)):
        version_stats = (
            version_stats.withColumn("wider", bucket)
            .withColumn("overtaken", is_out_of_order)
            .groupBy(*record_key, F.col("wider").alias("span"))
            .agg(
                F.expr("sum(row_count) AS row_count"),
                F.expr("sum(version_count) AS version_count"),
                F.expr("min(first_landed) AS first_landed"),
                F.expr("max(last_landed) AS last_landed"),
                F.expr("count_if(out_of_order OR overtaken) > 0 AS out_of_order"),
            )
        )
    return version_stats.filter("row_count > 1").selectExpr(
        "table_name",
        "source_id",
        "row_count",
        "version_count",
        "row_count - version_count AS extra_copies",
        "out_of_order",
    )


def orphan_references(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find orphaned foreign keys in current records and count the records referencing each.

    Keys are aggregated before the anti join, so a hot key is looked up only once.
    """
    bronze = Bronze(spark, bronze_path)

    def get_referenced_ids(source: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', {target}, {name}"
            for name, target in _FOREIGN_KEYS[source].items()
        )
        return bronze.current(source).selectExpr(
            f"'{source}' AS table_name",
            "landed_at",
            f"stack({len(_FOREIGN_KEYS[source])}, {stack_args}) AS (column_name, target, missing_id)",
        )

    def get_existing_ids(target: str) -> DataFrame:
        if target in STATUS_NAME_COLUMNS:
            ids = status_list(bronze, target).selectExpr("status_id AS missing_id")
        else:
            ids = bronze.table(target).selectExpr(f"{id_column(target)} AS missing_id")
        return ids.selectExpr(f"'{target}' AS target", "missing_id")

    targets = [source for source in SOURCE_COLUMNS if source not in FACT_SOURCES]
    existing_ids = reduce(DataFrame.union, map(get_existing_ids, targets)).distinct()
    return (
        reduce(DataFrame.union, map(get_referenced_ids, _FOREIGN_KEYS))
        .filter("target IS NOT NULL AND missing_id IS NOT NULL")
        .groupBy("table_name", "column_name", "target", "missing_id")
        .agg(F.expr("count(*) AS records"), F.expr("min(landed_at) AS landed_at"))
        .join(existing_ids, ["target", "missing_id"], "left_anti")
        .groupBy("table_name", "column_name", "missing_id")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("min(landed_at) AS first_landed_at"),
        )
    )
