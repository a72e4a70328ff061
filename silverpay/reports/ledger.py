"""Build the ledger by joining each spine entry to its fact, timecard, facility and line type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import current_entries, entry_keys, with_line_type
from silverpay.functions.literals import empty_dataframe
from silverpay.loads.spine import ENTRY_KEY
from silverpay.model import codes, tables
from silverpay.operators.joins import join_lookup_table, lookup
from silverpay.reports.stored import read_entries
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import FACT_SOURCES, SOURCE_COLUMNS
from silverpay.storage.store import TableStore

_TYPE_LABELS = ("description", "pay_category", "bill_category")


def pay_bill_ledger(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Derive the spine entries from bronze and enrich them into a ledger.

    The spine is built independently of the fact rows. The job fails unless every entry matches
    exactly one fact row.
    """
    bronze = Bronze(spark, bronze_path)
    lines, payments = (
        bronze.table(source).select("timecard_id") for source in FACT_SOURCES
    )
    ledger = build_ledger(
        entry_keys(bronze),
        with_line_type(current_entries(bronze), bronze, *_TYPE_LABELS),
        bronze.current("timecards"),
        bronze.table("facilities"),
        usage=lines.union(payments),
    )
    return require_one_fact_row(ledger).drop("fact_rows")


def stored_ledger(silver: TableStore) -> DataFrame:
    """Build the ledger from the silver tables, including each entry's stable ``pay_bill_id``.

    ``fact_rows`` is 0 if a backfill or stream has removed the entry's fact row. Facility names are
    null if the store has no facility table.
    """
    if silver.exists(tables.FACILITIES):
        facilities = silver.read(tables.FACILITIES)
    else:
        facilities = empty_dataframe(silver.spark, SOURCE_COLUMNS["facilities"])
    line_types = silver.read(tables.LINE_TYPES.name).select(
        "line_type_id", *_TYPE_LABELS
    )
    return build_ledger(
        silver.read(tables.SPINE.name),
        join_lookup_table(read_entries(silver), line_types, "line_type_id"),
        silver.read(tables.TIMECARDS.name),
        facilities,
        usage=read_entries(silver),
    )


def build_ledger(
    spine: DataFrame,
    entries: DataFrame,
    timecards: DataFrame,
    facilities: DataFrame,
    usage: DataFrame,
) -> DataFrame:
    """Enrich each spine entry with its details and its match count, ``fact_rows``.

    Unmatched lookups yield nulls. ``usage`` is used to detect skewed timecard join keys.
    """
    intercompany = f"""
        CASE WHEN record_type IN ({codes.INTERCOMPANY_PAY}, {codes.INTERCOMPANY_BILL}) THEN true
             WHEN record_type = {codes.ORDINARY} THEN false END"""
    headers = lookup(
        timecards.selectExpr(
            "timecard_id",
            "clinician_id",
            "facility_id",
            f"{intercompany} AS is_intercompany",
        ),
        facilities.select("facility_id", "facility_name"),
        "facility_id",
        spread_by="timecard_id",
    )

    def select_by_side(pay: str, bill: str) -> str:
        return f"CASE WHEN {codes.IS_PAY_LINE} THEN {pay} WHEN {codes.IS_BILL_LINE} THEN {bill} END"

    # The window reuses the join's partitioning, so counting matches needs no extra shuffle.
    joined = spine.join(
        entries.withColumn("is_fact", F.lit(True)), ENTRY_KEY, "left"
    ).withColumn(
        "fact_rows",
        F.expr(f"count(is_fact) OVER (PARTITION BY {', '.join(ENTRY_KEY)})"),
    )
    return lookup(
        joined, headers, "timecard_id", spread_by="source_id", usage=usage
    ).selectExpr(
        *spine.columns,
        select_by_side("'pay'", "'bill'") + " AS side",
        "amount",
        "shift_date",
        "timecard_id",
        "description AS line_type",
        f"IF(description IS NULL, NULL, {select_by_side('pay_category', 'bill_category')}) AS category",
        "clinician_id",
        "facility_id",
        "is_intercompany",
        "facility_name",
        "fact_rows",
    )


def require_one_fact_row(ledger: DataFrame) -> DataFrame:
    """Add a lazy check that raises on evaluation unless each entry has exactly one fact row."""
    message_sql = (
        "printf('entry %d/%d finds %d fact rows', pay_bill_type, source_id, fact_rows)"
    )
    return ledger.filter(f"IF(fact_rows = 1, true, raise_error({message_sql}))")
