"""Read the silver fact tables and resolve their surrogate keys to text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.functions.money import total
from silverpay.loads.spine import fact_snapshots, stored_entries
from silverpay.model.spec import Table
from silverpay.model.tables import (
    COMMENTS,
    LINE_TYPES,
    RECORD_TYPES,
    STATUS_TYPES,
    STATUSES,
    TYPES,
)
from silverpay.operators.joins import join_lookup_table, lookup
from silverpay.storage.store import TableStore


def read_entries(silver: TableStore) -> DataFrame:
    """Return the union of all three silver fact tables on their shared columns."""
    return stored_entries(fact_snapshots(silver))


def with_labels(df: DataFrame, silver: TableStore) -> DataFrame:
    """Add ``status_name``, plus ``line_type`` if the DataFrame has a line type id column."""
    statuses = silver.read(STATUSES.name).select(STATUSES.key, "status_name")
    df = join_lookup_table(df, statuses, STATUSES.key)
    if LINE_TYPES.key not in df.columns:
        return df
    line_types = silver.read(LINE_TYPES.name).selectExpr(
        LINE_TYPES.key, "description AS line_type"
    )
    return join_lookup_table(df, line_types, LINE_TYPES.key)


def read_with_comments(silver: TableStore, table: Table) -> DataFrame:
    """Read a silver fact table and join in its ``comments`` text."""
    comments = silver.read(COMMENTS.name).select(COMMENTS.key, "comments")
    return lookup(silver.read(table.name), comments, COMMENTS.key, spread_by=table.key)


def status_totals(silver: TableStore) -> DataFrame:
    """Return the count and total amount of non-deleted entries per status.

    Entries are aggregated by id first, so only the totals are joined to the lookup tables. Rows
    with an unmatched id are kept, with a null name.
    """
    totals = (
        read_entries(silver)
        .filter("is_deleted IS NOT TRUE")
        .groupBy("pay_bill_type", "record_type", "pay_bill_status_id")
        .agg(
            F.expr("count(*) AS entries"),
            total("amount").alias("amount"),
            total("amount", "processed_at IS NULL").alias("unprocessed_amount"),
        )
    )
    for table in (TYPES, RECORD_TYPES, STATUSES, STATUS_TYPES):
        totals = join_lookup_table(totals, silver.read(table.name), table.key)
    return totals.select(
        "type_name",
        "record_type",
        "record_type_name",
        "status_type_name",
        "source_status_id",
        "status_name",
        "entries",
        "amount",
        "unprocessed_amount",
    )
