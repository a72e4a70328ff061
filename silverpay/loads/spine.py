"""Load the spine (one surrogate id per pay or bill entry) and pay details (pull week per id)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from silverpay.conform.calendar import with_week
from silverpay.functions.dates import in_date_range
from silverpay.model.spec import Table
from silverpay.model.tables import ENTRY_TABLES, PAY_DETAILS, SPINE, WORK_WEEKS
from silverpay.operators.constraints import add_default_columns
from silverpay.operators.inserts import (
    get_or_create_table,
    record_violations,
    stage_missing_rows,
    with_rows,
)
from silverpay.operators.joins import prefilter_by_keys
from silverpay.operators.merge import stage_merge
from silverpay.storage.scratch import cached
from silverpay.storage.snapshot import Snapshot
from silverpay.storage.store import TableStore

ENTRY_KEY = SPINE.source_key

# Table property set while pay details reference a dropped spine; holds that spine's version.
STALE_SPINE = "stale_spine_version"


def fact_snapshots(silver: TableStore) -> list[Snapshot]:
    return [get_or_create_table(silver, table) for table in ENTRY_TABLES]


def stored_entries(
    facts: Sequence[Snapshot], processed_versions: Mapping[str, int] | None = None
) -> DataFrame:
    """Union the three fact tables on their common columns.

    ``is_changed`` flags rows changed after their table's version in ``processed_versions``.
    """
    fact_dfs = (
        snapshot.rows().selectExpr(
            "pay_bill_type",
            f"{table.key} AS source_id",
            "timecard_id",
            "line_type_id",
            "pay_bill_status_id",
            "comment_id",
            "record_type",
            "shift_date",
            "bronze_created_date AS created_date",
            "amount",
            "processed_at",
            "is_deleted",
            "etl_created",
            f"changed_in > {(processed_versions or {}).get(table.name, 0)} AS is_changed",
        )
        for table, snapshot in zip(ENTRY_TABLES, facts, strict=True)
    )
    return reduce(DataFrame.unionByName, fact_dfs)


def extend_spine(silver: TableStore, entries_df: DataFrame, **properties: Any) -> None:
    """Assign ids above the high-water mark to new entries. ``entries_df`` must be deduplicated."""
    staged = stage_missing_rows(
        get_or_create_table(silver, SPINE), SPINE, entries_df.select(ENTRY_KEY)
    )
    silver.publish(staged, **properties)


def refresh_spine(silver: TableStore) -> None:
    """Add the entries written since the last refresh to the spine."""
    processed_versions = get_or_create_table(silver, SPINE).properties.get("inputs", {})
    deltas = _written_since(silver, ENTRY_TABLES, processed_versions)
    if not all(delta.is_empty for delta in deltas):
        entries_df = stored_entries(deltas, processed_versions).filter("is_changed")
        extend_spine(silver, entries_df, inputs=_versions(deltas))


def stage_spine_reload(silver: TableStore, entries_df: DataFrame) -> Snapshot:
    """Stage a spine of exactly these entries. Keeps existing ids and never reuses deleted ones."""
    snapshot = get_or_create_table(silver, SPINE)
    entries_df = entries_df.select(ENTRY_KEY)
    inserted = stage_missing_rows(snapshot, SPINE, entries_df).minus(snapshot)
    if snapshot.is_empty:
        return inserted
    return with_rows(
        inserted, SPINE, snapshot.rows().join(entries_df, ENTRY_KEY, "left_semi")
    )


def merge_pay_details(
    silver: TableStore, entries_df: DataFrame, load_time: datetime, **properties: Any
) -> None:
    """Upsert the calendar week in which each entry was processed, keyed by spine id."""
    require_finished_rebuild(silver)
    snapshot = get_or_create_table(silver, PAY_DETAILS)
    spine_df = get_or_create_table(silver, SPINE).rows()
    if not snapshot.is_empty:
        spine_df = prefilter_by_keys(spine_df, entries_df, ENTRY_KEY)
    weeks_df = get_or_create_table(silver, WORK_WEEKS).rows()
    details_df = with_week(entries_df, weeks_df, "processed_at", "pull_week_id").join(
        spine_df, ENTRY_KEY
    )
    staged = stage_merge(
        snapshot,
        PAY_DETAILS,
        add_default_columns(
            details_df.select("pay_bill_id", "pull_week_id"), PAY_DETAILS, load_time
        ),
        replace_if="new.pull_week_id IS DISTINCT FROM old.pull_week_id",
        on_replace={"etl_created": "old.etl_created"},
    )
    silver.publish(staged, **properties)


def refresh_pay_details(silver: TableStore, load_time: datetime) -> None:
    """Update the pull week of entries that changed or fall within a newly added work week."""
    processed_versions = get_or_create_table(silver, PAY_DETAILS).properties.get(
        "inputs", {}
    )
    deltas = _written_since(silver, [*ENTRY_TABLES, WORK_WEEKS], processed_versions)
    if all(delta.is_empty for delta in deltas):
        return
    refresh_spine(silver)
    *new_facts, new_weeks = deltas
    if processed_versions and not new_weeks.is_empty:
        start_date, end_date = (
            new_weeks.rows().selectExpr("min(from_date)", "max(to_date)").first()
        )
        entries_df = stored_entries(fact_snapshots(silver), processed_versions)
        entries_df = entries_df.filter(
            entries_df.is_changed | in_date_range("processed_at", start_date, end_date)
        )
    else:
        entries_df = stored_entries(new_facts, processed_versions).filter("is_changed")
    merge_pay_details(silver, entries_df, load_time, inputs=_versions(deltas))


def remap_pay_details(
    silver: TableStore, id_map_df: DataFrame, spine_version: int
) -> Snapshot:
    """Stage pay details remapped from ``old_id`` to ``new_id``, quarantining unmatched rows."""
    snapshot = get_or_create_table(silver, PAY_DETAILS)
    staged = snapshot.with_properties(inputs={}, **{STALE_SPINE: None})
    if snapshot.is_empty:
        return staged
    lookup_df = id_map_df.selectExpr("old_id AS pay_bill_id", "new_id")
    with cached(snapshot.rows().join(lookup_df, "pay_bill_id", "left")) as joined_df:
        reason = f"'entry is not in spine version {spine_version}' AS reason"
        unmatched_df = joined_df.filter("new_id IS NULL").selectExpr(
            *snapshot.columns, reason, "true AS rejected"
        )
        record_violations(silver, PAY_DETAILS, unmatched_df)
        matched_df = joined_df.filter("new_id IS NOT NULL").drop("pay_bill_id")
        matched_df = matched_df.withColumnRenamed("new_id", "pay_bill_id")
        return with_rows(staged.emptied(), PAY_DETAILS, matched_df)


def require_finished_rebuild(silver: TableStore) -> None:
    """Raise ``RuntimeError`` if pay details still reference ids from a dropped spine."""
    if get_or_create_table(silver, PAY_DETAILS).properties.get(STALE_SPINE):
        raise RuntimeError(
            "pay details still hold the ids of a dropped spine; finish the rebuild"
        )


def _written_since(
    silver: TableStore, tables: Sequence[Table], processed_versions: Mapping[str, int]
) -> list[Snapshot]:
    return [
        silver.written_since(
            get_or_create_table(silver, t).name, processed_versions.get(t.name)
        )
        for t in tables
    ]


def _versions(snapshots: Sequence[Snapshot]) -> dict[str, int]:
    return {snapshot.name: snapshot.version for snapshot in snapshots}
