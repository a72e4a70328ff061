"""Secondary index by timecard for the payroll fact, whose files are laid out by date and line id.

A small index table maps each timecard to the fact files containing its lines. Files are immutable,
so the index is append-only, and stale entries for files replaced by a merge simply match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from silverpay.model.tables import PAYROLL_DETAILS
from silverpay.operators.inserts import get_or_create_table
from silverpay.operators.joins import lookup, prefilter_by_keys
from silverpay.storage.scratch import materialize
from silverpay.storage.store import TableStore

TIMECARD_FILES = "payroll_files_by_timecard"
_COLUMNS = {"timecard_id": "bigint", "_partition": "date", "_file": "bigint"}

# Rebuild the index after this many appends to purge entries for replaced files.
_APPENDS_PER_REBUILD = 100


def refresh_timecard_index(silver: TableStore) -> None:
    """Index the timecards in fact files written since the last refresh."""
    index = silver.create(TIMECARD_FILES, _COLUMNS, cluster_by=["timecard_id"])
    indexed_version = index.properties.get("fact_version")
    if len(index.parts) >= _APPENDS_PER_REBUILD:
        index, indexed_version = index.emptied(), None
    delta = silver.written_since(
        get_or_create_table(silver, PAYROLL_DETAILS).name, indexed_version
    )
    if not delta.is_empty:
        new_entries = index.write(delta.tagged_rows().select(*_COLUMNS).distinct())
        silver.publish(index.plus(new_entries), fact_version=delta.version)


def lines_of_timecards(silver: TableStore, timecards: DataFrame) -> DataFrame:
    """Return the payroll lines for the given ``timecard_id`` values, which may have duplicates.

    Reads only the files indexed for those timecards plus any files not yet indexed, so the result
    is complete even if the index is stale.
    """
    keys_df = materialize(
        timecards.selectExpr("timecard_id", "true AS is_wanted").distinct()
    )
    snapshot = silver.snapshot(PAYROLL_DETAILS.name)
    if not silver.is_empty(TIMECARD_FILES):
        index = silver.snapshot(TIMECARD_FILES)
        matches_df = prefilter_by_keys(index.rows(), keys_df, ["timecard_id"]).join(
            keys_df, "timecard_id"
        )
        unindexed = snapshot.minus(
            silver.snapshot(snapshot.name, index.properties["fact_version"])
        )
        file_tags = matches_df.select("_partition", "_file").distinct().collect()
        snapshot = snapshot.tagged_files(file_tags).minus(unindexed).plus(unindexed)
    lines_df = prefilter_by_keys(snapshot.rows(), keys_df, ["timecard_id"])
    joined_df = lookup(lines_df, keys_df, "timecard_id", spread_by=PAYROLL_DETAILS.key)
    return joined_df.filter("is_wanted").select(lines_df.columns)
