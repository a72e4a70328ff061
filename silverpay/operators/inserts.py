"""Insert rows into declared tables using the write-audit-publish pattern.

Staged rows are invisible to readers until they have been audited and published, so a job that
fails or is interrupted leaves the table unchanged.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.model.spec import Table
from silverpay.operators.constraints import assert_constraints, validate_rows
from silverpay.operators.joins import prefilter_by_keys
from silverpay.operators.ordering import add_row_numbers
from silverpay.session import run_concurrently
from silverpay.storage.snapshot import Snapshot
from silverpay.storage.store import TableStore

log = logging.getLogger(__name__)


def get_or_create_table(store: TableStore, table: Table) -> Snapshot:
    """Return the table's snapshot, creating an empty table with the declared schema if needed."""
    return store.create(table.name, table.columns, table.partition_by, table.cluster_by)


def with_rows(
    stored: Snapshot, table: Table, *batches: DataFrame, is_arranged: bool = False
) -> Snapshot:
    """Write and audit batches, and return an unpublished snapshot appending them to ``stored``."""
    if missing_cols := table.columns.keys() - map(str.lower, stored.columns):
        raise ValueError(
            f"{table.name} is stored without {', '.join(sorted(missing_cols))}"
        )
    staged = stored.emptied()
    for batch_df in batches:
        staged = staged.plus(stored.write(batch_df, is_arranged=is_arranged))
    if not staged.is_empty:
        assert_constraints(staged.rows(), table)
    return stored.plus(staged)


def stage_missing_rows(stored: Snapshot, table: Table, df: DataFrame) -> Snapshot:
    """Return an unpublished snapshot that appends the rows whose key is not yet stored.

    Surrogate ids are assigned in key order and continue from the highest id ever assigned, even if
    that row has since been deleted.
    """
    existing_df = prefilter_by_keys(
        stored.rows().select(table.source_key), df, table.source_key
    )
    new_df = df.join(existing_df, table.source_key, "left_anti")
    if not table.natural_key:
        return with_rows(stored, table, new_df)
    prev_last_id = _get_last_surrogate_id(stored, table)
    numbered_df, last_id = add_row_numbers(
        new_df, table.natural_key, table.key, after=prev_last_id
    )
    stored = stored.with_properties(last_id=last_id)
    return stored if last_id == prev_last_id else with_rows(stored, table, numbered_df)


def insert_missing(
    store: TableStore, table: Table, df: DataFrame, **properties: Any
) -> Snapshot:
    """Insert the rows that are not yet stored, and record any constraint violations.

    Idempotent: existing rows and their ids never change, and a rerun inserts nothing.
    """
    stored = get_or_create_table(store, table)
    accepted_df, violations_df = validate_rows(df, table)
    staged, _ = run_concurrently(
        store.spark,
        lambda: stage_missing_rows(stored, table, accepted_df),
        lambda: record_violations(store, table, violations_df),
    )
    return store.publish(staged, **properties)


def violations_table_name(table: Table) -> str:
    """Return the name of the table that stores the reported or quarantined rows in full."""
    return f"{table.name}_findings"


def record_violations(store: TableStore, table: Table, df: DataFrame) -> None:
    """Append violating rows, skipping those already recorded with the same key and ``reason``."""
    stored = store.create(violations_table_name(table), dict(df.dtypes))
    existing_df = stored.rows()
    join_cond = [
        df[name].eqNullSafe(existing_df[name]) for name in [*table.source_key, "reason"]
    ]
    staged = stored.write(df.join(existing_df, join_cond, "left_anti"))
    if not staged.is_empty:
        store.publish(stored.plus(staged))
        log.warning("rows for %s break its rules; see %s", table.name, stored.name)


def _get_last_surrogate_id(stored: Snapshot, table: Table) -> int:
    """Return the last assigned id. Loads record it, so only externally loaded tables are scanned."""
    if stored.is_empty or "last_id" in stored.properties:
        return stored.properties.get("last_id", 0)
    return stored.rows().agg(F.max(table.key)).first()[0]
