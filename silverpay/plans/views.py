"""Expose the stored tables as temporary views of the same name for SQL queries."""

from __future__ import annotations

from silverpay.model.tables import ALL_TABLES
from silverpay.storage.snapshot import Snapshot
from silverpay.storage.store import TableStore

_METADATA_COLUMNS = {table.name: table.bookkeeping for table in ALL_TABLES}


def register_views(store: TableStore) -> None:
    """Register a temporary view of each table in the store's session, excluding metadata columns.

    Views update on every publish through this store instance. Call this again to pick up changes
    published by other jobs, and once in each new session.
    """
    if _register_view not in store.listeners:
        store.listeners.append(_register_view)
    for name in store.table_names():
        _register_view(store.snapshot(name))


def _register_view(table: Snapshot) -> None:
    if table.columns:
        table.rows().drop(
            *_METADATA_COLUMNS.get(table.name, ())
        ).createOrReplaceTempView(table.name)
    else:
        table.root.spark.catalog.dropTempView(table.name)
