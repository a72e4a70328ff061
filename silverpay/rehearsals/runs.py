"""Shared dry-run helpers: load times for two runs, and fault injection at a given table write."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from silverpay.model.spec import Table
from silverpay.plans.build import create_facts_by_month
from silverpay.sources.bronze import Bronze
from silverpay.storage.scratch import create_scratch_store
from silverpay.storage.snapshot import Snapshot
from silverpay.storage.store import TableStore


@dataclass(frozen=True)
class LoadTimes:
    """Load times for two runs. Run 1 reads rows landed before its time; run 2 reads all rows."""

    first: datetime = datetime(2024, 10, 1)
    second: datetime = datetime(2025, 2, 1)

    def views(self, bronze: Bronze) -> list[tuple[Bronze, datetime]]:
        """Return the bronze view and load time for each run."""
        return [(bronze.landed_before(self.first), self.first), (bronze, self.second)]

    def play(
        self,
        bronze: Bronze,
        silver: TableStore,
        table: Table,
        job: Callable[[Bronze, datetime], None],
    ) -> tuple[DataFrame, DataFrame]:
        """Run a job at both load times and return the table's rows after each run."""
        job(bronze.landed_before(self.first), self.first)
        initial_df = silver.read(table.name)
        job(bronze, self.second)
        return initial_df, silver.read(table.name)


DEFAULT_LOAD_TIMES = LoadTimes()


def create_monthly_store(spark: SparkSession) -> TableStore:
    """Create a scratch store with monthly fact partitions, for dry runs with no date overwrites."""
    silver = create_scratch_store(spark)
    create_facts_by_month(silver)
    return silver


def compare_runs(table: Table, initial_df: DataFrame, final_df: DataFrame) -> DataFrame:
    """Return a table's final rows with ``added_in_run`` and ``first_id``, their id after run 1."""
    initial_ids = initial_df.selectExpr(*table.source_key, f"{table.key} AS first_id")
    joined = final_df.join(initial_ids, table.source_key, "left")
    return joined.selectExpr("*", "IF(first_id IS NULL, 2, 1) AS added_in_run")


class InjectedFailure(Exception):
    """Raised to simulate a job failure at a chosen point in a dry run."""


class FaultInjectingStore(TableStore):
    """A store that fails the job after the data files of a given table are written.

    The failure is raised before the commit or, if ``published`` is set, immediately after it.
    """

    def __init__(self, store: TableStore, table_name: str, published: bool = False):
        super().__init__(store.spark, store.root.url())
        self._table_name = table_name
        self._published = published

    def publish(self, snapshot: Snapshot, **properties: Any) -> Snapshot:
        if snapshot.name != self._table_name or snapshot.is_empty:
            return super().publish(snapshot, **properties)
        if self._published:
            super().publish(snapshot, **properties)
        raise InjectedFailure(self._table_name)

    def publish_together(self, snapshots: Sequence[Snapshot]) -> None:
        should_fail = any(snapshot.name == self._table_name for snapshot in snapshots)
        if self._published or not should_fail:
            super().publish_together(snapshots)
        if should_fail:
            raise InjectedFailure(self._table_name)

    def run_until_stopped(self, job: Callable[[TableStore], None]) -> None:
        with suppress(InjectedFailure):
            job(self)
