"""Recurring refresh of the silver layer, and its run log."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from silverpay.functions.literals import to_ddl, empty_dataframe
from silverpay.loads.dimensions import REFRESH_JOBS
from silverpay.loads.facts import ALL_FACTS, FactSpec, refresh_fact, repair_fact_ids
from silverpay.loads.spine import refresh_pay_details, refresh_spine
from silverpay.loads.timecard_index import refresh_timecard_index
from silverpay.model.spec import Table
from silverpay.model.tables import FACILITIES, LINE_TYPES, PAY_DETAILS, SPINE, STATUSES
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.sources.receipts import write_manifests
from silverpay.sources.schemas import SOURCE_COLUMNS
from silverpay.storage.store import TableStore

log = logging.getLogger(__name__)

REFRESHED_TABLES = (
    *REFRESH_JOBS,
    *(fact.table for fact in ALL_FACTS),
    SPINE,
    PAY_DETAILS,
)

_RUN_LOG = "run_log"
_RUN_LOG_COLUMNS = {
    "load_time": "timestamp_ntz",
    "table_name": "string",
    "version": "bigint",
    "receipts": "map<string,string>",
}


def refresh_all(bronze: Bronze, silver: TableStore, load_time: datetime) -> None:
    """Refresh all ten loaded tables from bronze.

    Tables load in dependency order to preserve referential integrity. To resume an interrupted
    run, call this again with the same load time: completed tables are skipped, unless a new file
    has since landed in any source.
    """
    run = _RefreshRun(bronze, silver, load_time)
    run.together(
        {table: partial(job, bronze, silver) for table, job in REFRESH_JOBS.items()}
    )
    run.together(
        {
            f.table: partial(refresh_fact, bronze, silver, f, load_time)
            for f in ALL_FACTS
        }
    )
    spine_job = partial(run.step, SPINE, partial(refresh_spine, silver))
    run_concurrently(silver.spark, spine_job, partial(refresh_timecard_index, silver))
    run.step(PAY_DETAILS, partial(refresh_pay_details, silver, load_time))


def refresh_dimensions(
    bronze: Bronze, silver: TableStore, tables: Iterable[Table] = tuple(REFRESH_JOBS)
) -> None:
    """Refresh the given dimensions (all by default) concurrently."""
    run_concurrently(
        silver.spark, *(partial(REFRESH_JOBS[t], bronze, silver) for t in tables)
    )


def refresh_facts(
    bronze: Bronze,
    silver: TableStore,
    load_time: datetime,
    facts: Iterable[FactSpec] = ALL_FACTS,
) -> None:
    """Refresh the given facts (all by default) concurrently, using the stored dimensions."""
    jobs = (partial(refresh_fact, bronze, silver, fact, load_time) for fact in facts)
    run_concurrently(silver.spark, *jobs)


def repair_late_ids(bronze: Bronze, silver: TableStore, load_time: datetime) -> None:
    """Load late-arriving statuses and line types, and backfill their ids in stored fact rows.

    A refresh also does this, but running it alone ingests no new record versions. It is
    idempotent and safe to restart.
    """

    def repair_fact(fact: FactSpec) -> None:
        silver.publish(repair_fact_ids(silver, fact, load_time))

    refresh_dimensions(bronze, silver, [STATUSES, LINE_TYPES])
    run_concurrently(silver.spark, *(partial(repair_fact, fact) for fact in ALL_FACTS))


def read_run_log(silver: TableStore) -> DataFrame:
    """Return one row per completed table refresh, with its output version and input manifests."""
    if not silver.root.exists(_RUN_LOG):
        return empty_dataframe(silver.spark, _RUN_LOG_COLUMNS)
    reader = silver.spark.read.schema(to_ddl(_RUN_LOG_COLUMNS))
    return reader.json(silver.root.url(_RUN_LOG), recursiveFileLookup=True)


class _RefreshRun:
    """Runs the steps of one refresh, skipping those the run log records as completed."""

    def __init__(self, bronze: Bronze, silver: TableStore, load_time: datetime):
        self._silver = silver
        self._folder = f"{_RUN_LOG}/{load_time:%Y%m%dT%H%M%S}"
        sources = [source for source in SOURCE_COLUMNS if source != FACILITIES]
        self._identity = {
            "load_time": load_time.isoformat(),
            "receipts": write_manifests(bronze, silver, sources),
        }
        log_files = silver.root.names(self._folder)
        self._completed = [
            silver.root.read_json(f"{self._folder}/{name}") for name in log_files
        ]

    def together(self, jobs: dict[Table, Callable[[], None]]) -> None:
        run_concurrently(
            self._silver.spark, *(partial(self.step, *step) for step in jobs.items())
        )

    def step(self, table: Table, job: Callable[[], None]) -> None:
        if self._silver.exists(table.name) and self._entry(table) in self._completed:
            log.info("%s was completed before the restart", table.name)
            return
        job()
        entry_path = f"{self._folder}/{table.name}-{uuid.uuid4().hex}.json"
        self._silver.root.create_json(entry_path, self._entry(table))
        log.info("completed %s", table.name)

    def _entry(self, table: Table) -> dict:
        version = self._silver.snapshot(table.name).version
        return {**self._identity, "table_name": table.name, "version": version}
