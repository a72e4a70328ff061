"""Initial build of the silver layer."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.conform.calendar import typed_weeks
from silverpay.conform.comments import comment_rows, distinct_comments
from silverpay.conform.lists import conformed_statuses
from silverpay.loads.dimensions import (
    CODE_LISTS,
    add_facility_flag,
    seed_code_list,
    seed_dimension,
)
from silverpay.model.spec import Table
from silverpay.model.tables import (
    ALL_TABLES,
    COMMENTS,
    ENTRY_TABLES,
    FACILITIES,
    STATUSES,
    WORK_WEEKS,
)
from silverpay.operators.constraints import validate_rows
from silverpay.operators.inserts import (
    get_or_create_table,
    record_violations,
    stage_missing_rows,
)
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.storage.scratch import cached
from silverpay.storage.store import TableStore

log = logging.getLogger(__name__)

# Maps each dimension seeded from bronze to the function that builds its candidate rows.
SEED_BUILDERS: dict[Table, Callable[[Bronze], DataFrame]] = {
    STATUSES: conformed_statuses,
    WORK_WEEKS: typed_weeks,
    COMMENTS: lambda bronze: distinct_comments(comment_rows(bronze)),
}


@dataclass(frozen=True)
class SeedResult:
    """Result of an all-or-nothing seed, with constraint violation counts by reason."""

    table_name: str
    candidate_rows: int
    offences: dict[str, int]


def create_tables(silver: TableStore) -> None:
    """Create any missing tables as empty tables, and add the facility flag column if absent."""
    for table in ALL_TABLES:
        get_or_create_table(silver, table)
    if silver.exists(FACILITIES):
        add_facility_flag(silver)
    else:
        log.info("there is no %s table to add the flag to", FACILITIES)


def create_facts_by_month(silver: TableStore) -> None:
    """Create any missing fact tables, partitioned by creation month instead of date.

    Use this when daily partitions would produce small files. The trade-off is that a backfill may
    rewrite other dates in the affected months. All jobs respect a table's original partitioning.
    """
    for table in ENTRY_TABLES:
        silver.create(table.name, table.columns, "created_month", table.cluster_by)


def build_all(bronze: Bronze, silver: TableStore, load_time: datetime) -> None:
    """Create missing tables and seed the code lists, statuses, calendar and comments if empty.

    Populated tables are skipped, and an incomplete write counts as empty, so the build is
    idempotent and safe to restart. ``refresh_all`` loads the remaining tables.
    """
    create_tables(silver)
    run_concurrently(
        silver.spark,
        *(partial(seed_dimension, bronze, silver, table) for table in SEED_BUILDERS),
        *(partial(seed_code_list, silver, table, load_time) for table in CODE_LISTS),
    )


def seed_dimensions_strict(bronze: Bronze, silver: TableStore) -> list[SeedResult]:
    """Seed the empty dimensions, rejecting a table's whole batch on any constraint violation.

    Invalid rows are recorded in the table's findings. A rejected batch does not block other tables.
    """
    empty_tables = [
        table for table in SEED_BUILDERS if get_or_create_table(silver, table).is_empty
    ]
    return run_concurrently(
        silver.spark,
        *(partial(_seed_table_strict, bronze, silver, t) for t in empty_tables),
    )


def _seed_table_strict(bronze: Bronze, silver: TableStore, table: Table) -> SeedResult:
    snapshot = get_or_create_table(silver, table)
    with cached(SEED_BUILDERS[table](bronze)) as candidates_df:
        candidate_count = candidates_df.count()
        _, violations_df = validate_rows(candidates_df, table)
        violation_counts = dict(violations_df.groupBy("reason").count().collect())
        if violation_counts:
            log.warning("%s stays empty: %s", table.name, violation_counts)
            record_violations(
                silver, table, violations_df.withColumn("rejected", F.lit(True))
            )
        else:
            silver.publish(stage_missing_rows(snapshot, table, candidates_df))
    return SeedResult(table.name, candidate_count, violation_counts)
