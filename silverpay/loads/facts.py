"""Load timecards and the three fact tables, keeping the latest version of each source record."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.conform import facts as conform
from silverpay.conform.comments import comment_key
from silverpay.functions.dates import in_date_range
from silverpay.loads.dimensions import add_comments, hash_encoding
from silverpay.loads.findings import record_overlong_text, record_duplicate_timecards
from silverpay.model import tables
from silverpay.model.spec import Table
from silverpay.operators.constraints import add_default_columns
from silverpay.operators.inserts import get_or_create_table
from silverpay.operators.joins import (
    join_lookup_table,
    prefilter_by_keys,
    sparse_lookup,
    prune_dimension,
)
from silverpay.operators.merge import IS_NEWER, Transform, stage_merge
from silverpay.operators.versions import (
    get_latest_versions,
    get_latest_versions_where,
    drop_superseded,
)
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.sources.receipts import read_unprocessed_rows, write_manifests
from silverpay.storage.scratch import materialize
from silverpay.storage.snapshot import Snapshot
from silverpay.storage.store import TableStore


@dataclass(frozen=True)
class FactSpec:
    """Load configuration for a fact table. Typed records matching ``absent_if`` are excluded."""

    table: Table
    source: str
    typed: Callable[[DataFrame], DataFrame]
    absent_if: str = "false"


TIMECARDS = FactSpec(tables.TIMECARDS, "timecards", conform.typed_timecards)
PAYROLL_DETAILS = FactSpec(
    tables.PAYROLL_DETAILS, "payroll_details", conform.typed_lines
)
PAY_SIDES = FactSpec(
    tables.OTHER_PAYMENTS_PAY,
    "other_payments",
    partial(conform.typed_side, side=conform.PAY),
    absent_if="amount IS NULL",
)
BILL_SIDES = FactSpec(
    tables.OTHER_PAYMENTS_BILL,
    "other_payments",
    partial(conform.typed_side, side=conform.BILL),
    absent_if="amount IS NULL",
)
ENTRY_FACTS = (PAYROLL_DETAILS, PAY_SIDES, BILL_SIDES)
ALL_FACTS = (TIMECARDS, *ENTRY_FACTS)


def refresh_fact(
    bronze: Bronze, silver: TableStore, fact: FactSpec, load_time: datetime
) -> None:
    """Incrementally upsert records from unprocessed source files. Rows are never deleted.

    Refresh the dimensions first. Existing rows are backfilled with the ids of late-arriving
    statuses and line types. Overlong text and duplicate timecard ids are logged; see ``findings``.
    """
    staged = get_or_create_table(silver, fact.table)
    key = fact.table.key
    lookup_versions = _get_lookup_versions(silver, fact)
    if staged.is_empty:
        staged = staged.with_properties(inputs=lookup_versions)
    processed = staged.properties.get("receipts", {})
    manifests = write_manifests(bronze, silver, [fact.source])
    if manifests != processed:
        incoming_df = read_unprocessed_rows(bronze, silver, fact.source, processed)
        typed_df = to_typed_rows(silver, fact, incoming_df)

        def read_history() -> DataFrame:
            return prefilter_by_keys(bronze.table(fact.source), incoming_df, [key])

        latest_df = get_latest_versions(typed_df, key)
        if fact.absent_if != "false" and processed:
            # An absent pay or bill side has no stored version to reject older, late-arriving rows.
            latest_df = drop_superseded(latest_df, read_history(), key)
        present_df = latest_df.filter(f"NOT ({fact.absent_if})")
        upsert = partial(
            upserted, silver, staged, fact, present_df, load_time, usage=typed_df
        )
        if staged.properties.get("inputs") != lookup_versions:
            # Backfill ids during the merge to avoid rewriting the same files twice.
            backfill_ids = partial(
                _backfill_late_ids, silver, fact, load_time, staged.version + 1
            )
            upsert = partial(upsert, on_rewrite=backfill_ids)
        jobs = [upsert]
        if fact == TIMECARDS:
            jobs.append(
                lambda: record_duplicate_timecards(
                    silver, read_history() if processed else incoming_df
                )
            )
        staged, *_ = run_concurrently(silver.spark, *jobs)
    silver.publish(repair_fact_ids(silver, fact, load_time, staged), receipts=manifests)


def repair_fact_ids(
    silver: TableStore,
    fact: FactSpec,
    load_time: datetime,
    staged: Snapshot | None = None,
) -> Snapshot:
    """Return a staged snapshot with late-arriving status and line type ids backfilled.

    Does not read bronze. Only rows with a newly resolved id are updated, and only in their ids and
    audit columns. If given, ``staged`` is repaired instead of the published table.
    """
    snapshot = staged or get_or_create_table(silver, fact.table)
    processed_versions = snapshot.properties.get("inputs", {})
    snapshot = snapshot.with_properties(inputs=_get_lookup_versions(silver, fact))
    if snapshot.is_empty or snapshot.properties["inputs"] == processed_versions:
        return snapshot

    id_cols = [dimension.key for dimension in _get_lookup_dimensions(fact)]
    unmatched_df = snapshot.rows().filter(
        " OR ".join(f"{name} IS NULL" for name in id_cols)
    )
    repaired_df = _backfill_late_ids(
        silver, fact, load_time, snapshot.version + 1, unmatched_df
    ).filter("_gains_id")
    return merge_fact(snapshot, fact, repaired_df.withColumn("is_absent", F.lit(False)))


def reloaded_fact(
    bronze: Bronze, silver: TableStore, fact: FactSpec, load_time: datetime
) -> Snapshot:
    """Return a staged snapshot that fully reloads the table from the latest bronze records."""
    truncated = get_or_create_table(silver, fact.table).emptied()
    truncated = truncated.with_properties(
        receipts=write_manifests(bronze, silver, [fact.source]),
        inputs=_get_lookup_versions(silver, fact),
    )
    typed_df = to_typed_rows(
        silver, fact, read_unprocessed_rows(bronze, silver, fact.source, {})
    )
    latest_df = get_latest_versions(typed_df, fact.table.key)
    return upserted(silver, truncated, fact, latest_df, load_time, usage=typed_df)


def backfill_created_dates(
    bronze: Bronze,
    silver: TableStore,
    fact: FactSpec,
    first: date,
    last: date,
    load_time: datetime,
) -> DataFrame:
    """Sync an inclusive range of creation dates with the latest bronze records.

    Returns the ids of the upserted records. Only files with changed rows are rewritten. Each file
    holds a single date, unless the table was created with monthly partitions.
    """
    snapshot = get_or_create_table(silver, fact.table)
    key = fact.table.key
    in_range = in_date_range("created_at", first, last)
    latest_df = materialize(
        get_latest_versions_where(bronze.table(fact.source), key, in_range)
    )
    add_comments(silver, latest_df)
    days = [first + timedelta(offset) for offset in range((last - first).days + 1)]
    stale_df = (
        snapshot.partitions([first.replace(day=1), *days])
        .rows()
        .filter(F.col("bronze_created_date").between(first, last))
        .join(latest_df, key, "left_anti")
    )
    typed_df = to_typed_rows(silver, fact, latest_df)
    silver.publish(
        upserted(silver, snapshot, fact, typed_df, load_time, removed=stale_df)
    )
    return typed_df.filter(f"NOT ({fact.absent_if})").select(key)


def to_typed_rows(silver: TableStore, fact: FactSpec, rows: DataFrame) -> DataFrame:
    """Cast source rows to the fact's types and hash comments with the dimension's encoding."""
    if tables.COMMENTS not in get_dimensions(fact):
        return fact.typed(rows)
    # Absent records are never stored, so skip their comment lookup.
    comment_hash = F.when(~F.expr(fact.absent_if), comment_key(hash_encoding(silver)))
    return fact.typed(rows).withColumn("comment_hash", comment_hash)


def upserted(
    silver: TableStore,
    stored: Snapshot,
    fact: FactSpec,
    records: DataFrame,
    load_time: datetime,
    *,
    usage: DataFrame | None = None,
    removed: DataFrame | None = None,
    on_rewrite: Transform | None = None,
) -> Snapshot:
    """Return a staged snapshot with typed ``records`` upserted and ``removed`` rows deleted.

    All fact loads use this function, so they all log incoming overlong text. ``usage`` optionally
    supplies the rows that ``records`` was deduplicated from. These are cheaper to scan and let
    deduplication shuffle only the columns needed to select the latest version.
    """

    def merge() -> Snapshot:
        changes_df = with_dimension_ids(silver, fact, records, load_time, usage)
        if removed is not None:
            deletes_df = removed.withColumn("is_absent", F.lit(True))
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        versions_df = None
        if usage is not None:
            present_df = usage.filter(f"NOT ({fact.absent_if})")
            versions_df = add_default_columns(
                _with_lookup_ids(silver, fact, present_df), fact.table, load_time
            )
        return merge_fact(stored, fact, changes_df, versions_df, on_rewrite)

    def log_violations() -> None:
        present_df = records.filter(f"NOT ({fact.absent_if})")
        source_df = records if usage is None else usage
        record_overlong_text(
            silver, stored, fact.table, present_df, source_df, load_time
        )

    return (
        run_concurrently(silver.spark, merge, log_violations)[0]
        if fact in ENTRY_FACTS
        else merge()
    )


def with_dimension_ids(
    silver: TableStore,
    fact: FactSpec,
    rows: DataFrame,
    load_time: datetime,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Add default columns and dimension ids to typed records. Unmatched ids are null."""
    if tables.COMMENTS in get_dimensions(fact):
        comments_df = _id_map(silver, tables.COMMENTS)
        if usage is not None:
            comments_df = prune_dimension(comments_df, usage, "comment_hash")
        rows = sparse_lookup(
            rows, comments_df, "comment_hash", row_id=fact.table.key, usage=usage
        )
    rows = add_default_columns(
        _with_lookup_ids(silver, fact, rows), fact.table, load_time
    )
    return rows.withColumn("is_absent", F.expr(fact.absent_if))


def merge_fact(
    stored: Snapshot,
    fact: FactSpec,
    rows: DataFrame,
    versions_df: DataFrame | None = None,
    on_rewrite: Transform | None = None,
) -> Snapshot:
    """Merge the output of ``with_dimension_ids``, treating ``is_absent`` rows as deletes.

    An older version never overwrites a newer one. ``etl_created`` is preserved, and
    ``etl_modified`` is updated only if the content changed. A newer version is stored even if its
    content is identical, so that older versions arriving late are still rejected. See
    ``stage_merge`` for ``versions_df`` (its ``versions`` argument) and ``on_rewrite``.
    """
    compare_cols = [
        "fingerprint",
        *(dimension.key for dimension in get_dimensions(fact)),
    ]
    has_changed = " OR ".join(
        f"new.{name} IS DISTINCT FROM old.{name}" for name in compare_cols
    )
    same_version = "new.row_version = old.row_version"
    version_stamp = {"changed_in": F.lit(stored.version + 1).cast("bigint")}
    columns = list(fact.table.columns)
    if versions_df is not None:
        versions_df = versions_df.withColumns(version_stamp)
        versions_df = versions_df.selectExpr(
            *(name for name in columns if name in versions_df.columns)
        )
        metadata_cols = (fact.table.key, "row_version", "etl_created", "etl_modified")
        columns = [
            name
            for name in columns
            if name in (*metadata_cols, *compare_cols, *stored.layout)
        ]
    return stage_merge(
        stored,
        fact.table,
        rows.withColumns(version_stamp).selectExpr(*columns, "is_absent"),
        replace_if=f"{IS_NEWER} OR ({same_version} AND ({has_changed} OR new.is_absent))",
        on_replace={
            "etl_created": "old.etl_created",
            "etl_modified": f"IF({has_changed}, new.etl_modified, old.etl_modified)",
        },
        remove_if="new.is_absent",
        versions=versions_df,
        on_rewrite=on_rewrite,
    )


def get_dimensions(fact: FactSpec) -> list[Table]:
    """Return the dimensions that a fact references by surrogate key."""
    dimensions = (tables.STATUSES, tables.LINE_TYPES, tables.COMMENTS)
    return [table for table in dimensions if table.key in fact.table.columns]


def _get_lookup_dimensions(fact: FactSpec) -> list[Table]:
    return [table for table in get_dimensions(fact) if table != tables.COMMENTS]


def _id_map(silver: TableStore, dimension: Table) -> DataFrame:
    return (
        get_or_create_table(silver, dimension)
        .rows()
        .selectExpr(*dimension.natural_key, dimension.key)
    )


def _with_lookup_ids(silver: TableStore, fact: FactSpec, rows: DataFrame) -> DataFrame:
    for dimension in _get_lookup_dimensions(fact):
        rows = join_lookup_table(rows, _id_map(silver, dimension), dimension.source_key)
    return rows


def _backfill_late_ids(
    silver: TableStore,
    fact: FactSpec,
    load_time: datetime,
    version: int,
    rows: DataFrame,
) -> DataFrame:
    """Retry dimension lookups, updating only rows where a null id resolves (``_gains_id``)."""
    id_cols = [dimension.key for dimension in _get_lookup_dimensions(fact)]
    previous_cols = {
        name: f"earlier_{name}" for name in (*id_cols, "etl_modified", "changed_in")
    }
    has_new_id = " OR ".join(
        f"({previous_cols[name]} IS NULL AND {name} IS NOT NULL)" for name in id_cols
    )
    joined_df = _with_lookup_ids(silver, fact, rows.withColumnsRenamed(previous_cols))
    return (
        add_default_columns(joined_df, fact.table, load_time)
        .withColumns({"changed_in": F.lit(version), "_gains_id": F.expr(has_new_id)})
        .withColumns(
            {
                new: F.expr(f"IF(_gains_id, {new}, {old})")
                for new, old in previous_cols.items()
            }
        )
        .drop(*previous_cols.values())
    )


def _get_lookup_versions(silver: TableStore, fact: FactSpec) -> dict[str, int]:
    return {
        table.name: get_or_create_table(silver, table).version
        for table in _get_lookup_dimensions(fact)
    }
