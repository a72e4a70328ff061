"""Source data quality checks run during fact loads. They log issues but never reject rows."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverpay.functions.literals import timestamp_ntz_literal
from silverpay.functions.text import has_text
from silverpay.model.spec import Field, Table
from silverpay.model.tables import COMMENT_LENGTH
from silverpay.operators.inserts import get_or_create_table, record_violations
from silverpay.operators.joins import broadcast_if_small
from silverpay.operators.merge import stage_merge
from silverpay.operators.versions import drop_superseded
from silverpay.quality.keys import find_duplicate_keys
from silverpay.storage.scratch import cached
from silverpay.storage.snapshot import Snapshot
from silverpay.storage.store import TableStore

# Timecard ids with multiple source rows; see ``quality.keys.find_duplicate_keys``.
DUPLICATE_TIMECARDS = Table(
    "timecards_repeated_keys",
    key="source_id",
    cluster_by=("source_id",),
    fields=(
        Field("source_id", "bigint", required=True),
        Field("row_count", "bigint"),
        Field("version_count", "bigint"),
        Field("extra_copies", "bigint"),
        Field("out_of_order", "boolean"),
    ),
)


def record_duplicate_timecards(silver: TableStore, history_df: DataFrame) -> None:
    """Update the duplicate id report. ``history_df`` must hold all source rows of its timecards."""
    snapshot = get_or_create_table(silver, DUPLICATE_TIMECARDS)
    duplicates_df = find_duplicate_keys({"timecards": history_df})
    count_changed = "new.row_count <> old.row_count"
    silver.publish(
        stage_merge(
            snapshot, DUPLICATE_TIMECARDS, duplicates_df, replace_if=count_changed
        )
    )


def record_overlong_text(
    silver: TableStore,
    snapshot: Snapshot,
    table: Table,
    records_df: DataFrame,
    source_df: DataFrame,
    load_time: datetime,
) -> None:
    """Log max-length violations in records about to be stored, once per record and column.

    ``source_df`` must include the rows of ``records_df``. The log keeps the untruncated text. So
    does the fact table, except for comments, which are too long for the comment dimension.
    """
    limits = {
        field.name: field.max_length for field in table.fields if field.max_length
    }
    too_long = {name: F.length(name) > limit for name, limit in limits.items()}
    limits["comments"] = COMMENT_LENGTH
    too_long["comments"] = (F.length("comments") > COMMENT_LENGTH) & has_text(
        "comments"
    )

    def build_violation(name: str) -> Column:
        reason = f"'{name} is over {limits[name]} characters' AS reason"
        fields_sql = f"'{name}' AS column_name, {name} AS text, length({name}) AS length, {reason}"
        return F.when(too_long[name], F.expr(f"struct({fields_sql})"))

    join_keys = [table.key, "row_version"]
    overlong_df = source_df.filter(reduce(or_, too_long.values()))
    exploded_df = overlong_df.select(
        *join_keys, F.inline(F.array_compact(F.array(*map(build_violation, limits))))
    )
    with cached(exploded_df) as violations_df:
        # Counting gives Spark size statistics, so only the affected records' versions are shuffled.
        violations_df.count()
        ids_df = broadcast_if_small(violations_df.select(table.key))
        # Unlike a semi join, this filter is pushed down below the deduplication.
        incoming_df, existing_df = (
            df.select(join_keys).filter(F.col(table.key).isin(ids_df))
            for df in (records_df, snapshot.rows())
        )
        current_df = violations_df.distinct().join(
            drop_superseded(incoming_df, existing_df, table.key), join_keys
        )
        log_df = current_df.withColumns(
            {"found_at": timestamp_ntz_literal(load_time), "rejected": F.lit(False)}
        )
        record_violations(silver, table, log_df)
