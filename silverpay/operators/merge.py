"""Copy-on-write merge by key, rewriting only the files that contain changed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverpay.model.spec import Table
from silverpay.operators.inserts import with_rows
from silverpay.operators.joins import prefilter_by_keys, split_by_bloom_filter, sized
from silverpay.storage.scratch import cached
from silverpay.storage.snapshot import Snapshot

IS_NEWER = "new.row_version > old.row_version"

# A row-wise transform of stored rows. It must not change their key or layout columns.
Transform = Callable[[DataFrame], DataFrame]


def stage_merge(
    target: Snapshot,
    table: Table,
    source_df: DataFrame,
    *,
    replace_if: str,
    on_replace: Mapping[str, str] | None = None,
    remove_if: str = "false",
    versions: DataFrame | None = None,
    on_rewrite: Transform | None = None,
) -> Snapshot:
    """Merge ``source_df`` into ``target`` and return the unpublished snapshot.

    Conditions are SQL over the source row, ``new``, and the target row, ``old``. Unmatched source
    rows are inserted. Matched rows are updated where ``replace_if`` holds, with ``on_replace``
    overriding individual column values. A source row that meets ``remove_if`` is never stored, and
    deletes the row it would replace. Unmatched target rows are retained; those that share a file
    with a changed row pass through ``on_rewrite`` when the file is rewritten.

    ``versions`` optionally holds the full rows that ``source_df`` was selected from, where rows
    with the same key and ``row_version`` are duplicates. ``source_df`` then needs only those two
    columns, the layout columns, columns referenced in the SQL, and columns missing from
    ``versions``. All other columns are shuffled only once.

    The audit fails the merge if two source rows would be written with the same key.
    """
    if target.is_empty:
        return _write_inserts(
            target, table, source_df.alias("new").filter(f"NOT ({remove_if})"), versions
        )

    key, old_df = table.key, target.tagged_rows()
    join_cond = f"new.{key} = old.{key}"
    is_matched = f"old.{key} IS NOT NULL"
    key_cols = _get_row_key_columns(target, table, versions)
    deferred_cols = set() if versions is None else set(versions.columns) - set(key_cols)
    col_exprs = {
        name: f"new.{name}" for name in table.columns if name not in deferred_cols
    }
    for name, expr in (on_replace or {}).items():
        col_exprs[name] = f"IF({is_matched}, {expr}, new.{name})"
    # Preserve the values of target columns that are not in the table definition.
    col_exprs |= {
        f"`{name}`": f"old.`{name}`"
        for name in target.columns
        if name not in table.columns
    }

    with sized(source_df, against=old_df):
        changes_df = (
            source_df.alias("new")
            .join(
                prefilter_by_keys(old_df, source_df, [key]).alias("old"),
                F.expr(join_cond),
                "left",
            )
            .filter(f"IF({is_matched}, {replace_if}, NOT ({remove_if}))")
            .selectExpr(
                *(f"{expr} AS {name}" for name, expr in col_exprs.items()),
                f"{remove_if} AS _removed",
                f"struct({', '.join(f'old.{name}' for name in key_cols)}) AS _vacated",
                "old._partition",
                "old._file",
            )
        )
        with cached(changes_df):
            return _rewrite_affected_files(
                target, table, changes_df, versions, on_rewrite
            )


def _rewrite_affected_files(
    target: Snapshot,
    table: Table,
    changes_df: DataFrame,
    versions: DataFrame | None,
    on_rewrite: Transform | None,
) -> Snapshot:
    """Write the changes and the unchanged rows of affected files. Inserts affect no existing file.

    Collects one row per affected file, so never more than the number of changed rows. Large files
    are copied without a shuffle, except for rows that may have changed. Those rows are shuffled
    with the changes, as are small files, which compacts them.
    """
    file_tags = changes_df.select("_partition", "_file").distinct().collect()
    if not file_tags:
        return target
    affected = target.tagged_files(file_tags)
    upserts_df = changes_df.filter("NOT _removed").drop(
        "_removed", "_vacated", "_partition", "_file"
    )
    if affected.is_empty:
        return _write_inserts(target, table, upserts_df, versions)

    transform = on_rewrite or (lambda df: df)
    markers_df = changes_df.filter("_file IS NOT NULL").selectExpr(
        "_vacated.*", "true AS _is_old"
    )
    large_files = affected.large_files()
    old_df = affected.minus(large_files).rows()
    copied_dfs = []
    if not large_files.is_empty:
        candidates_df, unchanged_df = split_by_bloom_filter(
            large_files.rows_by_file(), markers_df, [table.key]
        )
        old_df = old_df.unionByName(candidates_df)
        copied_dfs = [transform(unchanged_df)]
    old_df = transform(old_df).selectExpr("*", "true AS _is_old")
    new_df = upserts_df.selectExpr("*", "false AS _is_old")
    keep_cond = "NOT _marked"
    if versions is not None:
        markers_df = markers_df.unionByName(new_df, allowMissingColumns=True)
        new_df = versions.selectExpr("*", "false AS _is_old")
        keep_cond = "_marked <> _is_old"
    union_df = old_df.unionByName(new_df, allowMissingColumns=True)
    flagged_df = _flag_matched_rows(
        target,
        union_df,
        markers_df,
        [*_get_row_key_columns(target, table, versions), "_is_old"],
    )
    return with_rows(
        target.minus(affected),
        table,
        flagged_df.filter(keep_cond),
        *copied_dfs,
        is_arranged=True,
    )


def _write_inserts(
    target: Snapshot, table: Table, inserts_df: DataFrame, versions: DataFrame | None
) -> Snapshot:
    """Write rows whose keys are not in the target."""
    if versions is None:
        return with_rows(target, table, inserts_df)
    key_cols = _get_row_key_columns(target, table, versions)
    missing_cols = (name for name in table.columns if name not in versions.columns)
    flagged_df = _flag_matched_rows(
        target, versions, inserts_df.select(*key_cols, *missing_cols), key_cols
    )
    return with_rows(target, table, flagged_df.filter("_marked"), is_arranged=True)


def _get_row_key_columns(
    target: Snapshot, table: Table, versions: DataFrame | None
) -> list[str]:
    """Return the columns that identify a row or row version, in file sort order."""
    id_cols = [table.key] if versions is None else [table.key, "row_version"]
    return list(dict.fromkeys([*target.layout, *id_cols]))


def _flag_matched_rows(
    target: Snapshot, df: DataFrame, markers_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Cluster rows for writing, and set ``_marked`` on one row matching each marker's key.

    That row also takes the marker's non-key values. A join would need a hash shuffle followed by
    a range shuffle for the write. Sorting each marker just before its row needs only one shuffle.
    """
    payload_cols = {
        name: f"`{name}`" for name in markers_df.columns if name not in key_cols
    }
    union_df = df.selectExpr("*", "true AS _is_row").unionByName(
        markers_df.selectExpr("*", "false AS _is_row"), allowMissingColumns=True
    )
    window = Window.partitionBy(*key_cols).orderBy("_is_row")
    updates = {
        name: F.expr(f"IF(_marked, _ahead.{sql}, {sql})")
        for name, sql in payload_cols.items()
    }
    return (
        target.arranged(union_df, key_cols)
        .withColumn(
            "_ahead", F.lag(F.struct("_is_row", *payload_cols.values())).over(window)
        )
        .filter("_is_row")
        .withColumn("_marked", F.expr("_ahead._is_row IS FALSE"))
        .withColumns(updates)
    )
