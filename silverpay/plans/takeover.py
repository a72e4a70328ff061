"""Migrate a layer from a legacy database, preserving the ids that consumers depend on."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from silverpay.model.tables import COMMENTS, SPINE
from silverpay.operators.inserts import get_or_create_table, with_rows
from silverpay.session import run_concurrently
from silverpay.storage.store import TableStore


def adopt_layer(
    silver: TableStore,
    comments: DataFrame,
    spine: DataFrame,
    hash_encoding: str = "UTF-16LE",
) -> None:
    """Import a legacy comment dictionary and spine, preserving their ids and hashes.

    Both are published together; a duplicate id, hash or spine key rejects both. Later loads hash
    comments in ``hash_encoding`` to match the legacy database, and assign new ids above the
    imported ones. Raises ``ValueError`` if either target table already has rows.
    """
    legacy_dfs = {COMMENTS: comments, SPINE: spine}
    if populated_tables := [
        table.name for table in legacy_dfs if not silver.is_empty(table.name)
    ]:
        raise ValueError(f"there are rows in {' and '.join(populated_tables)} already")
    for table, df in legacy_dfs.items():
        if missing_columns := table.columns.keys() - map(str.lower, df.columns):
            raise ValueError(
                f"the inherited {table.name} lack {', '.join(sorted(missing_columns))}"
            )
    write_jobs = (
        partial(with_rows, get_or_create_table(silver, t), t, df)
        for t, df in legacy_dfs.items()
    )
    staged_comments, staged_spine = run_concurrently(silver.spark, *write_jobs)
    silver.publish_together(
        [staged_comments.with_properties(hash_encoding=hash_encoding), staged_spine]
    )
