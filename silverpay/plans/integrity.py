"""Validate stored tables against their declared constraints, including foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.functions.literals import literal_dataframe, empty_dataframe
from silverpay.model.spec import Field, Table
from silverpay.model.tables import ALL_TABLES
from silverpay.operators.constraints import count_violations, get_row_constraints
from silverpay.storage.store import TableStore

_FOREIGN_KEYS = {
    table: [field for field in table.fields if field.points_at] for table in ALL_TABLES
}
_REFERENCED_TABLES = {
    field.points_at for fields in _FOREIGN_KEYS.values() for field in fields
}


def integrity_report(silver: TableStore) -> DataFrame:
    """Count the ``violations`` of each declared constraint in every stored table.

    Covers not-null, length, unique key and foreign key constraints. A missing table is treated
    as empty.
    """
    table_dfs = {
        table: (
            silver.read(table.name)
            if silver.exists(table.name)
            else empty_dataframe(silver.spark, table.columns)
        )
        for table in ALL_TABLES
    }
    table_violation_dfs = (
        count_violations(df, table, get_row_constraints(table)).withColumn(
            "table_name", F.lit(table.name)
        )
        for table, df in table_dfs.items()
    )
    # Add zero counts so that foreign keys without violations still appear in the report.
    zero_counts_df = literal_dataframe(
        silver.spark,
        {"table_name": "string", "rule": "string", "violations": "bigint"},
        [
            (table.name, _foreign_key_rule_name(field), 0)
            for table in _FOREIGN_KEYS
            for field in _FOREIGN_KEYS[table]
        ],
    )
    return (
        reduce(
            DataFrame.unionByName,
            [zero_counts_df, _find_orphan_ids(table_dfs), *table_violation_dfs],
        )
        .groupBy("table_name", "rule")
        .agg(F.expr("sum(violations) AS violations"))
    )


def _find_orphan_ids(table_dfs: dict[Table, DataFrame]) -> DataFrame:
    """Return one row per orphaned foreign key value, aggregating first so hot keys join once."""
    foreign_key_dfs = (
        _unpivot_foreign_keys(table, df)
        for table, df in table_dfs.items()
        if _FOREIGN_KEYS[table]
    )
    primary_key_dfs = (
        df.selectExpr(f"'{table.name}' AS target", f"{table.key} AS id")
        for table, df in table_dfs.items()
        if table.name in _REFERENCED_TABLES
    )
    return (
        reduce(DataFrame.union, foreign_key_dfs)
        .filter("id IS NOT NULL")
        .groupBy("table_name", "rule", "target", "id")
        .agg(F.expr("count(*) AS violations"))
        .join(reduce(DataFrame.union, primary_key_dfs), ["target", "id"], "left_anti")
        .drop("target", "id")
    )


def _unpivot_foreign_keys(table: Table, df: DataFrame) -> DataFrame:
    fields = _FOREIGN_KEYS[table]
    stack_args = ", ".join(
        f"'{_foreign_key_rule_name(f)}', '{f.points_at}', bigint({f.name})"
        for f in fields
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(fields)}, {stack_args}) AS (rule, target, id)",
    )


def _foreign_key_rule_name(field: Field) -> str:
    return f"{field.name} is not in {field.points_at}"
