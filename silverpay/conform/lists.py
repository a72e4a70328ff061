"""Conformed status and line type dimensions, each built from several source lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from silverpay.functions.literals import literal_dataframe
from silverpay.model import codes
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import STATUS_NAME_COLUMNS, id_column

_STATUS_SOURCES = {
    codes.TIMECARD_STATUS: "timecard_statuses",
    codes.EXPENSE_STATUS: "expense_statuses",
    codes.INVOICE_STATUS: "invoice_statuses",
    codes.REVERSE_STATUS: "reverse_invoice_statuses",
}


def status_list(bronze: Bronze, source: str) -> DataFrame:
    """Return a source table's active status ids and names. Only timecard statuses can be inactive."""
    df = bronze.table(source)
    if source == "timecard_statuses":
        df = df.filter("active")
    return df.selectExpr(
        f"{id_column(source)} AS status_id",
        f"{STATUS_NAME_COLUMNS[source]} AS status_name",
    )


def conformed_statuses(bronze: Bronze) -> DataFrame:
    """Union the four status tables and the manual statuses, tagged with ``status_type``."""
    dfs_by_type = {
        code: status_list(bronze, source) for code, source in _STATUS_SOURCES.items()
    }
    dfs_by_type[codes.MANUAL_STATUS] = literal_dataframe(
        bronze.spark,
        {"status_id": "bigint", "status_name": "string"},
        codes.MANUAL_STATUSES,
    )
    tagged_dfs = (
        df.selectExpr(
            f"{code} AS status_type", "status_id AS source_status_id", "status_name"
        )
        for code, df in dfs_by_type.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def conformed_line_types(bronze: Bronze) -> DataFrame:
    """Union line item and payment types, with a flag to disambiguate their overlapping ids."""
    line_item_types = bronze.table("line_item_types").selectExpr(
        "true AS is_line_item_type", "line_item_type_id AS source_type_id", "*"
    )
    payment_types = bronze.table("payment_types").selectExpr(
        "false AS is_line_item_type", "payment_type_id AS source_type_id", "*"
    )
    return line_item_types.unionByName(payment_types, allowMissingColumns=True).drop(
        "landed_at"
    )
