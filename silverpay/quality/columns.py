"""Check source columns against their silver targets for nulls, text length and integer range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.model import tables
from silverpay.model.spec import Field
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import SOURCE_COLUMNS, STATUS_NAME_COLUMNS, id_column

# Target silver table for each source. Columns keep their names unless listed in _COLUMN_RENAMES.
_TARGET_TABLES = {
    "work_week_dates": tables.WORK_WEEKS,
    "line_item_types": tables.LINE_TYPES,
    "payment_types": tables.LINE_TYPES,
    "timecards": tables.TIMECARDS,
    "payroll_details": tables.PAYROLL_DETAILS,
    "other_payments": tables.OTHER_PAYMENTS_PAY,
    **dict.fromkeys(STATUS_NAME_COLUMNS, tables.STATUSES),
}
_COLUMN_RENAMES = {
    "from_ts": "from_date",
    "to_ts": "to_date",
    "line_item_type_id": "source_type_id",
    "payment_type_id": "source_type_id",
    **dict.fromkeys(STATUS_NAME_COLUMNS.values(), "status_name"),
}

# Value ranges of the one-byte and four-byte integer columns in a relational copy of the layer.
_BYTE, _INT = (0, 255), (-(2**31), 2**31 - 1)
_FACT_FOREIGN_KEY_RANGES = dict.fromkeys(
    ("timecard_id", "adjusted_timecard_id", "unit_id"), _INT
)
_HEADER_IDS = (
    "timecard_id",
    "brand_id",
    "facility_id",
    "clinician_id",
    "contract_id",
    "week_id",
)
NARROW_RANGES = {
    "payroll_details": {
        "payroll_detail_id": _INT,
        "record_type": _BYTE,
        **_FACT_FOREIGN_KEY_RANGES,
    },
    "other_payments": {"other_payment_id": _INT, **_FACT_FOREIGN_KEY_RANGES},
    "timecards": {"record_type": _BYTE, **dict.fromkeys(_HEADER_IDS, _INT)},
}


def not_null_report(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Count nulls in each source column, and flag those that feed a required silver column."""
    bronze = Bronze(spark, bronze_path)

    def profile_nulls(source: str) -> DataFrame:
        required_columns = {
            column
            for column, field in _get_target_fields(source).items()
            if field.required
        }
        struct_exprs = ", ".join(
            f"struct('{name}' AS column_name, count(*) AS row_count,"
            f" count(*) - count({name}) AS null_count, {name in required_columns} AS required)"
            for name in SOURCE_COLUMNS[source]
        )
        return _aggregate_column_stats(bronze, source, struct_exprs)

    sources = [source for source in _TARGET_TABLES if source not in STATUS_NAME_COLUMNS]
    report_df = reduce(DataFrame.union, map(profile_nulls, sources))
    return report_df.selectExpr("*", "required AND null_count > 0 AS violated")


def length_violations(spark: SparkSession, bronze_path: str) -> DataFrame:
    """List source records with text that exceeds the silver column's maximum length.

    ``fits_trimmed`` is true when only trailing spaces exceed the limit, which a database would
    silently truncate instead of failing the insert.
    """
    bronze = Bronze(spark, bronze_path)

    def measure_lengths(source: str) -> DataFrame:
        struct_exprs = ", ".join(
            f"struct('{name}' AS column_name, {field.max_length} AS length_limit,"
            f" length({name}) AS whole, length(rtrim({name})) AS trimmed)"
            for name, field in _get_target_fields(source).items()
            if field.max_length
        )
        return bronze.table(source).selectExpr(
            f"'{source}' AS table_name",
            f"{id_column(source)} AS source_id",
            f"inline(array({struct_exprs}))",
        )

    sources = [
        s
        for s, table in _TARGET_TABLES.items()
        if any(f.max_length for f in table.fields)
    ]
    return (
        reduce(DataFrame.union, map(measure_lengths, sources))
        .filter("whole > length_limit")
        .groupBy("table_name", "column_name", "source_id", "length_limit")
        .agg(
            F.expr("max(whole) AS max_length"),
            F.expr("count(*) AS bad_rows"),
            F.expr("bool_and(trimmed <= length_limit) AS fits_trimmed"),
        )
    )


def integer_range_report(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Report source integers that would overflow a relational copy with narrow integer columns.

    The silver layer's own types are wide enough for all of these values.
    """
    bronze = Bronze(spark, bronze_path)

    def profile_ranges(source: str) -> DataFrame:
        struct_exprs = ", ".join(
            f"struct('{name}' AS column_name,"
            f" bigint(min({name})) AS min_value, bigint(max({name})) AS max_value,"
            f" count_if({name} < {low}) AS rows_below, count_if({name} > {high}) AS rows_above)"
            for name, (low, high) in NARROW_RANGES[source].items()
        )
        return _aggregate_column_stats(bronze, source, struct_exprs)

    return reduce(DataFrame.union, map(profile_ranges, NARROW_RANGES))


def _get_target_fields(source: str) -> dict[str, Field]:
    """Map each source column that is loaded into silver to its target field."""
    fields = {
        field.name: field
        for field in (*_TARGET_TABLES[source].fields, *tables.COMMENTS.fields)
    }
    target_names = {
        column: _COLUMN_RENAMES.get(column, column) for column in SOURCE_COLUMNS[source]
    }
    return {
        column: fields[name] for column, name in target_names.items() if name in fields
    }


def _aggregate_column_stats(
    bronze: Bronze, source: str, struct_exprs: str
) -> DataFrame:
    """Evaluate structs of aggregates in a single table scan, returning one row per struct."""
    stats_df = bronze.table(source).selectExpr(f"array({struct_exprs}) AS profile")
    return stats_df.selectExpr(f"'{source}' AS table_name", "inline(profile)")
