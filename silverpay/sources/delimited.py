"""Read and write CSV extracts so that any text round-trips losslessly.

Files are UTF-8 with a header and RFC 4180 quoting. An empty field is null, a quoted empty field is
an empty string, and no sentinel value represents null.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from silverpay.functions.literals import to_ddl
from silverpay.session import run_concurrently
from silverpay.sources.schemas import SOURCE_COLUMNS, VERSION_COLUMNS, id_column
from silverpay.storage.scratch import cached
from silverpay.storage.store import TableStore

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_options() -> dict[str, Any]:
    """Return CSV reader options for this format that validate the header against the schema.

    Spark also reads a quoted empty field as null unless ``nullValue`` is set to something else. A
    random value ensures it never matches real data.
    """
    return {
        **WRITE_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }


def write_delimited(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write a DataFrame to a new folder as CSV files, each small enough for one task to read."""
    df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_extract(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read an extract, cast it to the bronze schema, and set ``reason`` on malformed rows.

    A malformed row has a value that fails to cast, a missing id or version, or the wrong number of
    fields. It keeps the values that cast successfully, and all its original text in ``raw``.
    Multiline CSV is not splittable, so a large extract should be delivered as many files.
    """
    columns = SOURCE_COLUMNS[source]
    string_schema = to_ddl(dict.fromkeys([*columns, "_unparsed"], "string"))
    reader = spark.read.schema(string_schema).options(**read_options())
    raw_df = reader.csv(path, columnNameOfCorruptRecord="_unparsed")
    typed_df = raw_df.selectExpr(
        *(f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in columns.items()),
        f"struct({', '.join(columns)}, _unparsed AS unparsed_row) AS _raw",
    )
    validated_df = typed_df.selectExpr(
        "*", f"{_reject_reason_sql(columns, id_column(source))} AS reason"
    )
    return validated_df.selectExpr(
        *columns, "reason", "IF(reason IS NULL, NULL, to_json(_raw)) AS raw"
    )


def rejects_table_name(source: str) -> str:
    """Return the name of the table that stores malformed rows from a source's extracts."""
    return f"{source}_rejects"


def ingest_extract(
    bronze: TableStore, source: str, path: str, expected_rows: int | None = None
) -> None:
    """Append an extract's valid rows to a bronze table and its malformed rows to the rejects table.

    Every row goes to exactly one of the two. If the row count differs from the sender's
    ``expected_rows``, nothing is ingested. Each table tracks the extracts it has ingested, so
    reruns are idempotent, even after a failure between the two commits.
    """

    def append(table_name: str, df: DataFrame) -> None:
        snapshot = bronze.create(table_name, dict(df.dtypes))
        ingested_paths = snapshot.properties.get("extracts", [])
        if path not in ingested_paths:
            bronze.publish(
                snapshot.plus(snapshot.write(df)), extracts=[*ingested_paths, path]
            )

    with cached(read_extract(bronze.spark, path, source)) as df:
        if expected_rows is not None and (actual_rows := df.count()) != expected_rows:
            raise ValueError(
                f"{path} holds {actual_rows} rows instead of {expected_rows}"
            )
        run_concurrently(
            bronze.spark,
            lambda: append(source, df.filter("reason IS NULL").drop("reason", "raw")),
            lambda: append(rejects_table_name(source), df.filter("reason IS NOT NULL")),
        )


def read_ingested(bronze: TableStore, source: str) -> DataFrame:
    """Return all accepted and rejected rows ingested for a source, with a ``rejected`` flag."""
    accepted = bronze.read(source).selectExpr("*", "false AS rejected")
    rejected = bronze.read(rejects_table_name(source)).selectExpr(
        "*", "true AS rejected"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _reject_reason_sql(columns: Mapping[str, str], key: str) -> str:
    """Build a SQL expression that lists a row's validation errors, or is null for a valid row."""
    checks = {"_raw.unparsed_row IS NOT NULL": "wrong number of fields"}
    for name, dtype in columns.items():
        if dtype != "string":
            checks[f"_raw.{name} IS NOT NULL AND {name} IS NULL"] = (
                f"{name} is not a {dtype}"
            )
        if name == key or name in VERSION_COLUMNS:
            checks[f"_raw.{name} IS NULL"] = f"{name} is missing"
    errors = ", ".join(
        f"IF({predicate}, '{error}', NULL)" for predicate, error in checks.items()
    )
    return f"nullif(concat_ws('; ', {errors}), '')"
