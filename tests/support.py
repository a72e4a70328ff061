"""Test helpers for building small bronze tables and comparing results with DuckDB."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import SOURCE_COLUMNS, id_column

JAN = datetime(2024, 1, 1)
FEB = datetime(2024, 2, 1)
MAR = datetime(2024, 3, 1)

# Make Spark plan queries on small tables as it would on large ones.
AT_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,4)": pa.decimal128(9, 4),
    "decimal(19,4)": pa.decimal128(19, 4),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def arrow_table(source, rows):
    """Build an Arrow table from dicts, using the source's schema.

    Missing columns are null. Dates, timestamps and decimals may be passed as strings.
    """

    def parse_value(row, name, dtype):
        raw_value = row.get(name)
        parser = _PARSERS.get(dtype.partition("(")[0])
        return parser(raw_value) if parser and isinstance(raw_value, str) else raw_value

    columns = SOURCE_COLUMNS[source]
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.table(
        {
            name: pa.array(
                [parse_value(row, name, dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in columns.items()
        }
    )


def write_rows(bronze_dir, source, rows):
    """Append rows to a bronze table as a new Parquet file."""
    table_dir = Path(bronze_dir) / f"{source}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(source, rows), table_dir / f"{uuid.uuid4().hex}.parquet")


class BronzeFixture:
    """A bronze directory initialized with empty tables for a test to populate."""

    def __init__(self, spark, bronze_dir):
        self.spark, self.path = spark, str(bronze_dir)
        for source in SOURCE_COLUMNS:
            write_rows(bronze_dir, source, [])

    def add(self, source, *rows, at=JAN):
        """Append dict rows, using ``at`` as the default change and ingestion timestamp.

        ``id`` is an alias for the table's ID column. ``row_version`` defaults to 1.
        """
        write_rows(self.path, source, [self._complete(source, row, at) for row in rows])

    def table(self, source, columns, *rows, at=JAN, **common_values):
        """Append tuples matching the space-separated ``columns``, adding ``common_values`` to each."""
        names = columns.split()
        self.add(
            source,
            *(common_values | dict(zip(names, row, strict=True)) for row in rows),
            at=at,
        )

    def weeks(self, *day_ranges):
        """Append calendar weeks, numbered from 1, given (start, end) days in January 2024."""
        rows = [
            (n, 2024, n, january(start), january(end))
            for n, (start, end) in enumerate(day_ranges, start=1)
        ]
        columns = "id work_year week_number from_ts to_ts"
        self.table("work_week_dates", columns, *rows, is_biweekly_regular=True)

    def batch(self, source, *rows, at=JAN):
        """Return the rows ``add`` would write as a DataFrame, leaving the bronze table unchanged."""
        batch_dir = Path(self.path) / f"_batch-{uuid.uuid4().hex}"
        write_rows(batch_dir, source, [self._complete(source, row, at) for row in rows])
        return Bronze(self.spark, str(batch_dir)).table(source)

    @property
    def bronze(self):
        return Bronze(self.spark, self.path)

    @staticmethod
    def _complete(source, row, at):
        defaults = {"row_version": 1, "changed_at": at, "landed_at": at}
        defaults = {
            name: value
            for name, value in defaults.items()
            if name in SOURCE_COLUMNS[source]
        }
        return defaults | {
            id_column(source) if k == "id" else k: v for k, v in row.items()
        }


def january(day):
    return f"2024-01-{day:02d}"


def format_rows(df):
    """Return sorted rows as space-separated strings, with ``-`` for null."""
    return [
        " ".join("-" if value is None else str(value) for value in row)
        for row in collect_tuples(df)
    ]


def collect_tuples(df, *columns):
    """Collect rows as sorted tuples (nulls last), optionally selecting only ``columns``."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])


def run_sql(bronze_dir, sql):
    """Run a DuckDB query against the tables in ``bronze_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for source in SOURCE_COLUMNS:
            path = Path(bronze_dir) / f"{source}.parquet"
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                source
            )
        return conn.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""

    def get_dtypes(table):
        return [(field.name, str(field.type)) for field in table.schema]

    def to_multiset(table):
        return Counter(zip(*(column.to_pylist() for column in table.columns)))

    assert get_dtypes(actual) == get_dtypes(expected), (
        get_dtypes(actual),
        get_dtypes(expected),
    )
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, {len(missing)} missing rows\n"
        f"unexpected: {sorted(extra, key=str)[:3]}\nmissing: {sorted(missing, key=str)[:3]}"
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(df):
    """Return the physical plan as a string, with expression IDs removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
