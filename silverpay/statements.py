"""Reference SQL for validating query results against DuckDB.

Each statement is stored next to its query as ``<name>.sql`` and reads the bronze tables by name.
It may use the shared CTEs defined in ``terms.sql``.
"""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    """Return the executable SQL for a query name such as ``reports/timecard_totals``."""
    return with_common_ctes(_read_sql(name))


def with_common_ctes(query: str) -> str:
    """Wrap a query so that it can reference the shared CTEs."""
    return f"{_read_sql('terms')}SELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
