"""Table schema definitions. Parquet does not enforce these constraints, so the jobs do."""

from __future__ import annotations

from dataclasses import dataclass

# Default for audit columns: the load time passed to the job, never read from the system clock.
LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` is a SQL literal or ``LOAD_TIME``, and ``points_at`` names the table a foreign key
    references. A ``bookkeeping`` column holds ETL metadata and is not part of the declared schema.
    """

    name: str
    kind: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    points_at: str | None = None
    bookkeeping: bool = False


@dataclass(frozen=True)
class Table:
    """A table's schema, keys and storage layout.

    If ``natural_key`` is set, ``key`` is a surrogate key assigned during the load. Strings over
    their maximum length are never truncated: the row is stored and reported, or quarantined if
    ``rejects_overlong`` is set. The files of a merge target are range-clustered by ``cluster_by``.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    rejects_overlong: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of each stored column's name to its data type."""
        return {field.name: field.kind for field in self.fields}

    @property
    def bookkeeping(self) -> set[str]:
        return {field.name for field in self.fields if field.bookkeeping}

    @property
    def source_key(self) -> list[str]:
        """The columns used to match source rows to stored rows."""
        return list(self.natural_key or [self.key])

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [(self.key,), self.natural_key] if self.natural_key else [(self.key,)]

    def field(self, name: str) -> Field:
        return next(field for field in self.fields if field.name == name)
