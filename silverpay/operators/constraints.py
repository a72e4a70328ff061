"""Column defaults and not-null, length and uniqueness checks, which Parquet does not provide."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.functions.literals import timestamp_ntz_literal
from silverpay.model.spec import LOAD_TIME, Table


class ConstraintViolation(ValueError):
    """Raised when rows staged for publishing violate the table's constraints."""

    def __init__(self, table: str, violations: dict[str, int]):
        details = "; ".join(
            f"{rule} ({count} rows)" for rule, count in violations.items()
        )
        super().__init__(f"{table}: {details}")
        self.broken = violations


@dataclass(frozen=True)
class RowConstraint:
    """A row-level constraint, and whether rows that violate it are rejected."""

    column: str
    reason: str
    broken_if: str
    rejects: bool


def get_row_constraints(table: Table) -> list[RowConstraint]:
    rules = []
    for field in table.fields:
        name, limit = field.name, field.max_length
        if field.required:
            rules.append(
                RowConstraint(name, f"{name} is null", f"{name} IS NULL", rejects=True)
            )
        if limit is not None:
            reason = f"{name} is over {limit} characters"
            too_long = f"({name} IS NOT NULL AND length({name}) > {limit})"
            rules.append(RowConstraint(name, reason, too_long, table.rejects_overlong))
    return rules


def add_default_columns(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Add missing columns that have a default value. Nulls in existing columns are preserved."""
    load_timestamp = timestamp_ntz_literal(load_time.replace(microsecond=0))
    return df.withColumns(
        {
            field.name: (
                load_timestamp if field.default == LOAD_TIME else F.expr(field.default)
            )
            for field in table.fields
            if field.default is not None and field.name not in df.columns
        }
    )


def validate_rows(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows and the rows that violate a constraint.

    Violations include a ``reason`` and a ``rejected`` flag. Those that are not rejected appear in
    both DataFrames.
    """
    rules = [rule for rule in get_row_constraints(table) if rule.column in df.columns]
    has_violation = " OR ".join(rule.broken_if for rule in rules) or "false"
    is_rejected = (
        " OR ".join(rule.broken_if for rule in rules if rule.rejects) or "false"
    )
    reasons = "".join(
        f", IF({rule.broken_if}, '{rule.reason}', NULL)" for rule in rules
    )
    violations_df = df.filter(has_violation).selectExpr(
        "*", f"concat_ws('; '{reasons}) AS reason", f"{is_rejected} AS rejected"
    )
    return df.filter(f"NOT ({is_rejected})"), violations_df


def count_violations(
    df: DataFrame, table: Table, rules: list[RowConstraint], *, by_hash: bool = False
) -> DataFrame:
    """Return a ``rule`` and its ``violations`` count for each given rule and each unique key.

    All keys are checked in one pass. Integer keys are packed into 64-bit bitmaps, so dense ids
    shuffle only a small fraction of the rows. With ``by_hash``, other keys are shuffled as 64-bit
    hashes, which never misses a duplicate but may overcount on a hash collision.
    """
    bucket_cols = {}
    grouping_sets = []
    count_exprs = {}
    for index, key in enumerate(table.unique_keys):
        bucket, (*prefix, last_col) = f"_word{index}", key
        is_integer = table.field(last_col).kind.endswith("int")
        key_expr = f"xxhash64({last_col})" if by_hash else last_col
        bucket_cols[bucket] = F.expr(
            f"shiftright({last_col}, 6)" if is_integer else key_expr
        )
        grouping_sets.append([*prefix, bucket])
        bitmask = f"shiftleft(1L, int({last_col} & 63))" if is_integer else "1L"
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
        duplicates = (
            f"count_if({not_null}) - bit_count(bit_or(IF({not_null}, {bitmask}, 0L)))"
        )
        count_exprs[f"{', '.join(key)} is repeated"] = (
            f"IF(grouping({bucket}) = 0, {duplicates}, 0)"
        )
    for rule in rules:
        count_exprs[rule.reason] = (
            f"IF(grouping(_word0) = 0, count_if({rule.broken_if}), 0)"
        )

    totals = (
        f"'{rule}', coalesce(sum(_count{n}), 0)" for n, rule in enumerate(count_exprs)
    )
    return (
        df.withColumns(bucket_cols)
        .groupingSets(
            grouping_sets, *(name for group in grouping_sets for name in group)
        )
        .agg(
            *(
                F.expr(f"{expr} AS _count{n}")
                for n, expr in enumerate(count_exprs.values())
            )
        )
        .selectExpr(f"map({', '.join(totals)}) AS counts")
        .selectExpr("explode(counts) AS (rule, violations)")
    )


def assert_constraints(df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintViolation`` on duplicate keys or rows that should have been rejected.

    Non-integer keys are compared by hash first, and by full value only if a violation is found.
    """
    rules = [rule for rule in get_row_constraints(table) if rule.rejects]
    for by_hash in (True, False):
        counts_df = count_violations(df, table, rules, by_hash=by_hash)
        violations = {rule: count for rule, count in counts_df.collect() if count}
        if not violations:
            return
    raise ConstraintViolation(table.name, violations)
