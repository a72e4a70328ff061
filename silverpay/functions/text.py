"""Blank checks, case folding and hashing for text columns."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(expr: str) -> Column:
    """Return false for null, empty or space-only strings. Tabs and line breaks count as text."""
    return F.expr(f"{expr} IS NOT NULL AND rtrim({expr}) <> ''")


def fold_case(expr: str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.expr(expr), ascii_uppercase, ascii_lowercase)


def content_hash(expr: str, encoding: str = "UTF-8") -> Column:
    """Return the text's 32-byte SHA-256. UTF-16LE matches databases that store two-byte text."""
    encoded = expr if encoding == "UTF-8" else f"encode({expr}, '{encoding}')"
    return F.expr(f"unhex(sha2({encoded}, 256))")


def to_hex(column: Column | str) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return F.lower(F.hex(column))


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns`` for detecting changes between versions of a record.

    Spark's hash functions skip nulls, so each column's null flag is hashed too; otherwise moving
    a value to an adjacent null column would not change the hash.
    """
    return F.expr(
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"
    )
