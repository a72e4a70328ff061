"""Mergeable distinct-count sketches, for computing every rollup level of a report in one pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error below 1% in at most 16 KB.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a column's HyperLogLog sketch, for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)
