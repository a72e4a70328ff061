"""Tests for dimension seeding, refresh and load-time constraints."""

from datetime import date

import pytest

from silverpay.functions.literals import literal_dataframe
from silverpay.model import tables
from silverpay.operators.constraints import add_default_columns
from tests.support import JAN, collect_tuples

WEEK = {
    "work_year": 2024,
    "week_number": 1,
    "from_ts": "2023-12-31",
    "to_ts": "2024-01-06 23:59:59.997",
    "is_biweekly_regular": True,
}


def test_defaults_fill_missing_columns_and_preserve_nulls(spark):
    df = literal_dataframe(spark, {"is_pay": "boolean"}, [(None,)])
    assert collect_tuples(add_default_columns(df, tables.RECORD_TYPES, JAN)) == [
        (None, False, False)
    ]
