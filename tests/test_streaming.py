"""Test that streaming jobs match batch SQL results and assign unique, consecutive IDs."""

import os

import pytest
from silverpay.rehearsals import stream_comments_dictionary, stream_spine_append
from silverpay.statements import statement
from silverpay.streaming import headers, loads
from tests.support import assert_tables_equal, run_sql


def test_streamed_dictionary_matches_seed_with_unique_ids(spark, awkward_dir):
    actual = stream_comments_dictionary(spark, awkward_dir).toArrow()
    expected = run_sql(awkward_dir, statement("rehearsals/comments_seed"))
    assert_tables_equal(
        actual.drop_columns("comment_id"), expected.drop_columns("comment_id")
    )
    assert sorted(actual["comment_id"].to_pylist()) == list(
        range(1, actual.num_rows + 1)
    )


def test_streamed_spine_includes_entries_from_all_versions(spark, awkward_dir):
    actual = stream_spine_append(spark, awkward_dir).toArrow()
    expected_sql = """
        SELECT 0::SMALLINT AS pay_bill_type, payroll_detail_id AS source_id FROM payroll_details
        UNION SELECT 1::SMALLINT, other_payment_id FROM other_payments WHERE pay_amount NOTNULL
        UNION SELECT 2::SMALLINT, other_payment_id FROM other_payments WHERE bill_amount NOTNULL"""
    assert_tables_equal(
        actual.drop_columns("pay_bill_id"), run_sql(awkward_dir, expected_sql)
    )
    assert sorted(actual["pay_bill_id"].to_pylist()) == list(
        range(1, actual.num_rows + 1)
    )
