"""Tests for entry points that operate on the entire silver layer."""

import hashlib

import pytest
from silverpay.model.tables import SPINE
from silverpay.rehearsals import silver_integrity_report, silver_schema_catalog
from silverpay.reports.ledger import pay_bill_ledger
from silverpay.statements import statement
from tests.support import run_sql, collect_tuples


def week(week_id, from_ts, to_ts):
    dates = {"from_ts": from_ts, "to_ts": to_ts, "is_biweekly_regular": False}
    return {"id": week_id, "work_year": 2024, "week_number": week_id, **dates}


def test_ledger_from_bronze_raises_when_entry_matches_multiple_fact_rows(
    spark, landing
):
    landing.add("payroll_details", {"id": 1, "line_item_type_id": 8})
    landing.add(
        "line_item_types",
        {"id": 8, "description": "Day"},
        {"id": 8, "description": "Night"},
    )
    with pytest.raises(Exception, match="entry 0/1 finds 2 fact rows"):
        pay_bill_ledger(spark, landing.path).collect()


def test_catalog_lists_all_declared_columns_without_schema_drift(spark, awkward_dir):
    catalog = silver_schema_catalog(spark, awkward_dir).collect()
    assert len({row.table_name for row in catalog}) == 14
    assert sum(not row.is_bookkeeping for row in catalog) == 146
    assert not any(row.drift for row in catalog)
    by_name = {(row.table_name, row.column_name): row for row in catalog}
    assert by_name["spine", "pay_bill_id"].key_role == "surrogate"
    assert by_name["other_payments_bill", "pay_bill_type"].default_value == "2"
    assert by_name["facilities", "facility_id"].filled_rows == 8
    assert by_name["facilities", "is_nova_pay"].filled_rows == 0


def test_integrity_report_counts_source_constraint_violations(spark, awkward_dir):
    report_df = silver_integrity_report(spark, awkward_dir).filter(
        "table_name = 'payroll_details'"
    )
    (expected,) = run_sql(
        awkward_dir,
        """
        SELECT count(*) FILTER (timecard_id NOT IN (SELECT timecard_id FROM timecards))
                   AS "timecard_id is not in timecards",
               count(*) FILTER (adjusted_timecard_id NOT IN (SELECT timecard_id FROM timecards))
                   AS "adjusted_timecard_id is not in timecards",
               count(*) FILTER (record_type NOT BETWEEN 1 AND 6)
                   AS "record_type is not in record_types",
               count(*) FILTER (length(processed_by) > 450) AS "processed_by is over 450 characters"
        FROM (SELECT DISTINCT ON (payroll_detail_id) *
              FROM payroll_details ORDER BY row_version DESC)
        """,
    ).to_pylist()
    actual = dict(collect_tuples(report_df, "rule", "violations"))
    assert actual == dict.fromkeys(actual, 0) | expected
