"""Test boundary cases of the source data quality checks against hand-computed results."""

from hashlib import sha256

from silverpay import quality
from tests.support import FEB, JAN, january


def test_lower_version_is_out_of_order_only_if_ingested_strictly_later(landing, result):
    initial_rows = [(1, 1), (1, 1), (1, 2), (2, 2), (3, 2**40), (4, 1), (5, 1)]
    landing.table("timecards", "id row_version", *initial_rows)
    landing.table("timecards", "id row_version", (2, 1), (3, 1), (4, 2**40), at=FEB)
    assert result(quality.key_violations) == [
        "timecards 1 3 2 1 False",
        "timecards 2 2 2 0 True",
        "timecards 3 2 2 0 True",
        "timecards 4 2 2 0 False",
    ]


def test_empty_string_is_not_null(landing, result):
    landing.table("line_item_types", "id description", (1, ""), (2, None))
    violations = [
        row for row in result(quality.not_null_report) if row.endswith("True")
    ]
    assert violations == ["line_item_types description 2 1 True True"]


def test_length_limit_is_inclusive_and_counts_code_points(landing, result):
    rows = [(1, "😀" * 450), (2, "u" * 450 + " "), (2, "u" * 450 + " "), (3, "u" * 452)]
    landing.table("payroll_details", "id processed_by", *rows)
    assert result(quality.length_violations) == [
        "payroll_details processed_by 2 450 451 2 True",
        "payroll_details processed_by 3 450 452 1 False",
    ]


def test_integer_range_bounds_are_inclusive(landing, result):
    timecards = [(-(2**31), -1), (0, 0), (2**31 - 1, 255), (2**31, 256)]
    landing.table("timecards", "id record_type", *timecards)
    assert [
        row
        for row in result(quality.integer_range_report)
        if not row.endswith("- - 0 0")
    ] == [
        "timecards record_type -1 256 1 1",
        "timecards timecard_id -2147483648 2147483648 0 1",
    ]


def test_status_lookup_table_depends_on_record_type(landing, result):
    landing.add("invoice_statuses", {"id": 4})
    landing.table(
        "payroll_details", "id record_type", (1, 1), (2, 2), (3, 3), status_id=4
    )
    landing.table("payroll_details", "id record_type", (4, 2), status_id=4, at=FEB)
    assert result(quality.orphan_references) == [f"payroll_details status_id 4 2 {JAN}"]


def test_calendar_coverage_reports_overlaps_gaps_and_out_of_range_dates(
    landing, result
):
    landing.weeks((2, 7), (7, 13), (15, 21), (30, 25))
    landing.table(
        "payroll_details",
        "id shift_date",
        (1, january(1)),
        (2, january(7)),
        (3, january(21)),
    )
    assert result(quality.calendar_coverage_faults) == [
        "2024-01-01 outside 0 - - 1",
        "2024-01-07 overlap 2 1 2 1",
        "2024-01-14 gap 0 - - 0",
    ]


def test_timecard_week_mismatch_reports_first_applicable_reason(landing, result):
    landing.weeks((1, 7), (8, 14))
    timecards = [
        (1, 1, 1, 7),
        (2, 9, 1, None),
        (3, 9, 1, 7),
        (4, 1, 8, 14),
        (5, 1, 7, 13),
    ]
    rows = [
        (id_, week, january(start), end and january(end))
        for id_, week, start, end in timecards
    ]
    landing.table("timecards", "id week_id week_start week_end", *rows)
    assert result(quality.timecard_week_mismatches) == [
        "2 missing_dates 9 2024-01-01 1",
        "3 unknown_week 9 2024-01-01 1",
        "4 wrong_week 1 2024-01-08 2",
        "5 shifted_dates 1 2024-01-07 1",
    ]


def test_null_flag_is_distinct_from_false(landing, result):
    landing.table(
        "payroll_details", "id is_deleted amount", (1, False, "1.005"), (2, None, None)
    )
    assert result(quality.validity_flag_profile) == [
        "0 False - - - 1 1.01",
        "0 - - - - 1 0.00",
    ]


def test_lag_percentiles_round_rank_up(landing, result):
    lines = [(lag, january(20 - lag)) for lag in (-1, 3, 14, 15)]
    landing.table(
        "payroll_details", "id shift_date", *lines, created_at="2024-01-20 23:00"
    )
    assert result(quality.entry_lag_profile) == ["0 2024-01-01 4 3 15 15 15 1"]


def test_superseded_comment_is_unused_but_counts_as_collation_variant(landing, result):
    landing.table(
        "payroll_details",
        "id row_version comments",
        (1, 1, "OK"),
        (1, 2, "ok "),
        (2, 1, " "),
    )
    landing.table("other_payments", "id comments", (1, "ok "), at=FEB)
    expected_usage = {"OK": "0 0 True", "ok ": "1 1 False"}
    assert set(result(quality.comment_usage)) == {
        f"{sha256(text.encode()).hexdigest()} {text} {JAN} {usage}"
        for text, usage in expected_usage.items()
    }
    assert result(quality.comment_collation_variants) == ["ok 2 3 ok "]
