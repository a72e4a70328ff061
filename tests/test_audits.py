"""Boundary tests for the audits, with hand-computed expected results."""

from silverpay import audits
from tests.support import FEB, JAN, MAR, january


def test_adjacent_shifts_do_not_overlap(landing, result):
    landing.table("timecards", "id clinician_id", (1, 70), (2, 70))
    shift_times = {
        1: ("08:00", "16:00"),
        2: ("16:00", "23:00"),
        3: ("17:00", "18:00"),
        4: ("22:59", "23:30"),
    }
    shifts = [
        (n, 1 + n % 2, f"2024-01-01 {start}", f"2024-01-01 {end}")
        for n, (start, end) in shift_times.items()
    ]
    columns = "id timecard_id shift_start shift_end"
    landing.table("payroll_details", columns, *shifts, record_type=1, quantity="1")
    assert result(audits.overlapping_shifts) == [
        "3 70 2024-01-01 17:00:00 2024-01-01 18:00:00 2024-01-01 23:00:00 3600",
        "4 70 2024-01-01 22:59:00 2024-01-01 23:30:00 2024-01-01 23:00:00 60",
    ]


def test_exactly_forty_hours_is_not_overtime(landing, result):
    landing.weeks((1, 7))
    landing.table("timecards", "id clinician_id", (1, 70), (2, 71), (3, 71))
    landing.table("line_item_types", "id pay_category", (1, "Regular"), (2, "Overtime"))
    lines = [(1, 1, 1, "40.004"), (2, 2, 1, "20"), (3, 3, 1, "20.005"), (4, 3, 2, "3")]
    columns = "id timecard_id line_item_type_id quantity"
    landing.table(
        "payroll_details", columns, *lines, record_type=1, shift_date=january(7)
    )
    assert result(audits.weekly_overtime_check) == ["71 1 40.01 3.00 0.01 2"]


def test_duplicate_detection_is_null_safe_and_uses_unrounded_amounts(landing, result):
    lines = [
        (1, "5", True),
        (2, "5", None),
        (2, "5", None),
        (3, "5", False),
        (4, "5.0001", None),
    ]
    landing.table(
        "payroll_details",
        "id amount is_deleted",
        *lines,
        timecard_id=9,
        shift_date=january(2),
    )
    assert result(audits.duplicate_lines) == ["3 2 2 9 2024-01-02 5.0000"]


def test_hours_and_amount_audit_tolerates_one_minute_and_rounding_error(
    landing, result
):
    lines = [(1, "06:31:00", "80.19"), (2, "06:31:01", "80"), (3, "06:30:00", "80.20")]
    night_shift = {
        "shift_start": "2024-01-01 22:00",
        "quantity": "8",
        "lunch": "0.5",
        "rate": "10",
    }
    rows = [(id_, f"2024-01-02 {end}", amount) for id_, end, amount in lines]
    landing.table("payroll_details", "id shift_end amount", *rows, **night_shift)
    assert result(audits.hours_and_amount_audit) == [
        "2 30661 8.00 10.00 80.00 True False",
        "3 30600 8.00 10.00 80.20 False True",
    ]


def test_payment_side_violation_requires_explicit_false_flag(landing, result):
    landing.table(
        "payment_types",
        "id is_payable is_billable",
        (1, False, None),
        description="Gift",
    )
    payments = [(1, 1, "0", "5"), (2, 1, None, "5"), (3, 2, "5", "5")]
    landing.table(
        "other_payments", "id payment_type_id pay_amount bill_amount", *payments
    )
    assert result(audits.payment_side_violations) == ["1 pay 1 - Gift 0.00"]


def test_missing_timecard_weeks_aligns_week_start_to_sunday(landing, result):
    timecards = [
        (1, "2024-01-07"),
        (2, "2024-01-20"),
        (3, "2024-02-04"),
        (4, "2024-02-05"),
    ]
    landing.table("timecards", "id week_start", *timecards, contract_id=5)
    assert result(audits.missing_timecard_weeks) == ["5 2024-01-21 2024-01-28 2"]


def test_rate_changes_use_daily_max_rounded_rate(landing, result):
    landing.table("timecards", "id contract_id", (1, 5))
    rates = enumerate([(1, "50"), (2, "50.004"), (2, "40"), (9, "50.005")])
    lines = [(id_, january(day), rate) for id_, (day, rate) in rates]
    common_values = {"timecard_id": 1, "record_type": 3, "line_item_type_id": 8}
    landing.table("payroll_details", "id shift_date rate", *lines, **common_values)
    assert result(audits.contract_rate_changes) == [
        "5 3 8 2024-01-09 50.01 2024-01-02 50.00"
    ]


def test_paid_unbilled_hours_excludes_intercompany_timecards(landing, result):
    landing.table("timecards", "id record_type", (1, 6), (2, 6), (3, 4), facility_id=20)
    lines = [
        (1, 1, 1, "5"),
        (2, 1, 2, "3"),
        (3, 1, 3, "8"),
        (4, 2, 3, "2"),
        (5, 3, 1, "8"),
    ]
    landing.table(
        "payroll_details",
        "id timecard_id record_type quantity",
        *lines,
        shift_date=january(2),
    )
    assert result(audits.paid_unbilled_hours) == ["2 2024-01-02 20 0.00 2.00 -2.00"]


def test_intercompany_match_requires_both_timecards_and_equal_hours(landing, result):
    timecards = [(1, 1, 4), (2, 1, 5), (3, 2, 4), (4, 2, 5), (5, 3, 5)]
    landing.table(
        "timecards", "id contract_id record_type", *timecards, week_start=january(7)
    )
    lines = [(1, 1, 1, "8"), (2, 2, 3, "8"), (3, 2, 1, "99"), (4, 3, 2, "1")]
    landing.table("payroll_details", "id timecard_id record_type quantity", *lines)
    assert result(audits.intercompany_reconciliation) == [
        "1 2024-01-07 1 1 8.00 8.00 matched",
        "2 2024-01-07 1 1 1.00 0.00 hours_differ",
        "3 2024-01-07 0 1 0.00 0.00 no_pay_card",
    ]


def test_change_log_orders_by_version_despite_gaps_and_late_arrivals(landing, result):
    columns = "id row_version amount is_deleted"
    landing.table(
        "payroll_details", columns, (1, 2**40, "7", True), *[(1, 3, "5", None)] * 2
    )
    landing.table("payroll_details", columns, (1, 2, "5", None), at=FEB)
    assert result(audits.payroll_change_log) == [
        f"1 3 2 {JAN}  0.0000",
        f"1 {2**40} 3 {JAN} amount,is_deleted -5.0000",
    ]


def test_edits_are_compared_with_first_processed_version(landing, result):
    lines = [
        (1, 1, "4", None),
        (1, 2, "5", JAN),
        (1, 3, "7", FEB),
        (2, 1, "4", None),
        (2, 2, "5", JAN),
    ]
    landing.table("payroll_details", "id row_version amount processed_at", *lines)
    assert result(audits.edits_after_processing) == [f"1 {JAN} 5.00 7.00 2.00 True"]


def test_recurring_status_starts_new_period(landing, result):
    landing.table("timecard_statuses", "id status_name active", (4, "Open", True))
    versions = [(1, JAN, 4), (2**20, FEB, 4), (2**21, MAR, None), (2**40, FEB, 4)]
    landing.table("timecards", "row_version changed_at status_id", *versions, id=1)
    assert result(audits.timecard_status_history) == [
        f"1 1 4 Open {JAN} {MAR} 2 False",
        f"1 2 - - {MAR} {FEB} 1 False",
        f"1 3 4 Open {FEB} - 1 True",
    ]


def test_status_at_processing_includes_change_at_same_timestamp(landing, result):
    landing.table(
        "timecard_statuses",
        "id status_name active",
        (4, "Open", True),
        (5, "Old", False),
    )
    landing.table(
        "timecards", "row_version changed_at status_id", (1, FEB, 4), (2, MAR, 5), id=9
    )
    landing.table(
        "payroll_details",
        "id processed_at",
        (1, JAN),
        (2, FEB),
        (3, MAR),
        timecard_id=9,
    )
    assert result(audits.timecard_status_at_processing) == [
        f"1 9 {JAN} - - -",
        f"2 9 {FEB} 1 4 Open",
        f"3 9 {MAR} 2 5 -",
    ]
