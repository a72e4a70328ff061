"""Test boundary cases of the reports against hand-computed results."""

from datetime import datetime, timedelta

import pytest

from silverpay import reports
from tests.support import FEB, JAN, MAR, january


@pytest.fixture
def timecard(landing):
    landing.add(
        "timecards", {"id": 1, "brand_id": 3, "facility_id": 20, "clinician_id": 70}
    )
    landing.add("facilities", {"id": 20, "facility_name": "North", "region_code": "N"})
    return {"timecard_id": 1}


def test_thirty_day_hold_falls_in_first_aging_bucket(landing, timecard, result):
    ages = (-1, 30, 31, 60, 61, 90, 91)
    held_payments = [
        (age, datetime(2025, 2, 1, 23) - timedelta(age), str(age)) for age in ages
    ]
    columns = "id created_at bill_amount"
    landing.table(
        "other_payments",
        columns,
        *held_payments,
        (0, None, "0.005"),
        bill_hold=True,
        **timecard,
    )
    assert result(reports.bill_hold_aging) == ["20 8 29.00 91.00 151.00 91.00 0.01 91"]


def test_shift_on_pay_date_falls_in_next_pay_period(landing, timecard, result):
    landing.weeks((1, 6), (14, 20), (15, 20))
    lines = [(1, january(6), True), (2, january(7), None), (3, january(21), False)]
    common_fields = {"record_type": 1, "quantity": "8", "amount": "100", **timecard}
    landing.table(
        "payroll_details", "id shift_date is_early_pay", *lines, **common_fields
    )
    assert result(reports.biweekly_pay_periods) == [
        "70 2024-01-07 1 8.00 100.00 0.00",
        "70 2024-01-21 1 8.00 0.00 100.00",
        "70 - 1 8.00 0.00 100.00",
    ]


def test_amounts_are_rounded_before_aggregation(landing, timecard, result):
    landing.weeks((1, 7))
    landing.add("timecards", {"id": 2})
    lines = [(1, 1, "10.005"), (2, 2, "10.005"), (3, 3, "90"), (4, 0, "999")]
    common_fields = {"shift_date": january(7), **timecard}
    landing.table(
        "payroll_details",
        "id record_type amount",
        *lines,
        quantity="1",
        **common_fields,
    )
    payment_fields = {
        "pay_amount": "-0.015",
        "bill_amount": "-10",
        "is_contra_revenue": True,
    }
    landing.add("other_payments", {"id": 1, **payment_fields, **common_fields})
    assert result(reports.timecard_totals) == [
        "1 20 70 4 1 2.00 20.00 80.00 60.00",
        "2 - - 0 0 0.00 0.00 0.00 0.00",
    ]
    assert result(reports.facility_week_margin) == ["20 1 North 20.00 80.00 0.75"]
    groups = ("0 - - -", "1 3 - -", "2 3 N -", "3 3 N 20")
    assert result(reports.revenue_rollup) == [
        f"{group} 2 90.00 -10.00 80.00" for group in groups
    ]


def test_year_to_date_total_resets_in_january(landing, timecard, result):
    lines = [
        (1, "2023-12-31 23:59:59.997", None),
        (2, JAN, False),
        (3, MAR, None),
        (4, MAR, True),
    ]
    columns = "id processed_at exclude_from_pay_bill"
    landing.table(
        "payroll_details", columns, *lines, record_type=3, amount="10", **timecard
    )
    assert result(reports.invoice_register) == [
        "20 - 2023-12-01 1 10.00 10.00",
        "20 - 2024-01-01 1 10.00 10.00",
        "20 - 2024-03-01 1 10.00 20.00",
    ]


def test_late_arriving_lower_version_causes_no_restatement(landing, result):
    for ingested_at, version, amount in ((JAN, 2, "10"), (FEB, 1, "99"), (MAR, 3, "4")):
        common_fields = {
            "id": 1,
            "record_type": 3,
            "shift_date": january(9),
            "at": ingested_at,
        }
        landing.table(
            "payroll_details", "row_version amount", (version, amount), **common_fields
        )
    assert result(reports.billing_restatements) == [
        "2024-01-01 2024-01-01 10.00 10.00",
        "2024-01-01 2024-03-01 4.00 -6.00",
    ]


def test_payment_is_taxable_unless_type_is_explicitly_nontaxable(
    landing, timecard, result
):
    landing.table("payment_types", "id is_taxable", (1, False), (2, None))
    payments = [
        (1, 1, JAN, "1"),
        (2, 2, "2024-03-31 23:59:59", "2"),
        (3, 3, "2024-04-01", "4"),
    ]
    landing.table(
        "other_payments",
        "id payment_type_id pay_processed_at pay_amount",
        *payments,
        **timecard,
    )
    assert result(reports.clinician_taxable_pay) == [
        "70 2024 2.00 4.00 0.00 0.00 1.00 7.00"
    ]


def test_date_in_overlapping_weeks_is_assigned_to_first_week(landing, result):
    landing.weeks((1, 7), (7, 13))
    lines = [(1, january(7), "2024-01-13 23:59:59"), (2, january(14), None)]
    landing.table("payroll_details", "id shift_date processed_at", *lines, amount="5")
    assert result(reports.shift_week_assignment) == [
        "1 2024-01-07 2 1 2024-01-08",
        "2 2024-01-14 0 - -",
    ]
    assert result(reports.pull_week_totals) == ["0 2 1 1 5.00", "0 - - 1 5.00"]


def test_last_processed_line_breaks_ties_by_highest_id(landing, result):
    lines = [(1, FEB, "a"), (2, FEB, None), (3, JAN, "c"), (4, None, "d")]
    landing.table(
        "payroll_details",
        "id processed_at processed_by",
        *lines,
        timecard_id=9,
        record_type=1,
    )
    assert result(reports.timecard_processing_state) == [f"9 1 4 1 {JAN} {FEB} 2 -"]


def test_pay_and_bill_entries_use_their_own_categories(landing, timecard, result):
    landing.table(
        "payment_types",
        "id description pay_category bill_category",
        (8, "Taxi", "P", "B"),
    )
    landing.table(
        "other_payments",
        "id pay_amount bill_amount",
        (5, "1", "2"),
        payment_type_id=8,
        **timecard,
    )
    landing.add("payroll_details", {"id": 5, "line_item_type_id": 8})
    assert result(reports.pay_bill_ledger) == [
        "0 5 - - - - - - - - - -",
        "1 5 pay 1.00 - 1 Taxi P 70 20 - North",
        "2 5 bill 2.00 - 1 Taxi B 70 20 - North",
    ]


def test_adjustment_chains_resolve_roots_and_detect_cycles(landing, result):
    edges = enumerate([(3, 2), (3, 4), (2, 1), (7, 8), (8, 7), (9, 9)])
    lines = [(id_, *edge) for id_, edge in edges]
    landing.table(
        "payroll_details",
        "id timecard_id adjusted_timecard_id",
        *lines,
        record_type=1,
        amount="1",
    )
    expected_chains = ["2 1 1 1 False", "3 2 1 2 False", "7 8 - - True", "8 7 - - True"]
    assert result(reports.adjustment_chain_roots) == expected_chains
    assert result(reports.adjustment_family_totals) == [
        "1 4 3.00 0.00",
        "7 2 2.00 0.00",
    ]
