"""Test that models beat simple baselines on held-out data and handle minimal or edge-case input."""

import math
from statistics import fmean

import pytest

from silverpay.predictions import (
    bill_hold_model,
    bill_rate_model,
    facility_hours_forecast,
    payment_category_model,
)
from silverpay.statements import with_common_ctes
from tests.support import assert_tables_equal, run_sql, collect_tuples

# The rows that each model must score, excluding the prediction column.
EXPECTED_ROWS_SQL = {
    bill_hold_model: """
        SELECT other_payment_id, bill_hold FROM live_payments
        WHERE bill_amount NOTNULL AND created_at >= '2024-10-01'""",
    payment_category_model: """
        SELECT other_payment_id, pay_category AS known_category
        FROM live_payments LEFT JOIN payment_types USING (payment_type_id)
        WHERE replace(comments, ' ', '') <> ''
          AND (created_at < '2024-10-01' AND pay_category NOTNULL) IS NOT TRUE""",
    bill_rate_model: """
        SELECT payroll_detail_id, rate FROM live_lines
        WHERE record_type = 3 AND rate > 0 AND shift_date >= '2024-10-01'""",
    facility_hours_forecast: """
        SELECT facility_id, DATE '2024-12-01' + days AS week_start,
               sum(if(shift_date - DATE '2024-12-01' - days BETWEEN 0 AND 6, quantity, 0))
                   ::DECIMAL(19, 4) AS actual_hours
        FROM live_lines l JOIN cards USING (timecard_id), unnest([0, 7, 14, 21]) ahead (days)
        WHERE l.record_type = 3 AND quantity NOTNULL AND facility_id NOTNULL
        GROUP BY facility_id, days
        HAVING bool_or(DATE '2024-12-01' - shift_date BETWEEN 1 AND 364)""",
}
PREDICTION_VALIDATORS = {
    bill_hold_model: lambda probability: 0 <= probability <= 1,
    payment_category_model: lambda category: category is not None,
    bill_rate_model: lambda rate: 0 < rate < math.inf,
    facility_hours_forecast: lambda hours: 0 <= hours < math.inf,
}
OLD, NEW = "2024-09-30", "2024-10-01"


@pytest.fixture
def large(data_dir):
    return str(data_dir / "sf0.1")


def score_and_validate(spark, model, tables_dir):
    """Run a model, assert that it gives valid predictions for the expected rows, and return them."""
    actual = model(spark, tables_dir).toArrow()
    prediction_col = actual.column_names[-1]
    assert_tables_equal(
        actual.drop_columns(prediction_col),
        run_sql(tables_dir, with_common_ctes(EXPECTED_ROWS_SQL[model])),
    )
    assert all(map(PREDICTION_VALIDATORS[model], actual[prediction_col].to_pylist()))
    return [tuple(row.values()) for row in actual.to_pylist()]


def scalar(tables_dir, sql):
    return run_sql(tables_dir, with_common_ctes(sql))[0][0].as_py()


@pytest.mark.parametrize("model", EXPECTED_ROWS_SQL)
def test_models_score_all_edge_case_rows(spark, awkward_dir, model):
    assert score_and_validate(spark, model, awkward_dir)


def test_bill_hold_model_beats_base_rate(spark, large):
    base_rate = scalar(
        large,
        """SELECT avg(bill_hold::INT) FROM live_payments
           WHERE bill_amount NOTNULL AND created_at < '2024-10-01'""",
    )
    rows = [
        row[1:]
        for row in score_and_validate(spark, bill_hold_model, large)
        if row[1] is not None
    ]
    brier_score = fmean((label - probability) ** 2 for label, probability in rows)
    assert brier_score < 0.9 * fmean((label - base_rate) ** 2 for label, _ in rows)


def test_payment_category_model_beats_majority_class(spark, large):
    majority_class = scalar(
        large,
        """SELECT mode(pay_category) FROM live_payments JOIN payment_types USING (payment_type_id)
           WHERE created_at < '2024-10-01' AND replace(comments, ' ', '') <> ''""",
    )
    rows = [
        row[1:]
        for row in score_and_validate(spark, payment_category_model, large)
        if row[1]
    ]
    accuracy = fmean(label == prediction for label, prediction in rows)
    assert accuracy > fmean(label == majority_class for label, _ in rows) + 0.3


def test_bill_rate_model_beats_median(spark, large):
    median = scalar(
        large,
        """SELECT median(rate::DOUBLE) FROM live_lines
           WHERE record_type = 3 AND rate > 0 AND shift_date < '2024-10-01'""",
    )
    rows = [
        (float(rate), prediction)
        for _, rate, prediction in score_and_validate(spark, bill_rate_model, large)
    ]
    mean_abs_log_error = fmean(
        abs(math.log(prediction / rate)) for rate, prediction in rows
    )
    assert mean_abs_log_error < 0.6 * fmean(
        abs(math.log(median / rate)) for rate, _ in rows
    )


def test_hours_forecast_beats_yearly_mean(spark, large):
    baseline_sql = """
        SELECT facility_id, sum(quantity::DOUBLE) / 52 AS mean
        FROM live_lines l JOIN cards USING (timecard_id)
        WHERE l.record_type = 3 AND DATE '2024-12-01' - shift_date BETWEEN 1 AND 364 GROUP BY ALL"""
    means = {
        r["facility_id"]: r["mean"]
        for r in run_sql(large, with_common_ctes(baseline_sql)).to_pylist()
    }
    rows = score_and_validate(spark, facility_hours_forecast, large)
    squared_error = sum(
        (float(actual) - forecast) ** 2 for _, _, actual, forecast in rows
    )
    assert squared_error < 0.7 * sum(
        (float(actual) - means[id_]) ** 2 for id_, _, actual, _ in rows
    )


def test_models_return_defaults_without_training_data(spark, landing):
    landing.add(
        "other_payments",
        {"id": 1, "created_at": NEW, "bill_amount": "1", "comments": "a"},
    )
    landing.add(
        "payroll_details", {"id": 1, "record_type": 3, "shift_date": NEW, "rate": "50"}
    )
    assert collect_tuples(bill_hold_model(spark, landing.path)) == [(1, None, 0.5)]
    assert collect_tuples(payment_category_model(spark, landing.path)) == [
        (1, None, None)
    ]
    assert collect_tuples(bill_rate_model(spark, landing.path)) == [(1, 50, 1.0)]


def test_payment_category_model_uses_only_case_insensitive_tokens(spark, landing):
    landing.add("payment_types", {"id": 1, "pay_category": "Meals"})
    landing.add("payment_types", {"id": 2, "pay_category": "Rent"})
    payments = [
        (OLD, 1, "lunch money"),
        (OLD, 2, "hotel money"),
        (NEW, 1, "HOTEL 42"),
        (None, 2, "Lunch"),
        (OLD, None, "... " * 5000 + "hotel"),
    ]
    columns = ("id", "created_at", "payment_type_id", "comments")
    landing.add(
        "other_payments",
        *(dict(zip(columns, (id_, *row))) for id_, row in enumerate(payments))
    )
    assert collect_tuples(payment_category_model(spark, landing.path)) == [
        (2, "Meals", "Rent"),
        (3, "Rent", "Meals"),
        (4, None, "Rent"),
    ]


def test_bill_rate_model_ignores_outliers_and_held_out_rates(spark, landing):
    rates = [(OLD, "80"), (OLD, "80"), (OLD, "8000"), (NEW, "5"), (NEW, "9000")]
    common_fields = {"record_type": 3, "line_item_type_id": 1}
    for id_, (shift_date, rate) in enumerate(rates):
        landing.add(
            "payroll_details",
            {"id": id_, "shift_date": shift_date, "rate": rate, **common_fields},
        )
    assert collect_tuples(
        bill_rate_model(spark, landing.path), "round(expected_rate)"
    ) == [(80,), (80,)]
