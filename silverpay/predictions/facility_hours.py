"""Forecast weekly billed hours for each facility."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import live_with_timecard
from silverpay.model.codes import IS_BILL_LINE
from silverpay.sources.bronze import Bronze
from silverpay.storage.scratch import materialize

# Only facilities billed within this many weeks before the forecast origin are forecast.
ACTIVE_WEEKS = 52

# Window sizes, in weeks, of the trailing mean hours used as features.
LOOKBACK_WEEKS = (1, 2, 4, 13, ACTIVE_WEEKS)

# Number of historical weekly forecast origins used to fit the weights.
_NUM_BACKTESTS = 16


def facility_hours_forecast(
    spark: SparkSession,
    bronze_path: str,
    first_week: date = date(2024, 12, 1),
    horizon: int = 4,
) -> DataFrame:
    """Forecast billed hours per facility for ``horizon`` weeks from ``first_week`` (a Sunday).

    Training uses only earlier shifts. ``actual_hours`` is each week's total in bronze.
    """
    weekly_df = (
        live_with_timecard(Bronze(spark, bronze_path), "payroll_details", "facility_id")
        .filter(f"{IS_BILL_LINE} AND shift_date IS NOT NULL AND quantity IS NOT NULL")
        .filter("facility_id IS NOT NULL")
        .withColumn("week", F.floor(F.datediff("shift_date", F.lit(first_week)) / 7))
        .groupBy("facility_id", "week")
        .agg(F.expr("sum(quantity) AS hours"))
    )
    return forecast_weekly_hours(materialize(weekly_df), horizon).select(
        "facility_id",
        F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
        F.expr("CAST(actual_hours AS decimal(19,4)) AS actual_hours"),
        "forecast_hours",
    )


def forecast_weekly_hours(weekly_df: DataFrame, horizon: int) -> DataFrame:
    """Forecast ``hours`` per ``facility_id`` from week 0, training on negative ``week`` values.

    One least-squares model per forecast step is pooled across facilities, so even those with a
    short history benefit from typical patterns in how contracts continue and end.
    """
    feature_columns = [f"mean_{window}" for window in LOOKBACK_WEEKS]
    target_columns = [f"hours_{step}" for step in range(horizon)]
    train_df = _build_features_and_targets(
        weekly_df, range(-horizon - _NUM_BACKTESTS + 1, -horizon + 1), horizon
    )
    weights = _fit_least_squares(train_df, feature_columns, target_columns)
    if weights is None:
        weights = np.full((horizon, len(LOOKBACK_WEEKS)), 1 / len(LOOKBACK_WEEKS))

    def build_forecast_expr(step: int) -> str:
        return " + ".join(
            f"{feature} * {weight:.6f}D"
            for feature, weight in zip(feature_columns, weights[step])
        )

    stack_args = ", ".join(
        f"{w}, {target_columns[w]}, greatest({build_forecast_expr(w)}, 0D)"
        for w in range(horizon)
    )
    return _build_features_and_targets(weekly_df, [0], horizon).selectExpr(
        "facility_id",
        f"stack({horizon}, {stack_args}) AS (week, actual_hours, forecast_hours)",
    )


def _build_features_and_targets(
    weekly_df: DataFrame, origins: Iterable[int], horizon: int
) -> DataFrame:
    """Compute trailing means and target hours for each active facility and forecast origin."""

    def sum_hours(first_offset: int, last_offset: int) -> str:
        return f"coalesce(sum(IF(week - start BETWEEN {first_offset} AND {last_offset}, hours, NULL)), 0)"

    return (
        weekly_df.withColumn("start", F.explode(F.lit(list(origins))))
        .groupBy("facility_id", "start")
        .agg(
            F.expr(f"bool_or(start - week BETWEEN 1 AND {ACTIVE_WEEKS}) AS is_active"),
            *(
                F.expr(f"double({sum_hours(-window, -1)}) / {window} AS mean_{window}")
                for window in LOOKBACK_WEEKS
            ),
            *(
                F.expr(f"{sum_hours(step, step)} AS hours_{step}")
                for step in range(horizon)
            ),
        )
        .filter("is_active")
    )


def _fit_least_squares(
    df: DataFrame, features: list[str], targets: list[str]
) -> np.ndarray | None:
    """Return one row of ridge regression weights per target, or ``None`` if there is no data.

    Spark aggregates the normal equations, so only that small matrix is collected to the driver.
    """
    sum_exprs = (
        f"coalesce(sum({a} * double({b})), 0)"
        for a in features
        for b in (*features, *targets)
    )
    moments = np.array(df.selectExpr(*sum_exprs).first()).reshape(len(features), -1)
    gram, cross_products = np.split(moments, [len(features)], axis=1)
    if not gram.any():
        return None
    ridge = 1e-3 * np.trace(gram) / len(features) * np.eye(len(features))
    return np.linalg.solve(gram + ridge, cross_products).T
