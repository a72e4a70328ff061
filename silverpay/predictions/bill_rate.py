"""Predict the expected bill rate for each line item."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import live_with_timecard
from silverpay.model.codes import IS_BILL_LINE
from silverpay.operators.joins import lookup
from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.storage.scratch import materialize

# Facility attributes whose additive effects form the prior for a facility's premium.
MARKET_LEVELS = ("facility_kind", "region_code")

# Levels from coarsest to finest, each with the weight (pseudo-count) given to the parent estimate.
PRICING_LEVELS = {"facility_id": 1.0, "unit_id": 2.0, "contract_id": 0.25}

# Cap on a group's absolute deviation from its line type's baseline rate, on the log scale.
_MAX_PREMIUM = 1.5


def bill_rate_model(
    spark: SparkSession, bronze_path: str, train_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on shifts before ``train_before`` and predict bill rates for the remaining lines."""
    timecard_columns = ("facility_id", "contract_id", *MARKET_LEVELS)
    lines_df = materialize(
        live_with_timecard(
            Bronze(spark, bronze_path), "payroll_details", *timecard_columns
        )
        .filter(f"{IS_BILL_LINE} AND shift_date IS NOT NULL AND rate > 0")
        .select(
            "payroll_detail_id",
            "rate",
            "shift_date",
            "line_item_type_id",
            "unit_id",
            *timecard_columns,
        )
    )
    is_before_cutoff = F.col("shift_date") < F.lit(train_before)
    scored_df = predict_rates(
        lines_df.filter(is_before_cutoff), lines_df.filter(~is_before_cutoff)
    )
    return scored_df.select("payroll_detail_id", "rate", "expected_rate")


def predict_rates(train_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add ``expected_rate``: the line type's baseline rate times a hierarchical premium.

    The premium starts from the facility kind and region, then shifts towards the facility, unit
    and contract rates, weighted by their observation counts. Medians limit the effect of mistyped
    rates. Contract cardinality grows with the data, so all estimates stay in DataFrames.
    """
    levels = [*MARKET_LEVELS, *PRICING_LEVELS]
    group_rates_df = materialize(
        train_df.groupBy("line_item_type_id", *levels).agg(
            _median("ln(rate)").alias("log_rate")
        )
    )
    baseline_df = materialize(
        group_rates_df.groupBy("line_item_type_id").agg(
            _median("log_rate").alias("usual")
        )
    )
    clipped_premium_expr = (
        f"greatest(-{_MAX_PREMIUM}, least({_MAX_PREMIUM}, log_rate - usual))"
    )
    rates_with_baseline_df = lookup(
        group_rates_df,
        baseline_df,
        "line_item_type_id",
        spread_by="contract_id, unit_id",
    )

    def aggregate_premiums(level: str) -> DataFrame:
        """Aggregate a level's premiums, materialized so Spark knows if it can broadcast them."""
        by_level = rates_with_baseline_df.filter("usual IS NOT NULL").groupBy(level)
        return materialize(
            by_level.agg(
                F.expr(f"sum({clipped_premium_expr}) AS sum"), F.expr("count(*) AS n")
            )
        )

    level_stats_dfs = run_concurrently(
        lines_df.sparkSession, *(partial(aggregate_premiums, level) for level in levels)
    )
    join_estimates = partial(lookup, spread_by="payroll_detail_id", usage=lines_df)
    scored_df = join_estimates(lines_df, baseline_df, "line_item_type_id").withColumn(
        "premium", F.lit(0.0)
    )
    for level, stats_df in zip(levels, level_stats_dfs):
        prior_weight = PRICING_LEVELS.get(level)
        update_expr = (
            f"(sum + {prior_weight} * premium) / (n + {prior_weight})"
            if prior_weight
            else "premium + sum / (n + 1)"
        )
        premium = F.expr(f"coalesce({update_expr}, premium)")
        scored_df = (
            join_estimates(scored_df, stats_df, level)
            .withColumn("premium", premium)
            .drop("sum", "n")
        )

    base_log_rate = F.coalesce(
        "usual", group_rates_df.agg(_median("log_rate")).scalar(), F.lit(0.0)
    )
    expected_rate = F.exp(F.round(base_log_rate + F.col("premium"), 6))
    return scored_df.select(*lines_df.columns, expected_rate.alias("expected_rate"))


def _median(expr: str) -> Column:
    return F.expr(f"percentile_approx({expr}, 0.5)")
