"""Approximate headcounts and rate quantiles, computed with bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import live_with_timecard
from silverpay.functions.dates import month_start
from silverpay.functions.sketches import distinct_sketch
from silverpay.model.codes import IS_PAY_LINE, IS_PAY_OR_BILL_LINE
from silverpay.operators.joins import join_lookup_table
from silverpay.sources.bronze import Bronze
from silverpay.storage.scratch import materialize

RATE_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def approx_working_clinicians(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Estimate distinct paid clinicians by region and month, with subtotals and a grand total."""
    bronze = Bronze(spark, bronze_path)
    grain = "element_at(array('region_month', 'region', 'month', 'all'), int(grouping_id()) + 1)"
    return (
        live_with_timecard(bronze, "payroll_details", "clinician_id", "region_code")
        .filter(IS_PAY_LINE)
        .filter(
            "shift_date IS NOT NULL AND clinician_id IS NOT NULL AND region_code IS NOT NULL"
        )
        .groupBy("region_code", month_start("shift_date").alias("shift_month"))
        .agg(
            F.expr("count(*) AS line_count"),
            distinct_sketch("clinician_id").alias("sketch"),
        )
        .cube("region_code", "shift_month")
        .agg(
            F.expr(f"{grain} AS grain"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS clinicians"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def approx_rate_quantiles(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Estimate pay and bill rate quantiles per line item type.

    The sketch uses doubles, so distinct very large rates can map to the same value. A second pass
    counts the lines at each rate matching an estimate, and those between estimates, then picks the
    rate with the nearest rank. Every quantile is therefore an exact rate that occurs in its group.
    """
    group_cols = ["record_type", "line_item_type_id"]
    quantiles = ", ".join(map(str, RATE_QUANTILES.values()))
    lines = materialize(
        Bronze(spark, bronze_path)
        .live("payroll_details")
        .filter(
            f"{IS_PAY_OR_BILL_LINE} AND line_item_type_id IS NOT NULL AND rate IS NOT NULL"
        )
        .select(*group_cols, "rate")
    )
    sketch = F.expr(
        f"percentile_approx(double(rate), array({quantiles}), {_PERCENTILE_ACCURACY})"
    )
    estimates = materialize(lines.groupBy(*group_cols).agg(sketch.alias("estimates")))
    bucket = " + ".join(
        f"int(double(rate) > estimates[{i}])" for i in range(len(RATE_QUANTILES))
    )
    candidate = "IF(array_contains(estimates, double(rate)), rate, NULL)"
    group_window = f"PARTITION BY {', '.join(group_cols)}"

    def select_nearest_rate(quantile: float) -> Column:
        target_rank = f"{quantile} * line_count"
        rank_error = (
            f"greatest(0, {target_rank} - through, through - count - {target_rank})"
        )
        return F.expr(f"min(struct({rank_error}, candidate)).candidate")

    return (
        join_lookup_table(lines, estimates, group_cols)
        .groupBy(
            *group_cols,
            F.expr(f"{bucket} AS passed"),
            F.expr(f"{candidate} AS candidate"),
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({group_window}) AS line_count",
            f"sum(count) OVER ({group_window} ORDER BY passed, candidate NULLS FIRST) AS through",
        )
        .filter("candidate IS NOT NULL")
        .groupBy(*group_cols, "line_count")
        .agg(
            *(select_nearest_rate(q).alias(name) for name, q in RATE_QUANTILES.items())
        )
    )
