"""Predict the probability that a billable payment is put on hold."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.entries import live_with_timecard
from silverpay.functions.literals import timestamp_ntz_literal
from silverpay.operators.joins import join_lookup_table, lookup
from silverpay.sources.bronze import Bronze
from silverpay.storage.scratch import materialize

# Features available when a payment is entered. Null features do not contribute to the score.
_DAYS_LATE = "datediff(CAST(created_at AS date), shift_date)"
FEATURES = {
    "pay_category": "pay_category",
    "bill_category": "bill_category",
    "contract_subtype": "contract_subtype",
    "log_amount": "ln(1 + abs(double(bill_amount)))",
    "log_days_late": f"ln(1 + least(greatest({_DAYS_LATE}, 0), 180))",
    "weeks_late": f"string(least(greatest({_DAYS_LATE}, 0) DIV 7, 6))",
}

_NUM_HASH_FEATURES = 2048
_L2_REG_PARAM = 0.01
_MAX_ITERATIONS = 15

# Prior precision (inverse variance) of the facility offsets, on the log-odds scale.
_FACILITY_PRECISION = 4.0


def bill_hold_model(
    spark: SparkSession,
    bronze_path: str,
    train_before: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Train a hold model on billable payments created before ``train_before``; score the rest."""
    bronze = Bronze(spark, bronze_path)
    billable_df = live_with_timecard(bronze, "other_payments", "facility_id").filter(
        "bill_amount IS NOT NULL AND created_at IS NOT NULL"
    )
    payments_df = materialize(
        join_lookup_table(
            billable_df, bronze.table("payment_types"), "payment_type_id"
        ).selectExpr(
            "other_payment_id",
            "bill_hold",
            "created_at",
            "facility_id",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )
    is_before_cutoff = F.col("created_at") < timestamp_ntz_literal(train_before)
    train_df = payments_df.filter(is_before_cutoff).filter("bill_hold IS NOT NULL")
    scored_df = score_holds(train_df, payments_df.filter(~is_before_cutoff))
    return scored_df.select("other_payment_id", "bill_hold", "hold_probability")


def score_holds(train_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add ``hold_probability`` using logistic regression plus a per-facility offset.

    Facility cardinality grows with the data, so facilities are not model features. Each offset is
    a single Newton step on the facility's training rows, shrunk towards 0 and kept in a DataFrame.
    """
    hold_count, total_count = train_df.selectExpr(
        "count_if(bill_hold)", "count(*)"
    ).first()
    if hold_count in (0, total_count):
        return payments_df.withColumn(
            "hold_probability", F.lit((hold_count + 1) / (total_count + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    labelled_df = hasher.transform(train_df).withColumn(
        "label", F.expr("double(bill_hold)")
    )
    model = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=_MAX_ITERATIONS).fit(
        labelled_df
    )

    hessian_expr = f"sum(chance * (1 - chance)) + {_FACILITY_PRECISION}"
    offsets_df = (
        model.transform(labelled_df)
        .withColumn("chance", vector_to_array("probability")[1])
        .filter("facility_id IS NOT NULL")
        .groupBy("facility_id")
        .agg(F.expr(f"sum(label - chance) / ({hessian_expr}) AS facility_offset"))
    )
    scored_df = model.transform(hasher.transform(payments_df)).select(
        *payments_df.columns, vector_to_array("rawPrediction")[1].alias("log_odds")
    )
    probability_expr = "1 / (1 + exp(-log_odds - coalesce(facility_offset, 0)))"
    return lookup(
        scored_df, offsets_df, "facility_id", spread_by="other_payment_id"
    ).selectExpr(
        *payments_df.columns, f"round({probability_expr}, 6) AS hold_probability"
    )
