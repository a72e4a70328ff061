"""Predict a payment's pay category from its comment text."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.functions.literals import timestamp_ntz_literal
from silverpay.functions.text import fold_case, has_text
from silverpay.operators.joins import join_lookup_table
from silverpay.sources.bronze import Bronze
from silverpay.storage.scratch import materialize

# Feature hashing keeps the model size fixed as the vocabulary grows.
_NUM_HASH_FEATURES = 1 << 15

# Keep this small: most hash buckets are empty, so smoothing would dominate rare categories.
_SMOOTHING = 0.01


def payment_category_model(
    spark: SparkSession,
    bronze_path: str,
    train_before: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Train on categorized payments created before ``train_before`` and classify the rest."""
    bronze = Bronze(spark, bronze_path)
    commented_df = bronze.live("other_payments").filter(has_text("comments"))
    is_training_row = (
        F.col("created_at") < timestamp_ntz_literal(train_before)
    ) & F.col("pay_category").isNotNull()
    payments_df = materialize(
        join_lookup_table(
            commented_df, bronze.table("payment_types"), "payment_type_id"
        ).select(
            "other_payment_id",
            "comments",
            F.col("pay_category").alias("known_category"),
            is_training_row.alias("teaches"),
        )
    )
    scored_df = suggest_categories(
        payments_df.filter("teaches"), payments_df.filter("teaches IS NOT TRUE")
    )
    return scored_df.select("other_payment_id", "known_category", "suggested_category")


def suggest_categories(train_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add ``suggested_category`` using naive Bayes on the words in ``comments``.

    Categories are collected to the driver; their count is bounded by the number of payment types.
    """
    categories = sorted(
        name for (name,) in train_df.select("known_category").distinct().collect()
    )
    if len(categories) < 2:
        default_category = F.lit(categories[0] if categories else None).cast("string")
        return payments_df.withColumn("suggested_category", default_category)

    category_array = F.lit(categories)
    label = F.array_position(category_array, F.col("known_category")) - 1
    model = NaiveBayes(smoothing=_SMOOTHING).fit(
        _word_counts(train_df).withColumn("label", label)
    )
    suggested_category = F.get(category_array, F.col("prediction").cast("int")).alias(
        "suggested_category"
    )
    return model.transform(_word_counts(payments_df)).select(
        *payments_df.columns, suggested_category
    )


def _word_counts(payments_df: DataFrame) -> DataFrame:
    """Hash letter-only tokens into binary features; digits are case numbers and not predictive."""
    words = F.regexp_extract_all(fold_case("comments"), F.lit(r"\p{L}+"), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.setBinary(True).transform(payments_df.withColumn("words", words))
