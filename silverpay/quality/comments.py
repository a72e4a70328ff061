"""Report on comment dictionary usage, growth and compatibility with other databases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.conform.comments import (
    comment_rows,
    distinct_comments,
    is_storable_comment,
)
from silverpay.functions.dates import month_start
from silverpay.functions.sketches import distinct_sketch
from silverpay.functions.text import content_hash, fold_case, to_hex
from silverpay.operators.versions import get_latest_versions
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import FACT_SOURCES, id_column


def comment_hash_crosswalk(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Map each comment's hash to its equivalent in a database that stores text as UTF-16LE."""
    comments_df = distinct_comments(_dictionary_rows(Bronze(spark, bronze_path)))
    return comments_df.select(
        to_hex("comment_hash").alias("comment_hash"),
        to_hex(content_hash("comments", "UTF-16LE")).alias("wide_hash"),
        F.expr("length(comments) AS code_points"),
        F.expr("int(octet_length(encode(comments, 'UTF-16LE')) DIV 2) AS wide_units"),
        F.expr("octet_length(comments) = length(comments) AS is_ascii"),
    )


def comment_usage(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Count the current records that use each dictionary comment, and flag unused comments."""
    bronze = Bronze(spark, bronze_path)

    def get_current_usage(source: str) -> DataFrame:
        # Null out text the dictionary cannot store, so it is not shuffled during deduplication.
        storable_text = F.when(is_storable_comment(), F.col("comments"))
        source_df = bronze.table(source).withColumn("comments", storable_text)
        usage_df = get_latest_versions(source_df, id_column(source)).filter(
            "comments IS NOT NULL"
        )
        return usage_df.selectExpr("comments", "landed_at", f"'{source}' AS used_by")

    occurrences_df = _dictionary_rows(bronze).selectExpr(
        "comments", "landed_at", "NULL AS used_by"
    )
    return (
        reduce(DataFrame.union, map(get_current_usage, FACT_SOURCES), occurrences_df)
        .groupBy("comments")
        .agg(
            F.expr("min(landed_at) AS first_landed_at"),
            F.expr("count_if(used_by = 'payroll_details') AS payroll_records"),
            F.expr("count_if(used_by = 'other_payments') AS payment_records"),
            F.expr("count(used_by) = 0 AS is_unused"),
        )
        .select(to_hex(content_hash("comments")).alias("comment_hash"), "*")
    )


def comment_collation_variants(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Find comments that differ only in ASCII letter case or trailing spaces.

    The dictionary stores them separately, but a database with a case-insensitive collation would
    treat them as equal. ``usual_text`` is the variant used by the most records across all versions.
    """
    variants_df = (
        _dictionary_rows(Bronze(spark, bronze_path))
        .groupBy("comments")
        .agg(F.expr("count(DISTINCT source, source_id) AS uses"))
    )
    return (
        variants_df.groupBy(fold_case("rtrim(comments)").alias("folded"))
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("sum(uses) AS uses"),
            F.expr("min(struct(-uses, comments)).comments AS usual_text"),
        )
        .filter("variants > 1")
    )


def approx_dictionary_growth(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Estimate the dictionary's size by month, using HLL sketches to avoid shuffling the text."""
    monthly_df = (
        _dictionary_rows(Bronze(spark, bronze_path))
        .groupBy(month_start("landed_at").alias("landing_month"))
        .agg(
            F.expr("count(*) AS comment_rows"),
            distinct_sketch("comments").alias("texts"),
        )
    )
    # The unpartitioned window is safe because there is only one row per month.
    cumulative_sketch_expr = (
        "hll_union_agg(texts) OVER (ORDER BY landing_month ROWS UNBOUNDED PRECEDING)"
    )
    return monthly_df.selectExpr(
        "landing_month",
        "comment_rows",
        "hll_sketch_estimate(texts) AS distinct_in_month",
        f"hll_sketch_estimate({cumulative_sketch_expr}) AS distinct_so_far",
    )


def _dictionary_rows(bronze: Bronze) -> DataFrame:
    return comment_rows(bronze).filter(is_storable_comment())
