"""Filtering, deduplication and hash keys for the comment dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverpay.functions.text import content_hash, has_text
from silverpay.model.tables import COMMENT_LENGTH
from silverpay.sources.bronze import Bronze
from silverpay.sources.schemas import FACT_SOURCES, id_column


def comment_rows(bronze: Bronze) -> DataFrame:
    """Union the comments from both fact sources, with their source, record id and landing time."""
    lines, payments = (
        bronze.table(source).selectExpr(
            f"'{source}' AS source",
            f"{id_column(source)} AS source_id",
            "landed_at",
            "comments",
        )
        for source in FACT_SOURCES
    )
    return lines.unionByName(payments)


def is_storable_comment() -> Column:
    """Check that ``comments`` is non-blank and within the maximum stored length."""
    return has_text("comments") & F.expr(f"length(comments) <= {COMMENT_LENGTH}")


def distinct_comments(df: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Deduplicate non-blank comments by exact byte comparison and add ``comment_hash``.

    Map-side deduplication means a common phrase is shuffled once per task, and it is hashed only
    once overall.
    """
    comments = df.filter(has_text("comments")).select("comments").distinct()
    return comments.withColumn("comment_hash", content_hash("comments", encoding))


def comment_key(encoding: str = "UTF-8") -> Column:
    """Return the dictionary hash key for a row's comment, or null if it cannot be stored."""
    return F.when(is_storable_comment(), content_hash("comments", encoding))
