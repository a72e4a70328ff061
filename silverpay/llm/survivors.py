"""Apply deduplication decisions to the full document rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.operators.joins import join_lookup_table, prefilter_by_keys
from silverpay.storage.scratch import materialize

# SQL hash expression that distinguishes different texts with the same or a null ``doc_id``.
TEXT_HASH = "xxhash64(coalesce(text, ''))"


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents retained after deduplication, preserving all columns.

    ``decisions`` has ``doc_id``, ``text_hash`` and ``kept`` for each row. At most one row is
    retained per id and text. Only decisions that remove a row are joined, which avoids shuffling
    the texts when there are few removals.
    """
    key_sql = "struct(bigint(doc_id) AS doc_id, {} AS text_hash) AS key"
    removals = materialize(
        decisions.groupBy("doc_id", "text_hash")
        .agg(F.bool_or("kept").alias("one_stays"), F.count("*").alias("copies"))
        .filter("copies > 1 OR NOT one_stays")
        .selectExpr(key_sql.format("text_hash"), "one_stays")
    )
    keyed = documents.selectExpr("struct(*) AS document", key_sql.format(TEXT_HASH))
    retained = (
        join_lookup_table(keyed, removals, "key")
        .filter("one_stays IS NULL")
        .select("document")
    )
    duplicate_keys = removals.filter("one_stays").select("key")
    if not duplicate_keys.isEmpty():
        retained = retained.union(
            _deduplicate_by_key(keyed, materialize(duplicate_keys))
        )
    return retained.select("document.*")


def _deduplicate_by_key(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per key in ``keys``. Each task shuffles at most one row per key."""
    row_number = F.expr(
        "row_number() OVER (PARTITION BY key ORDER BY to_json(document))"
    )
    deduped = (
        prefilter_by_keys(keyed, keys, ["key"])
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    # Use an inner join: Spark would push a semi join below the window and shuffle every duplicate.
    return deduped.join(keys, "key").select("document")
