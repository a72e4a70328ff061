"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Input partitions are assigned to the tree's ranks, and the digest space is range-partitioned into
buckets (lanes) of bounded size. Each rank holds one sorted run per bucket, with one entry per
distinct text. In every round the ranks send their runs to their parent, which merges them and
keeps the smallest id for each text. Buckets are merged independently, so the root is as parallel
as the leaves, and a text takes one entry per run however many duplicates it has. The
implementation is pure Spark SQL.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.llm.survivors import TEXT_HASH, apply_dedup_decisions
from silverpay.operators.joins import broadcast_if_small, lookup
from silverpay.storage.scratch import materialize

# SQL for the deduplication key. An independent hash and the byte length guard against collisions.
_DEDUP_KEY_EXPRS = {
    "digest": "unhex(sha2(coalesce(text, ''), 256))",
    "text_hash": TEXT_HASH,
    "text_bytes": "octet_length(coalesce(text, ''))",
}

# Maps ids so that the one to keep sorts first. Each mapping is its own inverse.
_ID_ORDER = {"smallest": "{}", "largest": "~{}"}

_MIN_BUCKETS = 1024


class DigestCollision(RuntimeError):
    """Raised when two different texts have the same digest, secondary hash and byte length."""


def find_exact_duplicates(
    documents_df: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 4,
    rounds: int = 2,
    lane_size: int = 8192,
    compare_texts: bool = True,
) -> DataFrame:
    """For each row, identify the row to keep among those with identical text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.
    Null text is treated as empty. Exactly one row per group is ``kept``, even if its id is
    duplicated; a row with a null id is kept only if all ids in its group are null. Other columns
    are ignored, and empty input gives empty output.

    The tree has ``fan_in ** rounds`` ranks; with a ``fan_in`` of 4, each round does two binomial
    steps in one four-way merge. A run holds at most about ``lane_size`` entries. ``compare_texts``
    adds a pass that compares the texts in each group byte by byte, and raises ``DigestCollision``
    rather than dropping a false duplicate.
    """
    digests_df = materialize(
        documents_df.selectExpr(
            "bigint(doc_id) AS doc_id",
            *(f"{expr} AS {name}" for name, expr in _DEDUP_KEY_EXPRS.items()),
            f"pmod(spark_partition_id(), {fan_in**rounds}) AS rank",
            "monotonically_increasing_id() AS row",
        )
    )
    runs_df = _build_sorted_runs(
        digests_df, keep, lanes=max(_MIN_BUCKETS, digests_df.count() // lane_size)
    )
    for level in range(1, rounds + 1):
        runs_df = _merge_runs(
            runs_df.withColumn("rank", F.expr(f"rank - rank % {fan_in**level}")), fan_in
        )
    groups_df = materialize(runs_df.select(F.inline("run")).filter("copies > 1"))
    if compare_texts:
        _check_digest_collisions(documents_df, groups_df)

    keyed_df = digests_df.select(
        "doc_id", "row", F.struct(*_DEDUP_KEY_EXPRS).alias("identity")
    )
    return lookup(keyed_df, groups_df, "identity", spread_by="row").selectExpr(
        "doc_id",
        f"IF(copies IS NULL, doc_id, {_ID_ORDER[keep].format('best.id')}) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "coalesce(best.row = row, true) AS kept",
        "lower(hex(identity.digest)) AS text_sha256",
        "identity.text_hash",
    )


def drop_exact_duplicates(
    documents_df: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Keep one row per distinct text, with all columns, as chosen by ``find_exact_duplicates``."""
    return apply_dedup_decisions(
        documents_df, find_exact_duplicates(documents_df, keep=keep)
    )


def _build_sorted_runs(digests_df: DataFrame, keep: str, lanes: int) -> DataFrame:
    """Build the leaf runs, pre-aggregating duplicates within each partition before the shuffle."""
    sort_key = f"struct(doc_id IS NULL AS unnamed, {_ID_ORDER[keep].format('doc_id')} AS id, row)"
    bucket = f"shiftright(bigint(conv(hex(substr(digest, 1, 4)), 16, 10)) * {lanes}, 32) AS lane"
    entry = F.struct(F.struct(*_DEDUP_KEY_EXPRS).alias("identity"), "best", "copies")
    return (
        digests_df.groupBy("rank", *_DEDUP_KEY_EXPRS)
        .agg(F.expr(f"min({sort_key}) AS best"), F.count("*").alias("copies"))
        .groupBy(F.expr(bucket), "rank")
        .agg(F.sort_array(F.collect_list(entry)).alias("run"))
    )


def _merge_runs(runs_df: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs of each bucket and rank, summing each text's counts into its first entry.

    Spark's array sort is a merge sort that detects the concatenated sorted runs. After sorting, a
    text's entries (at most one per run) are adjacent, with the smallest id first.
    """
    extra_copies_expr = " + ".join(
        f"IF(get(merged, at + {offset}).identity = entry.identity, merged[at + {offset}].copies, 0)"
        for offset in range(1, fan_in)
    )
    dedup_expr = f"""transform(merged, (entry, at) -> IF(
        get(merged, at - 1).identity = entry.identity,
        NULL,
        named_struct(
            'identity', entry.identity,
            'best', entry.best,
            'copies', entry.copies + {extra_copies_expr}
        )))"""
    return (
        runs_df.groupBy("lane", "rank")
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("merged"))
        .selectExpr("lane", "rank", f"array_compact({dedup_expr}) AS run")
    )


def _check_digest_collisions(documents_df: DataFrame, groups_df: DataFrame) -> None:
    """Raise if a group has more than one distinct text. A semi join filters out unique texts."""
    hashes_df = broadcast_if_small(groups_df.select("identity.text_hash"))
    texts_df = documents_df.selectExpr("coalesce(text, '') AS text")
    candidates_df = texts_df.join(
        hashes_df, F.expr(f"{_DEDUP_KEY_EXPRS['text_hash']} = text_hash"), "left_semi"
    )
    counts_df = (
        candidates_df.distinct()
        .groupBy(*map(F.expr, _DEDUP_KEY_EXPRS.values()))
        .count()
    )
    if num_collisions := counts_df.filter("count > 1").count():
        raise DigestCollision(f"{num_collisions} digests stand for more than one text")
