"""Skew-resistant lookup joins that never send all rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverpay.storage.folders import input_bytes
from silverpay.storage.scratch import cached

# Maximum size of a broadcast lookup table, as estimated by Spark.
LOOKUP_BROADCAST_MAX_BYTES = 8 << 20

# A slice (salt bucket) holds ROWS_PER_SLICE rows, or 1 / SLICES_PER_TABLE of all rows if larger.
# Fewer than SLICES_PER_TABLE keys can exceed that size, which bounds the broadcast of skewed keys.
ROWS_PER_SLICE = 10_000
SLICES_PER_TABLE = 100_000

# The Bloom filter is a table of 64-bit words, sized to the batch and capped to limit the broadcast.
# Four keys per word gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
_FEWEST_WORDS, _MOST_WORDS = 1 << 15, 1 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Whether these rows are within the session's own ``autoBroadcastJoinThreshold``."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= max(conf.autoBroadcastJoinThreshold(), 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table. Larger tables are left to be shuffled."""
    return (
        F.broadcast(df) if estimate_size_bytes(df) <= LOOKUP_BROADCAST_MAX_BYTES else df
    )


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Left join to a lookup table, using a broadcast if it is small and a shuffle otherwise."""
    return rows.join(broadcast_if_small(lookup_df), on, "left")


def prefilter_by_keys(
    table: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to a superset of the keys in ``probes``, without shuffling it.

    Spark cannot broadcast the left side of a left or anti join, so joining a batch to a table
    would shuffle the whole table. With this prefilter the table is only scanned, and files
    clustered by id skip row groups outside the probe range. If there are too many probe keys to
    broadcast, a Bloom filter is used instead.
    """
    if is_auto_broadcastable(table):
        return table
    keys_df = probes.select(*keys)
    size, has_few_keys = _MOST_WORDS, True
    for key in (name for name, dtype in keys_df.dtypes if dtype == "bigint"):
        min_key, max_key, count = keys_df.agg(
            F.min(key), F.max(key), F.count(key)
        ).first()
        table = table.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
        size = min(size, max(count // _KEYS_PER_WORD, _FEWEST_WORDS))
        has_few_keys = size == _FEWEST_WORDS
    if has_few_keys and is_auto_broadcastable(keys_df):
        return table.join(F.broadcast(keys_df), list(keys), "left_semi")

    word_idx, bloom_df, may_match = _build_bloom_filter(table, keys_df, size)
    return (
        table.select("*", word_idx)
        .join(bloom_df, "_word")
        .filter(may_match)
        .drop("_word", "_bits")
    )


def split_by_bloom_filter(
    table: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows that may match a probe key and the rest."""
    size = min(max(probes.count() // _KEYS_PER_WORD, 1), _MOST_WORDS)
    word_idx, bloom_df, may_match = _build_bloom_filter(
        table, probes.select(*keys), size
    )
    df = table.select("*", word_idx).join(bloom_df, "_word", "left")
    candidates_df = df.filter(may_match)
    unmatched_df = df.filter(f"({may_match}) IS NOT TRUE")
    return candidates_df.drop("_word", "_bits"), unmatched_df.drop("_word", "_bits")


def _build_bloom_filter(
    table: DataFrame, keys_df: DataFrame, size: int
) -> tuple[Column, DataFrame, str]:
    """Return the ``_word`` index column, the broadcast Bloom filter and its SQL membership test."""
    dtypes, keys = dict(table.dtypes), keys_df.columns
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    word_idx = F.expr(f"shiftrightunsigned({key_hash}, 18) % {size}").alias("_word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(word_idx).agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    return word_idx, bloom_df, f"({mask}) & ~_bits = 0"


@contextmanager
def sized(rows: DataFrame, against: DataFrame) -> Iterator[DataFrame]:
    """Cache and count ``rows`` within the context if ``against`` is too large to broadcast.

    Counting gives Spark accurate size statistics after selective filters and joins, which lets
    ``prefilter_by_keys`` avoid shuffling the large table.
    """
    if is_auto_broadcastable(against):
        yield rows
        return
    with cached(rows):
        rows.count()
        yield rows


def find_skewed_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in ``_slices``."""
    size = rows.selectExpr(
        f"greatest({ROWS_PER_SLICE}, count(*) / {SLICES_PER_TABLE})"
    ).scalar()
    counts_df = rows.filter(f"{key} IS NOT NULL").groupBy(key).count()
    return counts_df.select(key, F.ceil(F.col("count") / size).alias("_slices")).filter(
        "_slices > 1"
    )


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: str,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Left join to a potentially large dimension with one row per key, salting skewed keys.

    Spark broadcasts a small dimension. Otherwise, rows with a skewed key are salted with a hash of
    ``spread_by``, and only those keys' dimension rows are replicated, once per salt bucket. Null
    keys never match and are salted too. AQE skew handling is no substitute: it skips joins that
    reuse an earlier shuffle, such as a join to the latest versions of a table.

    Skew is measured on ``rows``, or on ``usage`` if a similar key distribution is cheaper to read.
    This affects partition balance, never the result. If that input is small relative to the
    dimension, the dimension is prefiltered before the shuffle.
    """
    if is_auto_broadcastable(dimension):
        return rows.join(dimension, key, "left")

    usage = (rows if usage is None else usage).select(key)
    skew_key = F.col(key)
    if usage.dtypes[0][1] == "binary":
        # Digests do not compress, so count by a short hash. Colliding keys share a bucket count.
        skew_key = F.when(skew_key.isNotNull(), F.hash(key))
    skewed_keys_df = F.broadcast(
        find_skewed_keys(usage.select(skew_key.alias("_crowd")), "_crowd")
    )
    join_cond = skew_key == F.col("_crowd")
    num_buckets = f"coalesce(_slices, IF({key} IS NULL, {SLICES_PER_TABLE}, 1))"
    salted_df = rows.join(skewed_keys_df, join_cond, "left").withColumn(
        "_slice", F.expr(f"pmod(xxhash64({spread_by}), {num_buckets})")
    )
    if input_bytes(usage) < input_bytes(dimension) / 2:
        dimension = prefilter_by_keys(dimension, rows, [key])
    replicated_df = dimension.join(skewed_keys_df, join_cond, "left").withColumn(
        "_slice", F.expr("explode(sequence(0L, coalesce(_slices, 1) - 1))")
    )
    salted_df, replicated_df = (
        df.drop("_crowd", "_slices") for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [key, "_slice"], "left").drop("_slice")


def prune_dimension(dimension: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prefilter a dimension for ``lookup`` if a large input references under half of its keys.

    ``lookup`` decides by file size alone, which does not reveal low key cardinality.
    """
    if (
        is_auto_broadcastable(dimension)
        or input_bytes(rows) < input_bytes(dimension) / 2
    ):
        return dimension
    probe_df = rows.filter(f"{key} IS NOT NULL")
    num_keys = probe_df.agg(F.approx_count_distinct(key)).first()[0]
    return (
        prefilter_by_keys(dimension, probe_df, [key])
        if num_keys < dimension.count() / 2
        else dimension
    )


def sparse_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    row_id: str,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` on already shuffled rows whose join key is mostly null.

    Only rows with a non-null key are joined. Both branches read the same columns, so Spark reuses
    the upstream shuffle instead of rescanning the source.
    """
    if is_auto_broadcastable(dimension):
        return rows.join(dimension, key, "left")
    joined_df = lookup(
        rows.filter(f"{key} IS NOT NULL"), dimension, key, spread_by=row_id, usage=usage
    )
    return joined_df.unionByName(
        rows.filter(f"{key} IS NULL"), allowMissingColumns=True
    )
