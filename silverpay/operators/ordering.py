"""Row numbers and running aggregates that avoid sending a whole table or key to a single task.

Each operator splits the ordered rows into blocks, computes within each block, and then combines
the result with small partial aggregates from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverpay.storage.scratch import checkpoint_rows

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

# A band (range bucket) spans 2 ** BAND_BITS consecutive values of a counter, such as a row version.
BAND_BITS = 16

# SQL that combines each aggregate's within-block value with its value over the preceding blocks.
_COMBINE_EXPRS = {
    "max": "greatest(_inside, _carried)",
    "sum": "coalesce(_inside + _carried, _inside, _carried)",
}


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows from ``after + 1``, and return them with the last number assigned.

    The ``order`` columns must be unique together. Numbering is independent of input partitioning
    and key distribution. Only one row count per block is collected to the driver.
    """
    row_offset = f"monotonically_increasing_id() & {(1 << _ROW_OFFSET_BITS) - 1}"
    blocks_df = _range_partition_and_sort(rows, order, f"{row_offset} AS _place")
    sizes = dict(blocks_df.groupBy("_block").count().collect())
    last_block = max(sizes, default=0)
    starts = accumulate(
        (sizes.get(block, 0) for block in range(last_block)), initial=after + 1
    )
    row_num = F.expr(
        f"array({', '.join(f'{start}L' for start in starts)})[_block] + _place"
    )
    return blocks_df.withColumn(name, row_num).drop("_block", "_place"), after + sum(
        sizes.values()
    )


def add_running_aggregate(
    rows: DataFrame,
    aggregate: str,
    value: Column,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the ``max`` or ``sum`` of ``value`` over preceding rows of the same key, or null if none.

    If ``value`` is a struct that starts with the ordering columns, ``max`` returns the previous
    row.
    """
    rows = rows.withColumn("_value", value)
    blocks_df = _range_partition_and_sort(rows, [*keys, *order]).withColumn(
        "_key", F.struct(*keys)
    )
    # Only a block's first key can continue from an earlier block, so at most one row per block.
    carryover_df = (
        blocks_df.groupBy("_key", "_block")
        .agg(F.expr(f"{aggregate}(_value) AS _value"))
        .select(
            "_key",
            "_block",
            _aggregate_preceding_rows(aggregate, ["_key"], ["_block"]).alias(
                "_carried"
            ),
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        blocks_df.withColumn(
            "_inside", _aggregate_preceding_rows(aggregate, [*keys, "_block"], order)
        )
        .join(F.broadcast(carryover_df), ["_key", "_block"], "left")
        .withColumn(name, F.expr(_COMBINE_EXPRS[aggregate]))
        .drop("_key", "_block", "_value", "_inside", "_carried")
    )


def range_bucket(counter: str) -> Column:
    """Return the range bucket index of an integer column."""
    return F.shiftright(counter, BAND_BITS)


def running_by_counter(
    rows: DataFrame,
    aggregate: str,
    value: Column,
    name: str,
    *,
    key: str,
    counter: str,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Like ``add_running_aggregate``, for non-null keys with an integer ``counter`` unique per key.

    Blocks are range buckets of the counter, which bounds their size without a sort or checkpoint.

    ``usage`` is an optional, cheap-to-read DataFrame containing all keys and counters. If given,
    only keys spanning multiple buckets shuffle partial aggregates, which helps with wide values.
    """
    block_cols = [key, "_block"]
    bucketed_df = rows.withColumn("_block", range_bucket(counter))
    blocks_df = bucketed_df.repartition(*block_cols).withColumn("_value", value)
    if usage is None:
        partials_df = blocks_df.groupBy(*block_cols).agg(
            F.expr(f"{aggregate}(_value) AS _value")
        )
    else:
        buckets_df = usage.select(key, range_bucket(counter).alias("_block")).distinct()
        spans_df = buckets_df.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {key}) > 1 AS _spread"
        )
        # Derive the key from the aggregate so that Spark cannot push a filter on it below the block
        # shuffle, and can reuse that shuffle for both the partial aggregates and the rows.
        partials_df = (
            blocks_df.join(spans_df.filter("_spread"), block_cols, "left")
            .groupBy(*block_cols)
            .agg(
                F.expr(f"{aggregate}(IF(_spread, _value, NULL)) AS _value"),
                F.expr(f"max(IF(_spread, {key}, NULL)) AS _key"),
            )
            .filter("_key IS NOT NULL")
            .selectExpr(f"_key AS {key}", "_block", "_value")
        )
    preceding_agg = _aggregate_preceding_rows(aggregate, [key], ["_block"]).alias(
        "_carried"
    )
    carryover_df = partials_df.select(*block_cols, preceding_agg).filter(
        "_carried IS NOT NULL"
    )
    return (
        blocks_df.withColumn(
            "_inside", _aggregate_preceding_rows(aggregate, block_cols, [counter])
        )
        .join(carryover_df, block_cols, "left")
        .withColumn(name, F.expr(_COMBINE_EXPRS[aggregate]))
        .drop("_block", "_value", "_inside", "_carried")
    )


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[str], *exprs: str
) -> DataFrame:
    """Range partition and sort rows, adding the partition id as ``_block``.

    Spark resamples the range boundaries on every action, so the result is checkpointed.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint_rows(
        sorted_df.selectExpr("*", "spark_partition_id() AS _block", *exprs)
    )


def _aggregate_preceding_rows(
    aggregate: str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    return F.expr(
        f"{aggregate}(_value) OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
