"""Hamming distance self-join of 64-bit fingerprints, using a hierarchical Gray code index.

When sorted by Gray code rank, neighbouring fingerprints share most of their leading bits. Each
index node stores the bits common to all fingerprints in its subtree: a ``mask`` of positions and
the ``pattern`` of their values. The masked bits on which two nodes disagree give a lower bound on
the distance between their descendants, so a node pair is pruned once that bound exceeds the limit.

By the pigeonhole principle, one 32-bit half of a matching pair contains at most half of the
differing bits. The index is therefore built twice, once with each half leading, and the leading
half is limited to half the maximum distance. Each page is then compared with about log(n) others,
whereas a single sort order would need log(n) raised to the power of the distance.

Levels above the pages are DataFrames, traversed with joins. Levels within a pair of pages are
traversed locally by the task that processes the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.llm import tasks
from silverpay.llm.components import EDGE_SCHEMA, UnionFind
from silverpay.operators.ordering import add_row_numbers
from silverpay.storage.scratch import materialize

_FAN_OUT = 16

# Shifts for the prefix XOR that converts a Gray code to its rank.
_RANK_SHIFTS = (1, 2, 4, 8, 16, 32)

# Maximum number of node pairs that a task compares in one vectorised step.
_PAIRS_PER_STEP = 1 << 16


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, *, page_size: int = 32_768
) -> DataFrame:
    """Return edges whose connected components are exactly the near-duplicate clusters of ids.

    Takes distinct ``fingerprint`` values with their ``id``, and returns ``node`` and a smaller
    ``root``. A task loads two pages of ``page_size`` fingerprints and reduces the pairs within
    ``max_distance`` to a spanning forest, so even the densest cluster yields fewer edges than the
    pages have rows.
    """
    pages, page_count = _build_pages(fingerprints, page_size)
    pairs = _candidate_page_pairs(pages, page_count, max_distance)
    for side in "ab":
        page_columns = f"node AS {side}", f"codes AS {side}_codes", f"ids AS {side}_ids"
        pairs = pairs.join(pages.selectExpr("half", *page_columns), ["half", side])
    partition_count = max(
        pairs.sparkSession.sparkContext.defaultParallelism, 2 * page_count
    )
    partitioned = pairs.repartitionById(partition_count, F.hash("half", "a", "b"))
    return tasks.map_batches(
        partitioned, partial(_find_page_pair_edges, max_distance), EDGE_SCHEMA
    )


def _build_pages(fingerprints: DataFrame, page_size: int) -> tuple[DataFrame, int]:
    """Split both Gray code orders into fixed-size pages; return them and the count per order."""
    swapped = "shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)"
    both_orders = f"posexplode(array(fingerprint, {swapped})) AS (half, code)"
    ranked = fingerprints.selectExpr("id", both_orders).withColumn(
        "rank", F.col("code")
    )
    for shift in _RANK_SHIFTS:
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    unsigned_order = ranked.withColumn("rank", F.expr("rank ^ shiftleft(1L, 63)"))
    numbered, row_count = add_row_numbers(unsigned_order, ["half", "rank"], "place")

    entries = F.sort_array(F.collect_list(F.struct("place", "code", "id"))).alias(
        "entries"
    )
    pages = (
        numbered.selectExpr("*", "-1L AS mask", "code AS pattern")
        .groupBy(
            "half",
            F.expr(f"(place - 1 - half * {row_count // 2}L) DIV {page_size} AS node"),
        )
        .agg(*_common_bit_aggregates(), entries)
        .selectExpr("* EXCEPT (entries)", "entries.code AS codes", "entries.id AS ids")
    )
    return materialize(pages), tasks.group_count(row_count // 2, page_size)


def _common_bit_aggregates() -> list:
    """Return aggregates for the ``mask`` and ``pattern`` of the bits common to all children."""
    mask = "bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask"
    return [F.expr(mask), F.expr("bit_and(pattern) AS pattern")]


def _candidate_page_pairs(
    pages: DataFrame, page_count: int, max_distance: int
) -> DataFrame:
    """Return the page pairs (``a``, ``b``) in each ``half`` that remain after top-down pruning."""
    levels = [pages.select("half", "node", "mask", "pattern")]
    while page_count > _FAN_OUT ** len(levels):
        parents = levels[-1].groupBy("half", F.expr(f"node DIV {_FAN_OUT} AS node"))
        levels.append(materialize(parents.agg(*_common_bit_aggregates())))

    diff_bits = "(a_pattern ^ b_pattern) & a_mask & b_mask"
    pairs = pages.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) half", "0L a", "0L b"
    )
    for nodes in reversed(levels):
        for side in "ab":
            node_columns = (
                f"{name} AS {side}_{name}" for name in ("node", "mask", "pattern")
            )
            children = nodes.selectExpr(
                "half", f"node DIV {_FAN_OUT} AS {side}", *node_columns
            )
            pairs = pairs.join(children, ["half", side])
        pairs = (
            pairs.filter(
                f"a_node <= b_node AND bit_count({diff_bits}) <= {max_distance}"
            )
            .filter(
                f"bit_count(shiftrightunsigned({diff_bits}, 32)) <= {max_distance // 2}"
            )
            .selectExpr("half", "a_node AS a", "b_node AS b")
        )
    return pairs


def _find_page_pair_edges(max_distance: int, batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        for row in range(len(batch)):
            sides = "a" if batch["a"][row] == batch["b"][row] else "ab"
            codes = [batch[f"{side}_codes"][row].values.to_numpy() for side in sides]
            ids = [batch[f"{side}_ids"][row].values.to_numpy() for side in sides]
            forest = UnionFind(np.concatenate(ids))
            for left, right in _PrefixTree(codes).near_pairs(max_distance):
                forest.join(left, right)
            yield forest.links()


class _PrefixTree:
    """Binary prefix tree over one page, or two in Gray code order, with a fingerprint per leaf.

    Each node covers a contiguous range of fingerprints and splits on the most significant bit in
    which their ranks differ. Nodes are numbered breadth-first, starting with the page roots.
    """

    def __init__(self, pages: list[np.ndarray]):
        codes = np.concatenate(pages).view(np.uint64)
        ranks = codes.copy()
        for shift in _RANK_SHIFTS:
            ranks ^= ranks >> shift

        bounds = np.cumsum([0, *map(len, pages)])
        ranges = np.column_stack([bounds[:-1], bounds[1:]])
        levels = []
        while len(ranges):
            levels.append(ranges)
            start, end = ranges[ranges[:, 1] - ranges[:, 0] > 1].T
            suffix_mask = ranks[start] ^ ranks[end - 1]
            for shift in _RANK_SHIFTS:
                suffix_mask |= suffix_mask >> shift
            split = np.searchsorted(ranks, ranks[end - 1] & ~(suffix_mask >> 1))
            ranges = np.column_stack([start, split, split, end]).reshape(-1, 2)

        ranges = np.concatenate(levels)
        self._last_page = len(pages) - 1
        self._start = ranges[:, 0].copy()
        self._size = ranges[:, 1] - ranges[:, 0]
        self._first_child = len(pages) + 2 * (np.cumsum(self._size > 1) - 1)
        padded = np.append(codes, codes[:1])
        self._pattern = np.bitwise_and.reduceat(padded, ranges.ravel())[::2].copy()
        self._mask = ~(
            self._pattern ^ np.bitwise_or.reduceat(padded, ranges.ravel())[::2]
        )

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield near-duplicate index pairs: one in the first page, a higher one in the last."""
        stack = [(np.array([0]), np.array([self._last_page]))]
        while stack:
            a, b = stack.pop()
            diff_bits = (
                (self._pattern[a] ^ self._pattern[b]) & self._mask[a] & self._mask[b]
            )
            is_candidate = np.bitwise_count(diff_bits) <= max_distance
            is_candidate &= np.bitwise_count(diff_bits >> 32) <= max_distance // 2
            is_candidate &= self._start[a] < self._start[b] + self._size[b] - 1
            a, b = a[is_candidate], b[is_candidate]

            split_a = self._size[a] > self._size[b]
            split_b = ~split_a & (self._size[b] > 1)
            is_leaf_pair = ~(split_a | split_b)
            yield self._start[a[is_leaf_pair]], self._start[b[is_leaf_pair]]

            child_a = self._first_child[a[split_a]]
            child_b = self._first_child[b[split_b]]
            a = np.concatenate([child_a, child_a + 1, a[split_b], a[split_b]])
            b = np.concatenate([b[split_a], b[split_a], child_b, child_b + 1])
            for i in range(0, len(a), _PAIRS_PER_STEP):
                stack.append((a[i : i + _PAIRS_PER_STEP], b[i : i + _PAIRS_PER_STEP]))
