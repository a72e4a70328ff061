"""Connected components of near-duplicate graphs.

These graphs are dense and have a small diameter, so local union-find within bounded groups of
edges does most of the work, and only a few distributed iterations are needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.llm import tasks
from silverpay.operators.joins import lookup
from silverpay.storage.scratch import materialize

EDGE_SCHEMA = "node long, root long"


class UnionFind:
    """Vectorized union-find over a fixed array of ids."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._node_of = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair of ids, given as ``left`` and ``right`` indices into the id array."""
        left = self._node_of[left]
        right = self._node_of[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each id to the smallest id in its component, omitting self-loops."""
        is_child = self._roots != np.arange(len(self._ids))
        return pa.record_batch(
            {"node": self._ids[is_child], "root": self._ids[self._roots[is_child]]}
        )


def connected_components(links: DataFrame, *, group_size: int = 1 << 20) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``links`` holds edges from a ``node`` to a smaller ``root``. The smallest node of a component
    has no output row. Each iteration contracts groups of about ``group_size`` edges, then repoints
    every edge to its root's root (pointer jumping). Edges are grouped by their larger endpoint,
    so a high-degree root does not cause skew.
    """
    links = materialize(links)
    while True:
        num_groups = tasks.group_count(links.count(), group_size)
        bucketed_df = links.selectExpr(
            "*", f"int(pmod(xxhash64(node), {num_groups})) AS group"
        )
        links = materialize(
            tasks.map_groups(
                bucketed_df, "group", num_groups, _contract_edges, EDGE_SCHEMA
            )
        )
        if _is_star_forest(links):
            return links
        parents_df = links.groupBy(F.col("node").alias("root")).agg(
            F.min(links.root).alias("higher")
        )
        joined_df = lookup(links, parents_df, "root", spread_by="node")
        links = materialize(
            joined_df.selectExpr("node", "coalesce(higher, root) AS root").distinct()
        )


def _contract_edges(links: pa.Table) -> pa.Table:
    union_find = UnionFind(
        np.append(links["node"].to_numpy(), links["root"].to_numpy())
    )
    union_find.join(np.arange(len(links)), len(links) + np.arange(len(links)))
    return pa.table(union_find.links())


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints_df = links.selectExpr("stack(2, node, 1, root, 0) AS (id, upward)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.sum("upward").alias("upward"), F.count("*").alias("all")
    )
    return degrees_df.filter("upward > 0 AND all > 1").count() == 0
