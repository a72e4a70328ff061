"""Find roots and connected components of large graphs in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.operators.joins import lookup
from silverpay.storage.scratch import materialize

# Pointer jumps between materializations. Each pass multiplies the distance covered by this plus one.
_JUMPS_PER_PASS = 3


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to rows that map each ``node`` to its single ``parent``.

    Both are null for a node that is in a cycle or leads into one. Uses pointer jumping: each node
    follows the pointer of its furthest known ancestor. An unresolved acyclic path always has a node
    that the next pass can resolve, so if a pass resolves no nodes, only cycles remain.
    """
    paths_df = materialize(
        parents_df.selectExpr(
            "node", "parent", "parent AS ancestor", "1L AS depth", "false AS done"
        )
    )
    prev_unresolved = None
    unresolved = paths_df.count()
    while unresolved not in (0, prev_unresolved):
        paths_df = materialize(
            _advance_pointers(paths_df).unionByName(paths_df.filter("done"))
        )
        prev_unresolved = unresolved
        unresolved = paths_df.filter("NOT done").count()
    return paths_df.selectExpr(
        "node",
        "parent",
        "IF(done, ancestor, NULL) AS root",
        "IF(done, depth, NULL) AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` of the undirected edges ``a``-``b`` with its ``root``.

    The root is the smallest node in the component. Each pass attaches every node to its smallest
    neighbour, if smaller than itself, and contracts the resulting trees to their roots. This at
    least halves the node count every two passes.
    """
    edges = materialize(_canonicalize_edges(edges))
    labels = edges.selectExpr("a AS node", "b AS root").filter("false")
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        labels = materialize(
            _replace_with_roots(labels, "root", roots, "node").unionByName(roots)
        )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", roots, "b"), "b", roots, "a"
        )
        edges = materialize(_canonicalize_edges(contracted))
    return labels.selectExpr("root AS node", "root").distinct().unionByName(labels)


def _advance_pointers(paths_df: DataFrame) -> DataFrame:
    """Advance unresolved paths by pointer jumping. An ancestor with no row of its own is a root."""
    pointers_df = paths_df.selectExpr(
        "node AS ancestor", "ancestor AS further", "depth AS steps", "done AS arrives"
    )
    df = unresolved_df = paths_df.filter("NOT done")
    for _ in range(_JUMPS_PER_PASS):
        df = lookup(
            df, pointers_df, "ancestor", spread_by="node", usage=unresolved_df
        ).selectExpr(
            "node",
            "parent",
            "coalesce(further, ancestor) AS ancestor",
            "depth + coalesce(steps, 0) AS depth",
            "coalesce(arrives, true) AS done",
        )
    return df


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put the larger endpoint in ``a``, and deduplicate the edges."""
    return (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    mapping_df = roots.selectExpr(f"node AS {column}", "root AS _root")
    joined_df = lookup(df, mapping_df, column, spread_by=spread_by)
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")
