"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

The space is partitioned into Voronoi cells, and each cell's vectors are hash-partitioned into
shards by id, so clusters and duplicates cannot skew a shard. The index is a table with one row per
shard. Blocks of queries probe the shards of their nearest cells, and the per-shard results are
merged. The number of cells to probe is calibrated against brute force before each search.

A row is skipped if its ``vec_id`` is null, or if its ``embedding`` is null, empty, all zeros or
contains a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically
smallest vector. Only vectors of the same dimension are compared. Other columns are ignored, and
empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.llm import tasks
from silverpay.llm.cells import (
    VoronoiCells,
    group_by_dimension,
    nearest_indices,
    sample_vectors,
)
from silverpay.llm.small_world import HnswGraph
from silverpay.storage.scratch import materialize

_INDEX_SCHEMA = (
    "shard int, cell int, centre array<double>, dimensions int, degree int, vectors {},"
    " neighbours array<int>, id_counts array<long>, ids array<long>"
)
_CELL_HIT_SCHEMA = "query_id long, vec_id long, score double, cell int"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Target number of shards per cell, so that shards stay well filled when cell sizes are skewed.
SHARDS_PER_CELL = 3

# Number of queries per batch when rescoring all of their candidates in double precision.
_RESCORE_BATCH_SIZE = 128

# Maps a shard's graph, its points and the query vectors to candidate nodes, padded with -1.
type _Finder = Callable[[HnswGraph, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    *,
    shard_size: int = 8192,
    degree: int = 16,
    beam: int = 64,
    max_cells: int = 2048,
) -> DataFrame:
    """Index all valid rows in shards of up to roughly ``shard_size`` vectors.

    Each shard row stores flat arrays: its distinct ``vectors``, their ``neighbours`` by layer, and
    the row ``ids`` grouped by vector, with the group sizes in ``id_counts``. Duplicate vectors
    share a node, as they would otherwise link only to each other. Write the result to persist it.

    There is one cell for every ``SHARDS_PER_CELL`` full shards, up to ``max_cells``. This limits
    the number of broadcast centroids and the size of their training sample (see
    ``VoronoiCells.fit``).
    """
    valid_vectors = _filter_valid_vectors(vectors)
    target_cell_count = tasks.group_count(
        valid_vectors.count(), SHARDS_PER_CELL * shard_size
    )
    cells = VoronoiCells.fit(valid_vectors, min(target_cell_count, max_cells))
    routed = cells.route(_deduplicate_by_id(valid_vectors), probes=1)
    rows = materialize(routed.selectExpr("vec_id", "embedding", "cells[0] AS cell"))

    cell_sizes = dict(rows.groupBy("cell").count().collect())
    shard_counts = np.array(
        [
            tasks.group_count(cell_sizes.get(cell, 0), shard_size)
            for cell in cells.numbers
        ]
    )
    first_shard, num_shards = (
        F.lit(values)[F.col("cell")]
        for values in (shard_counts.cumsum() - shard_counts, shard_counts)
    )
    sharded = rows.withColumn(
        "shard", (first_shard + F.pmod(F.xxhash64("vec_id"), num_shards)).cast("int")
    )
    build = partial(
        _build_shard, rows.sparkSession.sparkContext.broadcast(cells), degree, beam
    )
    schema = _INDEX_SCHEMA.format(dict(rows.dtypes)["embedding"])
    return tasks.map_groups(sharded, "shard", int(shard_counts.sum()), build, schema)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    probes: int | None = None,
    beam: int = 192,
    block_size: int = 8192,
) -> DataFrame:
    """Search a stored index for each query's ``k`` nearest neighbours, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision
    distance between the input vectors. Ties are broken by the smaller id. A wider ``beam`` improves
    recall. Each task holds one shard and about ``block_size`` queries at a time.

    Each query searches its ``probes`` nearest cells; the default comes from
    ``estimate_probe_count``. Queries with fewer than ``k`` hits fall back to searching all cells.
    """
    cells = _load_cells(index)
    queries = materialize(_deduplicate_by_id(_filter_valid_vectors(queries)))
    probes = probes or estimate_probe_count(index, queries, k)

    def search(query_df: DataFrame, num_probes: int) -> DataFrame:
        routed = materialize(cells.route(query_df, num_probes))
        return _rank_hits(
            _graph_search(index, routed, k, max(beam, k + 1), block_size), k
        ).drop("cell")

    hits = search(queries, probes)
    if probes >= len(cells):
        return hits
    hit_count = F.expr("count(*) OVER (PARTITION BY query_id)")
    complete_hits = materialize(
        hits.withColumn("found", hit_count).filter(F.col("found") == k).drop("found")
    )
    retry_queries = queries.join(
        complete_hits.selectExpr("query_id AS vec_id").distinct(), "vec_id", "left_anti"
    )
    return complete_hits.union(search(retry_queries, len(cells)))


def estimate_probe_count(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    coverage: float = 0.98,
    trials: int = 512,
) -> int:
    """Estimate how many cells to probe to reach a ``coverage`` fraction of the true top ``k``.

    At most ``trials`` queries are sampled and compared with every indexed vector. Unclustered data
    needs nearly all cells, which increases search time rather than reducing recall.
    """
    cells = _load_cells(index)
    if len(cells) == 1:
        return 1
    sample = materialize(
        cells.route(
            sample_vectors(_deduplicate_by_id(_filter_valid_vectors(queries)), trials),
            len(cells),
        )
    )
    cell_ranks = sample.selectExpr(
        "vec_id AS query_id", "posexplode(cells) AS (nearer_cells, cell)"
    )
    ground_truth = _rank_hits(_brute_force_search(index, sample.toArrow(), k), k).join(
        cell_ranks, ["query_id", "cell"]
    )
    percentile_expr = (
        f"percentile_disc({coverage}) WITHIN GROUP (ORDER BY nearer_cells)"
    )
    return 1 + int(ground_truth.selectExpr(percentile_expr).first()[0] or 0)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    hits: DataFrame,
    k: int = 10,
    *,
    trials: int = 512,
) -> float:
    """Measure recall@k of ``hits`` against brute-force ground truth.

    At most ``trials`` queries are compared with every indexed vector. They are sampled
    independently of those used by ``estimate_probe_count``. A hit that ties with a true neighbour
    counts as correct, and recall is 1 if there are no true neighbours.
    """
    sample = sample_vectors(
        _deduplicate_by_id(_filter_valid_vectors(queries)), trials, "recall"
    ).toArrow()
    ground_truth = _rank_hits(_brute_force_search(index, sample, k), k).groupBy(
        "query_id"
    )
    bounds = ground_truth.agg(
        F.count("*").alias("wanted"), F.max("score").alias("furthest")
    )
    per_query = (
        bounds.join(
            hits.filter(F.col("rank") <= k).select("query_id", "score"),
            "query_id",
            "left",
        )
        .groupBy("query_id", "wanted")
        .agg(F.expr("count_if(score <= furthest) AS found"))
    )
    return per_query.selectExpr("coalesce(sum(found) / sum(wanted), 1)").first()[0]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Index ``vectors`` and search them for ``queries``. Both need ``vec_id`` and ``embedding``."""
    return search_index(materialize(build_index(vectors)), queries, k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _load_cells(index: DataFrame) -> VoronoiCells:
    """Load the non-empty cells from the index. An empty index has a single cell."""
    centroids = (
        index.groupBy("cell")
        .agg(F.first("centre").alias("centre"))
        .toArrow()
        .sort_by("cell")
    )
    if not len(centroids):
        return VoronoiCells.undivided()
    return VoronoiCells(
        centroids["cell"].to_numpy(),
        tasks.as_matrix(centroids["centre"].combine_chunks()),
    )


def _brute_force_search(index: DataFrame, query_sample: pa.Table, k: int) -> DataFrame:
    """Return each shard's exact top hits, broadcasting the queries to avoid shuffling the index."""
    broadcast_queries = index.sparkSession.sparkContext.broadcast(query_sample)

    def scan_points(
        _: HnswGraph, points: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return nearest_indices(points, query_vectors, k + 1)

    def search_batches(batches: tasks.Batches) -> tasks.Batches:
        for shard in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            yield from _search_shard(
                k, scan_points, pa.table(shard), broadcast_queries.value
            ).to_batches()

    return tasks.map_batches(index, search_batches, _CELL_HIT_SCHEMA)


def _graph_search(
    index: DataFrame, routed_queries: DataFrame, k: int, beam: int, block_size: int
) -> DataFrame:
    """Return the top hits from each shard's graph for every block of queries routed to its cell."""
    cell_queries = routed_queries.selectExpr(
        "vec_id", "embedding", "explode(cells) AS cell"
    )
    blocks_per_cell = cell_queries.groupBy("cell").agg(
        F.expr(f"int(ceil(count(*) / {block_size})) AS blocks")
    )
    shard_ranges = index.groupBy("cell").agg(
        F.min("shard").alias("low"), F.max("shard").alias("high")
    )
    cell_layout = shard_ranges.join(blocks_per_cell, "cell").toArrow()
    min_shard, max_shard, block_counts = (
        cell_layout[name].to_numpy() for name in ("low", "high", "blocks")
    )
    num_shards = int(max_shard.max(initial=0)) + 1
    num_partitions = max(num_shards, int((max_shard - min_shard + 1) @ block_counts))
    broadcast_layout = F.broadcast(index.sparkSession.createDataFrame(cell_layout))

    def replicate_and_group(rows: DataFrame, sequence_args: str):
        group_key_expr = f"explode(sequence({sequence_args})) AS visit"
        replicated = rows.join(broadcast_layout, "cell").selectExpr(
            *rows.columns, group_key_expr
        )
        return replicated.repartitionById(num_partitions, "visit").groupBy("visit")

    def search_graph(
        graph: HnswGraph, _: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return graph.search(query_vectors, beam)

    tasks.ship_library(index.sparkSession)
    block_offset = f"int(pmod(xxhash64(vec_id), blocks)) * {num_shards}"
    return (
        replicate_and_group(
            index.drop("centre"), f"shard, blocks * {num_shards} - 1, {num_shards}"
        )
        .cogroup(
            replicate_and_group(
                cell_queries, f"{block_offset} + low, {block_offset} + high"
            )
        )
        .applyInArrow(
            lambda shard, queries: _search_shard(k, search_graph, shard, queries),
            _CELL_HIT_SCHEMA,
        )
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return hits.selectExpr("query_id", rank_expr, "vec_id", "score", "cell").filter(
        F.col("rank") <= k
    )


def _build_shard(
    cells: Broadcast[VoronoiCells], degree: int, beam: int, rows: pa.Table
) -> pa.Table:
    graph_tables = []
    embedding_type = pa.list_(rows["embedding"].type.value_type)
    for group, vectors in group_by_dimension(rows):
        unique_vectors, inverse_indices = np.unique(
            vectors, axis=0, return_inverse=True
        )
        vector_to_node = np.random.default_rng(0).permutation(len(unique_vectors))
        points = unique_vectors[np.argsort(vector_to_node)]
        nodes = vector_to_node[inverse_indices]
        graph = HnswGraph(points, degree)
        graph.link_all(beam)
        columns = {
            "shard": rows["shard"][:1],
            "cell": rows["cell"][:1],
            "centre": tasks.as_single_list(
                cells.value.centres[rows["cell"][0].as_py()]
            ),
            "dimensions": np.int32([points.shape[1]]),
            "degree": np.int32([degree]),
            "vectors": tasks.as_single_list(points).cast(embedding_type),
            "neighbours": tasks.as_single_list(graph.neighbours),
            "id_counts": tasks.as_single_list(np.bincount(nodes)),
            "ids": tasks.as_single_list(
                group["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
            ),
        }
        graph_tables.append(pa.table(columns))
    return pa.concat_tables(graph_tables)


def _search_shard(
    k: int, find_candidates: _Finder, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    hits = [_HIT_SCHEMA.empty_table()]
    for group, query_vectors in group_by_dimension(queries):
        graph_table = shard.filter(pc.field("dimensions") == query_vectors.shape[1])
        if not len(graph_table):
            continue
        points, neighbours, id_counts, ids = (
            graph_table[name][0].values.to_numpy()
            for name in ("vectors", "neighbours", "id_counts", "ids")
        )
        points = points.reshape(len(id_counts), -1).astype(np.float64)
        query_ids = group["vec_id"].to_numpy()
        graph = HnswGraph(points, graph_table["degree"][0].as_py(), neighbours)
        for start in range(0, len(query_vectors), _RESCORE_BATCH_SIZE):
            candidates = find_candidates(
                graph, points, query_vectors[start : start + _RESCORE_BATCH_SIZE]
            )
            query_indices = start + np.nonzero(candidates >= 0)[0]
            nodes = candidates[candidates >= 0]
            scores = np.sqrt(
                np.square(points[nodes] - query_vectors[query_indices]).sum(axis=1)
            )
            # Only a node's k smallest ids can rank, plus one in case the query's id is among them.
            counts = np.minimum(id_counts[nodes], k + 1)
            id_offsets = np.repeat((np.cumsum(id_counts) - id_counts)[nodes], counts)
            vec_ids = ids[id_offsets + tasks.indices_within_runs(counts)]
            hits.append(
                _top_k_hits(
                    k,
                    query_ids[query_indices].repeat(counts),
                    vec_ids,
                    scores.repeat(counts),
                )
            )
    top_hits = pa.concat_tables(hits)
    return top_hits.append_column("cell", pa.repeat(shard["cell"][0], len(top_hits)))


def _top_k_hits(
    k: int, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    order = np.lexsort((vec_ids, scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[
        tasks.indices_within_runs(np.unique(query_ids[order], return_counts=True)[1])
        < k
    ]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]], schema=_HIT_SCHEMA
    )
