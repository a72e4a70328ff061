"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from silverpay.llm.cells import nearest_indices
from silverpay.llm.neighbours import (
    build_index,
    measure_recall,
    nearest_neighbours,
    estimate_probe_count,
    search_index,
)
from silverpay.llm.small_world import HnswGraph, layer_shapes
from silverpay.storage.scratch import materialize
from tests.llm.corpus import make_df, with_clashing_columns
from tests.support import collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def generate_points(distribution, count, dimensions):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(count, dimensions))
    if distribution == "clusters":
        centres = rng.normal(size=(30, dimensions))
        points = points / 100 + centres[rng.integers(30, size=count)]
    if distribution == "one crowd":
        points[rng.random(count) < 1 / 3] *= 1e-4
    if distribution == "huge":
        points *= 1e30
    return points.astype(np.float32).astype(float)


@pytest.mark.parametrize("shape", ["even", "clusters", "one crowd", "huge"])
def test_hnsw_search_has_high_recall(shape):
    points, queries = np.split(generate_points(shape, 2100, 32), [2000])
    graph = HnswGraph(points, degree=16)
    graph.link_all(beam=64)
    ground_truth = np.argsort(
        np.linalg.norm(points - queries[:, None], axis=2), axis=1
    )[:, :10]
    results = HnswGraph(points, 16, graph.neighbours.copy()).search(queries, beam=64)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, results)
            ]
        )
        >= 0.95
    )
    assert layer_shapes(2000, 16) == [(2000, 32), (125, 16), (7, 16)]


def test_merges_shards_and_query_blocks_with_exact_scores(spark):
    points = generate_points("even", 3000, 24)
    vectors_df = make_df(spark, list(enumerate(points)), VECTORS_SCHEMA)
    index_df = materialize(build_index(vectors_df, shard_size=1000))
    assert collect_tuples(index_df, "count(*)", "sum(size(ids))") == [(3, 3000)]
    hits = collect_tuples(
        search_index(
            index_df, vectors_df.filter("vec_id % 50 = 0"), beam=48, block_size=25
        )
    )

    assert [hit[:2] for hit in hits] == [
        (q, r) for q in range(0, 3000, 50) for r in range(1, 11)
    ]
    assert hits == sorted(hits, key=lambda hit: (hit[0], hit[3]))
    true_positives = 0
    for query_id, _, vec_id, score in hits:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert (
            score == pytest.approx(distances[vec_id], rel=1e-14) and vec_id != query_id
        )
        true_positives += vec_id in np.argsort(distances)[1:11]
    assert true_positives / len(hits) >= 0.95


@pytest.mark.parametrize(
    ("shape", "probes"), [("clusters", range(1, 3)), ("even", range(5, 11))]
)
def test_probe_count_adapts_to_meet_recall_target(spark, shape, probes):
    points = generate_points(shape, 3000, 24)
    vectors_df = make_df(spark, list(enumerate(points)), VECTORS_SCHEMA)
    index_df = materialize(build_index(vectors_df, shard_size=100))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert collect_tuples(index_df, "count(DISTINCT cell)", "sum(size(ids))") == [
        (10, 3000)
    ]
    assert estimate_probe_count(index_df, queries_df, trials=50) in probes

    hits = collect_tuples(
        search_index(index_df, queries_df, block_size=100), "query_id", "vec_id"
    )
    distances = np.linalg.norm(points - points[::20, None], axis=2)
    ground_truth = {
        (20 * i, vec_id)
        for i, row in enumerate(distances)
        for vec_id in np.argsort(row)[1:11]
    }
    assert len(hits) == len(ground_truth) and len(
        ground_truth & set(hits)
    ) >= 0.95 * len(ground_truth)


@pytest.mark.parametrize("count", [1, 7, 200, 500])
def test_nearest_indices_are_sorted_by_distance(count):
    points, targets = np.split(generate_points("even", 230, 8), [200])
    expected = np.argsort(np.linalg.norm(points - targets[:, None], axis=2))[:, :count]
    assert np.array_equal(nearest_indices(points, targets, count), expected)


def test_measure_recall_detects_insufficient_probes(spark):
    points = generate_points("even", 1500, 24)
    vectors_df = make_df(spark, list(enumerate(points)), VECTORS_SCHEMA)
    index_df = materialize(build_index(vectors_df, shard_size=100))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    hits_df = materialize(search_index(index_df, queries_df, probes=1))

    distances = np.linalg.norm(points - points[::20, None], axis=2)
    ground_truth = {
        (20 * i, vec_id)
        for i, row in enumerate(distances)
        for vec_id in np.argsort(row)[1:11]
    }
    recall = len(
        ground_truth & set(collect_tuples(hits_df, "query_id", "vec_id"))
    ) / len(ground_truth)
    assert recall < 0.9 and measure_recall(
        index_df, queries_df, hits_df
    ) == pytest.approx(recall)
    assert measure_recall(index_df, queries_df, hits_df.limit(0)) == 0
    assert measure_recall(index_df, queries_df.limit(0), hits_df) == 1


def test_splits_skewed_cell_and_preserves_sparse_cell_rows(spark):
    duplicate_rows = [(n, [1.0, 1.0]) for n in range(180)]
    higher_dim_rows = [(300, [1.0] * 3), (301, [900.0] * 3)]
    vectors_df = make_df(
        spark,
        [
            *duplicate_rows,
            (200, [900.0, 900.0]),
            (201, [900.0, 901.0]),
            *higher_dim_rows,
        ],
        VECTORS_SCHEMA,
    )
    index_df = materialize(build_index(vectors_df, shard_size=30))
    [(max_shard_size, indexed_count)] = collect_tuples(
        index_df, "max(size(ids))", "sum(size(ids))"
    )
    assert max_shard_size <= 45 and indexed_count == 184
    hits_df = search_index(
        index_df, vectors_df.filter("vec_id IN (1, 200, 300)"), k=3, probes=1
    )
    assert collect_tuples(hits_df, "query_id", "rank", "vec_id") == [
        *[(1, 1, 0), (1, 2, 2), (1, 3, 3)],
        *[(200, 1, 201), (200, 2, 0), (200, 3, 1)],
        (300, 1, 301),
    ]


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    rows = [(n, [1.0, 1.0] if n % 3 == 0 else [n + 1.0, 9.0]) for n in range(900)]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    hits_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (3, 600)"), k=3
    )
    assert collect_tuples(hits_df, "query_id", "vec_id", "score") == [
        *((3, vec_id, 0.0) for vec_id in (0, 6, 9)),
        *((600, vec_id, 0.0) for vec_id in (0, 3, 6)),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    rows = [
        *enumerate(invalid_embeddings, start=10),
        (None, [1.0, 0.0]),
        *[(1, [1.0, 0.0])] * 2,
        (2, [4.0, 4.0]),
        (2, [5.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(make_df(spark, rows, VECTORS_SCHEMA))
    assert collect_tuples(nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, vectors_df).collect() == []
