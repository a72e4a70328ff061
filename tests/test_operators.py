"""Test generic operators against brute-force results and check partition balance under key skew."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from silverpay.functions.literals import literal_dataframe
from silverpay.operators import joins
from silverpay.operators.graphs import connected_components, find_roots
from silverpay.operators.joins import join_lookup_table, find_skewed_keys, lookup
from silverpay.operators.ordering import (
    add_row_numbers,
    add_running_aggregate,
    running_by_counter,
)
from silverpay.operators.versions import get_latest_versions, get_latest_versions_where
from tests.support import AT_SCALE_CONF, get_physical_plan, settings, collect_tuples


@pytest.fixture
def at_scale(spark):
    with settings(spark, AT_SCALE_CONF):
        yield


def integers(spark, columns, rows):
    return literal_dataframe(spark, dict.fromkeys(columns.split(), "bigint"), rows)


def largest_partition_share(df):
    sizes = [size for (_, size) in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_latest_versions_keeps_highest_version_and_deduplicates(spark):
    df = integers(
        spark, "id row_version v", [(1, 9, None), (1, 2, 5), (1, 9, None), (2, -1, 7)]
    )
    assert collect_tuples(get_latest_versions(df, "id")) == [(1, 9, None), (2, -1, 7)]
    assert collect_tuples(get_latest_versions_where(df, "id", F.expr("v > 0"))) == [
        (2, -1, 7)
    ]


def test_latest_versions_prunes_rows_before_shuffle(spark):
    df = spark.range(100).selectExpr("id DIV 50 AS record", "id AS row_version")
    pre_shuffle_plan = get_physical_plan(get_latest_versions(df, "record")).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_balances_skewed_and_null_keys(spark, at_scale):
    df = spark.range(300_000).selectExpr("id", "array(7, NULL, id)[int(id % 3)] AS k")
    dimension_df = spark.range(200_000).selectExpr("id AS k", "-id AS v")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        unsalted_df = df.join(dimension_df, "k", "left")
        salted_df = lookup(df, dimension_df, "k", spread_by="id")
        assert (
            largest_partition_share(unsalted_df) > 0.33
            and largest_partition_share(salted_df) < 0.12
        )
    assert salted_df.count() == 300_000 and salted_df.exceptAll(unsalted_df).isEmpty()


def test_lookup_is_correct_with_inaccurate_skew_estimate(spark, at_scale, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)
    df = spark.range(60).selectExpr("id", "id % 6 AS k")
    dimension_df = spark.range(5).selectExpr("id AS k", "-id AS v")
    usage_df = spark.range(90).selectExpr("id % 9 + 3 AS k")
    actual_df = lookup(df, dimension_df, "k", spread_by="id", usage=usage_df)
    assert collect_tuples(actual_df) == collect_tuples(
        df.join(dimension_df, "k", "left")
    )


def test_small_lookup_avoids_shuffling_large_dimension(spark):
    df = integers(spark, "id k", [(1, 5), (2, 5), (3, None), (4, -1)])
    dimension_df = spark.range(3_000_000).selectExpr("id AS k", "-id AS v")
    actual_df = lookup(df, dimension_df, "k", spread_by="id")
    assert "BroadcastHashJoin [k], [k], LeftSemi" in get_physical_plan(actual_df)
    assert collect_tuples(actual_df, "id", "v") == [
        (1, -5),
        (2, -5),
        (3, None),
        (4, None),
    ]


def test_lookup_table_is_broadcast_only_when_small(spark, at_scale):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup_table(spark.range(9), spark.range(9), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup_table(spark.range(9), spark.range(10**9), "id")
    )


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_row_numbers_follow_key_order_regardless_of_partitioning(
    spark, at_scale, partitions
):
    rng = random.Random(3)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-50, 300),
        *(rng.getrandbits(62) for _ in range(100)),
    }
    keys = sorted((kind, id_) for id_ in ids for kind in (0, 2))
    df = integers(spark, "kind id", rng.sample(keys, len(keys))).repartition(partitions)
    actual_df, last_number = add_row_numbers(df, ["kind", "id"], "n", after=2**40)
    assert last_number == 2**40 + len(keys)
    assert collect_tuples(actual_df) == [
        (*key, 2**40 + position) for position, key in enumerate(keys, start=1)
    ]
    assert largest_partition_share(actual_df) < 0.3


def test_row_numbers_handle_empty_input(spark):
    actual_df, last_number = add_row_numbers(
        spark.range(5).filter("id < 0"), ["id"], "n", after=9
    )
    assert (actual_df.count(), last_number) == (0, 9)


@pytest.mark.parametrize("aggregate", [max, sum])
def test_running_aggregates_span_block_boundaries(spark, at_scale, aggregate):
    rng = random.Random(5)
    keys = [None] * 150 + [1] * 400 + sorted(rng.choices(range(2, 40), k=100))
    rows = [
        (
            key,
            position,
            (
                None
                if 200 < position < 450 or rng.random() < 0.3
                else rng.randint(-99, position)
            ),
        )
        for position, key in enumerate(keys)
    ]
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        preceding_values = []
        for _, position, value in group:
            expected.append(
                (position, aggregate(preceding_values) if preceding_values else None)
            )
            preceding_values += [] if value is None else [value]

    df = integers(spark, "k place v", rows).repartition(3)
    actual_df = add_running_aggregate(
        df, aggregate.__name__, F.col("v"), "r", keys=["k"], order=["place"]
    )
    assert collect_tuples(actual_df, "place", "r") == expected

    counter_df = df.selectExpr(
        "coalesce(k, 0) AS k", "place", "v", "(place - 300) * 999 AS n"
    )
    actual_df = running_by_counter(
        counter_df, aggregate.__name__, F.col("v"), "r", key="k", counter="n"
    )
    assert collect_tuples(actual_df, "place", "r") == expected


def test_finds_all_skewed_keys_and_scales_threshold_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)
    assert (
        find_skewed_keys(spark.range(90_000).selectExpr("id DIV 3 AS k"), "k").count()
        == 30_000
    )
    monkeypatch.setattr(joins, "SLICES_PER_TABLE", 10)
    df = spark.range(1000).selectExpr("IF(id < 350, -1, id DIV 100) AS k")
    assert collect_tuples(find_skewed_keys(df, "k")) == [(-1, 4)]


def test_find_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(11)
    chain = rng.sample(range(1000, 9000), 700)
    parents = dict(zip(chain, chain[1:])) | {
        node: rng.randrange(110) for node in range(100)
    }
    parents |= {-1: -2, -2: -3, -3: -1, -4: -3, -9: -9}

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    actual_df = find_roots(integers(spark, "node parent", parents.items()))
    assert collect_tuples(actual_df) == [
        (node, parents[node], *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(13)
    path = rng.sample(range(1000, 2000), 120)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(4000, 4030))]
    edges += [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(45)]
    edges += [(7000, 7000), (7001, None), *edges[:5]]

    components = {}
    for a, b in edges:
        if a != b and b is not None:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)

    actual_df = connected_components(integers(spark, "a b", edges))
    assert collect_tuples(actual_df) == [
        (node, min(components[node])) for node in sorted(components)
    ]
