"""Tests for exact deduplication against reference SQL that compares the raw text."""

import duckdb
import pytest

from silverpay.llm import exact_dedup
from silverpay.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from silverpay.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import AT_SCALE_CONF, assert_tables_equal, settings, collect_tuples

CONSTANT_DIGEST = "unhex(sha2('', 256))"


def run_reference_sql(table):
    with duckdb.connect() as conn:
        conn.register("documents", table)
        return conn.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (4, 2), (3, 1)])
def test_duplicate_groups_match_reference_for_each_tree_shape(spark, fan_in, rounds):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "crowd" if n % 3 == 0 else f"text {n % 4000}") for n in range(10, 9000)),
    ]
    input_df = with_clashing_columns(documents(spark, rows, partitions=19))
    with settings(spark, AT_SCALE_CONF):
        duplicates_df = find_exact_duplicates(
            input_df, keep="largest", fan_in=fan_in, rounds=rounds
        )
        assert_tables_equal(
            duplicates_df.drop("text_hash").toArrow(),
            run_reference_sql(documents(spark, rows).toArrow()),
        )


def test_query_matches_reference_sql(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").toArrow()
    assert_tables_equal(
        exact_duplicate_groups(spark, f"{data_dir}/sf0.01").toArrow(),
        run_reference_sql(table),
    )


def test_keeps_one_complete_row_per_distinct_text(spark):
    input_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, ""), (9, "A"), (10, "a ")])
    )
    deduplicated_df = drop_exact_duplicates(input_df)
    expected_ids = [-(2**63), 1, 3, 4, 5, 6, 6, 9, 10, None]
    assert (
        deduplicated_df.dtypes == input_df.dtypes
        and deduplicated_df.exceptAll(input_df).isEmpty()
    )
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_secondary_keys_resolve_digest_collisions(spark, monkeypatch):
    monkeypatch.setitem(exact_dedup._DEDUP_KEY_EXPRS, "digest", CONSTANT_DIGEST)
    duplicates_df = find_exact_duplicates(
        documents(spark, [(1, "a"), (2, "b"), (3, "a"), (4, "b")])
    )
    assert collect_tuples(duplicates_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_raises_when_digest_and_secondary_keys_collide(spark, monkeypatch):
    monkeypatch.setitem(exact_dedup._DEDUP_KEY_EXPRS, "digest", CONSTANT_DIGEST)
    monkeypatch.setitem(
        exact_dedup._DEDUP_KEY_EXPRS, "text_hash", "bigint(length(text))"
    )
    with pytest.raises(DigestCollision):
        find_exact_duplicates(documents(spark, [(1, "a"), (2, "b")]))


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
