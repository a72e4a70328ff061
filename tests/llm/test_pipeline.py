"""Tests for the corpus pipeline stages, individually and end to end."""

import zlib

import numpy as np
import pytest

from corpus_pipeline import MIX_SIZE, STAGES, mix, run
from silverpay.llm.queries import read_table
from silverpay.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, data_dir, plain_ids):
    input_dir = f"{data_dir}/sf0.01"
    long_text = generate_text(1, 5000)
    injected_rows = [
        (5001, "12 34"),
        (5002, long_text),
        (5003, long_text),
        (5004, f"{long_text.upper()} more"),
    ]
    docs_df = read_table(spark, input_dir, "documents")
    docs_df = docs_df.unionByName(
        documents(spark, injected_rows), allowMissingColumns=True
    )
    results, expected_dtypes = {}, docs_df.dtypes
    for name, stage in STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, input_dir))
        results[name] = docs_df.collect()

    doc_ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}
    assert (
        doc_ids["language_id"]
        > doc_ids["exact_dedup"]
        > doc_ids["near_dedup"]
        > doc_ids["mix"]
    )
    assert doc_ids["pack"] == doc_ids["mix"]
    assert len(doc_ids["language_id"]) >= 995 and 5001 not in doc_ids["language_id"]
    assert doc_ids["exact_dedup"] & {5002, 5003, 5004} == {5003, 5004}
    assert doc_ids["near_dedup"] & {5003, 5004} == {5003}
    word_counts = {
        name: sum(len(r.text.split()) for r in results[name])
        for name in ("near_dedup", "mix")
    }
    assert word_counts["mix"] / word_counts["near_dedup"] == pytest.approx(
        MIX_SIZE, abs=0.06
    )

    token_ids = {
        row.doc_id: np.array(plain_ids(row.text), "<u4") for row in results["mix"]
    }
    assert sum(chunk.length for chunk in results["pack"]) == sum(
        map(len, token_ids.values())
    )
    for chunk in results["pack"]:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_mix_downsamples_only_as_needed_for_target_proportions(
    spark, data_dir, tmp_path
):
    labels_df = read_table(spark, f"{data_dir}/sf0.001", "labels")
    labels_df.limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    rows = [
        (n, generate_text(n), None, "large" if n % 3 else "small") for n in range(3000)
    ]
    mixed_df = mix(spark, documents(spark, rows), str(tmp_path))
    counts_by_source = dict(mixed_df.groupBy("source").count().collect())
    assert counts_by_source == pytest.approx(
        {"small": 1000, "large": 1000 * 2**0.5}, rel=0.06
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_each_stage_handles_edge_case_rows(spark, data_dir, name):
    input_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = materialize(dict(STAGES)[name](spark, input_df, f"{data_dir}/sf0.001"))
    assert not result_df.isEmpty()
    assert name == "pack" or (
        result_df.dtypes == input_df.dtypes and result_df.exceptAll(input_df).isEmpty()
    )


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        df = read_table(spark, f"{data_dir}/sf0.001", name)
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).collect() == []
