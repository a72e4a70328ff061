"""Tests for the text classifier and language ID, using synthetic languages and held-out rows."""

from dataclasses import replace

import numpy as np
import pytest

from silverpay.llm import classifier
from silverpay.llm.classifier import TrainingConfig, sample_balanced_examples
from silverpay.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from silverpay.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_tuples

LANGUAGES = sorted(SYLLABLES)


def make_labelled_rows(doc_ids, words=40):
    return [
        (n, generate_text(n, words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = documents(spark, [*make_labelled_rows(range(100, 400)), *EDGE_CASE_ROWS])
    return train_language_model(with_clashing_columns(train_df))


def test_identifies_language_of_unseen_texts(spark, model):
    rows = make_labelled_rows(range(1000, 1300), words=12)
    predictions_df = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    )
    assert collect_tuples(predictions_df, "doc_id", "lang_pred") == [
        (n, lang) for n, _, lang in rows
    ]


def test_prediction_uses_full_text(model, monkeypatch):
    text = f"{generate_text(1, 500, 'de')} {generate_text(2, 60_000, 'es')}"
    assert model.labels[model.posteriors(text).argmax()] == "es"
    windowed_counts = model.training.ngram_counts(text)
    monkeypatch.setattr(classifier, "_WINDOW", len(text))
    assert np.array_equal(windowed_counts, model.training.ngram_counts(text))


@pytest.mark.parametrize("window", [4, 1000])
@pytest.mark.parametrize("text", ["", "a", "aaaAAAaaa", "İstanbul 😀 İstanbul"])
def test_ngram_presence_matches_ngram_counts(monkeypatch, text, window):
    monkeypatch.setattr(classifier, "_WINDOW", window)
    features, counts = TrainingConfig().ngram_counts(text)
    assert np.array_equal(np.unique(TrainingConfig().ngrams_held(text)), features)
    assert counts.sum() == sum(
        max(0, len(text.lower()) - offset) for offset in range(3)
    )


def test_handles_edge_case_rows(spark, model):
    input_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (7, "12 ²_😀 !?")])
    )
    predictions = identify_languages(input_df, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = sorted(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    )
    assert undetermined == [(1, 0.0), (2, 0.0), (3, 0.0), (7, 0.0)]

    filtered_df = filter_by_language(input_df, model, min_score=0)
    assert (
        filtered_df.dtypes == input_df.dtypes
        and filtered_df.count() == len(predictions) - 4
    )
    assert collect_tuples(filter_by_language(input_df, model, ["de"]), "doc_id") == [
        (6,),
        (6,),
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    for rows in ([], [(1, "some words")]):
        input_df = documents(spark, rows)
        predictions_df = identify_languages(input_df, train_language_model(input_df))
        assert collect_tuples(predictions_df) == [(1, "und", 0.0)] * len(rows)


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, intercepts=0 * model.intercepts
    )
    predictions_df = identify_languages(documents(spark, [(1, "word")]), uniform_model)
    assert collect_tuples(predictions_df) == [(1, "de", pytest.approx(1 / 3))]


def test_stronger_l1_penalty_produces_sparser_model(spark, model):
    sparse_model = train_language_model(
        documents(spark, make_labelled_rows(range(100, 400))), TrainingConfig(l1=0.3)
    )
    assert 0 < len(sparse_model.features) < len(model.features) / 2
    assert (
        sparse_model.labels[
            sparse_model.posteriors(generate_text(1, 40, "es")).argmax()
        ]
        == "es"
    )


def test_scores_are_calibrated_on_held_out_noisy_labels(spark):
    def make_noisy_rows(doc_ids):
        rows = make_labelled_rows(doc_ids)
        return [(n, text, LANGUAGES[(n + (n % 5 == 0)) % 3]) for n, text, _ in rows]

    def measure_overconfidence(model):
        predictions = [
            (model.posteriors(text), lang)
            for _, text, lang in make_noisy_rows(range(2000, 3500))
        ]
        return np.mean(
            [p.max() - (model.labels[p.argmax()] == lang) for p, lang in predictions]
        )

    model = train_language_model(documents(spark, make_noisy_rows(range(1500))))
    assert (
        abs(measure_overconfidence(model))
        < 0.06
        < measure_overconfidence(replace(model, temperature=1))
    )


def test_sampling_balances_rare_and_common_labels(spark):
    imbalanced_df = spark.range(20_000).selectExpr(
        "id", "IF(id < 200, 'rare', 'common') AS label"
    )
    sample_counts = collect_tuples(
        sample_balanced_examples(imbalanced_df, 400)
        .groupBy("label", "label_rows")
        .count()
    )
    assert sample_counts == [
        ("common", 19_800, pytest.approx(200, abs=50)),
        ("rare", 200, 200),
    ]
    with pytest.raises(ValueError):
        sample_balanced_examples(imbalanced_df.selectExpr("string(id) AS label"), 400)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    documents_df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    poisoned_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    documents_df.selectExpr("doc_id", "text", poisoned_label_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_df = (
        document_languages(spark, str(tmp_path))
        .join(documents_df, "doc_id")
        .filter("held_out")
    )
    ((accuracy, leak_count),) = collect_tuples(
        held_out_df, "avg(int(lang = lang_pred))", "count_if(lang_pred = 'xx')"
    )
    assert accuracy >= 0.98 and leak_count == 0
