"""Language identification with a classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.llm import tasks
from silverpay.llm.classifier import (
    Classifier,
    TrainingConfig,
    sample_balanced_examples,
    train_classifier,
)

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a language classifier on the rows with non-null ``text`` and ``lang``.

    Document frequencies use all of these rows; weights are fitted on a sample of at most
    ``config.max_examples``. ``doc_id`` is used only for sampling.
    """
    labelled = documents.selectExpr("doc_id", "text", "string(lang) AS label")
    labelled = labelled.filter("text IS NOT NULL AND label IS NOT NULL")
    return train_classifier(
        sample_balanced_examples(labelled, config.max_examples), labelled, config
    )


def identify_languages(documents: DataFrame, model: Classifier) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no labels. Ties are broken alphabetically. Rows are scored independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input produces empty output.
    """
    texts = tasks.repartition_if_small(documents.select("doc_id", "text"))
    predictions = texts.select(
        "doc_id", _predict_language(documents.sparkSession, model).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    model: Classifier,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's labels. Rows are returned unchanged.
    """
    predictions = tasks.repartition_if_small(documents).select(
        F.struct("*").alias("document"),
        _predict_language(documents.sparkSession, model).alias("guess"),
    )
    is_allowed = F.col("guess.lang_pred").isin(
        list(model.labels if languages is None else languages)
    )
    return predictions.filter(is_allowed & (F.col("guess.score") >= min_score)).select(
        "document.*"
    )


def _predict_language(spark: SparkSession, model: Classifier) -> Column:
    tasks.ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_one(text: str | None) -> tuple[str, float]:
        if not broadcast_model.value.labels or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        posteriors = broadcast_model.value.posteriors(text)
        return broadcast_model.value.labels[posteriors.argmax()], posteriors.max()

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array([predict_one(text.as_py()) for text in texts], _PREDICTION_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return F.arrow_udf(
        predict_batch, "lang_pred string, score double"
    ).asNondeterministic()("text")
