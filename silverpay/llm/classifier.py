"""Sparse multinomial logistic regression on TF-IDF features of character n-grams.

Document frequencies are computed over the full corpus. The weights are fitted on a bounded sample
of labelled texts using follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et
al., 2013). Probabilities are then calibrated by temperature scaling on a holdout from the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.llm import tasks

# Limits the model size to at most 2 ** feature_bits * MAX_LABELS weights.
MAX_LABELS = 256

# Window size, in characters, for n-gram counting. Longer texts are processed in several windows.
_WINDOW = 1 << 18

# Fibonacci hashing: an odd multiplier near 2 ** 32 / golden ratio mixes n-grams into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Every Nth example of each label is held out for temperature calibration.
_CALIBRATION_STEP = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)

type SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier hyperparameters. ``max_examples`` caps the sample, which one task must hold."""

    max_examples: int = 4000
    longest_ngram: int = 3
    feature_bits: int = 18
    fold_case: bool = True
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def ngram_counts(self, text: str) -> SparseVector:
        """Return the hashed n-grams of the full text and their counts."""
        text = text.lower() if self.fold_case else text
        if len(text) <= _WINDOW:
            return _sparse_counts(np.sort(self._ngrams(text, 0)))
        counts = sum(
            np.bincount(self._ngrams(text, start), minlength=1 << self.feature_bits)
            for start in range(0, len(text), _WINDOW)
        )
        return np.flatnonzero(counts), counts[counts > 0]

    def ngrams_held(self, text: str) -> np.ndarray:
        """Return the hashed n-grams of the full text, unordered and possibly with duplicates."""
        if len(folded := text.lower() if self.fold_case else text) > _WINDOW:
            return self.ngram_counts(text)[0]
        return self._ngrams(folded, 0).astype(np.intp)

    def _ngrams(self, text: str, start: int) -> np.ndarray:
        """Return the feature indices of the n-grams that begin in the window at ``start``."""
        window = text[start : start + _WINDOW + self.longest_ngram - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes = [(code_points + 1) * _HASH_MULTIPLIER]
        for offset in range(1, self.longest_ngram):
            hashes.append((hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER)
        return np.concatenate([h[:_WINDOW] for h in hashes]) >> (32 - self.feature_bits)


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted model. ``weights`` has one row for each of the ``features`` not zeroed out by L1."""

    training: TrainingConfig
    idf: np.ndarray
    labels: tuple[str, ...] = ()
    features: np.ndarray | None = None
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None
    temperature: float = 1.0

    def vector(self, text: str) -> SparseVector:
        """Return the text's L2-normalised TF-IDF vector, using sublinear term frequencies."""
        features, counts = self.training.ngram_counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, values / (np.sqrt(values @ values) or 1)

    def posteriors(self, text: str) -> np.ndarray:
        """Return the calibrated probability of each label, given the full text."""
        if not self.labels:
            return np.empty(0)
        features, values = self.vector(text)
        row_indices, padded_weights = self._weight_rows
        logits = values @ padded_weights.take(row_indices.take(features), axis=0)
        return _softmax(logits / self.temperature + self.intercepts)

    @cached_property
    def _weight_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """The feature-to-row index, and the weights padded with a zero row for unused features."""
        row_indices = np.full(len(self.idf), len(self.features), np.int32)
        row_indices[self.features] = np.arange(len(self.features))
        return row_indices, np.pad(self.weights, ((0, 1), (0, 0)))


def sample_balanced_examples(df: DataFrame, max_examples: int) -> DataFrame:
    """Sample about ``max_examples`` rows by row hash, split roughly evenly by ``label``.

    Adds each label's original row count as ``label_rows``, so that training can restore the class
    priors. Drops rows with a null label and raises ``ValueError`` above ``MAX_LABELS`` labels.
    """
    df = df.filter("label IS NOT NULL")
    label_counts = dict(
        df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
    count_map = F.create_map(
        *(F.lit(item) for pair in label_counts.items() for item in pair)
    )
    counted_df = df.withColumn(
        "label_rows", count_map.cast("map<string,bigint>")[F.col("label")]
    )
    quota = -(-max_examples // max(1, len(label_counts)))
    return counted_df.filter(
        F.pmod(F.xxhash64(*df.columns), F.col("label_rows")) < quota
    )


def train_classifier(
    examples: DataFrame, corpus_df: DataFrame, config: TrainingConfig
) -> Classifier:
    """Train on the ``text`` of sampled ``examples``, with document frequencies from ``corpus_df``.

    Examples are deduplicated and null texts are dropped. If no examples remain, the classifier has
    no labels.
    """
    untrained = Classifier(config, _inverse_document_frequencies(corpus_df, config))
    sample_df = (
        examples.filter("text IS NOT NULL")
        .select("text", "label", "label_rows")
        .distinct()
        .orderBy(F.xxhash64("text", "label"))
        .limit(config.max_examples)
        .coalesce(1)
    )
    schema = (
        "labels array<string>, features array<long>, weights array<float>,"
        " intercepts array<double>, temperature double"
    )
    fitted = tasks.map_rows(sample_df, partial(_fit, untrained), schema).toArrow()
    if not len(fitted):
        return untrained
    labels = tuple(fitted["labels"][0].as_py())
    return replace(
        untrained,
        labels=labels,
        features=fitted["features"][0].values.to_numpy(),
        weights=fitted["weights"][0].values.to_numpy().reshape(-1, len(labels)),
        intercepts=fitted["intercepts"][0].values.to_numpy(),
        temperature=fitted["temperature"][0].as_py(),
    )


def _inverse_document_frequencies(
    corpus_df: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Compute smoothed IDF from per-task count arrays, whose extra last slot counts documents."""
    size = 1 << config.feature_bits

    def count_doc_freqs(batches: tasks.Batches) -> tasks.Batches:
        doc_freq = np.zeros(size + 1, np.int64)
        for batch in tasks.rebatch_by_text_size(batches):
            doc_freq[size] += len(batch)
            for text in batch["text"].to_pylist():
                # Duplicate n-grams are assigned the same value, so each counts once without a sort.
                ngrams = config.ngrams_held(text)
                doc_freq[ngrams] = doc_freq.take(ngrams) + 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
        )

    texts_df = tasks.repartition_if_small(
        corpus_df.select("text").filter("text IS NOT NULL")
    )
    partial_counts_df = tasks.map_batches(
        texts_df, count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freq = np.zeros(size + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freq[size]) / (1 + doc_freq[:size]))).astype(np.float32)


def _fit(untrained: Classifier, examples: Iterator[dict]) -> Iterator[tuple]:
    vectors, example_labels, label_counts = [], [], {}
    # The intercepts are learned through a constant bias feature after the hashed features.
    bias_index = len(untrained.idf)
    for example in examples:
        features, values = untrained.vector(example["text"])
        vectors.append(
            (np.append(features, bias_index), np.append(values, np.float32(1)))
        )
        example_labels.append(example["label"])
        label_counts[example["label"]] = example["label_rows"]
    if not vectors:
        return

    labels = sorted(label_counts)
    class_ids = np.array([labels.index(label) for label in example_labels])
    sample_counts = np.bincount(class_ids)
    is_holdout = np.zeros(len(class_ids), bool)
    label_order = np.argsort(class_ids, kind="stable")
    is_holdout[label_order] = (
        tasks.indices_within_runs(sample_counts) + 1
    ) % _CALIBRATION_STEP == 0

    optimizer = _FtrlOptimizer(bias_index + 1, len(labels), untrained.training)
    for _ in range(untrained.training.epochs):
        for i in np.flatnonzero(~is_holdout):
            optimizer.learn(*vectors[i], class_ids[i])
    logits = [optimizer.logits(*vectors[i]) for i in np.flatnonzero(is_holdout)]
    temperature = (
        _fit_temperature(np.array(logits), class_ids[is_holdout]) if logits else 1.0
    )

    used_features = optimizer.used_features()
    used_features = used_features[used_features != bias_index]
    prior_correction = np.log([label_counts[label] for label in labels]) - np.log(
        sample_counts
    )
    intercepts = (
        optimizer.weights(np.array([bias_index]))[0] / temperature + prior_correction
    )
    yield labels, used_features, optimizer.weights(
        used_features
    ).ravel(), intercepts, temperature


class _FtrlOptimizer:
    """FTRL-Proximal optimizer. Each weight is computed in closed form from two accumulators."""

    def __init__(self, features: int, labels: int, config: TrainingConfig):
        self._training = config
        self._pull = np.zeros((features, labels), np.float32)
        self._gradient_norm = np.zeros((features, labels), np.float32)

    def used_features(self) -> np.ndarray:
        return np.flatnonzero(np.abs(self._pull).max(axis=1) > self._training.l1)

    def weights(self, features: np.ndarray) -> np.ndarray:
        config = self._training
        linear_term = self._pull.take(features, axis=0)
        norm = self._gradient_norm.take(features, axis=0)
        quadratic_term = (config.smoothing + norm) / config.learning_rate + config.l2
        return (
            np.clip(linear_term, -config.l1, config.l1) - linear_term
        ) / quadratic_term

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights(features)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        old_norm = self._gradient_norm.take(features, axis=0)
        self._gradient_norm[features] = new_norm = np.sqrt(
            old_norm * old_norm + gradient * gradient
        )
        self._pull[features] += (
            gradient - (new_norm - old_norm) / self._training.learning_rate * weights
        )


def _fit_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    """Return the temperature with the lowest log loss on the holdout examples.

    Targets are smoothed as in Platt scaling, so that a perfectly classified sample does not drive
    the probabilities to exactly one.
    """
    num_examples, num_labels = logits.shape
    targets = (np.eye(num_labels)[class_ids] * num_examples + 1) / (
        num_examples + num_labels
    )
    scaled = logits / _TEMPERATURES[:, None, None]
    log_posteriors = scaled - np.logaddexp.reduce(scaled, axis=2, keepdims=True)
    return float(_TEMPERATURES[np.argmax((targets * log_posteriors).sum(axis=(1, 2)))])


def _sparse_counts(sorted_values: np.ndarray) -> SparseVector:
    """Return the distinct values of a sorted array, cast to indices, and their counts."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return (
        sorted_values.take(boundaries[:-1]).astype(np.intp),
        boundaries[1:] - boundaries[:-1],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
