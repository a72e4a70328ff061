"""Resample a corpus to target domain and source weights using per-document sampling rates.

A classifier gives each document a soft membership in the domains of a labelled table; its source is
a hard membership. A document contributes rate x tokens x membership to each group's expected token
count. The rates are fitted by accelerated projected gradient descent on the squared residuals
between those counts and their targets, starting from a uniform rate.

A document's gradient is a per-source term plus the dot product of a per-domain vector and its
posteriors, centred on the source mean. Rates are therefore never stored: each pass replays the
previous steps. The per-source terms stay in a table that is joined to the documents, which scales
to any number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from silverpay.llm import tasks
from silverpay.llm.classifier import (
    Classifier,
    TrainingConfig,
    sample_balanced_examples,
    train_classifier,
)
from silverpay.llm.tokens import Vocabulary
from silverpay.operators.joins import lookup
from silverpay.storage.scratch import materialize

_PROFILE_SCHEMA = (
    "doc_id long, source string, draw double, tokens long, posteriors array<double>"
)

# Deterministic uniform draw in [0, 1) per document, used for stochastic rounding of its rate.
_UNIFORM_DRAW_EXPR = (
    "shiftrightunsigned(xxhash64(bigint(doc_id), coalesce(text, '')), 11) / pow(2, 53)"
)

# Null-safe join key for the source column.
_SOURCE_KEY = "coalesce(concat('=', string(source)), '') AS source_key"

# Per-source optimizer state:
#   held, wanted: token count in the corpus, and target count in a mixture of the same size
#   centre: mean posteriors
#   terms: the source's gradient term for each step
#   before, expected: expected token counts before and after the latest step
#   shift: tokens added to each domain by non-uniform rates within the source
#   lift: tokens the latest gradient would add to the documents whose rates it increases
_SOURCE_SCHEMA = (
    "source_key string, held long, wanted double, centre array<double>, terms array<double>,"
    " before double, expected double, shift array<double>, lift double"
)
_SOURCES_PER_TASK = 20_000

# Fraction of the maximum feasible size used with ``grow``. Converging at the maximum itself takes
# hundreds of steps.
_FEASIBLE_SIZE_FACTOR = 0.97


@dataclass(frozen=True)
class MixtureTargets:
    """Target composition and size of a mixture.

    Weights are relative and reallocate the combined tokens of the listed groups. An unlisted group,
    such as the null source, keeps its share; a listed group with no tokens is ignored. The mixture
    has ``size`` times the tokens of the corpus, and no document's rate exceeds ``max_rate``.
    Sources may be given as a DataFrame with one ``source`` and ``weight`` row per source.

    With ``grow``, ``size`` is a minimum: the mixture grows to within 3% of the largest size at
    which all targets are feasible, if that is larger.
    """

    domains: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] | DataFrame = field(default_factory=dict)
    size: float = 1.0
    max_rate: float = 4.0
    grow: bool = False


@dataclass(frozen=True, eq=False)
class DescentState:
    """Gradient descent state shared by all documents: each step's momentum and per-domain terms."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, centred: np.ndarray, source_terms: np.ndarray) -> np.ndarray:
        """Compute sampling rates by replaying each projected gradient step with its momentum."""
        rates = prev_rates = np.full(len(centred), self.start)
        for (momentum, domain_terms), source_term in zip(self.steps, source_terms.T):
            unclipped = (
                rates
                + momentum * (rates - prev_rates)
                + centred @ domain_terms
                + source_term
            )
            prev_rates = rates
            rates = np.clip(unclipped, 0, self.max_rate)
        return rates


@dataclass(frozen=True, eq=False)
class Mixture:
    """A fitted mixture, with its sampling rates stored as the descent steps that reproduce them.

    ``wanted`` and ``expected`` are the target and expected token counts per domain. ``sources`` has
    one row per source, including the null source. ``size`` is the size the rates were fitted for.
    """

    model: Classifier
    targets: MixtureTargets
    size: float
    descent: DescentState
    sources: DataFrame
    wanted: np.ndarray
    expected: np.ndarray


def train_domain_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(fold_case=False),
) -> Classifier:
    """Train a domain classifier from a label table with ``doc_id`` and ``domain`` columns.

    At most ``config.max_examples`` labels are sampled, and only that sample is broadcast to join
    with the texts. Labels that are null or match no document are ignored.
    """
    domain_labels = labels.selectExpr("doc_id", "string(domain) AS label")
    sampled = sample_balanced_examples(domain_labels, config.max_examples).distinct()
    capped = sampled.orderBy(F.hash("doc_id"), "doc_id", "label").limit(
        config.max_examples
    )
    examples = documents.select("doc_id", "text").join(F.broadcast(capped), "doc_id")
    return train_classifier(examples, documents, config)


def profile_documents(
    documents: DataFrame, model: Classifier, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Materialize token counts and domain posteriors, so fitting reads each text only once.

    Tokens are counted with ``vocabulary`` if given, otherwise by splitting on whitespace, which is
    cheaper but undercounts code and scripts without spaces. Counts include an end-of-document
    token, and null text is treated as empty. Every row is a document, regardless of its id. Other
    columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def profile_batches(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.rebatch_by_text_size(batches):
            tokens = _token_counts(batch["text"], vocabulary)
            posteriors = tasks.as_lists(
                _predict_posteriors(broadcast_model.value, batch["text"])
            )
            with_tokens = batch.drop_columns("text").append_column(
                "tokens", pa.array(tokens)
            )
            yield with_tokens.append_column("posteriors", posteriors)

    texts = documents.selectExpr(
        "bigint(doc_id)",
        "string(source)",
        f"{_UNIFORM_DRAW_EXPR} AS draw",
        "coalesce(text, '') AS text",
    )
    return materialize(
        tasks.map_batches(
            tasks.repartition_if_small(texts), profile_batches, _PROFILE_SCHEMA
        )
    )


def tempered_source_weights(profiles: DataFrame, exponent: float) -> DataFrame:
    """Return a ``weight`` for each non-null ``source``: its token count raised to ``exponent``.

    An exponent below one flattens the source distribution.
    """
    with_source = profiles.filter("source IS NOT NULL")
    return with_source.groupBy("source").agg(
        F.pow(F.sum("tokens"), exponent).alias("weight")
    )


def fit_mixture(
    profiles: DataFrame,
    model: Classifier,
    targets: MixtureTargets,
    *,
    tolerance: float = 1e-3,
    source_tolerance: float = 1e-2,
    max_steps: int = 60,
) -> Mixture:
    """Fit sampling rates until every group's expected share is within ``tolerance`` of its target.

    A small source would pass that check regardless of its rate, so each source's residual must also
    be within ``source_tolerance`` times its own share of the corpus.

    If the rate bounds make the targets infeasible, the result is the least-squares solution.
    Residuals are preconditioned with the inverse Gram matrix of the memberships, which makes a step
    size of 1 safe and lets small and overlapping groups converge as fast as large ones. With
    posteriors centred on their source mean, that matrix splits into a dense block for the domains
    and a diagonal block for the sources.
    """
    num_domains = len(model.labels)
    sources = _source_targets(profiles, targets.sources, num_domains)
    corpus_stats = sources.select(
        F.expr("count(*) AS sources"),
        F.expr("coalesce(sum(held), 0) AS tokens"),
        F.expr("coalesce(min(try_divide(held, wanted)), 0) AS supply"),
        _sum_per_domain("held * centre[{at}]", num_domains).alias("natural"),
        _sum_per_domain("wanted * centre[{at}]", num_domains).alias("by_sources_alone"),
    ).first()
    domain_tokens = np.array(corpus_stats.natural)
    target_tokens = _reallocate_tokens(
        domain_tokens, [targets.domains.get(name) for name in model.labels]
    )
    target_shift = target_tokens - corpus_stats.by_sources_alone
    num_partitions = tasks.group_count(corpus_stats.sources, _SOURCES_PER_TASK)

    size_bound = min(
        [
            corpus_stats.supply,
            *(domain_tokens[target_tokens > 0] / target_tokens[target_tokens > 0]),
        ]
    )
    size = _feasible_target_size(size_bound, targets)
    descent = DescentState(float(min(size, targets.max_rate)), targets.max_rate)
    initial_tokens = F.col("held") * descent.start
    sources = sources.withColumns(
        {"before": initial_tokens, "expected": initial_tokens}
    )
    preconditioner = _pseudo_inverse(
        _gram_matrix(profiles, sources, num_domains),
        negligible=1e-9 * corpus_stats.tokens,
    )

    shift = np.zeros(num_domains)
    expected = descent.start * domain_tokens
    steps_since_restart, loss = 0, np.inf
    while True:
        totals = _collect_totals(sources, size, num_domains)
        prev_shift, shift = shift, np.array(totals.shift)
        prev_expected = expected
        expected = np.array(totals.expected)
        thresholds = size * np.array(
            [tolerance * corpus_stats.tokens] * (num_domains + 1) + [source_tolerance]
        )
        converged = (
            np.abs([*(size * target_tokens - expected), *totals.gaps]) <= thresholds
        ).all()
        stalled = (
            np.abs([*(expected - prev_expected), *totals.moves]) < thresholds / 100
        ).all()
        next_size = min(
            size,
            _feasible_target_size(
                _size_upper_bound(descent, target_shift, totals), targets
            ),
        )
        stop_early = descent.steps and stalled and next_size == size
        if converged or stop_early or len(descent.steps) >= max_steps:
            return Mixture(
                model, targets, size, descent, sources, size * target_tokens, expected
            )
        size = next_size
        if descent.steps:
            residual = size * target_shift - shift
            prev_loss = loss
            loss = residual @ preconditioner @ residual + totals.loss
            steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 0

        momentum = steps_since_restart / (steps_since_restart + 3)
        domain_terms = preconditioner @ (
            size * target_shift - shift - momentum * (shift - prev_shift)
        )
        descent = replace(descent, steps=(*descent.steps, (momentum, domain_terms)))
        updated_sources = _update_source_stats(
            profiles, _with_next_term(sources, size, momentum), descent, num_domains
        )
        sources = materialize(updated_sources.coalesce(num_partitions))


def document_rates(profiles: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the sampling rate and copy count of each document.

    Returns ``doc_id``, ``source``, ``tokens``, ``posteriors``, ``rate`` and ``copies``. Posteriors
    follow the order of the model's labels. ``copies`` is the rate rounded up or down by a hash of
    the id and text, so duplicate rows get the same count.
    """
    descent = mixture.descent
    columns = profiles.columns

    def add_rates(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            rates = descent.rates(
                _centre_posteriors(batch), tasks.as_matrix(batch["terms"])
            )
            yield batch.select(columns).append_column("rate", pa.array(rates))

    joined = _join_sources(
        profiles, mixture.sources.select("source_key", "centre", "terms")
    )
    with_rates = tasks.map_batches(joined, add_rates, f"{_PROFILE_SCHEMA}, rate double")
    return with_rates.withColumn("copies", _copy_count()).drop("draw")


def resample(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row, unchanged, according to the copy count ``document_rates`` assigns it.

    Rates depend only on text and source, so they are recomputed from the text and only the
    per-source terms are joined to the documents.
    """
    tasks.ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(mixture.model)
    descent = mixture.descent

    def compute_rates(texts: pa.Array, centres: pa.Array, terms: pa.Array) -> pa.Array:
        centred = _predict_posteriors(broadcast_model.value, texts) - tasks.as_matrix(
            centres
        )
        return pa.array(descent.rates(centred, tasks.as_matrix(terms)))

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call for each reference.
    rate_udf = F.arrow_udf(compute_rates, "double").asNondeterministic()
    with_draws = tasks.repartition_if_small(documents).select(
        F.struct("*").alias("document"),
        "source",
        F.expr(f"{_UNIFORM_DRAW_EXPR} AS draw"),
    )
    joined = _join_sources(
        with_draws, mixture.sources.select("source_key", "centre", "terms")
    )
    with_rates = joined.withColumn("rate", rate_udf("document.text", "centre", "terms"))
    return with_rates.select(F.inline(F.array_repeat("document", _copy_count())))


def _copy_count() -> Column:
    return F.expr("int(floor(rate + draw))")


def _token_counts(texts: pa.Array, vocabulary: Vocabulary | None) -> np.ndarray:
    if vocabulary:
        return vocabulary.encode(texts)[1]
    return np.array(
        [len(text.split()) + 1 for text in texts.cast(pa.binary()).to_pylist()]
    )


def _predict_posteriors(model: Classifier, texts: pa.Array) -> np.ndarray:
    posteriors = [model.posteriors(text.as_py() or "") for text in texts]
    return np.array(posteriors).reshape(len(texts), len(model.labels))


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup(
        df.selectExpr("*", _SOURCE_KEY), sources, "source_key", spread_by="draw"
    )


def _centre_posteriors(batch: pa.RecordBatch) -> np.ndarray:
    return tasks.as_matrix(batch["posteriors"]) - tasks.as_matrix(batch["centre"])


def _sum_per_domain(sql_template: str, num_domains: int) -> Column:
    """Sum a SQL expression for each domain, substituting the domain index for ``{at}``."""
    sums = (
        F.expr(f"coalesce(sum({sql_template.format(at=i)}), 0)")
        for i in range(num_domains)
    )
    return F.array(*sums).cast("array<double>")


def _reallocate_tokens(
    token_counts: np.ndarray, weights: list[float | None]
) -> np.ndarray:
    """Reallocate the combined tokens of the weighted groups in proportion to their weights."""
    weights = np.array(weights, float)
    eligible = ~np.isnan(weights) & (token_counts > 0)
    target_tokens = token_counts.copy()
    if (weights[eligible] < 0).any():
        raise ValueError("target weights must not be negative")
    if weights[eligible].sum() > 0:
        target_tokens[eligible] = (
            token_counts[eligible].sum() * weights[eligible] / weights[eligible].sum()
        )
    return target_tokens


def _source_targets(
    profiles: DataFrame, weights: Mapping[str, float] | DataFrame, num_domains: int
) -> DataFrame:
    """Build the initial per-source state, with targets computed as in ``_reallocate_tokens``."""
    if not isinstance(weights, DataFrame):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights = profiles.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
    source_totals = profiles.groupBy("source").agg(
        F.sum("tokens").alias("held"),
        _sum_per_domain("tokens * posteriors[{at}]", num_domains).alias("parts"),
    )
    sources = materialize(
        source_totals.join(weights.select("source", "weight"), "source", "left")
    )
    weighted = sources.filter("weight IS NOT NULL")
    total_tokens, total_weight, min_weight = weighted.selectExpr(
        "sum(held)", "sum(weight)", "min(weight)"
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("target weights must not be negative")
    target_tokens = F.col("weight") * F.lit(
        total_tokens / total_weight if total_weight else None
    )
    return sources.select(
        F.expr(_SOURCE_KEY),
        "held",
        F.coalesce(target_tokens, "held").cast("double").alias("wanted"),
        F.expr("transform(parts, part -> part / held) AS centre"),
        F.array().cast("array<double>").alias("terms"),
        F.array_repeat(F.lit(0.0), num_domains).alias("shift"),
        F.lit(0.0).alias("lift"),
    )


def _gram_matrix(
    profiles: DataFrame, sources: DataFrame, num_domains: int
) -> np.ndarray:
    """Compute the token-weighted Gram matrix of centred posteriors from per-task partial sums."""
    num_entries = num_domains * num_domains

    def compute_partial_sums(batches: tasks.Batches) -> tasks.Batches:
        sums = np.zeros(num_entries)
        for batch in batches:
            centred = _centre_posteriors(batch)
            sums += ((centred.T * batch["tokens"].to_numpy()) @ centred).ravel()
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    joined = _join_sources(profiles, sources).select("tokens", "posteriors", "centre")
    partial_sums = tasks.map_batches(
        joined, compute_partial_sums, "place long, value double"
    )
    sums = np.zeros(num_entries)
    for flat_index, value in (
        partial_sums.groupBy("place")
        .sum("value")
        .coalesce(1 + num_entries // 1024)
        .collect()
    ):
        sums[flat_index] = value
    return sums.reshape(num_domains, num_domains)


def _pseudo_inverse(gram: np.ndarray, negligible: float) -> np.ndarray:
    """Compute the pseudo-inverse, discarding eigenvalues at or below ``negligible``.

    The threshold is absolute because homogeneous sources leave only rounding error in the matrix.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    significant = eigenvalues > negligible
    return (eigenvectors[:, significant] / eigenvalues[significant]) @ eigenvectors[
        :, significant
    ].T


def _feasible_target_size(size_bound: float, targets: MixtureTargets) -> float:
    """Return the target size, given an upper bound on the size feasible with rates capped at 1."""
    if not targets.grow:
        return targets.size
    return max(
        targets.size, float(_FEASIBLE_SIZE_FACTOR * targets.max_rate * size_bound)
    )


def _size_upper_bound(
    descent: DescentState, target_shift: np.ndarray, totals: Row
) -> float:
    """Use the latest gradient to bound the size that is feasible with rates capped at 1.

    A mixture's projection onto any direction is maximized by selecting only the documents with a
    positive projection, while the projection of the targets grows linearly with size.
    """
    target_projection = (
        descent.steps[-1][1] @ target_shift + totals.demand if descent.steps else 0
    )
    return totals.lift / target_projection if target_projection > 0 else np.inf


def _with_next_term(sources: DataFrame, size: float, momentum: float) -> DataFrame:
    residual = (
        size * F.col("wanted")
        - F.col("expected")
        - momentum * F.expr("expected - before")
    )
    return sources.withColumn(
        "terms", F.array_append("terms", residual / F.col("held"))
    )


def _update_source_stats(
    profiles: DataFrame, sources: DataFrame, descent: DescentState, num_domains: int
) -> DataFrame:
    """Update source statistics for the latest step, pre-aggregating batches before the shuffle."""
    passthrough_columns = ["held", "wanted", "centre", "terms", "before"]

    def compute_partial_sums(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            centred = _centre_posteriors(batch)
            terms = tasks.as_matrix(batch["terms"])
            tokens = batch["tokens"].to_numpy()
            expected_tokens = descent.rates(centred, terms) * tokens
            lifts = (
                np.maximum(centred @ descent.steps[-1][1] + terms[:, -1], 0) * tokens
            )
            source_indices = batch["source_key"].dictionary_encode().indices.to_numpy()
            order = np.argsort(source_indices, kind="stable")
            group_starts = np.flatnonzero(np.diff(source_indices[order], prepend=-1))
            shifts = np.add.reduceat(
                (expected_tokens[:, None] * centred)[order], group_starts
            )
            stats = batch.select(["source_key", *passthrough_columns]).take(
                order[group_starts]
            )
            stats = stats.append_column(
                "expected", pa.array(np.bincount(source_indices, expected_tokens))
            )
            stats = stats.append_column("shift", tasks.as_lists(shifts))
            yield stats.append_column(
                "lift", pa.array(np.bincount(source_indices, lifts))
            )

    source_state = sources.withColumn("before", F.col("expected")).select(
        "source_key", *passthrough_columns
    )
    joined = _join_sources(profiles, source_state).select(
        *source_state.columns, "tokens", "posteriors"
    )
    partial_sums = tasks.map_batches(joined, compute_partial_sums, _SOURCE_SCHEMA)
    return partial_sums.groupBy("source_key").agg(
        *(F.first(name).alias(name) for name in passthrough_columns),
        F.sum("expected").alias("expected"),
        _sum_per_domain("shift[{at}]", num_domains).alias("shift"),
        F.sum("lift").alias("lift"),
    )


def _collect_totals(sources: DataFrame, size: float, num_domains: int) -> Row:
    """Collect per-domain totals and convergence statistics.

    The maximum source residual and maximum last-step change are each given in tokens and as a rate.
    """

    def compute_max_abs(tokens: Column) -> Column:
        magnitudes = (F.abs(tokens), F.abs(tokens) / F.col("held"))
        return F.array(
            *(F.coalesce(F.max(magnitude), F.lit(0.0)) for magnitude in magnitudes)
        )

    residual = size * F.col("wanted") - F.col("expected")
    return sources.select(
        _sum_per_domain("shift[{at}]", num_domains).alias("shift"),
        _sum_per_domain("shift[{at}] + expected * centre[{at}]", num_domains).alias(
            "expected"
        ),
        compute_max_abs(residual).alias("gaps"),
        compute_max_abs(F.expr("expected - before")).alias("moves"),
        F.sum(residual * residual / F.col("held")).alias("loss"),
        F.expr("sum(lift) AS lift"),
        F.expr("sum(wanted * try_element_at(terms, -1)) AS demand"),
    ).first()
