"""Tests that fitted sampling rates meet their mixture targets."""

from collections import Counter

import pytest

from silverpay.llm.mixing import (
    MixtureTargets,
    document_rates,
    fit_mixture,
    profile_documents,
    resample,
    tempered_source_weights,
    train_domain_model,
)
from silverpay.llm.queries import DOMAIN_WEIGHTS, mixing_rates, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, domain string"


def make_document_text(doc_id):
    """Generate text whose domain depends on the ID: 60% "de", 20% "es" and 20% an even mix."""
    es_words = {0: 60, 1: 30}.get(doc_id % 5, 0)
    return f"{generate_text(doc_id, 60 - es_words + doc_id % 7, 'de')} {generate_text(doc_id, es_words, 'es')}"


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (n, make_document_text(n), None, ["hot", "hot", "small", None][n % 4])
        for n in range(100, 1100)
    ]
    labels = [(n, "es" if n % 5 == 0 else "de") for n in range(100, 400) if n % 5 != 1]
    input_df = with_clashing_columns(documents(spark, rows))
    model = train_domain_model(
        input_df, make_df(spark, [*labels, (101, None), (None, "x")], LABELS_SCHEMA)
    )
    return input_df, model, profile_documents(input_df, model)


def fit_sampling_rates(corpus, targets):
    _, model, profiles_df = corpus
    return document_rates(
        profiles_df, fit_mixture(profiles_df, model, targets)
    ).collect()


def expected_token_share(rows, membership_fn):
    return sum(r.rate * r.tokens * membership_fn(r) for r in rows) / sum(
        r.tokens for r in rows
    )


def test_expected_tokens_meet_domain_and_source_targets(corpus):
    rows = fit_sampling_rates(
        corpus, MixtureTargets({"de": 1, "es": 1}, {"hot": 1, "small": 1, "absent": 9})
    )
    assert expected_token_share(rows, lambda row: row.posteriors[1]) == pytest.approx(
        0.5, abs=2e-3
    )
    assert expected_token_share(rows, lambda row: row.source == "hot") == pytest.approx(
        0.375, abs=3e-3
    )
    assert expected_token_share(rows, lambda row: row.source is None) == pytest.approx(
        0.25, abs=3e-3
    )
    es_doc, mixed_doc, de_doc = (
        next(r for r in rows if r.doc_id == n) for n in (1000, 1016, 1004)
    )
    assert (
        es_doc.posteriors[1]
        > 0.9
        > mixed_doc.posteriors[1]
        > 0.1
        > de_doc.posteriors[1]
    )
    assert es_doc.rate > mixed_doc.rate > de_doc.rate


def test_rates_are_clipped_to_bounds(corpus):
    rows = fit_sampling_rates(
        corpus, MixtureTargets({"de": 16, "es": 84}, size=0.35, max_rate=1)
    )
    assert (min(row.rate for row in rows), max(row.rate for row in rows)) == (0, 1)
    assert expected_token_share(rows, lambda row: row.posteriors[1]) == pytest.approx(
        0.35 * 0.84, abs=1e-3
    )


def test_infeasible_targets_saturate_rate_bounds(corpus):
    rows = fit_sampling_rates(corpus, MixtureTargets({"de": 0, "es": 1}, max_rate=1))
    assert all(row.rate == 1 for row in rows if row.doc_id % 5 == 0)
    assert all(row.rate == 0 for row in rows if row.doc_id % 5 > 1)
    with pytest.raises(ValueError):
        fit_sampling_rates(corpus, MixtureTargets({"de": -1}))


def test_grow_approaches_largest_feasible_mixture(corpus):
    rows = fit_sampling_rates(
        corpus, MixtureTargets({"de": 3, "es": 7}, size=0.1, max_rate=1, grow=True)
    )
    max_tokens = surplus = 0
    for row in sorted(rows, key=lambda row: -row.posteriors[1]):
        surplus += row.tokens * (row.posteriors[1] - 0.7)
        max_tokens += row.tokens * (surplus >= 0)
    assert 0.96 <= sum(row.rate * row.tokens for row in rows) / max_tokens <= 1.01
    size = expected_token_share(rows, lambda row: 1)
    assert expected_token_share(
        rows, lambda row: row.posteriors[1]
    ) / size == pytest.approx(0.7, abs=2e-3)


def test_grow_keeps_requested_size_despite_tiny_source(spark, corpus):
    rows = [(1, generate_text(1, 50_000), None, "large"), (2, "zu", None, "tiny")]
    profiles_df = profile_documents(documents(spark, rows), corpus[1])
    targets = MixtureTargets(
        {}, tempered_source_weights(profiles_df, 0.5), size=0.6, max_rate=1, grow=True
    )
    rates = document_rates(
        profiles_df, fit_mixture(profiles_df, corpus[1], targets)
    ).collect()
    assert {r.source: r.rate for r in rates} == pytest.approx(
        {"large": 0.6, "tiny": 1}, abs=0.01
    )


def test_resample_replicates_rows_according_to_sampling_rates(corpus):
    input_df, model, profiles_df = corpus
    weights_df = tempered_source_weights(profiles_df, exponent=0.5)
    source_weights = dict(weights_df.collect())
    assert source_weights["hot"] / source_weights["small"] == pytest.approx(
        2**0.5, rel=0.01
    )
    mixture = fit_mixture(
        profiles_df, model, MixtureTargets({"de": 1, "es": 1}, weights_df)
    )
    rates = document_rates(profiles_df, mixture).collect()
    resampled_df = resample(input_df, mixture)
    assert resampled_df.dtypes == input_df.dtypes
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(
        {r.doc_id: r.copies for r in rates}
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rates)
    assert sum(row.copies for row in rates) == pytest.approx(
        sum(r.rate for r in rates), rel=0.05
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, request.param)
    yield
    spark.conf.set(conf_key, original_value)


def source_tokens(rows):
    """Return per-source token counts in the corpus and their expected counts after resampling."""
    corpus_tokens = Counter()
    mixture_tokens = Counter()
    for row in rows:
        corpus_tokens[row.source] += row.tokens
        mixture_tokens[row.source] += row.rate * row.tokens
    return corpus_tokens, mixture_tokens


def test_high_cardinality_sources_meet_targets(spark, corpus, either_join):
    sources = [f"small{n // 2}" for n in range(1998)] + ["hot"] * 999
    input_df = documents(
        spark,
        [(n, make_document_text(n), None, source) for n, source in enumerate(sources)],
    )
    profiles_df = profile_documents(input_df, corpus[1])
    targets = MixtureTargets(
        {"de": 2, "es": 1}, tempered_source_weights(profiles_df, exponent=0.5)
    )
    mixture = fit_mixture(profiles_df, corpus[1], targets)
    rows = document_rates(profiles_df, mixture).collect()

    corpus_tokens, mixture_tokens = source_tokens(rows)
    scale = corpus_tokens.total() / sum(
        tokens**0.5 for tokens in corpus_tokens.values()
    )
    on_target_count = sum(
        mixture_tokens[source]
        == pytest.approx(scale * corpus_tokens[source] ** 0.5, rel=0.01)
        for source in corpus_tokens
    )
    assert on_target_count == 1000
    assert expected_token_share(rows, lambda row: row.posteriors[1]) == pytest.approx(
        1 / 3, abs=1e-3
    )
    copies = Counter(row.doc_id for row in resample(input_df, mixture).collect())
    assert copies == Counter({row.doc_id: row.copies for row in rows})


def test_sources_with_negligible_token_share_meet_targets(spark, corpus):
    rows = [
        (1, generate_text(1, 50_000), None, None),
        (2, "zu", None, ""),
        (3, "zu", None, "b"),
    ]
    profiles_df = profile_documents(documents(spark, rows), corpus[1])
    mixture = fit_mixture(
        profiles_df, corpus[1], MixtureTargets(sources={"": 1, "b": 3})
    )
    rates = {
        row.source: row.rate for row in document_rates(profiles_df, mixture).collect()
    }
    assert rates == pytest.approx({None: 1, "": 0.5, "b": 1.5})


def test_token_counts_match_tokenizer_when_vocabulary_is_given(
    spark, corpus, vocabulary, plain_ids
):
    profiles_df = profile_documents(
        documents(spark, EDGE_CASE_ROWS), corpus[1], vocabulary
    )
    expected = [(doc_id, len(plain_ids(text))) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert Counter(
        (row.doc_id, row.tokens) for row in profiles_df.collect()
    ) == Counter(expected)


def test_training_mixture_token_shares_match_domain_weights(spark, data_dir, plain_ids):
    dataset_dir = f"{data_dir}/sf0.01"
    texts = dict(
        read_table(spark, dataset_dir, "documents").select("doc_id", "text").collect()
    )
    rows = mixing_rates(spark, dataset_dir).collect()
    token_counts = [len(plain_ids(texts[row.doc_id])) for row in rows]
    shares = {
        domain: sum(
            row.rate * count * row[f"p_{domain}"]
            for row, count in zip(rows, token_counts)
        )
        / sum(token_counts)
        for domain in DOMAIN_WEIGHTS
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=1e-3)
    assert [row.tokens for row in rows] == token_counts


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
@pytest.mark.parametrize("labels", [[(1, "de"), (5, "en"), (5, "en"), (6, "de")], []])
def test_handles_edge_case_rows_and_missing_labels(spark, rows, labels):
    input_df = documents(spark, rows)
    model = train_domain_model(input_df, make_df(spark, labels, LABELS_SCHEMA))
    profiles_df = profile_documents(input_df, model)
    mixture = fit_mixture(
        profiles_df, model, MixtureTargets({"de": 1, "en": 9}, {"a": 1, "b": 9})
    )
    rates = document_rates(profiles_df, mixture).collect()
    assert len(rates) == len(rows) and all(
        0 <= row.rate <= 4 and row.tokens >= 1 for row in rates
    )
    assert resample(input_df, mixture).count() == sum(row.copies for row in rates)
