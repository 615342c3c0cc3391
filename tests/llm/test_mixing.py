"""Test domain mixing: recompute token counts from the fitted rates and posteriors and compare them to the targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadrille.frames import create_local_df
from quadrille.llm import reports
from quadrille.llm.mixing import fit_mixture, train_domain_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, get_sample_data_dir

LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    languages = ["en"] * 8 + ["de", "fr"]
    monolingual_rows = [
        (n, generate_text(n, 40 + n % 50, languages[n % 10]), languages[n % 10])
        for n in range(600)
    ]
    bilingual_rows = [
        (n, generate_text(n, 30) + " " + generate_text(n, 30, "de"))
        for n in range(600, 700)
    ]
    docs_df = create_documents_df(spark, monolingual_rows + bilingual_rows)
    return docs_df, train_domain_classifier(
        docs_df, docs_df.filter("doc_id < 100").selectExpr("doc_id", "lang AS domain")
    )


def count_expected_tokens(rows):
    totals = Counter()
    for row in rows:
        totals.update(
            {
                domain: row.rate * row.n_tokens * posterior
                for domain, posterior in row.posteriors.items()
            }
        )
    return totals


def test_expected_tokens_meet_the_targets(corpus):
    docs_df, classifier = corpus
    rows = (
        fit_mixture(
            docs_df,
            classifier,
            {"en": 2, "de": 1, "fr": 1, "unknown": 5},
            budget=40_000,
        )
        .rates(docs_df)
        .collect()
    )
    assert count_expected_tokens(rows) == pytest.approx(
        {"en": 20_000, "de": 10_000, "fr": 10_000}, rel=2e-3
    )
    assert all(
        row.n_tokens == len(row.text.split()) and abs(row.copies - row.rate) < 1
        for row in rows
    )
    assert all(row.posteriors[row.lang] > 0.9 for row in rows if row.lang)
    assert sum(0.1 < row.posteriors["de"] < 0.9 for row in rows if not row.lang) > 50
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        40_000, rel=0.05
    )


def test_infeasible_targets_clamp_rates_to_bounds(corpus):
    docs_df, classifier = corpus
    mixture = fit_mixture(
        docs_df,
        classifier,
        {"fr": 1},
        max_rate=2,
        tokens=F.col("n_chars"),
        max_iterations=6,
    )
    rows = mixture.rates(docs_df).collect()
    assert {row.rate for row in rows if row.lang == "fr"} == {2}
    assert all(0 <= row.rate < 0.1 for row in rows if row.lang == "en")
    assert mixture.expected == pytest.approx(count_expected_tokens(rows), rel=1e-5)
    assert mixture.expected["fr"] < mixture.target["fr"]


def test_sample_language_shares_match_target_weights(spark):
    sample_dir = get_sample_data_dir("sf0.01")
    rates_df = reports.mixing_rates(spark, sample_dir).join(
        reports.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    tokens_by_lang = dict(
        rates_df.groupBy("lang").agg(F.expr("sum(rate * n_tokens)")).collect()
    )
    shares = {
        lang: total / sum(tokens_by_lang.values())
        for lang, total in tokens_by_lang.items()
    }
    assert shares == pytest.approx(reports.LANGUAGE_WEIGHTS, abs=0.01)


def test_resamples_edge_case_rows(spark, odd_docs):
    labels_df = create_local_df(
        spark,
        [(1, "a"), (1, "a"), (11, "a"), (-12, "b"), (2, "c"), (5, None), (None, "d")],
        LABELS_SCHEMA,
    )
    mixture = fit_mixture(
        odd_docs,
        train_domain_classifier(odd_docs, labels_df),
        {"a": 9, "b": 1},
        max_iterations=3,
    )
    assert mixture.classifier.domains == ["a", "b"]
    rows = mixture.rates(odd_docs).collect()
    copies = {row.doc_id: row.copies for row in rows}
    assert (
        len(rows) == len(EDGE_CASE_TEXTS)
        and copies[2] == copies[3] == copies[4] == 0
        and copies[-12] > 1
    )
    assert_rows(
        mixture.resample(odd_docs),
        [row for row in odd_docs.collect() for _ in range(copies[row.doc_id])],
    )


def test_corpus_is_unchanged_without_labels(spark, no_docs):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "more")])
    classifier = train_domain_classifier(
        docs_df, create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert_rows(
        fit_mixture(docs_df, classifier, {"en": 1}).resample(docs_df), docs_df.collect()
    )
    assert fit_mixture(no_docs, classifier, {"en": 1}).rates(no_docs).collect() == []


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError, match="not negative"):
        fit_mixture(*corpus, {"en": -1})
