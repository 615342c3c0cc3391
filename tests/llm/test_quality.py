"""Tests for the co-trained quality classifier: held-out accuracy, pseudo-label exchange, and edge cases."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quadrille.frames import create_local_df
from quadrille.llm import reports
from quadrille.llm.quality import co_train
from quadrille.llm.quality_views import VIEWS, extract_features
from quadrille.llm.softmax import SoftmaxClassifier
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, get_sample_data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def test_softmax_recovers_true_weights():
    features = np.random.default_rng(0).normal(3, 1, (500, 2))
    positive_prob = 1 / (1 + np.exp(-(features @ [2, -1] - 3)))
    model = SoftmaxClassifier.fit(
        features, np.column_stack([1 - positive_prob, positive_prob]), 1e-6
    )
    assert np.allclose(model.log_odds(features), features @ [2, -1] - 3, atol=0.1)


def test_features_are_independent_of_batching():
    texts = pa.array([text for _, text in EDGE_CASE_TEXTS])
    batched = extract_features(texts, pa.array([[3]] * len(texts)))
    assert np.isfinite(batched).all()
    assert all(
        (extract_features(texts[n : n + 1], pa.array([[3]])) == batched[n]).all()
        for n in range(len(texts))
    )


def test_feature_views_are_independent():
    text = generate_text(0)
    texts = pa.array([text, text.upper(), text.replace(" ", "\n")])
    original, uppercase, reflowed = extract_features(texts, pa.array([[1], [1], [2]]))
    text_view, page_view = VIEWS
    assert (original[page_view] == uppercase[page_view]).all() and (
        original[text_view] != uppercase[text_view]
    ).any()
    assert (original[text_view] == reflowed[text_view]).all() and (
        original[page_view] != reflowed[page_view]
    ).any()


def test_accuracy_and_calibration_on_held_out_labels(spark):
    docs, labels = (
        reports.read_table(spark, get_sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored = (
        co_train(docs, labels.filter("doc_id % 2 = 0"))
        .score(docs)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    y_true, y_score = np.array(scored.select("quality", "quality_score").collect()).T
    assert np.mean((y_score >= 0.5) == y_true) >= 0.97
    assert np.mean((y_score - y_true) ** 2) < 0.02


def test_page_view_pseudo_labels_correct_text_view_on_low_quality_documents(spark):
    clean = [(n, generate_text(n), "en", "library") for n in range(200)]
    uppercase = [(n, generate_text(n).upper(), "en", "farm") for n in range(200, 300)]
    noisy = [
        (
            n,
            generate_text(n, 20).upper() + generate_text(n, 60).replace("e", "#"),
            "en",
            "farm",
        )
        for n in range(300, 400)
    ]
    docs = create_documents_df(spark, clean + uppercase + noisy)
    labels = create_local_df(
        spark,
        [(n, 1) for n in range(20)] + [(n, 0) for n in range(200, 220)],
        LABELS_SCHEMA,
    )
    baseline = co_train(docs, labels, exchanges=0)
    co_trained = co_train(docs, labels, exchanges=2, confidence=0.8)
    noisy_df = docs.filter("doc_id >= 300")
    before, after = (
        model.score(noisy_df).agg(F.avg("text_score")).first()[0]
        for model in (baseline, co_trained)
    )
    assert before > 0.5 > after
    assert all(to_text and to_page for to_text, to_page in co_trained.pseudo_labels)


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 1),
        (1, 1),
        (8, 1),
        (11, 1),
        (9, 0),
        (10, 0),
        (5, 1),
        (5, 0),
        (6, None),
        (None, 0),
        (99, 1),
        (2, 7),
    ]
    model = co_train(
        odd_docs, create_local_df(spark, labels, LABELS_SCHEMA), exchanges=1
    )
    rows = model.score(odd_docs).collect()
    scores = {row.doc_id: row.quality_score for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert scores[2] == scores[3] == scores[4] == 0
    assert scores[10] < 0.5 < min(scores[7], scores[None])
    assert_rows(
        model.accept(odd_docs),
        [row for row in odd_docs.collect() if scores[row.doc_id] >= 0.5],
    )


def test_accepts_all_non_blank_texts_without_labels(spark, no_docs):
    model = co_train(no_docs, create_local_df(spark, [], LABELS_SCHEMA), exchanges=1)
    assert model.score(no_docs).collect() == []
    assert_rows(
        model.accept(create_documents_df(spark, [(1, "word"), (2, " ")])).select(
            "doc_id"
        ),
        [(1,)],
    )
