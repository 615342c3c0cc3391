"""Test the self-attention model against a per-token reference, and word frequencies against a ``Counter``."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadrille.llm import reports, word_frequencies
from quadrille.llm.attention import Architecture, ForwardPass, Network
from quadrille.llm.language_model import LanguageModel
from quadrille.llm.lexicon import Lexicon
from quadrille.llm.subwords import Vocabulary
from quadrille.scratch import Staged
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, get_sample_data_dir

SMALL_ARCHITECTURE = Architecture(
    context=6, overlap=2, width=4, hidden=5, embeddings=7, classes=4
)
LETTER_VOCABULARY = Vocabulary([bytes([letter]) for letter in b"hgfedcba"])


def pack_token_ids(*sequences):
    return pa.array([np.array(ids, "<u2").tobytes() for ids in sequences])


@pytest.fixture(scope="module")
def untrained():
    weights = (
        np.random.default_rng(0)
        .normal(0, 0.6, len(SMALL_ARCHITECTURE.initial_weights(0)))
        .astype(np.float32)
    )
    return LanguageModel(
        SMALL_ARCHITECTURE,
        Lexicon.from_counts(
            np.arange(9.0), np.arange(9) % 4, LETTER_VOCABULARY, SMALL_ARCHITECTURE
        ),
        weights,
    )


def compute_reference_score(model, ids):
    weights = SMALL_ARCHITECTURE.unpack(model.weights)
    lexicon = model.lexicon
    log_prob = 0
    embedding_rows = [0] * (SMALL_ARCHITECTURE.overlap + 1) + lexicon.rows[ids].tolist()
    for pos, target in enumerate(ids):
        context = weights.embedding[
            embedding_rows[
                pos // SMALL_ARCHITECTURE.stride * SMALL_ARCHITECTURE.stride : pos
                + SMALL_ARCHITECTURE.overlap
                + 1
            ]
        ]
        attention = np.exp2(
            context @ (context[-1] @ weights.match)
            + weights.distance_bias[: len(context)][::-1]
        )
        hidden = context[-1] + attention / attention.sum() @ context @ weights.value
        class_scores = (
            np.exp2(
                (hidden + np.tanh(hidden @ weights.expand) @ weights.contract)
                @ weights.output
            )
            * lexicon.prior
        )
        log_prob += (
            math.log(class_scores[lexicon.classes[target]] / class_scores.sum())
            + lexicon.log_share_of_class[target]
        )
    return log_prob / math.log(10)


def test_windowed_scores_match_causal_reference(untrained):
    sequences = [
        random.Random(length).choices(range(9), k=length)
        for length in (1, 3, 4, 5, 8, 9, 400)
    ]
    assert untrained.score_batch(pack_token_ids(*sequences)) == pytest.approx(
        [compute_reference_score(untrained, ids) for ids in sequences], rel=1e-4
    )


@pytest.mark.parametrize("length", range(7))
def test_next_token_probabilities_sum_to_one(untrained, length):
    prefix = list(range(length))
    prefix_score, *extended_scores = untrained.score_batch(
        pack_token_ids(prefix, *([*prefix, next_id] for next_id in range(9)))
    )
    assert sum(
        10 ** (score - prefix_score) for score in extended_scores
    ) == pytest.approx(1, rel=1e-4)


def test_gradient_matches_finite_differences(untrained):
    rng = np.random.default_rng(1)
    weights = untrained.weights.astype(float)
    prior = np.array([0.1, 0.2, 0.3, 0.4])
    inputs = rng.integers(7, size=(3, 6))
    targets = rng.integers(4, size=(3, 4))
    loss_mask = rng.random((3, 4)) < 0.8

    def forward(params):
        return ForwardPass(
            Network(SMALL_ARCHITECTURE, SMALL_ARCHITECTURE.unpack(params), prior),
            inputs,
            targets,
        )

    def loss(params):
        return -forward(params).log_probabilities() @ loss_mask.ravel()

    gradient = np.zeros_like(weights)
    forward(weights).add_gradient(SMALL_ARCHITECTURE.unpack(gradient), loss_mask)
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_extreme_weights_give_finite_scores(untrained):
    scores = untrained._replace(weights=untrained.weights * 30).score_batch(
        pack_token_ids(list(range(9)) * 20, [8])
    )
    assert np.isfinite(scores).all() and (scores <= 0).all()


def test_refreshed_network_matches_new_network_after_weight_update(untrained):
    rng, weights, prior = (
        np.random.default_rng(2),
        untrained.weights.copy(),
        untrained.lexicon.prior,
    )
    batches = [
        (rng.integers(7, size=(3, 6)), rng.integers(4, size=(3, 4))) for _ in range(2)
    ]

    def compute_gradient(network, batch):
        gradient = np.zeros_like(weights)
        ForwardPass(network, *batch).add_gradient(
            SMALL_ARCHITECTURE.unpack(gradient), np.ones((3, 4), bool)
        )
        return gradient

    reused_network = Network(
        SMALL_ARCHITECTURE, SMALL_ARCHITECTURE.unpack(weights), prior
    )
    weights -= 0.1 * compute_gradient(reused_network, batches[0])
    reused_network.refresh()
    new_network = Network(SMALL_ARCHITECTURE, SMALL_ARCHITECTURE.unpack(weights), prior)
    assert (
        compute_gradient(reused_network, batches[1])
        == compute_gradient(new_network, batches[1])
    ).all()


def test_distributed_training_learns_token_order(spark, vocabulary, subwords_of):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 600)) for n in range(600)]
    )
    encoded = Staged(
        docs_df.select("doc_id", vocabulary.encode(F.col("text")).alias("ids"))
    )
    model = LanguageModel.train(encoded.frame, vocabulary)
    unseen_ids = subwords_of(generate_text(-1000, 2000))
    score, shuffled_score = model.score_batch(
        pack_token_ids(unseen_ids, random.Random(0).sample(unseen_ids, len(unseen_ids)))
    )
    (unigram_score,) = model._replace(
        weights=model.architecture.initial_weights(0)
    ).score_batch(pack_token_ids(unseen_ids))
    assert shuffled_score < unigram_score < 1.08 * score


def test_attention_model_beats_unigram_baseline_on_held_out_documents(spark):
    held_out_df = reports.language_model_scores(
        spark, get_sample_data_dir("sf0.1")
    ).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score


@pytest.mark.parametrize("common_words", [0, 30, 250_000])
def test_scores_edge_case_rows(spark, odd_docs, tmp_path, monkeypatch, common_words):
    monkeypatch.setattr(word_frequencies, "COMMON_WORDS", common_words)
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = reports.language_model_scores(spark, str(tmp_path)).collect()

    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    held_out = {
        doc_id
        for doc_id, _ in tokenized
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id not in held_out
        for token in tokens
    )
    total = counts.total()
    expected = []
    for doc_id, tokens in tokenized:
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    assert held_out
    assert_rows([row[:-1] for row in rows], expected)
    scores = {row.doc_id: row.score for row in rows}
    assert all(-math.inf < score < 0 for score in scores.values())
    assert (scores[1], scores[2]) == pytest.approx((scores[7], scores[3]), rel=1e-5)


def test_blank_documents_contain_only_end_tokens(spark):
    docs_df = create_documents_df(spark, [(1, None), (2, ""), (3, " \n")], partitions=1)
    frequencies = word_frequencies.WordFrequencies(docs_df, F.lit(True))
    expected = [(doc_id, 1, 1, math.log10(3.5 / 4)) for doc_id in (1, 2, 3)]
    assert_rows(frequencies.score(frequencies.tally(docs_df, "doc_id")), expected)


def test_empty_corpus_returns_no_scores(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert reports.language_model_scores(spark, str(tmp_path)).collect() == []
