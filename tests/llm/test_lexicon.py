"""Test bigram counts against a ``Counter``, and output classes against synthetic ground truth."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from quadrille.llm.attention import Architecture
from quadrille.llm.lexicon import (
    NUM_CONTEXTS,
    Lexicon,
    count_pairs,
    fit_exchange_classes,
)
from quadrille.llm.subwords import Vocabulary

NUMBER_VOCABULARY = Vocabulary([b"%d" % number for number in range(700)])


def create_token_ids_df(spark, sequences, partitions):
    rows = [
        (
            (
                None
                if ids is None
                else np.array(
                    [*ids, NUMBER_VOCABULARY.end_id], NUMBER_VOCABULARY.id_type
                ).tobytes()
            ),
        )
        for ids in sequences
    ]
    return spark.createDataFrame(rows, "ids binary").repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 3])
def test_counts_each_bigram_once(spark, partitions):
    sequences = [
        random.Random(length).choices(range(700), k=length)
        for length in (0, 1, 2, 50, 50, 100_000)
    ]
    token_to_row = np.arange(701) % 600 + 1
    delimited = (
        [NUMBER_VOCABULARY.end_id, *ids, NUMBER_VOCABULARY.end_id] for ids in sequences
    )
    expected = Counter(
        (token_to_row[second], token_to_row[first] % NUM_CONTEXTS)
        for ids in delimited
        for first, second in pairwise(ids)
    )
    pair_counts = count_pairs(
        create_token_ids_df(spark, [*sequences, None], partitions),
        NUMBER_VOCABULARY.id_type,
        token_to_row,
    )
    assert {
        cell: pair_counts[cell] for cell in zip(*pair_counts.nonzero(), strict=True)
    } == expected


def test_rows_with_same_context_distribution_share_a_class():
    rng = np.random.default_rng(0)
    true_classes = rng.integers(4, size=60)
    context_probs = rng.dirichlet(np.full(30, 0.3), 4)
    fitted_classes = fit_exchange_classes(
        rng.multinomial(500, context_probs[true_classes]).astype(float), 4
    )
    assert (
        len(set(zip(true_classes, fitted_classes, strict=True)))
        == len(set(fitted_classes))
        == 4
    )


def test_empty_corpus_gives_uniform_token_distribution(spark):
    lexicon = Lexicon.learn(
        create_token_ids_df(spark, [], 1), NUMBER_VOCABULARY, Architecture()
    )
    assert lexicon.prior[lexicon.classes] * np.exp(
        lexicon.log_share_of_class
    ) == pytest.approx(np.full(701, 1 / 701))
