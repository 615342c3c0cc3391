"""Tests that encoding by distinct words matches tokenizing the full text."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quadrille.llm.subwords import Encoder
from tests.llm.corpus import generate_text

TEXT_FRAGMENTS = [*"    \n\t\xa0\x1cé😀1.'", "s", "Word", "<|endoftext|>"]
RANDOM_TEXTS = [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 30)) for n in range(20_000)
]


@pytest.mark.parametrize(
    "texts",
    [
        RANDOM_TEXTS,
        [generate_text(0, 30_000), None, generate_text(1, lang="fr")],
        [None, ""],
        [" "],
    ],
    ids=len,
)
def test_token_ids_match_full_text_tokenization(vocabulary, subwords_of, texts):
    encoded = Encoder(vocabulary).encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, vocabulary.id_type).tolist() for ids in encoded] == list(
        map(subwords_of, texts)
    )


def test_peak_memory_is_bounded_for_many_distinct_words(vocabulary, subwords_of):
    texts = [
        " ".join(f"w{n:x}" for n in range(start, start + 500))
        for start in range(0, 400_000, 500)
    ]
    encoder = Encoder(vocabulary)
    batch = pa.array(texts)
    encoder.encode(batch[:1])
    tracemalloc.start()
    try:
        encoded = encoder.encode(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * batch.nbytes
    token_ids = [
        np.frombuffer(text_ids, vocabulary.id_type).tolist()
        for text_ids in encoded.to_pylist()
    ]
    assert token_ids == list(map(subwords_of, texts))
