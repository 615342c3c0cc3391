"""Shared fixtures for the corpus tests."""

import pytest
import tiktoken

from quadrille.llm.subwords import SPLIT_PATTERN, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)


@pytest.fixture
def odd_docs(spark):
    """Return edge-case documents.

    Covers null, empty, long and duplicate texts, duplicate rows, null metadata, a null id and conflicting column names.
    """
    return add_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def subwords_of(vocabulary):
    """Return a reference encoder that tokenizes text directly with tiktoken and appends the end-of-text id."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.pieces)}
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: [*encoding.encode_ordinary(text or ""), vocabulary.end_id]
