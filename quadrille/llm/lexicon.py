"""Embedding rows and output classes for a language model, derived from corpus counts before the network is trained.

The network predicts only the class of the next subword, and the counts give the subword's probability within its class.
This is most accurate when members of a class occur in the same contexts, so classes are fitted to bigram counts.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.llm.attention import Architecture
from quadrille.llm.batches import flat_bytes, iter_slices
from quadrille.llm.gather import TERM_SCHEMA, sum_terms, vector_to_terms
from quadrille.llm.subwords import Vocabulary

# Number of context buckets for the preceding subword. The most frequent subwords get one each; rarer ones share them.
NUM_CONTEXTS = 512

_SWEEPS = 4
_SMOOTHING = 0.01
_SLICE_BYTES = 1 << 17


class Lexicon(NamedTuple):
    """The embedding row, class and in-class log probability of each subword id, and the ``prior`` of each class."""

    id_type: np.dtype
    rows: np.ndarray
    classes: np.ndarray
    log_share_of_class: np.ndarray
    prior: np.ndarray

    @classmethod
    def learn(
        cls, encoded_df: DataFrame, vocabulary: Vocabulary, architecture: Architecture
    ) -> Self:
        """Fit a lexicon to the unigram and bigram counts of ``ids``. Subwords sharing an embedding row share a class.

        The result does not depend on row order or partitioning.
        """
        counts = _histogram(
            encoded_df, vocabulary.id_type, lambda ids: ids, vocabulary.end_id + 1
        )
        rows = assign_embedding_rows(counts, architecture)
        pair_counts = count_pairs(encoded_df, vocabulary.id_type, rows)
        return cls.from_counts(
            counts,
            fit_exchange_classes(pair_counts, architecture.classes)[rows],
            vocabulary,
            architecture,
        )

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        classes: np.ndarray,
        vocabulary: Vocabulary,
        architecture: Architecture,
    ) -> Self:
        """Build a lexicon from each id's count and class. Smoothing gives unseen subwords a small probability."""
        smoothed = counts + _SMOOTHING
        totals = np.bincount(classes, smoothed, architecture.classes)
        rows = assign_embedding_rows(counts, architecture)
        prior = (totals / totals.sum()).astype(np.float32)
        return cls(
            vocabulary.id_type,
            rows,
            classes.astype(np.int32),
            np.log(smoothed / totals[classes]),
            prior,
        )


def assign_embedding_rows(counts: np.ndarray, architecture: Architecture) -> np.ndarray:
    """Assign subwords to embedding rows round-robin, most frequent first. Row 0 is reserved for the start of a text."""
    rows = np.empty(len(counts), np.int32)
    rows[np.argsort(-counts, kind="stable")] = 1 + np.arange(len(counts)) % (
        architecture.embeddings - 1
    )
    return rows


def count_pairs(
    encoded_df: DataFrame, id_type: np.dtype, rows: np.ndarray
) -> np.ndarray:
    """Count bigrams by embedding row and context bucket. The context of a text's first subword is the end id."""
    target_offsets = rows.astype(np.intp) * NUM_CONTEXTS
    context_buckets = (rows % NUM_CONTEXTS).astype(np.int16)

    def to_pair_indices(ids: np.ndarray) -> np.ndarray:
        return target_offsets.take(ids) + np.roll(context_buckets.take(ids), 1)

    return _histogram(
        encoded_df, id_type, to_pair_indices, target_offsets.max() + NUM_CONTEXTS
    ).reshape(-1, NUM_CONTEXTS)


def fit_exchange_classes(pair_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign a class to each row of ``count_pairs`` using the exchange algorithm (Kneser and Ney, 1993).

    Each row in turn moves to the class that maximises the bigram likelihood. All-zero rows are assigned round-robin.
    """
    classes = np.arange(len(pair_counts)) % n_classes
    context_counts = np.zeros((pair_counts.shape[1], n_classes))
    class_totals = np.zeros(n_classes)
    for sweep in range(_SWEEPS):
        for row in np.flatnonzero(pair_counts.any(axis=1)):
            contexts = np.flatnonzero(pair_counts[row])
            counts = pair_counts[row, contexts]
            if sweep:
                context_counts[contexts, classes[row]] -= counts
                class_totals[classes[row]] -= counts.sum()
            gains = _n_log_n_delta(context_counts[contexts], counts[:, None]).sum(
                axis=0
            ) - _n_log_n_delta(class_totals, counts.sum())
            classes[row] = gains.argmax()
            context_counts[contexts, classes[row]] += counts
            class_totals[classes[row]] += counts.sum()
    return classes


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n`` when the integer ``counts`` increase by ``increment``."""
    return (counts + increment) * np.log(counts + increment) - counts * np.log(
        counts.clip(1)
    )


def _histogram(
    encoded_df: DataFrame,
    id_type: np.dtype,
    to_bins: Callable[[np.ndarray], np.ndarray],
    n_bins: int,
) -> np.ndarray:
    """Count occurrences of each bin index. ``to_bins`` maps the ids of several whole texts at a time to bin indices."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["ids"], _SLICE_BYTES):
                np.add.at(
                    counts,
                    to_bins(flat_bytes(chunk)[0].view(id_type).astype(np.intp)),
                    1,
                )
        yield vector_to_terms(counts)

    return sum_terms(
        encoded_df.select("ids").mapInArrow(count_partition, TERM_SCHEMA), n_bins
    )
