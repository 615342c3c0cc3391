"""Score documents with a small causal self-attention model trained on the corpus itself.

The network predicts the class of the next subword, and corpus counts give the subword's probability within that
class (Goodman, 2001). This yields a normalised distribution over the full vocabulary with only a small softmax.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.llm.attention import (
    Adam,
    Architecture,
    ForwardPass,
    Network,
    Weights,
    aligned_copy,
)
from quadrille.llm.batches import (
    lengths_to_bounds,
    flat_bytes,
    iter_slices,
    segment_ids,
    concat_ranges,
)
from quadrille.llm.gather import TERM_SCHEMA, sum_terms, vector_to_terms
from quadrille.llm.lexicon import Lexicon
from quadrille.llm.subwords import Vocabulary

# (fraction of documents, learning rate) for each phase. Per-task weights diverge fastest early in training.
LEARNING_RATE_SCHEDULE = ((1 / 8, 0.02), (3 / 8, 0.01), (1 / 2, 0.003))

_SLICE_BYTES = 1 << 19
_SHUFFLE_BUFFER_BYTES = 2 << 20
_WINDOWS_PER_MICROBATCH = 40
_WINDOWS_PER_STEP = 120


class Windows:
    """Overlapping context windows over encoded texts, with each subword used as a target exactly once.

    A text's first window is left-padded with start tokens. ``counted`` masks out the padding in its last window.
    """

    def __init__(
        self, packed_ids: pa.Array, lexicon: Lexicon, architecture: Architecture
    ):
        data, bounds = flat_bytes(packed_ids)
        self.ids = data.view(lexicon.id_type)
        self.bounds = bounds // lexicon.id_type.itemsize
        stride = architecture.stride
        left_padding = architecture.overlap + 1
        lengths = np.diff(self.bounds)
        window_bounds = lengths_to_bounds(-(-lengths // stride))
        text_starts = (
            window_bounds * stride + np.arange(len(window_bounds)) * left_padding
        )
        token_positions = concat_ranges(text_starts[:-1] + left_padding, lengths)
        window_starts = (
            np.arange(window_bounds[-1]) * stride
            + segment_ids(window_bounds) * left_padding
        )

        def extract_windows(values: np.ndarray, offset: int, width: int) -> np.ndarray:
            padded = np.zeros(text_starts[-1] + architecture.context, values.dtype)
            padded[token_positions] = values
            return np.lib.stride_tricks.sliding_window_view(padded, width)[
                window_starts + offset
            ]

        self.inputs = extract_windows(
            lexicon.rows.take(self.ids), 0, architecture.context
        )
        self.targets = extract_windows(
            lexicon.classes.take(self.ids), left_padding, stride
        )
        self.counted = extract_windows(np.ones(1, bool), left_padding, stride)


class LanguageModel(NamedTuple):
    """A trained language model. Its size depends on the architecture and vocabulary, not on the corpus."""

    architecture: Architecture
    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        encoded_df: DataFrame,
        vocabulary: Vocabulary,
        architecture: Architecture | None = None,
        seed: int = 0,
    ) -> Self:
        """Train for one epoch on rows with ``doc_id`` and the ``ids`` produced by ``Vocabulary.encode``.

        Uses federated averaging (McMahan et al., 2017): in each phase of ``LEARNING_RATE_SCHEDULE``, all tasks
        start from the same weights and train on their own partition, and Spark averages the updates. The result
        therefore varies slightly with the partitioning.

        ``encoded_df`` is scanned five times and should be materialised. Duplicate rows are not removed. Empty
        input gives a uniform distribution over subwords.
        """
        architecture = architecture or Architecture()
        if (
            not 0 <= architecture.overlap < architecture.context
            or architecture.width % 2
        ):
            raise ValueError(
                "windows must overlap by less than their length, and the width must be even"
            )
        lexicon = Lexicon.learn(encoded_df, vocabulary, architecture)
        model = cls(architecture, lexicon, architecture.initial_weights(seed))
        start = 0.0
        split_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), 1024) / 1024
        for fraction, lr in LEARNING_RATE_SCHEDULE:
            model = model._after_phase(
                encoded_df.filter(
                    (split_key >= start) & (split_key < start + fraction)
                ).select("ids"),
                lr,
                seed,
            )
            start += fraction
        return model

    def log10_probability(self, packed_ids: Column) -> Column:
        """Return the log10 probability of an encoded text, including its end-of-text token, or 0 for null."""

        @F.arrow_udf("double")
        def text_scores(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self.score_batch(chunk)
                        for chunk in iter_slices(batch, _SLICE_BYTES)
                    ]
                )
            )

        return text_scores(packed_ids)

    def score_batch(self, packed_ids: pa.Array) -> np.ndarray:
        """Compute ``log10_probability`` for each encoded text in an Arrow batch."""
        windows = Windows(packed_ids, self.lexicon, self.architecture)
        network = Network(
            self.architecture,
            self.architecture.unpack(self.weights),
            self.lexicon.prior,
        )
        class_log_probs = np.empty(windows.targets.shape, np.float32)
        for start in range(0, len(class_log_probs), _WINDOWS_PER_MICROBATCH):
            microbatch = slice(start, start + _WINDOWS_PER_MICROBATCH)
            forward = ForwardPass(
                network, windows.inputs[microbatch], windows.targets[microbatch]
            )
            class_log_probs[microbatch] = forward.log_probabilities().reshape(
                -1, self.architecture.stride
            )
        subword_log_probs = class_log_probs[
            windows.counted
        ] + self.lexicon.log_share_of_class.take(windows.ids)
        return np.bincount(
            segment_ids(windows.bounds), subword_log_probs, len(packed_ids)
        ) / math.log(10)

    def _after_phase(self, encoded_df: DataFrame, lr: float, seed: int) -> Self:
        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in batches
                for chunk in iter_slices(batch["ids"], _SHUFFLE_BUFFER_BYTES)
            )
            weights, num_subwords = self._trained_on(chunks, lr, seed)
            yield vector_to_terms(np.append(weights - self.weights, 1.0) * num_subwords)

        sums = sum_terms(
            encoded_df.mapInArrow(train_partition, TERM_SCHEMA), len(self.weights) + 1
        )
        return self._replace(
            weights=self.weights + (sums[:-1] / max(sums[-1], 1)).astype(np.float32)
        )

    def _trained_on(
        self, chunks: Iterable[pa.Array], lr: float, seed: int
    ) -> tuple[np.ndarray, int]:
        """Train on one partition and return the updated weights and the number of subwords processed."""
        weights = aligned_copy(self.weights)
        gradient = aligned_copy(np.zeros_like(self.weights))
        num_subwords = 0
        network = Network(
            self.architecture, self.architecture.unpack(weights), self.lexicon.prior
        )
        named_gradient = self.architecture.unpack(gradient)
        optimiser = Adam(weights, lr)
        rng = np.random.default_rng(seed)
        for chunk in chunks:
            windows = Windows(chunk, self.lexicon, self.architecture)
            order = rng.permutation(len(windows.inputs))
            for start in range(0, len(order), _WINDOWS_PER_STEP):
                _accumulate_gradient(
                    network,
                    named_gradient,
                    windows,
                    order[start : start + _WINDOWS_PER_STEP],
                )
                optimiser.step(gradient)
                network.refresh()
            num_subwords += len(windows.ids)
        return weights, num_subwords


def _accumulate_gradient(
    network: Network, gradient: Weights, windows: Windows, indices: np.ndarray
) -> None:
    inputs, targets = (
        rows.take(indices, axis=0).astype(np.intp)
        for rows in (windows.inputs, windows.targets)
    )
    loss_mask = windows.counted.take(indices, axis=0)
    for start in range(0, len(indices), _WINDOWS_PER_MICROBATCH):
        microbatch = slice(start, start + _WINDOWS_PER_MICROBATCH)
        ForwardPass(network, inputs[microbatch], targets[microbatch]).add_gradient(
            gradient, loss_mask[microbatch]
        )
