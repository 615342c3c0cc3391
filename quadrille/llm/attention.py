"""Forward and backward passes of a single causal self-attention block over batches of context windows."""

import math
from collections.abc import Callable
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Scores are base-2 logits because exp2 is the cheapest exponential. Clipping here keeps it within float32 range.
_MAX_SCORE = 56.0
_CACHE_LINE_BYTES = 64


class Weights(NamedTuple):
    """Named views of a flat weight vector.

    With a single head, only the product of the query and key projections matters; it is stored as ``match``.
    """

    embedding: np.ndarray
    match: np.ndarray
    distance_bias: np.ndarray
    value: np.ndarray
    expand: np.ndarray
    contract: np.ndarray
    output: np.ndarray


class Architecture(NamedTuple):
    """Network dimensions.

    A window has ``context`` positions. The first ``overlap`` repeat the end of the previous window and only provide
    context; each of the rest predicts which of ``classes`` the next subword belongs to. ``width`` must be even.
    """

    context: int = 32
    overlap: int = 8
    width: int = 16
    hidden: int = 32
    embeddings: int = 2048
    classes: int = 64

    @property
    def stride(self) -> int:
        """The number of scored positions per window."""
        return self.context - self.overlap

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the shape of each ``Weights`` field."""
        projection_shape = (self.width, self.width)
        feed_forward_shapes = [(self.width, self.hidden), (self.hidden, self.width)]
        attention_shapes = [projection_shape, (self.context,), projection_shape]
        return [
            (self.embeddings, self.width),
            *attention_shapes,
            *feed_forward_shapes,
            (self.width, self.classes),
        ]

    def unpack(self, vector: np.ndarray) -> Weights:
        """Split a flat weight vector into named views that share its memory."""
        parts = np.split(vector, list(accumulate(map(math.prod, self.shapes())))[:-1])
        return Weights(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self.shapes(), strict=True)
            )
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights that attend to nearby positions and initially predict the class priors."""
        vector = np.random.default_rng(seed).standard_normal(
            sum(map(math.prod, self.shapes())), np.float32
        )
        vector *= 0.5 / math.sqrt(self.width)
        weights = self.unpack(vector)
        weights.distance_bias[:] = -np.log2(1 + np.arange(self.context))
        weights.output[:] = 0
        return vector


class Network:
    """Model weights, precomputed values shared across batches, and reusable activation buffers.

    The probability of a class is proportional to its ``prior`` times 2 to the power of its output score.
    """

    def __init__(self, architecture: Architecture, weights: Weights, prior: np.ndarray):
        self.weights = weights
        self.prior = aligned_copy(prior)
        dtype = prior.dtype
        self.distance = np.arange(architecture.overlap, architecture.context)[
            :, None
        ] - np.arange(architecture.context)
        self.causal_mask = _allocate_aligned(dtype, *self.distance.shape)
        # A matmul with ones sums short rows and broadcasts the sums, both much faster than the NumPy built-ins.
        self.ones = aligned_copy(
            np.ones((architecture.context, architecture.width), dtype)
        )
        self.backwards = Weights(
            np.empty(0), *(aligned_copy(matrix.T) for matrix in weights[1:])
        )
        self.activations = cache(partial(Activations, architecture, dtype))
        self.refresh()

    def refresh(self) -> None:
        """Recompute the mask and the transposes in ``backwards`` (output scaled by the prior) after a weight update."""
        self.causal_mask[:] = np.exp2(self.weights.distance_bias)[self.distance] * (
            self.distance >= 0
        )
        for transposed, matrix in zip(
            self.backwards[1:], self.weights[1:], strict=True
        ):
            transposed[:] = matrix.T
        self.backwards.output[:] *= self.prior[:, None]


class Activations:
    """Preallocated buffers for a batch of windows. Each is cache-line aligned and reused across batches."""

    def __init__(self, architecture: Architecture, number: np.dtype, batch_size: int):
        context = architecture.context
        stride = architecture.stride
        width = architecture.width
        allocate = partial(_allocate_aligned, number)
        n_rows = batch_size * stride
        self.seen = allocate(batch_size, context, width)
        self.keys = allocate(batch_size, width, context)
        self.queries = allocate(batch_size, stride, width)
        self.attention = allocate(batch_size, stride, context)
        self.own, self.attention_totals, self.attended, self.mixed, self.state = (
            allocate(n_rows, width) for _ in range(5)
        )
        # Buffers that are never needed at the same time share memory.
        self.hidden, self.d_mean = _allocate_shared_views(
            number, (n_rows, architecture.hidden), self.attention.shape
        )
        output_shape = n_rows, architecture.classes
        self.odds, self.d_hidden, self.d_scores = _allocate_shared_views(
            number, output_shape, self.hidden.shape, self.attention.shape
        )
        self.scale, self.d_seen = _allocate_shared_views(
            number, self.state.shape, self.seen.shape
        )
        self.row_starts = np.arange(n_rows) * architecture.classes


class ForwardPass:
    """A forward pass over a batch of windows: ``inputs`` are embedding indices, ``targets`` are next-token classes.

    Buffers are updated in place to keep the batch in the CPU cache. A pass is therefore valid only
    until the next pass through the same network.
    """

    def __init__(self, network: Network, inputs: np.ndarray, targets: np.ndarray):
        self.network = network
        self.inputs = inputs
        self.targets = targets.ravel()
        self.batch = network.activations(len(inputs))
        self.hits = self.batch.row_starts + self.targets
        # Extreme scores are rare, so checking a few sums afterwards is cheaper than checking every score up front.
        with np.errstate(all="ignore"):
            self._evaluate(np.exp2)
            log2_values = np.log2(
                np.concatenate(
                    [self.batch.attention_totals[:, 0], self.total, self.target_odds]
                )
            )
        if not np.abs(log2_values).max() <= _MAX_SCORE:
            self._evaluate(_clipped_exp2)

    def _evaluate(self, exp2: Callable[..., np.ndarray]) -> None:
        network = self.network
        batch = self.batch
        weights = self.network.weights
        stride, (context, width) = batch.queries.shape[1], network.ones.shape

        weights.embedding.take(self.inputs, axis=0, out=batch.seen, mode="clip")
        batch.own.reshape(batch.queries.shape)[:] = batch.seen[:, -stride:]
        batch.keys[:] = batch.seen.mT
        np.matmul(batch.own, weights.match, out=batch.queries.reshape(-1, width))
        exp2(
            np.matmul(batch.queries, batch.keys, out=batch.attention),
            out=batch.attention,
        )
        batch.attention *= network.causal_mask
        np.matmul(
            batch.attention.reshape(-1, context),
            network.ones,
            out=batch.attention_totals,
        )
        np.matmul(
            batch.attention, batch.seen, out=batch.attended.reshape(batch.queries.shape)
        )
        batch.attended /= batch.attention_totals

        np.matmul(batch.attended, weights.value, out=batch.mixed)
        batch.mixed += batch.own
        np.tanh(
            np.matmul(batch.mixed, weights.expand, out=batch.hidden), out=batch.hidden
        )
        np.matmul(batch.hidden, weights.contract, out=batch.state)
        batch.state += batch.mixed
        exp2(np.matmul(batch.state, weights.output, out=batch.odds), out=batch.odds)
        self.total, self.target_odds = batch.odds @ network.prior, batch.odds.take(
            self.hits
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        return np.log(
            self.target_odds * self.network.prior.take(self.targets)
        ) - np.log(self.total)

    def add_gradient(self, gradient: Weights, loss_mask: np.ndarray) -> None:
        """Accumulate the negative log-likelihood gradient for the targets in ``loss_mask``. Invalidates this pass."""
        d_mixed = self._through_feed_forward(
            gradient, self._through_output(gradient, loss_mask)
        )
        _scatter_add_rows(
            gradient.embedding,
            self.inputs.ravel(),
            self._through_attention(gradient, d_mixed),
        )

    def _through_output(self, gradient: Weights, loss_mask: np.ndarray) -> np.ndarray:
        prior = self.network.prior
        errors = self.batch.odds
        state = self.batch.state
        scale = self.batch.scale
        errors.reshape(-1)[self.hits] = self.target_odds - self.total / prior.take(
            self.targets
        )
        scale[:] = (loss_mask.ravel() / self.total * math.log(2))[:, None]
        state *= scale
        gradient.output[:] += state.T @ errors * prior
        d_state = np.matmul(errors, self.network.backwards.output, out=state)
        d_state *= scale
        return d_state

    def _through_feed_forward(
        self, gradient: Weights, d_state: np.ndarray
    ) -> np.ndarray:
        batch = self.batch
        transposed_weights = self.network.backwards
        gradient.contract[:] += batch.hidden.T @ d_state
        d_hidden = np.matmul(d_state, transposed_weights.contract, out=batch.d_hidden)
        d_hidden *= np.subtract(
            1, np.square(batch.hidden, out=batch.hidden), out=batch.hidden
        )
        gradient.expand[:] += batch.mixed.T @ d_hidden
        d_state += np.matmul(d_hidden, transposed_weights.expand, out=batch.mixed)
        return d_state

    def _through_attention(self, gradient: Weights, d_mixed: np.ndarray) -> np.ndarray:
        network, batch, (batch_size, stride, width) = (
            self.network,
            self.batch,
            self.batch.queries.shape,
        )
        gradient.value[:] += batch.attended.T @ d_mixed
        d_attended = np.matmul(d_mixed, network.backwards.value, out=batch.mixed)
        d_attended /= batch.attention_totals
        d_embeddings = np.matmul(
            batch.attention.mT,
            d_attended.reshape(batch.queries.shape),
            out=batch.d_seen,
        )

        d_attended *= math.log(2)
        batch.attended *= d_attended
        d_scores = np.matmul(
            d_attended.reshape(batch.queries.shape), batch.keys, out=batch.d_scores
        )
        np.matmul(
            batch.attended,
            network.ones.reshape(width, -1),
            out=batch.d_mean.reshape(batch_size * stride, -1),
        )
        d_scores -= batch.d_mean
        d_scores *= batch.attention
        d_position_bias = np.ones(batch_size, d_scores.dtype) @ d_scores.reshape(
            batch_size, -1
        )
        np.add.at(gradient.distance_bias, network.distance.ravel(), d_position_bias)

        d_queries = np.matmul(
            d_scores, batch.seen, out=batch.attended.reshape(batch.queries.shape)
        ).reshape(-1, width)
        gradient.match[:] += batch.own.T @ d_queries
        d_mixed += np.matmul(d_queries, network.backwards.match, out=batch.mixed)
        d_embeddings += np.matmul(d_scores.mT, batch.queries, out=batch.seen)
        batch.seen[:, :-stride], batch.seen[:, -stride:] = 0, d_mixed.reshape(
            batch.queries.shape
        )
        d_embeddings += batch.seen
        return d_embeddings


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates a flat weight vector in place."""

    def __init__(self, vector: np.ndarray, rate: float):
        self._vector = vector
        self._rate = rate
        self._steps = 0
        self._sum, self._squares = (
            aligned_copy(np.zeros_like(vector)) for _ in range(2)
        )

    def step(self, gradient: np.ndarray) -> None:
        """Apply one weight update and zero the gradient for the next step."""
        self._steps += 1
        # The offset keeps the moments of unused embeddings from decaying into slow subnormal numbers.
        gradient += 1e-15
        self._sum *= 0.9
        self._sum += gradient
        self._squares *= 0.99
        self._squares += np.square(gradient, out=gradient)
        update = np.sqrt(self._squares, out=gradient)
        update += 1e-2
        np.divide(self._sum, update, out=update)
        update *= self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._vector -= update
        gradient.fill(0)


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy so that SIMD loads do not span two cache lines."""
    copy = _allocate_aligned(values.dtype, *values.shape)
    copy[:] = values
    return copy


def _allocate_aligned(number: np.dtype, *shape: int) -> np.ndarray:
    buffer = np.empty(math.prod(shape) * number.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, number, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _allocate_shared_views(
    number: np.dtype, *shapes: tuple[int, ...]
) -> list[np.ndarray]:
    buffer = _allocate_aligned(number, max(map(math.prod, shapes)))
    return [buffer[: math.prod(shape)].reshape(shape) for shape in shapes]


def _clipped_exp2(scores: np.ndarray, out: np.ndarray) -> np.ndarray:
    return np.exp2(scores.clip(-_MAX_SCORE, _MAX_SCORE), out=out)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to the given rows. ``np.add.at`` is only fast in 1-D, so columns are paired as complex numbers."""
    complex_dtype = np.result_type(table.dtype, np.complex64)
    table_pairs = table.view(complex_dtype)
    value_pairs = values.reshape(len(row_indices), -1).view(complex_dtype)
    for column in range(table_pairs.shape[1]):
        np.add.at(table_pairs[:, column], row_indices, value_pairs[:, column])
