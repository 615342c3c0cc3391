"""Executor-side routines to compute, merge and solve regression summaries.

Rows ``[1, x1, ..., xp, y]`` are summarised by the triangular factor R of their QR decomposition. R'R
equals their Gram matrix, so R is sufficient for any least-squares computation while losing only half as
many digits of precision. Two factors are merged by stacking them and factorising again (the tall-skinny
QR, or TSQR, of Demmel, Grigori, Hoemmen and Langou, 2012).

Each column is shifted by its *origin*, the value in its range closest to 0. This preserves precision for
columns with a small spread and a large offset, such as microsecond timestamps.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A column's residual is treated as numerical noise below this fraction of the column's norm.
NOISE_TOLERANCE = 1e-12

# A task flushes its buffered summaries once they hold more than this many values.
NUMBERS_HELD = 4_000_000

_NUMBERS_PER_KEY = 100
_SUMMARIES_PER_BATCH = 1_000

Record = dict[str, Any]
Batches = Iterator[pa.RecordBatch]


class Solution(NamedTuple):
    """A least-squares fit: coefficients, design matrix rank and sum of squared residuals.

    ``anchor`` is a reference point: a fitted value followed by its feature values. Predicting relative to it avoids
    catastrophic cancellation between a large intercept and large features.
    """

    coefficients: np.ndarray
    rank: int
    sse: float
    anchor: np.ndarray


class Summary(NamedTuple):
    """Mergeable QR summary of a group of rows. ``low`` and ``high`` bound each column and determine its origin."""

    n_rows: int
    first_line: int
    shifted_factor: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_rows(
        cls, rows: np.ndarray, weights: np.ndarray | float = 1.0, first_line: int = 0
    ) -> "Summary":
        """Build a summary from a matrix with columns ``[1, x1, ..., xp, y]``."""
        low, high = rows.min(0), rows.max(0)
        shifted = (rows - _compute_origin(low, high)) * np.sqrt(
            np.reshape(weights, (-1, 1))
        )
        return cls(len(rows), first_line, np.linalg.qr(shifted, mode="r"), low, high)

    @classmethod
    def from_record(cls, record: Any) -> "Summary":
        """Deserialize a summary from a Row or dictionary."""
        low = np.array(record["low"])
        high = np.array(record["high"])
        factor = np.reshape(record["shifted_factor"], (-1, len(low)))
        return cls(record["n_rows"], record["first_line"], factor, low, high)

    def to_record(self) -> Record:
        """Serialize the summary to a dictionary, flattening the factor."""
        return {**self._asdict(), "shifted_factor": self.shifted_factor.ravel()}

    @property
    def origin(self) -> np.ndarray:
        """The offset subtracted from each column."""
        return _compute_origin(self.low, self.high)

    def merged(self, other: "Summary") -> "Summary":
        """Return a new summary that combines this one with ``other``."""
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        origin = _compute_origin(low, high)
        factor = np.linalg.qr(
            np.vstack([self._measured_from(origin), other._measured_from(origin)]),
            mode="r",
        )
        return Summary(
            self.n_rows + other.n_rows,
            min(self.first_line, other.first_line),
            factor,
            low,
            high,
        )

    def penalised(self, penalty: float) -> "Summary":
        """Return a summary with a ridge (L2) penalty, added as one row per feature that shrinks its slope to 0."""
        penalty_rows = math.sqrt(penalty) * np.eye(len(self.low))[1:-1]
        return self._replace(
            shifted_factor=np.linalg.qr(
                np.vstack([self.shifted_factor, penalty_rows]), mode="r"
            )
        )

    def means(self) -> np.ndarray:
        """Return the means of ``[x1, ..., xp, y]``."""
        return (
            self.origin + self.shifted_factor[0] / (self.shifted_factor[0, 0] or 1.0)
        )[1:]

    def centred(self) -> np.ndarray:
        """Return the R factor of the mean-centred ``[x1, ..., xp, y]``. Constant columns are exactly 0."""
        return self.shifted_factor[1:, 1:]

    def noise(self) -> np.ndarray:
        """Return each centred column's noise floor: the norm attributable to arithmetic or input rounding error."""
        rounding_error = (
            np.finfo(float).eps * np.abs(self.origin) * abs(self.shifted_factor[0, 0])
        )
        return (NOISE_TOLERANCE * _column_norms(self.shifted_factor) + rounding_error)[
            1:
        ]

    def sst(self) -> float:
        """Return the total sum of squares of y, or 0 if its variation is within the noise floor."""
        y_norm = math.hypot(*self.centred()[:, -1])
        return y_norm * y_norm if y_norm > self.noise()[-1] else 0.0

    def rmse(self, slopes: np.ndarray, anchor: np.ndarray) -> float:
        """Return the root mean squared error on these rows for the model given by ``slopes`` and ``anchor``."""
        shifted_intercept = (
            anchor[0] - self.origin[-1] + slopes @ (self.origin[1:-1] - anchor[1:])
        )
        return math.hypot(
            *self.shifted_factor @ [shifted_intercept, *slopes, -1.0]
        ) / math.sqrt(self.n_rows)

    def _measured_from(self, origin: np.ndarray) -> np.ndarray:
        return self.shifted_factor + np.outer(
            self.shifted_factor[:, 0], self.origin - origin
        )


def solve(summary: Summary) -> Solution:
    """Compute the minimum-norm least-squares solution.

    Linearly independent features are selected from the centred columns, so offsets have no effect. Every other column,
    including y, is then expressed as an affine combination of those, giving one equation per independent term.
    """
    centred = summary.centred()
    means = summary.means()
    pivots, r_rows, residual_norm, noise = _eliminate_columns(centred, summary.noise())
    weights = np.linalg.solve(np.triu(r_rows[:, pivots]), r_rows)
    tolerance = noise[:-1] / np.abs(np.diag(r_rows[:, pivots]))[:, None]
    feature_weights = np.where(
        np.abs(weights[:, :-1]) > tolerance, weights[:, :-1], 0.0
    )
    feature_weights[:, pivots] = np.eye(len(pivots))
    intercepts = means[:-1] - means[pivots] @ feature_weights
    intercepts[
        np.abs(intercepts)
        <= NOISE_TOLERANCE * np.abs(means[pivots]) @ np.abs(feature_weights)
    ] = 0.0

    equations = np.block(
        [
            [np.ones((1, 1)), intercepts[None]],
            [np.zeros((len(pivots), 1)), feature_weights],
        ]
    )
    coefficients = _solve_min_norm(
        equations, np.append(means[-1] - means[pivots] @ weights[:, -1], weights[:, -1])
    )
    shifted_means = summary.shifted_factor[0] / (summary.shifted_factor[0, 0] or 1.0)
    anchor_y = summary.origin[-1] + (
        shifted_means[-1] - shifted_means[1:-1] @ coefficients[1:]
    )
    return Solution(
        coefficients,
        len(equations),
        residual_norm * residual_norm,
        np.append(anchor_y, summary.origin[1:-1]),
    )


def summarize_batches(
    batches: Batches, key: Sequence[str], schema: pa.Schema
) -> Batches:
    """Aggregate a partition into one summary per key, or several if the buffer fills and is flushed early."""

    def iter_summaries() -> Iterator[tuple[tuple, Summary]]:
        buffer: dict[tuple, Summary] = {}
        buffer_size = 0
        for batch in batches:
            line_ids = batch["line_id"].to_numpy()
            weights = batch["weight"].to_numpy()
            for key_values, idx, rows in _iter_groups(batch, key):
                group = tuple(key_values.values())
                summary = Summary.of_rows(rows, weights[idx], int(line_ids[idx].min()))
                buffer_size += (
                    0 if group in buffer else rows.shape[1] ** 2 + _NUMBERS_PER_KEY
                )
                buffer[group] = (
                    buffer[group].merged(summary) if group in buffer else summary
                )
            if buffer_size > NUMBERS_HELD:
                yield from buffer.items()
                buffer, buffer_size = {}, 0
        yield from buffer.items()

    records = (
        {**dict(zip(key, group, strict=True)), **summary.to_record()}
        for group, summary in iter_summaries()
    )
    return _to_batches(records, schema)


def product_batches(batches: Batches, key: Sequence[str], schema: pa.Schema) -> Batches:
    """Compute the raw cross products ``gram`` (X'X) and ``moment`` (X'y) for each key in each batch."""
    products = (
        (key_values, rows.T @ rows)
        for batch in batches
        for key_values, _, rows in _iter_groups(batch, key)
    )
    records = (
        {**key_values, "gram": sums[:-1, :-1].ravel(), "moment": sums[-1, :-1]}
        for key_values, sums in products
    )
    return _to_batches(records, schema)


def merge_batches(batches: Batches, key: Sequence[str], schema: pa.Schema) -> Batches:
    """Merge summaries already sorted by key into one per key, adding the solution if ``schema`` includes it."""

    def build_record(fields: Record, summary: Summary) -> Record:
        if "coefficients" in schema.names:
            fields = {**fields, **solve(summary)._asdict(), "sst": summary.sst()}
        return {**fields, **summary.to_record()}

    rows = (row for batch in batches for row in batch.to_pylist())
    summaries = (
        ({name: row[name] for name in key}, Summary.from_record(row)) for row in rows
    )
    return _to_batches(
        (build_record(*merged) for merged in _merge_consecutive_summaries(summaries)),
        schema,
    )


def compute_leverages(
    features: pa.Array, origin: np.ndarray, inverse_factor: np.ndarray
) -> pa.Array:
    """Compute each row's leverage from the feature origin and the inverse R factor of the shifted design matrix."""
    shifted = features.flatten().to_numpy().reshape(len(features), len(origin)) - origin
    # Accumulate by column so identical rows get identical results; matmul rounding can depend on row position.
    transformed = np.tile(inverse_factor[0], (len(shifted), 1))
    for column, weights in zip(shifted.T, inverse_factor[1:], strict=True):
        transformed += np.outer(column, weights)
    return pa.array(np.square(transformed).sum(axis=1))


def correlation_matrices(summaries: pa.Array) -> pa.Array:
    """Return each summary's flattened correlation matrix of ``[y, x1, ..., xp]``, with nulls for constant columns."""
    matrices = []
    for record in summaries.to_pylist():
        columns = np.roll(Summary.from_record(record).centred(), 1, axis=1)
        norms = _column_norms(columns)
        has_variance = norms > 0
        unit_vectors = columns / np.where(has_variance, norms, 1.0)
        correlations = np.clip(unit_vectors.T @ unit_vectors, -1.0, 1.0)
        matrices.append(
            np.where(np.outer(has_variance, has_variance), correlations, None)
            .ravel()
            .tolist()
        )
    return pa.array(matrices, pa.list_(pa.float64()))


def _compute_origin(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.append(0.0, np.clip(0.0, low[1:], high[1:]))


def _eliminate_columns(
    matrix: np.ndarray, noise: np.ndarray
) -> tuple[list[int], np.ndarray, float, np.ndarray]:
    """Run pivoted Gram-Schmidt; return the pivots, their rows of R, the last column's residual norm and the noise.

    Columns are eliminated by largest residual norm first. Each is tested for linear dependence against its own noise
    floor, never another column's scale, and zeroed if dependent so its noise is not mistaken for a small feature.
    """
    norms = _column_norms(matrix)
    scales = np.where(norms > 0, norms, 1.0)
    residuals, noise = matrix / scales, noise / scales
    pivots, r_rows = [], []
    while True:
        residual_norms = np.sqrt(np.einsum("ij,ij->j", residuals, residuals))
        is_negligible = residual_norms <= noise
        residuals[:, is_negligible & (residual_norms > 0)] = residual_norms[
            is_negligible
        ] = 0.0
        if is_negligible[:-1].all() or len(pivots) == len(residuals):
            return (
                pivots,
                np.reshape(r_rows, (-1, len(norms))),
                float(residual_norms[-1] * norms[-1]),
                noise * scales,
            )
        pivot = int((residual_norms * norms)[:-1].argmax())
        unit_vector = residuals[:, pivot] / residual_norms[pivot]
        projections = unit_vector @ residuals
        residuals -= np.outer(unit_vector, projections)
        residuals[:, pivot] = 0.0
        noise = np.maximum(
            noise, np.abs(projections) * (noise[pivot] / residual_norms[pivot])
        )
        pivots.append(pivot)
        r_rows.append(projections * norms)


def _solve_min_norm(equations: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of independent equations, pivoting on largest terms to keep small ones exact."""
    order = list(
        dict.fromkeys(
            [*np.abs(equations).argmax(axis=1).tolist(), *range(equations.shape[1])]
        )
    )
    q, r = np.linalg.qr(equations[:, order].T)
    solution = np.empty(len(order))
    # Reversing the lower triangular system makes it upper triangular, so it is solved without row pivoting.
    solution[order] = q @ np.linalg.solve(r.T[::-1, ::-1], rhs[::-1])[::-1]
    return solution


def _iter_groups(
    batch: pa.RecordBatch, key: Sequence[str]
) -> Iterator[tuple[Record, np.ndarray, np.ndarray]]:
    """Yield the key values, row indices and ``[1, x1, ..., xp, y]`` matrix for each group in a batch."""
    indexed = pa.table(batch.select(key)).append_column(
        "_at", pa.array(np.arange(len(batch)))
    )
    groups = indexed.group_by(key, use_threads=False).aggregate([("_at", "list")])
    y = batch["y"].to_numpy()
    features = batch["features"]
    flat_features = features.values.to_numpy()
    offsets = features.offsets.to_numpy()
    for key_values, row_indices in zip(
        groups.select(key).to_pylist(), groups["_at_list"], strict=True
    ):
        idx = row_indices.values.to_numpy()
        x = flat_features[offsets[idx, None] + np.arange(key_values["n_features"])]
        yield key_values, idx, np.column_stack([np.ones(len(idx)), x, y[idx]])


def _merge_consecutive_summaries(
    summaries: Iterator[tuple[Record, Summary]],
) -> Iterator[tuple[Record, Summary]]:
    for key_values, group in groupby(summaries, key=lambda item: item[0]):
        yield key_values, reduce(Summary.merged, (summary for _, summary in group))


def _to_batches(records: Iterator[Record], schema: pa.Schema) -> Batches:
    while chunk := list(islice(records, _SUMMARIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _column_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each column, avoiding overflow from squaring."""
    return np.hypot.reduce(matrix, axis=0, initial=0.0)
