"""Resample a corpus to target token shares per domain, given probabilistic domain membership.

A classifier gives each document a posterior over the domains. A document with ``n`` tokens that is sampled
``rate`` times contributes an expected ``rate * n * posterior`` tokens to each domain, and the sampling rates are
fitted so that these expectations sum to the targets.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.llm.batches import (
    as_matrix,
    flat_bytes,
    segment_histograms,
    iter_slices,
    matrix_to_list_array,
    word_offsets,
)
from quadrille.llm.gather import TERM_SCHEMA, sum_terms, vector_to_terms, draw
from quadrille.llm.softmax import SoftmaxClassifier
from quadrille.scratch import Staged

_TRIGRAM_BITS = 9
_L2_PENALTY = 0.01
_SLICE_BYTES = 1 << 18


class DomainClassifier(NamedTuple):
    """Logistic regression on the hashed byte trigrams of a whole text."""

    domains: list[str]
    model: SoftmaxClassifier | None

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability for each of ``domains``, as float32."""
        if self.model is None:
            return np.empty((len(texts), 0), np.float32)
        return np.exp(self.model.log_posteriors(_trigram_features(texts))).astype(
            np.float32
        )


class RateRule(NamedTuple):
    """The iteration history of an accelerated projected gradient descent (Beck and Teboulle, 2009).

    A document's gradient is its posterior times the per-domain residuals. ``excesses`` holds one small residual vector
    per iteration, so any task can recompute any document's rate and no rates are stored between iterations.
    """

    start: float
    max_rate: float
    excesses: list[np.ndarray]

    def descend(
        self, posteriors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replay the descent. Return the rates, the lookahead point for the next gradient, and the previous rates."""
        rates = lookahead = previous = np.full(len(posteriors), float(self.start))
        for iteration, residual in enumerate(self.excesses):
            previous = rates
            rates = (lookahead - posteriors @ residual).clip(0, self.max_rate)
            lookahead = rates + iteration / (iteration + 3) * (rates - previous)
        return rates, lookahead, previous


class Mixture(NamedTuple):
    """Fitted sampling rates, with each domain's ``available``, ``target`` and ``expected`` token counts."""

    classifier: DomainClassifier
    rule: RateRule
    tokens: Column
    available: dict[str, float]
    target: dict[str, float]
    expected: dict[str, float]

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add or replace ``n_tokens``, ``posteriors`` (by domain), ``rate`` and ``copies``.

        ``copies`` is the stochastically rounded rate, so it equals the rate in expectation. The rounding is
        determined by ``seed``, ``doc_id`` and ``text``. Null texts and texts without words get a rate of 0.
        """
        posteriors, rate = self._judge()
        by_domain = F.map_from_arrays(
            F.lit(self.classifier.domains).cast("array<string>"), posteriors
        )
        copies = _sample_copy_count(rate, seed)
        return docs.withColumns(
            {
                "n_tokens": self.tokens,
                "posteriors": by_domain,
                "rate": rate,
                "copies": copies,
            }
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row unchanged ``copies`` times, as computed by ``rates``. Does not shuffle."""
        copies_df = docs.select(
            F.struct("*").alias("row"),
            _sample_copy_count(self._judge()[1], seed).alias("copies"),
        )
        return copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")

    def _judge(self) -> tuple[Column, Column]:
        classifier, rule = self.classifier, self.rule

        @F.arrow_udf("posteriors array<float>, rate double")
        def predict_posteriors_and_rate(texts: pa.Array) -> pa.Array:
            posteriors = classifier.posteriors(texts)
            rates = rule.descend(posteriors)[0]
            return pa.StructArray.from_arrays(
                [matrix_to_list_array(posteriors), rates], ["posteriors", "rate"]
            )

        prediction = predict_posteriors_and_rate("text")
        return prediction["posteriors"], F.when(
            F.col("text").rlike(r"\S"), prediction["rate"]
        ).otherwise(0.0)


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 5000
) -> DomainClassifier:
    """Train on at most ``max_labelled`` rows of ``labels`` (``doc_id, domain``). Null labels are ignored."""

    @F.arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(_trigram_features(texts))

    valid_labels = labels.select("doc_id", F.col("domain").cast("string")).dropna()
    sampled_labels = docs.sparkSession.createDataFrame(
        draw(valid_labels, max_labelled), valid_labels.schema
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .filter("text != ''")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = draw(
        Staged(labelled_df.select("domain", featurize("text").alias("profile"))).frame,
        max_labelled,
    )
    if not len(sample):
        return DomainClassifier([], None)
    domains, classes = np.unique(sample["domain"].to_numpy(), return_inverse=True)
    features = as_matrix(sample["profile"], 1 << _TRIGRAM_BITS)
    return DomainClassifier(
        domains.tolist(),
        SoftmaxClassifier.fit(features, np.eye(len(domains))[classes], _L2_PENALTY),
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` that split ``budget`` tokens across domains by ``weights``.

    The budget defaults to the corpus size, and ``tokens`` defaults to the word count. Domains without a weight
    get a target of 0, and the weights of domains unknown to the classifier are redistributed proportionally to
    the others. If no weight remains, the corpus keeps its original proportions.

    The fit minimises the sum over domains of ``(expected - target) ** 2 / available``, with one pass over a table
    of posteriors per iteration. It stops when every domain is within ``tolerance`` of its target or the rates
    converge, in which case infeasible targets are met as closely as possible. Rows are not deduplicated.
    """
    if (
        not all(0 <= value < math.inf for value in [*weights.values(), budget or 0])
        or not max_rate > 0
    ):
        raise ValueError(
            "weights and budget must be finite and not negative, and max_rate must be positive"
        )

    @F.arrow_udf("array<float>")
    def predict_posteriors(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(classifier.posteriors(texts))

    n_words = F.arrow_udf(_word_counts, "long")("text")
    domains = classifier.domains
    tokens = (
        n_words
        if tokens is None
        else F.when(n_words > 0, F.greatest(tokens, F.lit(0))).otherwise(0).cast("long")
    )
    totals = {
        f"domain_{index}": F.expr(f"sum(tokens * double(posteriors[{index}]))")
        for index in range(len(domains))
    }
    staged = Staged(
        docs.select(
            tokens.alias("tokens"), predict_posteriors("text").alias("posteriors")
        ),
        **totals,
    )
    available = np.array([staged.metrics[name] or 0.0 for name in totals])

    shares = np.array([weights.get(domain, 0.0) for domain in domains])
    shares = shares if shares.any() else available
    target = (
        shares / (shares.sum() or 1) * (available.sum() if budget is None else budget)
    )
    rule = RateRule(
        min(target.sum() / available.sum() if available.any() else 1.0, max_rate),
        max_rate,
        [],
    )
    expected = lookahead = rule.start * available
    while (
        available.any()
        and len(rule.excesses) < max_iterations
        and not np.allclose(expected, target, tolerance)
    ):
        # Normalising by the available tokens makes the largest curvature 1, so a step size of 1 is safe.
        rule.excesses.append((lookahead - target) / available.clip(1e-9))
        expected, lookahead, token_delta = _expected_tokens(
            staged.frame, rule, len(domains)
        )
        if token_delta <= tolerance / 20 * target.sum():
            break
    by_domain = (
        dict(zip(domains, vector.tolist(), strict=True))
        for vector in (available, target, expected)
    )
    return Mixture(classifier, rule, tokens, *by_domain)


def _expected_tokens(
    posteriors_df: DataFrame, rule: RateRule, n_domains: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return tokens per domain at the current and lookahead rates, and the last step's absolute change in tokens."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"].to_numpy()
            posteriors = as_matrix(batch["posteriors"], n_domains)
            rates, lookahead, previous = rule.descend(posteriors)
            token_delta = tokens @ np.abs(rates - previous)
            yield vector_to_terms(
                np.concatenate(
                    [
                        tokens * rates @ posteriors,
                        tokens * lookahead @ posteriors,
                        [token_delta],
                    ]
                )
            )

    sums = sum_terms(
        posteriors_df.mapInArrow(compute_partial_sums, TERM_SCHEMA), 2 * n_domains + 1
    )
    return sums[:n_domains], sums[n_domains:-1], sums[-1]


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform_noise = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)
    ) / (1 << 40)
    return F.floor(rate + uniform_noise).cast("int")


def _word_counts(texts: pa.Array) -> pa.Array:
    slices = map(flat_bytes, iter_slices(texts, _SLICE_BYTES))
    counts = [
        np.diff(np.searchsorted(word_offsets(data, bounds), bounds))
        for data, bounds in slices
    ]
    return pa.array(np.concatenate(counts))


def _trigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's relative trigram frequency per hash bucket."""
    features = []
    for data, bounds in map(flat_bytes, iter_slices(texts, _SLICE_BYTES)):
        trigrams = data.astype(np.uint32)
        for _ in range(2):
            prefixes = np.concatenate([np.zeros(1, np.uint32), trigrams << 8])
            prefixes[bounds] = 0
            trigrams = prefixes[:-1] | data
        counts = segment_histograms(
            trigrams * np.uint32(0x9E3779B1) >> (32 - _TRIGRAM_BITS),
            bounds,
            1 << _TRIGRAM_BITS,
        )
        features.append(
            np.sqrt(counts / np.diff(bounds).clip(1)[:, None]).astype(np.float32)
        )
    return np.vstack(features)
