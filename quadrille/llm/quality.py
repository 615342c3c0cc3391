"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses the text content, the other only the page's metadata and layout. Each one's high-confidence
predictions become pseudo-labels for the other. Both are then calibrated on true labels and combined.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.llm.batches import to_binary_array, flat_bytes
from quadrille.llm.gather import draw, sample_per_stratum
from quadrille.llm.quality_views import (
    VIEWS,
    extract_features,
    has_words,
    metadata_buckets,
)
from quadrille.llm.softmax import SoftmaxClassifier
from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged

SCORE_COLUMNS = ("text_score", "page_score", "quality_score")

_L2_PENALTY = 0.05
_PSEUDO_LABEL_WEIGHT = 0.25
_FOLDS = 4


class Examples(NamedTuple):
    """Feature rows and their target weights for the bad and good classes."""

    features: np.ndarray
    targets: np.ndarray

    def prior(self) -> float:
        """Return the smoothed log odds of the good class."""
        bad, good = self.targets.sum(axis=0)
        return math.log((good + 1) / (bad + 1))


class CalibratedViews(NamedTuple):
    """The two view classifiers, a calibration of each one's log odds, and the model that combines them."""

    classifiers: list[SoftmaxClassifier]
    calibrations: list[SoftmaxClassifier]
    combination: SoftmaxClassifier

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, one column for each of ``SCORE_COLUMNS``."""
        calibrated = _calibrate(
            self.calibrations, _log_odds(self.classifiers, features)
        )
        log_odds = np.column_stack([calibrated, self.combination.log_odds(calibrated)])
        return (1 + np.tanh(log_odds / 2)) / 2 * has_words(features)[:, None]


class QualityClassifier(NamedTuple):
    """A trained classifier. ``pseudo_labels`` counts those the text and page views received per co-training round."""

    views: CalibratedViews
    metadata: Column
    pseudo_labels: list[tuple[int, int]]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``SCORE_COLUMNS``: the probability of good quality from each view and from both combined.

        Rows are scored independently, without a shuffle. Null texts and texts without words score 0.
        """
        scores = self._scores()
        return docs.withColumns({name: scores[name] for name in SCORE_COLUMNS})

    def accept(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose ``quality_score`` is at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._scores()["quality_score"] >= threshold)

    def _scores(self) -> Column:
        views = self.views

        @F.arrow_udf(", ".join(f"{name} double" for name in SCORE_COLUMNS))
        def score_quality(texts: pa.Array, buckets: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(views.probabilities(extract_features(texts, buckets)).T),
                SCORE_COLUMNS,
            )

        return score_quality("text", self.metadata)


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = ("source", "lang"),
    exchanges: int = 3,
    confidence: float = 0.9,
    labels_per_exchange: int = 1000,
    max_labelled: int = 20_000,
) -> QualityClassifier:
    """Train on partially labelled documents. ``labels`` (``doc_id, quality``) marks them as bad (0) or good (1).

    The classifiers are fitted on at most ``max_labelled`` labelled documents. In each exchange (co-training round),
    both score all unlabelled documents, and each receives ``labels_per_exchange`` more pseudo-labels than before from
    the other's predictions with probability at least ``confidence``. Pseudo-labels are resampled every round in the
    class proportions of the labelled data, so early mistakes can be corrected.

    Null and conflicting labels are ignored, and identical documents are deduplicated. With no labels, every text
    that has words scores 0.5.
    """
    buckets = metadata_buckets(metadata)
    features_df = _build_feature_table(docs, labels, buckets)
    sample = draw(features_df.filter("label IS NOT NULL"), max_labelled)
    labelled = Examples(
        _unpack_features(sample["features"].combine_chunks()),
        np.eye(2)[sample["label"].to_numpy()],
    )
    class_shares = labelled.targets.sum(axis=0) / max(len(sample), 1)

    pseudo_labelled = [Examples(labelled.features[:0], labelled.targets[:0])] * 2
    counts = []
    for exchange in range(1, exchanges + 1):
        quotas = [
            math.ceil(exchange * labels_per_exchange * share) for share in class_shares
        ]
        teachers = _fit_views(labelled, pseudo_labelled)
        pseudo_labelled = _select_pseudo_labels(
            features_df.filter("label IS NULL"),
            teachers,
            labelled.prior(),
            confidence,
            quotas,
        )
        counts.append(
            (len(pseudo_labelled[0].targets), len(pseudo_labelled[1].targets))
        )
    return QualityClassifier(
        _fit_calibrated_views(labelled, pseudo_labelled), buckets, counts
    )


def _build_feature_table(
    docs: DataFrame, labels: DataFrame, buckets: Column
) -> DataFrame:
    """Stage ``features, label`` for all documents. The rest of training reads only this table."""

    @F.arrow_udf("binary")
    def pack_features(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        features = extract_features(texts, buckets)
        return to_binary_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )

    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS label"
    ).filter("label IN (0, 1)")
    label_lookup = Staged(
        valid_labels.groupBy("doc_id").agg(
            F.expr("if(min(label) = max(label), min(label), NULL) AS label")
        )
    )
    features_df = docs.select(
        F.col("doc_id").cast("long"), pack_features("text", buckets).alias("features")
    )
    return Staged(
        join_lookup(features_df, label_lookup, ["doc_id"], "left").drop("doc_id")
    ).frame


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return flat_bytes(packed)[0].view(np.float16).reshape(-1, VIEWS[-1].stop)


def _fit_views(
    labelled: Examples, pseudo_labelled: Sequence[Examples]
) -> list[SoftmaxClassifier]:
    return [
        SoftmaxClassifier.fit(
            np.vstack(
                [labelled.features[:, view], pseudo.features[:, view]], dtype=np.float64
            ),
            np.vstack([labelled.targets, pseudo.targets]),
            _L2_PENALTY,
        )
        for view, pseudo in zip(VIEWS, pseudo_labelled, strict=True)
    ]


def _log_odds(
    classifiers: Sequence[SoftmaxClassifier], features: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            model.log_odds(features[:, view])
            for view, model in zip(VIEWS, classifiers, strict=True)
        ]
    )


def _calibrate(
    calibrations: Sequence[SoftmaxClassifier], log_odds: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [model.log_odds(log_odds[:, [view]]) for view, model in enumerate(calibrations)]
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    classifiers: Sequence[SoftmaxClassifier],
    prior: float,
    confidence: float,
    quotas: list[int],
) -> list[Examples]:
    """For each view, sample up to ``quotas`` bad and good examples from the other view's confident predictions.

    A view must also be confident without the prior, or an uninformative one would assign the majority class. When the
    views disagree, only the more confident one assigns a label, or they would swap predictions every round.
    """
    min_log_odds = math.log(confidence / (1 - confidence))

    def select_confident(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = _log_odds(classifiers, _unpack_features(batch["features"]))
            label_sign = np.sign((log_odds - prior).sum(axis=1, keepdims=True))
            row, teacher = np.nonzero(
                np.minimum(label_sign * log_odds, label_sign * (log_odds - prior))
                >= min_log_odds
            )
            stratum = 2 * (1 - teacher) + (log_odds[row, teacher] > 0)
            yield pa.record_batch(
                {
                    "features": batch["features"].take(row),
                    "stratum": stratum.astype(np.int32),
                }
            )

    candidates_df = unlabelled_df.select("features").mapInArrow(
        select_confident, "features binary, stratum int"
    )
    samples = [
        _unpack_features(table["features"].combine_chunks())
        for table in sample_per_stratum(candidates_df, quotas * 2)
    ]
    return [
        Examples(
            np.vstack([bad, good]),
            _PSEUDO_LABEL_WEIGHT * np.eye(2).repeat([len(bad), len(good)], axis=0),
        )
        for bad, good in (samples[:2], samples[2:])
    ]


def _fit_calibrated_views(
    labelled: Examples, pseudo_labelled: Sequence[Examples]
) -> CalibratedViews:
    """Fit both views and calibrate on the labelled rows' log odds, out-of-fold if each class has enough rows."""
    classifiers = _fit_views(labelled, pseudo_labelled)
    class_counts = labelled.targets.sum(axis=0)
    log_odds = _log_odds(classifiers, labelled.features)
    if class_counts.min() >= _FOLDS:
        folds = (labelled.targets.cumsum(axis=0) * labelled.targets).sum(
            axis=1
        ) % _FOLDS
        for held_out in (folds == fold for fold in range(_FOLDS)):
            train = Examples(labelled.features[~held_out], labelled.targets[~held_out])
            log_odds[held_out] = _log_odds(
                _fit_views(train, pseudo_labelled), labelled.features[held_out]
            )
    soft_targets = labelled.targets @ (
        (np.diag(class_counts) + 1) / (class_counts[:, None] + 2)
    )
    calibrations = [
        _fit_temperature_scaling(log_odds[:, [view]], [0], soft_targets)
        for view in range(len(VIEWS))
    ]
    # Both views include the prior, so subtract it from one to avoid double counting.
    combination = _fit_temperature_scaling(
        _calibrate(calibrations, log_odds), [0, labelled.prior()], soft_targets
    )
    return CalibratedViews(classifiers, calibrations, combination)


def _fit_temperature_scaling(
    log_odds: np.ndarray, baseline: list[float], targets: np.ndarray
) -> SoftmaxClassifier:
    """Fit temperature scaling weights for log odds relative to ``baseline`` (Guo et al., 2017).

    Mirroring the rows forces a zero intercept; a fitted one would undo the boundary learned from the pseudo-labels.
    """
    centred = log_odds - baseline
    weights = SoftmaxClassifier.fit(
        np.vstack([centred, -centred]),
        np.vstack([targets, targets[:, ::-1]]),
        _L2_PENALTY,
    ).weights
    return SoftmaxClassifier(weights, -(baseline @ weights))
