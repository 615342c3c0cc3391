"""Categorical Naive Bayes: predict the most likely class from a few categorical features.

The model is just a count table, so it can be persisted, updated incrementally and corrected. With ``n`` rows
in a class, ``N`` rows in total, ``c`` rows in the class with a given feature value, and ``V`` distinct values
of that feature, the two scoring methods are::

    laplace      n/N          x  product over features of  (c + alpha) / (n + alpha V)
    as_written  (n/N + 17 alpha) x  product over features of  (c + alpha) / n, or 0 where c is 0

``laplace`` is the textbook formula. ``as_written`` smooths the prior instead, which favours rare classes;
it is kept for compatibility with earlier results. The two are equal at alpha 0; neither is normalised.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import mul
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrille.functions.ordering import significant_key
from quadrille.operators.joins import join_candidates
from quadrille.scratch import Staged
from quadrille.store import VersionedStore

Scoring = Literal["laplace", "as_written"]
SCORINGS: tuple[Scoring, ...] = ("as_written", "laplace")

# Pseudo-feature that holds the total row count of each class. Its value is the empty string.
TOTAL = "total"

# Vocabulary size for as_written scoring: ten districts and seven weekdays.
VOCABULARY_SIZE = 17


def compute_class_counts(df: DataFrame, label: str) -> DataFrame:
    """Return the row count ``n`` of each non-null class."""
    return df.filter(F.isnotnull(label)).groupBy(label).agg(F.count("*").alias("n"))


def compute_class_priors(df: DataFrame, label: str) -> DataFrame:
    """Return each class's row count ``n``, the ``total`` across classes, and its unsmoothed ``prior``."""
    counts = compute_class_counts(df, label)
    return counts.withColumn("total", counts.select(F.sum("n")).scalar()).withColumn(
        "prior", F.expr("n / total")
    )


def compute_feature_counts(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``feature, feature_value, <label>, cnt`` in one pass over a batch or streaming DataFrame.

    Unlabelled rows and null feature values are ignored. ``weight`` names an optional row weight column.
    """
    labelled = df.filter(F.isnotnull(label)).select(
        *by,
        label,
        (F.col(weight) if weight else F.lit(1)).alias("cnt"),
        F.lit("").alias(TOTAL),
        *(F.col(feature).cast("string") for feature in features),
    )
    unpivoted = labelled.unpivot(
        [*by, label, "cnt"], [TOTAL, *features], "feature", "feature_value"
    )
    grouped = unpivoted.filter("feature_value IS NOT NULL").groupBy(
        *by, "feature", "feature_value", label
    )
    return grouped.agg(F.sum("cnt").alias("cnt"))


def check_alpha(alpha: float | str) -> float:
    """Validate that the smoothing parameter is finite and non-negative, and return it as a float."""
    try:
        value = float(alpha)
    except (TypeError, ValueError):
        value = math.nan
    if not 0 <= value < math.inf:
        raise ValueError(f"alpha must be a finite number of at least 0, not {alpha!r}")
    return value


class NaiveBayes:
    """A Naive Bayes model backed by a count table. With ``by``, it holds a separate model for each group."""

    def __init__(
        self,
        counts: DataFrame,
        label: str,
        features: Sequence[str],
        by: Sequence[str] = (),
    ):
        self.label = label
        self.features = list(features)
        self.by = list(by)
        self._counts = Staged(counts)
        self.counts = self._counts.frame

    @classmethod
    def train(
        cls,
        df: DataFrame,
        label: str,
        features: Sequence[str],
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Self:
        """Train a model in a single pass over ``df``."""
        return cls(
            compute_feature_counts(df, label, features, by, weight), label, features, by
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        store = VersionedStore(spark, path)
        version = store.current()
        return cls(
            store.read(version.parts["counts"]),
            *(version.notes[key] for key in ("label", "features", "by")),
        )

    def save(self, path: str) -> None:
        """Save the model as a new version under ``path``. Scoring with it does not need the training data."""
        store = VersionedStore(self.counts.sparkSession, path)
        parts = {"counts": store.write(self.counts)}
        store.commit(
            store.latest(), parts, label=self.label, features=self.features, by=self.by
        )

    def classes(self) -> DataFrame:
        """Return each class with ``n``, ``prior`` and each feature's cardinality as ``<feature>_values``."""
        stats = self.counts.groupBy(*self.by).agg(
            F.expr(f"sum(cnt) FILTER (WHERE feature = '{TOTAL}') AS n_all"),
            *(
                F.count_distinct(
                    F.when(F.col("feature") == feature, F.col("feature_value"))
                ).alias(f"{feature}_values")
                for feature in self.features
            ),
        )
        classes = self._of(TOTAL).select(*self.by, self.label, F.col("cnt").alias("n"))
        if self.by:
            classes = classes.join(self._counts.derive(stats).join_side(), self.by)
        else:
            classes = classes.select(
                "*", F.inline(stats.select(F.array(F.struct("*"))).scalar())
            )
        return classes.withColumn("prior", F.expr("n / n_all")).drop("n_all")

    def values(self, feature: str) -> DataFrame:
        """Return the distinct values of ``feature`` seen in training."""
        return (
            self._of(feature)
            .select(*self.by, F.col("feature_value").alias(feature))
            .distinct()
        )

    def grid(self) -> DataFrame:
        """Return the Cartesian product of the feature values seen in training, including unseen combinations."""
        first, *others = (self.values(feature) for feature in self.features)
        return reduce(
            lambda acc, values: join_candidates(
                acc, self._counts.derive(values), self.by
            ),
            others,
            first,
        )

    def match_counts(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and class, with ``<feature>_cnt`` (0 for null or unseen values)."""
        joined = join_candidates(df, self._counts.derive(self.classes()), self.by)
        for feature in self.features:
            value = (
                F.col("feature_value")
                .try_cast(df.schema[feature].dataType)
                .alias(feature)
            )
            lookup = self._of(feature).select(
                *self.by, self.label, value, F.col("cnt").alias(f"{feature}_cnt")
            )
            joined = joined.join(
                self._counts.derive(lookup).join_side(),
                [*self.by, self.label, feature],
                "left",
            )
        return joined.fillna(0, [f"{feature}_cnt" for feature in self.features])

    def score(
        self,
        df: DataFrame,
        alpha: Column | float = 1.0,
        scoring: Scoring = "laplace",
        skip_null: bool = False,
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> DataFrame:
        """Add the ``<feature>_factor`` and ``score`` columns to the output of ``match_counts``.

        Every row is scored against every class, so deduplicate the input and join the scores back afterwards.
        With ``skip_null``, null feature values are ignored instead of being treated as unseen values.
        """
        alpha = alpha if isinstance(alpha, Column) else F.lit(check_alpha(alpha))
        factors = {}
        for feature in self.features:
            factor = likelihood(
                F.col(f"{feature}_cnt"), F.col(f"{feature}_values"), alpha, scoring
            )
            factors[f"{feature}_factor"] = (
                F.when(F.isnull(feature), 1.0).otherwise(factor)
                if skip_null
                else factor
            )
        prior = (
            F.col("prior") + alpha * vocabulary_size
            if scoring == "as_written"
            else F.col("prior")
        )
        # A very large alpha overflows the product, and a factor of 0 then gives NaN rather than 0.
        score = F.nanvl(reduce(mul, map(F.col, factors), prior), F.lit(0.0))
        return self.match_counts(df).withColumns(factors).withColumn("score", score)

    def ranked(
        self, scores: DataFrame, partition_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Add each class's ``place`` and ``probability`` within ``partition_cols`` (default: group and features).

        Scores are compared to ten significant digits. Ties are broken by class name, so places are unique.
        """
        window = Window.partitionBy(*(partition_cols or [*self.by, *self.features]))
        rank_window = window.orderBy(significant_key("score").desc(), self.label)
        probability = F.try_divide("score", F.sum("score").over(window))
        return scores.withColumns(
            {"place": F.row_number().over(rank_window), "probability": probability}
        )

    def forecast(
        self, df: DataFrame, k: int, alpha: float = 1.0, scoring: Scoring = "laplace"
    ) -> DataFrame:
        """Predict the ``k`` most likely classes for each distinct input row."""
        top_classes = self.ranked(self.score(df, alpha, scoring)).filter(
            F.col("place") <= k
        )
        return top_classes.select(
            *df.columns, "place", self.label, "score", "probability"
        )

    def likelihood_table(self, alpha: float = 1.0) -> DataFrame:
        """Return ``cnt`` (possibly 0), ``n``, ``prior`` and ``likelihood`` for every feature value and class."""
        key_cols = [*self.by, "feature", "feature_value"]
        values = (
            self.counts.filter(F.col("feature") != TOTAL).select(key_cols).distinct()
        )
        pairs = join_candidates(values, self._counts.derive(self.classes()), self.by)
        pair_counts = pairs.join(
            self._counts.join_side(), [*key_cols, self.label], "left"
        ).fillna(0, ["cnt"])
        n_values = F.coalesce(
            *(
                F.when(F.col("feature") == name, F.col(f"{name}_values"))
                for name in self.features
            )
        )
        smoothed = likelihood(
            F.col("cnt"), n_values, F.lit(check_alpha(alpha)), "laplace"
        )
        return pair_counts.select(
            *key_cols, self.label, "cnt", "n", "prior", smoothed.alias("likelihood")
        )

    def _of(self, feature: str) -> DataFrame:
        return self.counts.filter(F.col("feature") == feature)


def likelihood(
    count: Column, n_values: Column, alpha: Column, scoring: Scoring
) -> Column:
    """Return the likelihood factor for a value seen ``count`` times among a class's ``n`` rows."""
    if scoring == "laplace":
        return (count + alpha) / (F.col("n") + alpha * n_values)
    if scoring == "as_written":
        return F.when(count > 0, (count + alpha) / F.col("n")).otherwise(0.0)
    raise ValueError(f"scoring must be one of {SCORINGS}, not {scoring!r}")
