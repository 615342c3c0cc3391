"""Batch prediction and evaluation for Naive Bayes models.

Large tables repeat the same feature values many times, so each distinct combination is scored once and
the predictions are joined back to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.frames import create_local_df, with_columns_evaluated_once
from quadrille.functions.ordering import decimal_key
from quadrille.functions.text import parse_finite_number
from quadrille.operators.joins import join_lookup
from quadrille.operators.naive_bayes import (
    TOTAL,
    NaiveBayes,
    Scoring,
    check_alpha,
    compute_feature_counts,
)
from quadrille.operators.selection import top_k
from quadrille.scratch import Staged
from quadrille.session import get_shuffle_partitions

# Lower bound on the true class's probability, so that log loss stays finite when a prediction rules it out.
MIN_PROBABILITY = 1e-15


def with_smoothing(requests: DataFrame) -> DataFrame:
    """Parse each request's ``alpha`` into ``smoothing``, which is null unless it is a finite, non-negative number."""
    parsed = with_columns_evaluated_once(
        requests, smoothing=parse_finite_number("alpha")
    )
    return parsed.withColumn(
        "smoothing", F.expr("if(smoothing >= 0, abs(smoothing), NULL)")
    )


def predict_top_k(
    model: NaiveBayes,
    df: DataFrame,
    k: int,
    scoring: Scoring = "laplace",
    skip_null: bool = False,
) -> DataFrame:
    """Add ``answers``, the top ``k`` classes given each row's features and ``smoothing``, most likely first.

    Each element has ``place`` (its rank), the class, ``score`` and ``probability``. ``answers`` is null if
    ``smoothing`` is null or the model has no trained classes.
    """
    input_cols = [*model.features, "smoothing"]
    distinct_inputs = df.filter("smoothing IS NOT NULL").select(input_cols).distinct()
    # Repartition before expanding to one row per class, so that the scores need no further shuffle.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = distinct_inputs.withColumn(
        "_hash", F.xxhash64(*input_cols)
    ).repartition(n_partitions, "_hash")
    ranked = model.ranked(
        model.score(partitioned, F.col("smoothing"), scoring, skip_null),
        ["_hash", *input_cols],
    )
    sorted_classes = F.sort_array(
        F.collect_list(F.struct("place", model.label, "score", "probability"))
    )
    predictions = (
        ranked.filter(F.col("place") <= k)
        .groupBy("_hash", *input_cols)
        .agg(sorted_classes.alias("answers"))
    )
    # A struct key makes the join null-safe: unlike plain columns, null struct fields compare equal.
    join_key = F.struct(*input_cols).alias("_question")
    lookup = Staged(predictions.select(join_key, "answers"))
    return join_lookup(df.select("*", join_key), lookup, ["_question"], "left").drop(
        "_question"
    )


def predict_missing_labels(
    df: DataFrame, id_col: str, label: str, features: Sequence[str]
) -> DataFrame:
    """Predict the most likely class and its ``probability`` for each unlabelled row from its non-null features."""
    model = NaiveBayes.train(df, label, features)
    unlabelled = df.filter(F.isnull(label)).select(
        id_col, *features, F.lit(1.0).alias("smoothing")
    )
    predictions = predict_top_k(model, unlabelled, k=1, skip_null=True)
    return predictions.select(id_col, F.inline("answers")).select(
        id_col, label, "probability"
    )


def run_backtest(
    df: DataFrame, label: str, features: Sequence[str], period_col: str
) -> DataFrame:
    """Train on the rows where ``period_col`` is null and predict the rest.

    Returns the test rows grouped by period, feature values and class, with the count ``n_rows``, the
    ``predicted`` class, and the true class's ``place`` and ``probability`` (null if unseen in training).
    """
    counts = _cells(df, label, features, period_col)
    model = NaiveBayes.train(
        counts.filter(F.isnull(period_col)), label, features, weight="n_rows"
    )
    test_df = counts.filter(F.isnotnull(period_col))
    ranked = model.ranked(model.score(test_df.select(*features).distinct()))
    predictions = Staged(
        ranked.select(_evidence_struct(features), label, "place", "probability")
    )
    top_predictions = predictions.frame.filter("place = 1").select(
        "evidence", F.col(label).alias("predicted")
    )
    return (
        test_df.select(period_col, _evidence_struct(features), label, "n_rows")
        .join(predictions.derive(top_predictions).join_side(), "evidence")
        .join(predictions.join_side(), ["evidence", label], "left")
    )


def compute_backtest_metrics(backtest_df: DataFrame, period_col: str) -> DataFrame:
    """Compute the row count, top-1 and top-3 hits, and log loss for each backtest period."""
    return backtest_df.groupBy(period_col).agg(
        F.expr("sum(n_rows) AS n_test"),
        F.expr("sum(if(place = 1, n_rows, 0)) AS top1_hits"),
        F.expr("sum(if(place <= 3, n_rows, 0)) AS top3_hits"),
        _log_loss(),
    )


def compute_confusion_matrix(backtest_df: DataFrame, label: str) -> DataFrame:
    """Count backtest rows per ``actual`` and ``predicted`` class, with each count's share of both class totals."""
    pair_counts = backtest_df.groupBy(F.col(label).alias("actual"), "predicted").agg(
        F.sum("n_rows").alias("n")
    )
    share_exprs = (
        f"n / sum(n) OVER (PARTITION BY {axis}) AS share_of_{axis}"
        for axis in ("actual", "predicted")
    )
    return pair_counts.selectExpr("*", *share_exprs)


def search_alpha(
    df: DataFrame,
    id_col: str,
    label: str,
    features: Sequence[str],
    alphas: Sequence[float],
    folds: int,
) -> DataFrame:
    """Compute the cross-validated ``log_loss`` of each smoothing value in one pass, and flag the ``best``.

    A row's fold is its id modulo ``folds``. Losses are compared to nine decimals; ties go to the smaller alpha.
    """
    counts = _cells(
        df.withColumn("fold", F.pmod(id_col, F.lit(folds)).cast("int")),
        label,
        features,
        "fold",
    )
    train_df = counts.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(0, {folds - 1}), fold))")
    )
    models = NaiveBayes.train(train_df, label, features, by=["fold"], weight="n_rows")

    test_df = counts.withColumn(
        "alpha", F.explode(F.lit(sorted(set(map(check_alpha, alphas)))))
    )
    input_cols = ["fold", "alpha", *features]
    ranked = models.ranked(
        models.score(test_df.select(input_cols).distinct(), F.col("alpha")), input_cols
    )
    scored = test_df.select(
        _evidence_struct(input_cols), label, "alpha", "n_rows"
    ).join(
        ranked.select(_evidence_struct(input_cols), label, "probability"),
        ["evidence", label],
        "left",
    )
    losses = scored.groupBy("alpha").agg(F.expr("sum(n_rows) AS n_test"), _log_loss())
    ranked_alphas = top_k(losses, [decimal_key("log_loss"), "alpha"], len(alphas))
    return ranked_alphas.selectExpr("alpha", "n_test", "log_loss", "place = 1 AS best")


def compute_mutual_information(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Compute class entropy and feature-class mutual information in bits, over each feature's non-null rows."""
    counts = compute_feature_counts(df, label, features).filter(
        F.col("feature") != TOTAL
    )
    pair_cols = ["feature", "feature_value", label]
    value_cols = ["feature", "feature_value"]
    margin = (
        F.when(F.isnull(label), "value")
        .when(F.isnull("feature_value"), "class")
        .otherwise("pair")
    )
    sums = counts.groupingSets(
        [pair_cols, value_cols, ["feature", label]], *pair_cols
    ).agg(F.sum("cnt").alias("cnt"))
    features_df = create_local_df(
        df.sparkSession, [(feature,) for feature in features], "feature string"
    )
    margins = sums.withColumn("margin", margin).unionByName(
        features_df, allowMissingColumns=True
    )

    def build_entropy_sql(margin_name: str) -> str:
        filter_clause = f"FILTER (WHERE margin = '{margin_name}')"
        return f"greatest(0D, log2(sum(cnt) {filter_clause}) - sum(cnt * log2(cnt)) {filter_clause} / sum(cnt) {filter_clause})"

    feature_stats = margins.groupBy("feature").agg(
        F.expr("sum(if(margin = 'value', cnt, 0)) AS n_rows"),
        F.expr("count_if(margin = 'value') AS n_values"),
        F.expr(f"{build_entropy_sql('class')} AS class_bits"),
        F.expr(
            f"{build_entropy_sql('pair')} - {build_entropy_sql('value')} AS open_bits"
        ),
    )
    mutual_info_sql = (
        "least(class_bits, greatest(0D, class_bits - open_bits)) AS shared_bits"
    )
    return feature_stats.selectExpr(
        "feature", "n_rows", "n_values", "class_bits", mutual_info_sql
    )


def _cells(
    df: DataFrame, label: str, features: Sequence[str], split_col: str
) -> DataFrame:
    """Count labelled rows by split, label and features, and stage the counts for both training and testing."""
    grouped = df.filter(F.isnotnull(label)).groupBy(split_col, label, *features)
    return Staged(grouped.agg(F.count("*").alias("n_rows"))).frame


def _evidence_struct(columns: Sequence[str]) -> Column:
    return F.struct(*columns).alias("evidence")


def _log_loss() -> Column:
    return F.expr(
        f"-sum(n_rows * ln(greatest(probability, {MIN_PROBABILITY}D))) / sum(n_rows) AS log_loss"
    )
