"""Offence category forecasts based on district and weekday, and their evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.functions.text import parse_timestamp
from quadrille.jobs.category_forecast import (
    FEATURES,
    LABEL,
    TOP_K,
    score_requests,
    create_evidence_df,
    train_model,
)
from quadrille.jobs.incident_table import ModelCounts
from quadrille.operators import forecasts, naive_bayes
from quadrille.operators.incident_reports import filter_valid_timestamps
from quadrille.operators.naive_bayes import NaiveBayes
from quadrille.sources.tables import load_table

DISTRICT = "SKELL'S REACH"
WEEKDAY = "Saturday"
ALL_FEATURES = (*FEATURES, "address", "hour")
FIRST_TEST_YEAR = 2024

_COUNTS = ("pd_district_cnt AS district_cnt", "day_of_week_cnt AS weekday_cnt")
_FACTORS = (
    "pd_district_factor AS district_factor",
    "day_of_week_factor AS weekday_factor",
)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per category."""
    return naive_bayes.compute_class_counts(_load_incidents(spark, data_dir), LABEL)


def category_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and prior probability of each category."""
    return naive_bayes.compute_class_priors(_load_incidents(spark, data_dir), LABEL)


def outcome_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and prior probability of each case outcome."""
    return naive_bayes.compute_class_priors(_load_incidents(spark, data_dir), "outcome")


def matching_counts(
    spark: SparkSession, data_dir: str, district: str = DISTRICT, weekday: str = WEEKDAY
) -> DataFrame:
    """Count incidents per category for a district and, separately, for a weekday, in a single scan."""
    evidence = F.create_map(
        *map(F.lit, ("pd_district", district, "day_of_week", weekday))
    )
    matches_either = (F.col("pd_district") == district) | (
        F.col("day_of_week") == weekday
    )
    counts = naive_bayes.compute_feature_counts(
        _load_incidents(spark, data_dir).filter(matches_either), LABEL, FEATURES
    )
    return counts.filter(F.col("feature_value") == evidence[F.col("feature")])


def rarest_matches(
    spark: SparkSession, data_dir: str, district: str = DISTRICT, weekday: str = WEEKDAY
) -> DataFrame:
    """Return the category counts for a district and weekday in ascending order."""
    return matching_counts(spark, data_dir, district, weekday).orderBy(
        "cnt", LABEL, "feature"
    )


def category_matches(
    spark: SparkSession, data_dir: str, district: str = DISTRICT, weekday: str = WEEKDAY
) -> DataFrame:
    """Return each category's total, prior, and counts for a district and weekday (0 if there are no matches)."""
    matches = train_model(_load_incidents(spark, data_dir)).match_counts(
        create_evidence_df(spark, district, weekday)
    )
    return matches.selectExpr(LABEL, "n", "prior", *_COUNTS)


def category_scores(
    spark: SparkSession,
    data_dir: str,
    district: str = DISTRICT,
    weekday: str = WEEKDAY,
    alpha: float = 1.0,
) -> DataFrame:
    """Return each category's ``as_written`` score for a district and weekday, with its counts and factors."""
    model = train_model(_load_incidents(spark, data_dir))
    scores = model.score(
        create_evidence_df(spark, district, weekday), alpha, "as_written"
    )
    return scores.selectExpr(LABEL, "n", "prior", *_COUNTS, *_FACTORS, "score")


def category_factors(
    spark: SparkSession,
    data_dir: str,
    district: str = DISTRICT,
    weekday: str = WEEKDAY,
    alpha: float = 1.0,
) -> DataFrame:
    """Return the smoothed likelihoods of a district and of a weekday given each category."""
    unpivot_expr = "stack(2, 'pd_district', district_factor, 'day_of_week', weekday_factor) AS (feature, likelihood)"
    return category_scores(spark, data_dir, district, weekday, alpha).selectExpr(
        LABEL, unpivot_expr
    )


def likeliest_categories(
    spark: SparkSession,
    data_dir: str,
    district: str = DISTRICT,
    weekday: str = WEEKDAY,
    k: int = TOP_K,
) -> DataFrame:
    """Predict the top ``k`` categories for a district and weekday."""
    top_k = train_model(_load_incidents(spark, data_dir)).forecast(
        create_evidence_df(spark, district, weekday), k
    )
    return top_k.select("place", LABEL, "score")


def stored_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model for later forecasts, then reload it and return its likelihood table."""
    path = output or scratch.new_temp_path(spark)
    train_model(_load_incidents(spark, data_dir)).save(path)
    return NaiveBayes.load(spark, path).likelihood_table()


def corrected_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored model's counts before and after merging the update feed."""
    incidents = _load_incidents(spark, data_dir)
    model = ModelCounts(spark, output or scratch.new_temp_path(spark))
    model.create(incidents)
    counts_before = model.counts().withColumnRenamed("cnt", "cnt_before")
    model.merge(load_table(spark, data_dir, "incident_updates"), incidents)
    counts_after = model.counts().withColumnRenamed("cnt", "cnt_after")
    return counts_before.join(
        counts_after, ["feature", "feature_value", LABEL], "full"
    ).fillna(0)


def forecast_grid(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Predict the top ``k`` categories for every combination of district and weekday."""
    model = train_model(_load_incidents(spark, data_dir))
    return model.forecast(model.grid(), k)


def answered_requests(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Predict the top categories for each forecast request, quarantining requests with an invalid alpha."""
    requests = load_table(spark, data_dir, "forecast_requests")
    return score_requests(
        train_model(_load_incidents(spark, data_dir)),
        requests,
        rejects or scratch.new_temp_path(spark),
    )


def monthly_back_test(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return monthly hit counts and log loss for a model trained on years before ``first_test_year``."""
    return forecasts.compute_backtest_metrics(
        _run_backtest(spark, data_dir, first_test_year), "test_month"
    )


def confusion(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return the confusion matrix for a model trained on years before ``first_test_year``."""
    return forecasts.compute_confusion_matrix(
        _run_backtest(spark, data_dir, first_test_year), LABEL
    )


def alpha_search(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0),
    folds: int = 5,
) -> DataFrame:
    """Tune the smoothing parameter by cross-validation."""
    return forecasts.search_alpha(
        _load_incidents(spark, data_dir), "incident_id", LABEL, FEATURES, alphas, folds
    )


def suggested_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlabelled incident from its district, weekday, address and hour."""
    return forecasts.predict_missing_labels(
        _load_incidents_with_hour(spark, data_dir), "incident_id", LABEL, ALL_FEATURES
    )


def feature_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each candidate feature and the category."""
    mutual_info = forecasts.compute_mutual_information(
        _load_incidents_with_hour(spark, data_dir), LABEL, ALL_FEATURES
    )
    return mutual_info.withColumnRenamed("class_bits", "category_bits")


def _load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "incidents")


def _load_incidents_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_incidents(spark, data_dir).withColumn(
        "hour", F.hour(parse_timestamp("occurred"))
    )


def _run_backtest(
    spark: SparkSession, data_dir: str, first_test_year: int
) -> DataFrame:
    test_month = F.when(
        F.year("occurred") >= first_test_year, F.date_format("occurred", "yyyy-MM")
    )
    incidents = filter_valid_timestamps(_load_incidents(spark, data_dir)).withColumn(
        "test_month", test_month
    )
    return forecasts.run_backtest(incidents, LABEL, FEATURES, "test_month")
