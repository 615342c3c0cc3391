"""Forecast the most likely offence categories for a district and weekday."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.bad_rows import OnError
from quadrille.frames import create_local_df
from quadrille.operators.forecasts import predict_top_k, with_smoothing
from quadrille.operators.naive_bayes import NaiveBayes, Scoring, check_alpha
from quadrille.scratch import Staged
from quadrille.sources.incident_csv import read_incident_csv

LABEL = "category"
FEATURES = ("pd_district", "day_of_week")
TOP_K = 3

# Metadata stored with a count table so that it can be loaded as a model.
MODEL_METADATA = {"label": LABEL, "features": FEATURES, "by": ()}


def train_model(incidents: DataFrame) -> NaiveBayes:
    """Train a naive Bayes model that predicts the category from the district and weekday."""
    return NaiveBayes.train(incidents, LABEL, FEATURES)


def create_evidence_df(spark: SparkSession, district: str, weekday: str) -> DataFrame:
    """Create a single-row feature DataFrame. Values are passed as data, so they need no escaping."""
    return create_local_df(
        spark, [(district, weekday)], "pd_district string, day_of_week string"
    )


def forecast_from_csv(
    spark: SparkSession,
    path: str,
    district: str,
    weekday: str,
    alpha: float | str = 1.0,
    scorings: Sequence[Scoring] = ("laplace",),
    k: int = TOP_K,
    on_error: OnError = "fail",
    multi_line: bool = False,
) -> DataFrame:
    """Train on an incident CSV and return ``scoring, place, category, score`` for the top ``k`` categories."""
    smoothing = check_alpha(alpha)
    model = train_model(
        read_incident_csv(spark, path, [LABEL, *FEATURES], on_error, multi_line)
    )
    evidence = create_evidence_df(spark, district, weekday)

    def predict_top_categories(scoring: Scoring) -> DataFrame:
        top_categories = model.forecast(evidence, k, smoothing, scoring)
        return top_categories.select(
            F.lit(scoring).alias("scoring"), "place", LABEL, "score"
        )

    return reduce(DataFrame.union, map(predict_top_categories, scorings))


def score_requests(
    model: NaiveBayes, requests: DataFrame, rejects_path: str, k: int = TOP_K
) -> DataFrame:
    """Score each request with its own ``alpha`` and return ``request_id, place, category, score``.

    Requests are deduplicated first. Those with an invalid alpha are written to a new table at ``rejects_path``.
    """
    deduplicated = Staged(with_smoothing(requests.distinct())).frame
    deduplicated.filter("smoothing IS NULL").drop("smoothing").write.parquet(
        rejects_path
    )
    predictions = predict_top_k(model, deduplicated.filter("smoothing IS NOT NULL"), k)
    return predictions.select("request_id", F.inline("answers")).drop("probability")
