"""Tests for Naive Bayes on a small dataset with hand-computed scores."""

import pytest

from quadrille.jobs.category_forecast import (
    score_requests,
    create_evidence_df,
    train_model,
)
from quadrille.operators import forecasts
from quadrille.operators.naive_bayes import NaiveBayes, check_alpha
from tests.support import assert_rows

INCIDENTS = [
    *[("THEFT", "N", "Mon")] * 2,
    *[("THEFT", "S", "Tue")] * 2,
    ("THEFT", "N", "Tue"),
    ("THEFT", "S", "Mon"),
    ("ASSAULT", "N", "Mon"),
    ("ASSAULT", "S", "Tue"),
    ("FRAUD", "N", "Tue"),
    ("FRAUD", "S", "Mon"),
    ("ARSON", "N", "Mon"),
    ("GAMBLING", "S", "Mon"),
    (None, "W", "Mon"),
]
UNSMOOTHED_SCORES = {
    "THEFT": 1 / 8,
    "ARSON": 1 / 12,
    "ASSAULT": 1 / 24,
    "FRAUD": 1 / 24,
    "GAMBLING": 0.0,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark.createDataFrame(
            INCIDENTS, "category string, pd_district string, day_of_week string"
        )
    )


@pytest.mark.parametrize(
    ("scoring", "alpha", "best_first"),
    [
        ("laplace", 0, UNSMOOTHED_SCORES),
        ("as_written", 0, UNSMOOTHED_SCORES),
        (
            "laplace",
            1,
            {
                "THEFT": 1 / 8,
                "ASSAULT": 1 / 24,
                "FRAUD": 1 / 24,
                "ARSON": 1 / 27,
                "GAMBLING": 1 / 54,
            },
        ),
        (
            "as_written",
            1,
            {
                "ARSON": 205 / 3,
                "ASSAULT": 103 / 6,
                "FRAUD": 103 / 6,
                "THEFT": 70 / 9,
                "GAMBLING": 0.0,
            },
        ),
    ],
)
def test_forecast_returns_expected_scores_and_ranks(
    spark, model, scoring, alpha, best_first
):
    forecast_df = model.forecast(
        create_evidence_df(spark, "N", "Mon"), 9, alpha, scoring
    ).select("place", "category", "score")
    assert_rows(
        forecast_df,
        [(rank, *entry) for rank, entry in enumerate(best_first.items(), 1)],
    )


def test_unseen_value_scores_zero_even_with_large_alpha(spark, model):
    scores_df = model.score(create_evidence_df(spark, "W", "Mon"), 1e308, "as_written")
    assert {row.score for row in scores_df.collect()} == {0.0}


def test_save_load_round_trip_preserves_forecasts(spark, tmp_path, model):
    model.save(str(tmp_path))
    loaded = NaiveBayes.load(spark, str(tmp_path))
    assert_rows(
        loaded.forecast(loaded.grid(), 3), model.forecast(model.grid(), 3).collect()
    )


@pytest.mark.parametrize("alpha", [-1, "one", "", "NaN", "inf", None])
def test_rejects_invalid_alpha(alpha):
    with pytest.raises(ValueError, match="alpha"):
        check_alpha(alpha)


def test_rejects_unknown_scoring_method(spark, model):
    with pytest.raises(ValueError, match="scoring"):
        model.score(create_evidence_df(spark, "N", "Mon"), scoring="other")


def test_quarantines_requests_with_invalid_alpha(spark, tmp_path, model):
    rows = [(1, "N", "Mon", "1"), (2, "N", "Mon", "-1")] * 2
    requests_df = spark.createDataFrame(
        rows, "request_id bigint, pd_district string, day_of_week string, alpha string"
    )
    assert_rows(
        score_requests(model, requests_df, str(tmp_path / "rejects"), k=1),
        [(1, 1, "THEFT", 1 / 8)],
    )
    assert_rows(spark.read.parquet(str(tmp_path / "rejects")), [rows[1]])


def test_search_alpha_with_single_fold_has_no_training_data(spark):
    df = spark.createDataFrame(
        [(0, "A", "x"), (5, "B", "y")], "id bigint, label string, colour string"
    )
    results_df = forecasts.search_alpha(
        df, "id", "label", ["colour"], [1, 0.5], folds=5
    )
    assert_rows(
        results_df,
        [(0.5, 2, 34.538776394910684, True), (1.0, 2, 34.538776394910684, False)],
    )


def test_mutual_information_of_predictive_independent_and_null_features(spark):
    rows = [("A", 1, 1, None), ("A", 1, 2, None), ("B", 2, 1, None), ("B", 2, 2, None)]
    df = spark.createDataFrame(
        rows, "label string, telling int, useless int, absent int"
    )
    expected = [
        ("telling", 4, 2, 1.0, 1.0),
        ("useless", 4, 2, 1.0, 0.0),
        ("absent", 0, 0, 0.0, 0.0),
    ]
    assert_rows(
        forecasts.compute_mutual_information(
            df, "label", ["telling", "useless", "absent"]
        ),
        expected,
    )
