"""Regression reports for the numeric files, with each file fitted independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.jobs import regression_models
from quadrille.jobs.regression_models import fit_files
from quadrille.operators import least_squares, regression_checks
from quadrille.operators.selection import filter_in
from quadrille.sources.lines import get_load_statuses
from quadrille.sources.numeric_rows import (
    parse_valid_rows,
    load_rows,
    parse_numeric_lines,
    filter_to_first_width,
    stage_valid_rows,
)
from quadrille.sources.tables import load_lines

MAIN_FILE = "yx_main.csv"
WIDE_FILE = "yx_wide.csv"


def loaded_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the files into labelled-row and quarantine tables, and return each line's load status."""
    load_result = load_rows(
        _load_regression_lines(spark, data_dir),
        output or scratch.new_temp_path(spark),
        on_error="drop",
    )
    return get_load_statuses(load_result).selectExpr(
        "line_id", "file_name", "status", "y", "array_size(features) AS n_features"
    )


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid rows to one row per feature, with the response and a 1-based feature index."""
    exploded = _load_valid_rows(spark, data_dir).selectExpr(
        "line_id", "y", "posexplode_outer(features) AS (at, value)"
    )
    return exploded.selectExpr("line_id", "y", "at + 1 AS feature", "value")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix of the valid rows in long format. Term 0 is the intercept (constant 1)."""
    terms = F.posexplode(least_squares.with_intercept("features")).alias(
        "term", "value"
    )
    return _load_valid_rows(spark, data_dir).select("line_id", terms)


def normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each file into its normal equations (X'X and X'y), which can be solved or merged."""
    # Validate row widths first: the aggregate for a single overlong line would grow quadratically with its width.
    return least_squares.compute_normal_equations(
        _load_valid_rows(spark, data_dir), ["file_name"]
    ).drop("n_features")


def gram_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's Gram matrix (X'X)."""
    return normal_equations(spark, data_dir).select("file_name", "i", "j", "gram")


def moment_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's moment vector (X'y)."""
    return (
        normal_equations(spark, data_dir)
        .filter("j = 0")
        .select("file_name", "i", "moment")
    )


def fits_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted coefficients for every file, regardless of its size, width or conditioning."""
    coefficients = least_squares.explode_coefficients(
        fit_files(_load_regression_lines(spark, data_dir)), "file_name", "n_rows"
    )
    return coefficients.select("file_name", "term", "coefficient", "n_rows")


def predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model per file, then score all valid rows with the reloaded models."""
    lines = _load_regression_lines(spark, data_dir)
    models_path = output or scratch.new_temp_path(spark)
    regression_models.save_models(fit_files(lines), models_path)
    scored = regression_models.score_lines(
        lines, regression_models.load_models(spark, models_path)
    )
    return scored.select("line_id", "file_name", "y", "prediction", "residual")


def new_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload a model per file, then score new lines. ``status`` explains any missing prediction."""
    output_dir = output or scratch.new_temp_path(spark)
    regression_models.save_models(
        fit_files(_load_regression_lines(spark, data_dir)), f"{output_dir}/models"
    )
    models = regression_models.load_models(spark, f"{output_dir}/models")
    lines = load_lines(spark, data_dir, "x_lines").withColumnRenamed(
        "model_name", "file_name"
    )
    scored = get_load_statuses(
        regression_models.score_new_lines(
            lines, models, f"{output_dir}/scores", on_error="drop"
        )
    )
    return scored.selectExpr(
        "line_id", "file_name AS model_name", "status", "prediction"
    )


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit statistics for each file's regression."""
    return regression_models.fit_statistics(_load_regression_lines(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations among each file's features and response."""
    return least_squares.compute_correlations(
        fit_files(_load_regression_lines(spark, data_dir)), ["file_name"]
    )


def coefficient_errors(
    spark: SparkSession, data_dir: str, file_name: str = MAIN_FILE
) -> DataFrame:
    """Return each coefficient's classical and heteroskedasticity-robust standard errors."""
    return regression_checks.coefficient_errors(
        stage_valid_rows(_load_regression_lines(spark, data_dir, file_name))
    )


def cross_validation(
    spark: SparkSession, data_dir: str, file_name: str = MAIN_FILE, folds: int = 5
) -> DataFrame:
    """Estimate a regression's out-of-sample error with k-fold cross-validation."""
    fits = regression_checks.fit_folds(
        parse_numeric_lines(_load_regression_lines(spark, data_dir, file_name)),
        folds,
        ["file_name"],
    )
    return regression_checks.cross_validate(filter_to_first_width(fits), folds)


def influential_rows(
    spark: SparkSession, data_dir: str, file_name: str = MAIN_FILE, k: int = 100
) -> DataFrame:
    """Return the ``k`` rows with the most influence on the fit."""
    return regression_checks.influential_rows(
        stage_valid_rows(_load_regression_lines(spark, data_dir, file_name)), k
    )


def robust_fit(
    spark: SparkSession,
    data_dir: str,
    file_name: str = MAIN_FILE,
    threshold: float = 3.0,
    iterations: int = 5,
) -> DataFrame:
    """Fit a Huber regression by iteratively reweighted least squares, downweighting large outliers."""
    valid_rows = stage_valid_rows(_load_regression_lines(spark, data_dir, file_name))
    return regression_checks.fit_huber(
        valid_rows, threshold, iterations
    ).withColumnRenamed("iteration", "round_no")


def ridge_path(
    spark: SparkSession,
    data_dir: str,
    file_name: str = WIDE_FILE,
    penalties: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0),
) -> DataFrame:
    """Fit a ridge regression at each penalty. Regularization stabilizes the coefficients of correlated features."""
    return regression_checks.compute_ridge_path(
        fit_files(_load_regression_lines(spark, data_dir, file_name)), penalties
    )


def feature_selection(
    spark: SparkSession, data_dir: str, file_name: str = WIDE_FILE, steps: int = 10
) -> DataFrame:
    """Run forward selection on a wide file to find the features that best explain the response."""
    return regression_checks.select_features(
        fit_files(_load_regression_lines(spark, data_dir, file_name)), steps
    )


def _load_regression_lines(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    lines = load_lines(spark, data_dir, "yx_lines")
    return lines if file_name is None else filter_in(lines, "file_name", [file_name])


def _load_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_rows(_load_regression_lines(spark, data_dir), on_error="drop")
