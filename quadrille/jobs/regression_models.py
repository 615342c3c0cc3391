"""Fit linear regression models on numeric files and generate predictions from stored coefficients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.bad_rows import OK, OnError
from quadrille.frames import with_columns_evaluated_once
from quadrille.functions.text import all_finite, parse_decimal_fields
from quadrille.operators.joins import join_lookup
from quadrille.operators.least_squares import explode_coefficients, fit, predict
from quadrille.scratch import Staged
from quadrille.sources.lines import LoadResult, write_with_quarantine
from quadrille.sources.numeric_rows import (
    parse_numeric_lines,
    filter_to_first_width,
    read_numeric_file,
)

MODEL_SCHEMA = (
    "file_name string, n_rows bigint, coefficients array<double>, anchor array<double>"
)


def fit_file(spark: SparkSession, path: str, on_error: OnError = "fail") -> DataFrame:
    """Fit a regression on one data file and return ``term, coefficient, n_rows``, with the intercept first."""
    models = fit(read_numeric_file(spark, path, on_error))
    return explode_coefficients(models, "n_rows").select(
        "term", "coefficient", "n_rows"
    )


def fit_files(lines: DataFrame) -> DataFrame:
    """Fit one model per ``file_name`` on its valid rows, in a single pass over the raw lines."""
    return filter_to_first_width(fit(parse_numeric_lines(lines), ["file_name"]))


def save_models(models: DataFrame, path: str) -> None:
    """Write each file's coefficients to a new model table."""
    models.select("file_name", "n_rows", "coefficients", "anchor").write.parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model table."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def score_lines(lines: DataFrame, models: DataFrame) -> DataFrame:
    """Return the numeric lines that match their file's model in width, with the model, ``prediction`` and ``residual``."""
    lines_with_models = join_lookup(lines, Staged(models), ["file_name"])
    valid_rows = parse_numeric_lines(lines_with_models).filter(
        "size(features) + 1 = size(coefficients)"
    )
    return valid_rows.withColumn("prediction", predict()).withColumn(
        "residual", F.expr("y - prediction")
    )


def score_new_lines(
    lines: DataFrame, models: DataFrame, path: str, on_error: OnError = "fail"
) -> LoadResult:
    """Write a ``prediction`` for each unlabelled line of features, using the model for its ``file_name``.

    With ``on_error="drop"``, invalid lines are quarantined as ``no_model``, ``not_numeric`` or ``wrong_width``.
    """
    parsed = with_columns_evaluated_once(
        join_lookup(lines, Staged(models), ["file_name"], "left"),
        features=parse_decimal_fields("line"),
    )
    status = (
        F.when(F.isnull("coefficients"), "no_model")
        .when(~all_finite("features"), "not_numeric")
        .when(F.size("features") + 1 != F.size("coefficients"), "wrong_width")
        .otherwise(OK)
    )
    prediction = F.when(F.col("status") == OK, predict()).alias("prediction")
    scored = parsed.withColumn("status", status).select(
        *lines.columns, "status", prediction
    )
    return write_with_quarantine(scored, ["prediction"], path, on_error)


def fit_statistics(lines: DataFrame) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` for each file that has more valid rows than terms."""
    fit_results = (
        fit_files(lines)
        .withColumn("n_terms", F.size("coefficients"))
        .filter("n_rows > n_terms")
    )
    rmse_expr = "sqrt(sse / n_rows) AS rmse"
    models = fit_results.selectExpr(
        "file_name", "n_rows", "n_terms", rmse_expr, "r2", "coefficients", "anchor"
    )
    grouped_by_file = score_lines(lines, models).groupBy(
        "file_name", "n_rows", "n_terms", "rmse", "r2"
    )
    statistics = grouped_by_file.agg(F.expr("avg(abs(residual)) AS mae"))
    return statistics.select("file_name", "n_rows", "n_terms", "rmse", "mae", "r2")
