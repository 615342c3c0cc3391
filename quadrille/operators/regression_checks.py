"""Diagnostics and tuning for one regression: standard errors, influence, cross-validation, ridge and robust fits.

Every pass over the data runs as a Spark job. Only a summary is collected to the driver: a matrix with one
row and column per term, regardless of the input size.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.frames import create_local_df, with_columns_evaluated_once
from quadrille.functions.factors import (
    NOISE_TOLERANCE,
    Solution,
    Summary,
    compute_leverages,
    solve,
)
from quadrille.functions.ordering import TIE_DECIMALS
from quadrille.operators.least_squares import fit, predict
from quadrille.operators.selection import top_k

_MULTIPLE_REGRESSIONS_MESSAGE = (
    "expected one regression, but found several groups or rows of different widths"
)


def coefficient_errors(rows: DataFrame) -> DataFrame:
    """Return the coefficient, classical and heteroscedasticity-robust (HC0) standard errors, and t value per ``term``.

    The result is empty unless the terms are linearly independent and there are more rows than terms.
    """
    schema = "term int, coefficient double, std_error double, robust_error double"
    results = []
    if full_rank_fit := _fit_if_full_rank(rows):
        summary, solution, inverse = full_rank_fit
        # Undoing the feature shift only affects the intercept.
        unshifted = np.vstack([inverse[0] - summary.origin[:-1] @ inverse, inverse[1:]])
        variance = solution.sse / (summary.n_rows - solution.rank)
        weighted_factor = _collect_summary(
            fit(rows, weight=_residual(solution) ** 2)
        ).shifted_factor[:, :-1]
        std_errors = np.linalg.norm(unshifted, axis=1) * np.sqrt(variance)
        errors = std_errors, np.linalg.norm(
            weighted_factor @ inverse @ unshifted.T, axis=0
        )
        results = zip(range(solution.rank), solution.coefficients, *errors, strict=True)
    return create_local_df(rows.sparkSession, results, schema).withColumn(
        "t_value", F.try_divide("coefficient", "std_error")
    )


def influential_rows(rows: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by Cook's distance (``influence``), with their residual and leverage.

    The result is empty unless the terms are linearly independent, rows outnumber terms and the SSE is non-zero.
    Rows with leverage 1, which are always fitted exactly, are excluded because their distance is undefined.
    """
    full_rank_fit = _fit_if_full_rank(rows)
    if not full_rank_fit or full_rank_fit[1].sse == 0:
        schema = "place int, line_id bigint, residual double, leverage double, influence double"
        return create_local_df(rows.sparkSession, [], schema)
    summary, solution, inverse = full_rank_fit
    scale = solution.rank * solution.sse / (summary.n_rows - solution.rank)

    @F.arrow_udf("double")
    def leverage_udf(features: pa.Array) -> pa.Array:
        return compute_leverages(features, summary.origin[1:-1], inverse)

    diagnostics = with_columns_evaluated_once(
        rows, residual=_residual(solution), leverage=leverage_udf("features")
    )
    influence = F.expr("residual * residual * leverage / pow(1 - leverage, 2)") / scale
    scored = diagnostics.filter(
        1 - F.col("leverage") > 100 * NOISE_TOLERANCE
    ).withColumn("influence", influence)
    top_rows = top_k(scored, [F.desc("influence"), "line_id"], k)
    return top_rows.select("place", "line_id", "residual", "leverage", "influence")


def fit_huber(rows: DataFrame, threshold: float, iterations: int) -> DataFrame:
    """Fit a Huber regression by iteratively reweighted least squares and return the coefficients per ``iteration``.

    Iteration 0 is unweighted. Later ones use ``min(1, threshold / |residual|)`` from the previous fit as the weight.
    """
    results, weight = [], None
    for iteration in range(iterations + 1):
        summary = _collect_summary(fit(rows, weight=weight))
        if summary is None:
            break
        solution = solve(summary)
        results += [(iteration, *entry) for entry in enumerate(solution.coefficients)]
        weight = threshold / F.greatest(F.abs(_residual(solution)), F.lit(threshold))
    return create_local_df(
        rows.sparkSession, results, "iteration int, term int, coefficient double"
    )


def fit_folds(rows: DataFrame, n_folds: int, by: Sequence[str] = ()) -> DataFrame:
    """Fit one regression per ``fold``, assigning rows to folds by ``line_id`` modulo ``n_folds``."""
    return fit(
        rows.withColumn("fold", F.pmod("line_id", F.lit(n_folds)).cast("int")),
        [*by, "fold"],
    )


def cross_validate(fold_fits: DataFrame, n_folds: int) -> DataFrame:
    """Return the train and test RMSE for each held-out ``fold``, without rescanning the input data.

    ``baseline_rmse`` is the fold's error when the training mean is predicted for every row.
    """
    records = fold_fits.take(n_folds + 1)
    fold_summaries = {record["fold"]: Summary.from_record(record) for record in records}
    if len(fold_summaries) < len(records):
        raise ValueError(_MULTIPLE_REGRESSIONS_MESSAGE)

    results = []
    for fold, test in sorted(fold_summaries.items()):
        if train_summaries := [
            summary
            for other_fold, summary in fold_summaries.items()
            if other_fold != fold
        ]:
            train = reduce(Summary.merged, train_summaries)
            solution = solve(train)
            slopes = solution.coefficients[1:]
            anchor = solution.anchor
            baseline_rmse = test.rmse(np.zeros_like(slopes), np.roll(train.means(), 1))
            errors = (
                train.rmse(slopes, anchor),
                test.rmse(slopes, anchor),
                baseline_rmse,
            )
            results.append((fold, train.n_rows, test.n_rows, *errors))
    schema = "fold int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, baseline_rmse double"
    return create_local_df(fold_fits.sparkSession, results, schema)


def compute_ridge_path(fit_df: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Return, per ``penalty``, the coefficients that minimise the mean squared error plus an L2 penalty on the slopes.

    The intercept is not penalised and features are not standardised. The input data is not rescanned.
    """
    if any(penalty < 0 for penalty in penalties):
        raise ValueError(f"penalties must be at least 0, not {list(penalties)}")
    results = []
    if summary := _collect_summary(fit_df):
        for penalty in penalties:
            coefficients = solve(
                summary.penalised(penalty * summary.n_rows)
            ).coefficients
            results += [(penalty, *entry) for entry in enumerate(coefficients)]
    return create_local_df(
        fit_df.sparkSession, results, "penalty double, term int, coefficient double"
    )


def select_features(fit_df: DataFrame, max_steps: int) -> DataFrame:
    """Run forward selection, adding at each ``step`` the ``feature`` (1-based) that increases ``r2`` the most.

    Ties at nine decimals are broken by the lowest feature index. The result is empty if the response is constant.
    """
    results = []
    if (summary := _collect_summary(fit_df)) and summary.low[-1] < summary.high[-1]:
        residuals = summary.centred()
        noise_floor = summary.noise()
        total_ss = np.square(residuals[:, -1]).sum()
        candidates = list(range(residuals.shape[1] - 1))
        r2 = 0.0
        for step in range(1, min(max_steps, len(candidates)) + 1):
            norms = np.linalg.norm(residuals, axis=0)
            directions = residuals / np.where(norms > noise_floor, norms, np.inf)
            candidate_r2 = np.minimum(
                r2 + np.square(residuals[:, -1] @ directions) / total_ss, 1.0
            )
            best = candidates.pop(
                int(candidate_r2[candidates].round(TIE_DECIMALS).argmax())
            )
            residuals -= np.outer(directions[:, best], directions[:, best] @ residuals)
            r2 = candidate_r2[best]
            results.append((step, best + 1, r2))
    return create_local_df(
        fit_df.sparkSession, results, "step int, feature int, r2 double"
    )


def _collect_summary(fit_df: DataFrame) -> Summary | None:
    records = fit_df.take(2)
    if len(records) > 1:
        raise ValueError(_MULTIPLE_REGRESSIONS_MESSAGE)
    return Summary.from_record(records[0]) if records else None


def _fit_if_full_rank(rows: DataFrame) -> tuple[Summary, Solution, np.ndarray] | None:
    """Return the summary, solution and inverse factor, or None if the fit is rank-deficient or has too few rows."""
    summary = _collect_summary(fit(rows))
    if summary is None:
        return None
    solution = solve(summary)
    n_terms = len(solution.coefficients)
    if solution.rank < n_terms or summary.n_rows <= n_terms:
        return None
    return summary, solution, np.linalg.inv(summary.shifted_factor[:n_terms, :n_terms])


def _residual(solution: Solution) -> Column:
    """Return the residual column. An exact fit gives 0 rather than floating-point noise."""
    return F.col("y") - predict(solution) if solution.sse else F.lit(0.0)
