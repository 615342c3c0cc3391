"""Tests for least-squares regression with exact solutions, collinear features and widely varying scales."""

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from quadrille.functions.factors import Summary, solve
from quadrille.operators import least_squares, regression_checks
from tests.brute_force import solve_exact_least_squares
from tests.support import assert_rows

NOISY_LINE = [(1, 0), (3, 1), (5, 2), (8, 3)]
EXACT_PLANE = [(1, 0, 0), (3, 1, 0), (-2, 0, 1), (0, 1, 1), (2, 2, 1)]
COLLINEAR_ROWS = [(3, 1, 1), (5, 2, 2), (7, 3, 3)]


def create_regression_df(spark, table):
    rows = [
        (i, float(y), [float(value) for value in features])
        for i, (y, *features) in enumerate(table)
    ]
    return spark.createDataFrame(
        rows, "line_id bigint, y double, features array<double>"
    )


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (NOISY_LINE, [0.8, 2.3]),
        (EXACT_PLANE, [1, 2, -3]),
        (COLLINEAR_ROWS, [1, 1, 1]),
        ([(4, 2), (6, 2)], [1, 2]),
        ([(6, 1, 2)], [1, 1, 2]),
        ([(1,), (2,)], [1.5]),
        ([(1e200, 0), (3e200, 1e200)], [1e200, 2]),
    ],
)
def test_fit_returns_expected_coefficients(spark, table, expected):
    assert least_squares.fit(
        create_regression_df(spark, table)
    ).first().coefficients == pytest.approx(expected)


@st.composite
def dependent_tables(draw):
    """Generate tables of random, duplicated, summed or constant features, each scaled by its own power of ten."""
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    n_rows = draw(st.integers(1, 12))
    columns = [np.ones(n_rows, dtype=int)]
    for kind in draw(
        st.lists(st.sampled_from(["fresh", "fresh", "copy", "sum"]), max_size=6)
    ):
        a, b = (columns[i] for i in rng.integers(len(columns), size=2))
        columns.append(
            {"fresh": rng.integers(-999, 999, n_rows), "copy": a, "sum": a + b}[kind]
        )
    columns[0] = rng.integers(-99, 99, n_rows)
    exponents = [0, *(draw(st.integers(-7, 3)) for _ in columns[1:])]
    scaled = [
        [Decimal(int(value)).scaleb(exponents[i]) for value in column]
        for i, column in enumerate(columns)
    ]
    return list(zip(*scaled, strict=True))


@given(dependent_tables())
@settings(max_examples=1000, deadline=None, derandomize=True)
def test_solver_matches_rational_arithmetic(table):
    matrix = np.array([[1, *row[1:], row[0]] for row in table], dtype=float)
    actual = solve(Summary.of_rows(matrix)).coefficients
    assert list(actual) == pytest.approx(
        solve_exact_least_squares(table), rel=1e-7, abs=1e-9
    )


def test_fit_retains_feature_with_large_offset(spark):
    table = [(2 * i + i % 3, 1_700_000_000 + i) for i in range(50)]
    actual = least_squares.fit(create_regression_df(spark, table)).first().coefficients
    assert actual == pytest.approx(solve_exact_least_squares(table), rel=1e-7)


def test_duplicate_features_with_large_offset_share_slope(spark):
    table = [(2 * i + i % 3, 10**15 + i, 10**15 + i, i % 2) for i in range(50)]
    actual = least_squares.fit(create_regression_df(spark, table)).first().coefficients
    assert actual == pytest.approx(solve_exact_least_squares(table), rel=1e-9)


def test_standard_errors_and_influence_are_offset_invariant(spark):
    base_df, shifted_df = (
        create_regression_df(spark, [(y, x + offset) for y, x in NOISY_LINE])
        for offset in (0, 10**14)
    )
    compute_errors = regression_checks.coefficient_errors
    find_influential_rows = regression_checks.influential_rows
    assert_rows(
        compute_errors(shifted_df).filter("term = 1"),
        compute_errors(base_df).filter("term = 1").collect(),
    )
    assert_rows(
        find_influential_rows(shifted_df, 4),
        find_influential_rows(base_df, 4).collect(),
    )


def test_task_emits_one_summary_per_key_within_memory_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    features = "array_repeat(double(id), if(id % 7 = 0, 2, 1)) AS features"
    df = spark.range(0, 6000, 1, 3).selectExpr(
        "id % 5 AS fold", "sin(id) AS y", features
    )
    expected = least_squares.explode_coefficients(
        least_squares.fit(df, ["fold"]), "fold", "n_features"
    ).collect()
    assert least_squares.summarize(df, ["fold"]).count() == 3 * 5 * 2
    monkeypatch.setattr("quadrille.functions.factors.NUMBERS_HELD", 10)
    assert least_squares.summarize(df, ["fold"]).count() == 60 * 5 * 2
    assert_rows(
        least_squares.explode_coefficients(
            least_squares.fit(df, ["fold"]), "fold", "n_features"
        ),
        expected,
    )


def test_detects_collinearity_after_many_merges(spark, as_if_huge, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    features = "array(id % 97 / 10, id % 97 / 10, 0.1, id % 2, 1 - id % 2)"
    df = spark.range(1_000_000).selectExpr(
        "id % 97 / 5 + 1.51D AS y", f"{features} AS features"
    )
    fit = least_squares.fit(df).first()
    assert (fit.n_rows, fit["rank"], fit.sse) == (1_000_000, 3, 0)
    assert fit.coefficients == pytest.approx([1, 1, 1, 0.1, 0.5, 0.5])


def test_grouped_fit_on_assembled_columns(spark):
    rows = [
        ("a", 1, "0"),
        ("a", 3, "1"),
        ("b", 5, "0"),
        ("b", 4, "1"),
        ("b", None, "2"),
        ("b", 9, "NaN"),
    ]
    df = spark.createDataFrame(rows, "shop string, sold int, price string")
    fits_df = least_squares.fit(
        least_squares.assemble_regression_rows(
            df, "sold", ["price"], "shop", on_error="drop"
        ),
        ["shop"],
    )
    expected = [("a", 0, 1.0), ("a", 1, 2.0), ("b", 0, 5.0), ("b", 1, -1.0)]
    assert_rows(least_squares.explode_coefficients(fits_df, "shop"), expected)
    with pytest.raises(PySparkException, match="not_numeric"):
        least_squares.fit(
            least_squares.assemble_regression_rows(df, "sold", ["price"])
        ).collect()


def test_normal_equations(spark):
    expected = [
        (0, 0, 4.0, 17.0),
        (0, 1, 6.0, 17.0),
        (1, 0, 6.0, 37.0),
        (1, 1, 14.0, 37.0),
    ]
    assert_rows(
        least_squares.compute_normal_equations(
            create_regression_df(spark, NOISY_LINE)
        ).select("i", "j", "gram", "moment"),
        expected,
    )


@pytest.mark.parametrize(
    "table",
    [[*COLLINEAR_ROWS, (1, 5, 5)], NOISY_LINE[:2]],
    ids=["dependent", "too short"],
)
def test_diagnostics_are_empty_for_collinear_features_or_too_few_rows(spark, table):
    assert regression_checks.coefficient_errors(
        create_regression_df(spark, table)
    ).isEmpty()
    assert regression_checks.influential_rows(
        create_regression_df(spark, table), 5
    ).isEmpty()


def test_exact_fit_has_zero_standard_errors_and_no_influential_rows(spark):
    df = create_regression_df(spark, EXACT_PLANE)
    expected = [
        (term, value, 0.0, 0.0, None) for term, value in enumerate([1.0, 2.0, -3.0])
    ]
    assert_rows(regression_checks.coefficient_errors(df), expected)
    assert regression_checks.influential_rows(df, 5).isEmpty()


def test_influential_rows_excludes_row_with_leverage_one(spark):
    table = [*((y, x, 0) for y, x in NOISY_LINE), (9, 1, 1)]
    influential_df = regression_checks.influential_rows(
        create_regression_df(spark, table), 9
    )
    assert {row.line_id for row in influential_df.collect()} == {0, 1, 2, 3}


def test_selecting_duplicate_or_constant_features_does_not_improve_r2(spark):
    fit_df = least_squares.fit(
        create_regression_df(spark, [(y, 7, x, x) for y, x in NOISY_LINE])
    )
    r2 = 1 - 0.3 / 26.75
    assert_rows(
        regression_checks.select_features(fit_df, 10),
        [(1, 2, r2), (2, 1, r2), (3, 3, r2)],
    )
    assert regression_checks.select_features(
        least_squares.fit(create_regression_df(spark, [(0.1, 1), (0.1, 2)])), 10
    ).isEmpty()


def test_cross_validation_is_empty_for_single_fold(spark):
    fits = regression_checks.fit_folds(create_regression_df(spark, NOISY_LINE[:1]), 5)
    assert regression_checks.cross_validate(fits, 5).isEmpty()


def test_rejects_inconsistent_feature_counts(spark):
    with pytest.raises(ValueError, match="widths"):
        regression_checks.coefficient_errors(
            create_regression_df(spark, [(1, 2), (1, 2, 3)])
        )
