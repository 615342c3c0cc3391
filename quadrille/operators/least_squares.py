"""Least-squares regression with an intercept, for a whole table or for many groups at once.

Input rows have a response ``y`` and an array of ``features``, all finite. Term 0 is the intercept and
term i is the i-th feature. If the solution is not unique, the minimum-norm solution is returned.

Input rows are never shuffled: each task pre-aggregates them into one small summary per group, and only the
summaries are shuffled. ``n_features`` is always part of the grouping key, so rows with different feature counts
are fitted separately.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from quadrille.bad_rows import OK, OnError, filter_valid_rows
from quadrille.frames import with_columns_evaluated_once
from quadrille.functions import factors
from quadrille.functions.geometry import sql_double
from quadrille.functions.text import all_finite, parse_finite_number
from quadrille.session import get_core_count, get_shuffle_partitions

_SUMMARY_SCHEMA = "n_rows bigint, first_line bigint, shifted_factor array<double>, low array<double>, high array<double>"
_NORMAL_EQUATIONS_SCHEMA = "gram array<double>, moment array<double>"
_SOLUTION_SCHEMA = (
    "coefficients array<double>, rank int, sse double, anchor array<double>, sst double"
)

# Above this many tasks, each group's summaries are merged in two stages: per salt value, then in a single task.
TASKS_PER_LANE = 256

UNROLLED_TERMS = 32


def assemble_regression_rows(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    *keep_cols: str,
    on_error: OnError = "fail",
) -> DataFrame:
    """Build ``y`` and ``features`` from numeric or string columns. A row is valid only if all are finite numbers."""

    def to_double(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return parse_finite_number(name) if is_string else F.col(name).cast("double")

    numbers = F.array(*map(to_double, [label_col, *feature_cols]))
    rows = with_columns_evaluated_once(
        df.withColumn("line", F.struct(label_col, *feature_cols).cast("string")),
        numbers=numbers,
    )
    flagged = rows.withColumn(
        "status", F.when(all_finite("numbers"), OK).otherwise("not_numeric")
    )
    output_exprs = (
        "numbers[0] AS y",
        f"slice(numbers, 2, {len(feature_cols)}) AS features",
    )
    return filter_valid_rows(flagged, on_error).selectExpr(*keep_cols, *output_exprs)


def with_intercept(features: Column | str) -> Column:
    """Prepend the constant intercept term 1 to a feature array."""
    return F.array_prepend(features, 1.0)


def summarize(
    rows: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Compute partial summaries, possibly several per group. ``first_line`` is the minimum ``line_id``, if present."""
    prepared = _prepare_input(
        rows, by, F.lit(1.0 if weight is None else weight).alias("weight")
    )
    return _map_in_arrow_by_key(
        prepared, factors.summarize_batches, [*by, "n_features"], _SUMMARY_SCHEMA
    )


def solve_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial summaries and solve for one *fit* per group.

    A fit is itself a summary, so it can be updated incrementally. It also has ``coefficients``, an ``anchor``,
    the design matrix ``rank``, the residual and total sums of squares (``sse`` and ``sst``), and ``r2``.
    """
    key = [*by, "n_features"]
    summaries = summaries.select(*key, *factors.Summary._fields)
    if (
        max(
            get_core_count(summaries.sparkSession),
            get_shuffle_partitions(summaries.sparkSession),
        )
        > TASKS_PER_LANE
    ):
        # A retried task may split its rows into different summaries, so all of its summaries must share one salt.
        salted = summaries.withColumn(
            "_lane", F.expr(f"spark_partition_id() DIV {TASKS_PER_LANE}")
        )
        salted = salted.repartition(*key, "_lane")
        summaries = _map_in_arrow_by_key(
            salted.sortWithinPartitions(key),
            factors.merge_batches,
            key,
            _SUMMARY_SCHEMA,
        )
    partitioned = summaries.repartition(*key).sortWithinPartitions(key)
    fits = _map_in_arrow_by_key(
        partitioned,
        factors.merge_batches,
        key,
        f"{_SUMMARY_SCHEMA}, {_SOLUTION_SCHEMA}",
    )
    return fits.withColumn("r2", F.expr("1 - try_divide(sse, sst)"))


def fit(
    rows: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Fit one model per group in a single pass. ``weight`` scales each row's squared residual."""
    return solve_summaries(summarize(rows, by, weight), by)


def explode_coefficients(fits: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each fit into one row per ``term``, with its ``coefficient``."""
    return fits.select(
        *keep_cols, F.posexplode("coefficients").alias("term", "coefficient")
    )


def predict(solution: factors.Solution | None = None) -> Column:
    """Predict from ``features`` using ``solution``, or the ``coefficients`` and ``anchor`` columns if it is omitted."""
    if solution is None:
        coefficients, anchor = F.col("coefficients"), F.col("anchor")
    elif len(solution.anchor) > UNROLLED_TERMS:
        coefficients, anchor = F.lit(solution.coefficients), F.lit(solution.anchor)
    else:
        anchor_y, *anchor_features = map(sql_double, solution.anchor)
        slopes = map(sql_double, solution.coefficients[1:])
        terms = (
            f"{slope} * (features[{i}] - {anchor_features[i]})"
            for i, slope in enumerate(slopes)
        )
        return F.expr(" + ".join([*terms, anchor_y]))
    products = F.transform(
        "features", lambda feature, i: coefficients[i + 1] * (feature - anchor[i + 1])
    )
    return (
        F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
        + anchor[0]
    )


def compute_normal_equations(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``gram`` (entry i, j of X^T X) and ``moment`` (entry i of X^T y) for each pair of terms ``i, j``.

    Both are plain sums, so they are additive across datasets. Tasks compute them per batch as matrix
    products, and Spark sums the results element-wise.
    """
    key = [*by, "n_features"]
    partial_sums = _map_in_arrow_by_key(
        _prepare_input(rows, by), factors.product_batches, key, _NORMAL_EQUATIONS_SCHEMA
    )
    cells = partial_sums.selectExpr(
        *key, "moment", "posexplode(gram) AS (cell, gram)"
    ).withColumns(_cell_index_columns())
    return cells.groupBy(*key, "i", "j").agg(
        F.expr("sum(gram) AS gram"), F.expr("sum(moment[i]) AS moment")
    )


def compute_correlations(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Pearson correlation for each pair of variables ``i < j`` in a fit.

    Variable 0 is y. The correlation is null if either variable is constant.
    """
    matrix = F.arrow_udf(factors.correlation_matrices, "array<double>")(
        F.struct(*factors.Summary._fields)
    )
    cells = fits.select(
        *by, "n_features", "n_rows", F.posexplode(matrix).alias("cell", "correlation")
    )
    return (
        cells.withColumns(_cell_index_columns())
        .where("i < j")
        .select(*by, "i", "j", "n_rows", "correlation")
    )


def _prepare_input(
    rows: DataFrame, by: Sequence[str], *extra_cols: Column
) -> DataFrame:
    line_id = "line_id" if "line_id" in rows.columns else F.lit(0).alias("line_id")
    return rows.select(
        *by,
        F.size("features").alias("n_features"),
        "y",
        "features",
        line_id,
        *extra_cols,
    )


def _cell_index_columns() -> dict[str, Column]:
    """Return row ``i`` and column ``j`` for index ``cell`` of a flattened square matrix of order ``n_features + 1``."""
    return {
        "i": F.expr("int(cell DIV (n_features + 1))"),
        "j": F.expr("cell % (n_features + 1)"),
    }


def _map_in_arrow_by_key(
    df: DataFrame, func: Callable, key: list[str], value_schema: str
) -> DataFrame:
    schema = StructType(
        [*(df.schema[name] for name in key), *StructType.fromDDL(value_schema)]
    ).toNullable()
    return df.mapInArrow(partial(func, key=key, schema=to_arrow_schema(schema)), schema)
