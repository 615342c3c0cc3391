"""Euclidean distances and assignment of ``x, y`` points to cluster centres.

A point is assigned to the first centre that matches it to six decimal places on both axes, or otherwise to
the nearest centre, with ties going to the last. Coordinates are not projected, even if they are in degrees,
and are rounded half to even based on their exact binary value.

A small number of centres is handled as columns in generated code. Those expressions are built as SQL strings
because they are rebuilt every iteration and each term would otherwise cost a JVM call. Larger sets of
centres are passed as data, so the query plan does not grow with their number.
"""

import math
import sys
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Position = tuple[float, float]

MATCH_DECIMALS = 6

# No centre can match a point whose minimum squared distance exceeds this, so the rounded comparison is skipped.
_MATCH_SQUARED_DISTANCE = 3 * 10.0 ** (-2 * MATCH_DECIMALS)

# With more centres than this, the inlined distance expressions would exceed the JVM's JIT compilation limit.
CENTRES_AS_COLUMNS = 32

_DISTANCES_PER_BATCH = 1 << 16


class SqlCentre(NamedTuple):
    """A centre's coordinates as SQL literals or column names."""

    x: str
    y: str


def distance_to(cx: Column | float, cy: Column | float) -> Column:
    """Return the Euclidean distance from ``x, y`` to a centre."""
    return F.hypot(F.col("x") - cx, F.col("y") - cy)


def sql_double(value: float) -> str:
    """Format a double as a Spark SQL literal that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def centre_columns(n_centres: int) -> list[SqlCentre]:
    """Generate coordinate column names for centres stored in wide format."""
    return [SqlCentre(f"_x{i}", f"_y{i}") for i in range(n_centres)]


def match_key(x: str, y: str) -> str:
    """Build the SQL for a struct of coordinates rounded to six decimal places."""
    return f"named_struct('x', {_round_sql(x)}, 'y', {_round_sql(y)})"


def with_nearest_centre(
    points_df: DataFrame, centres: Sequence[SqlCentre] | str, match_keys: str
) -> DataFrame:
    """Add ``cluster`` (1-based), ``matched`` (equal to the centre at six decimal places) and ``squared_distance``.

    ``centres`` is a sequence of columns or an array of ``cx, cy`` structs; NaN centres are never assigned.
    ``match_keys`` is the array of their ``match_key`` values. This is a pure projection, with no join or explode.
    """
    # Reverse the distances so that array_position, which finds the first minimum, resolves ties to the last centre.
    if isinstance(centres, str):
        n_centres = "size(_squares)"
        sq_dists = (
            f"reverse(transform({centres}, c -> {_squared_distance('c.cx', 'c.cy')}))"
        )
    else:
        n_centres = len(centres)
        sq_dists = f"array({', '.join(_squared_distance(*centre) for centre in centres[::-1])})"
    first_match = f"array_position({match_keys}, {match_key('x', 'y')})"
    last_nearest = f"{n_centres} + 1 - array_position(_squares, _least)"
    # Each coalesce marks a value as non-nullable for Catalyst. For the coordinates this halves the generated
    # code; for the cluster it stops a downstream join from re-evaluating the whole expression in a null check.
    coordinates = {axis: F.expr(f"coalesce({axis}, double('NaN'))") for axis in "xy"}
    cluster_expr = f"int(coalesce(if(_match > 0, _match, {last_nearest}), 0))"
    output_exprs = [
        "_match > 0 AS matched",
        f"_squares[{n_centres} - cluster] AS squared_distance",
    ]
    return (
        points_df.withColumns(coordinates)
        .selectExpr("*", f"{sq_dists} AS _squares")
        .selectExpr("*", "array_min(_squares) AS _least")
        .selectExpr(
            "*",
            f"if(_least <= {sql_double(_MATCH_SQUARED_DISTANCE)}, {first_match}, 0) AS _match",
        )
        .selectExpr("*", f"{cluster_expr} AS cluster")
        .selectExpr("*", *output_exprs)
        .drop("_squares", "_least", "_match")
    )


def with_nearest_fixed_centre(
    points_df: DataFrame, centres: Sequence[Position]
) -> DataFrame:
    """Assign clusters like ``with_nearest_centre``, for any number of centres shared by all points.

    Plain literals are inlined into the generated code, forcing a recompile on every iteration. Passing them
    as columns from a single-row generator lets all iterations reuse the same JIT-compiled code.
    """
    if not centres:
        raise ValueError("there must be at least one centre")
    if len(centres) > CENTRES_AS_COLUMNS:
        nearest = _nearest_centre_from_array(centres)
        return points_df.select("*", F.inline(F.array(nearest)))
    columns = centre_columns(len(centres))
    keys = (
        f"named_struct('x', {sql_double(x)}, 'y', {sql_double(y)})"
        for x, y in map(_round_position, centres)
    )
    values = [*map(sql_double, chain(*centres)), f"array({', '.join(keys)})"]
    names = [*chain(*columns), "_keys"]
    with_centres_df = points_df.selectExpr(
        "*", f"inline(array(struct({', '.join(values)}))) AS ({', '.join(names)})"
    )
    return with_nearest_centre(with_centres_df, columns, "_keys").drop(*names)


def _nearest_centre_from_array(centres: Sequence[Position]) -> Column:
    cx, cy = np.array(centres, float).T.copy()
    index_by_key = {
        _round_position(centre): i for i, centre in reversed(list(enumerate(centres)))
    }

    @F.arrow_udf("cluster int, matched boolean, squared_distance double")
    def nearest_centre(xs: pa.Array, ys: pa.Array) -> pa.Array:
        x = np.asarray(xs, float)
        y = np.asarray(ys, float)
        chunk_size = math.ceil(_DISTANCES_PER_BATCH / len(cx))
        labels = np.empty(len(x), np.int32)
        for chunk in (
            slice(start, start + chunk_size) for start in range(0, len(x), chunk_size)
        ):
            reversed_sq_dists = np.square(x[chunk, None] - cx[::-1]) + np.square(
                y[chunk, None] - cy[::-1]
            )
            labels[chunk] = len(cx) - 1 - reversed_sq_dists.argmin(axis=1)
        is_close = (
            np.square(x - cx[labels]) + np.square(y - cy[labels])
            <= _MATCH_SQUARED_DISTANCE
        )
        match_idx = np.full(len(x), -1, np.int32)
        match_idx[is_close] = [
            index_by_key.get(_round_position(xy), -1)
            for xy in zip(x[is_close], y[is_close], strict=True)
        ]
        labels = np.where(match_idx >= 0, match_idx, labels)
        fields = [
            labels + 1,
            match_idx >= 0,
            np.square(x - cx[labels]) + np.square(y - cy[labels]),
        ]
        return pa.StructArray.from_arrays(
            fields, ["cluster", "matched", "squared_distance"]
        )

    return nearest_centre("x", "y")


def _squared_distance(cx: str, cy: str) -> str:
    return f"(x - {cx}) * (x - {cx}) + (y - {cy}) * (y - {cy})"


def _round_position(position: Position) -> Position:
    return round(float(position[0]), MATCH_DECIMALS), round(
        float(position[1]), MATCH_DECIMALS
    )


def _round_sql(value: str) -> str:
    """Build SQL that matches Python's ``round``; Spark rounds the shortest decimal form, not the binary value.

    Scaling can only affect the result when it produces an exact tie. The multiplication error then breaks the tie,
    and is computed exactly because the value's high and low parts each scale without loss (Dekker, 1971).
    """
    scale = sql_double(10**MATCH_DECIMALS)
    scaled = f"{value} * {scale}"
    high_part = f"double(float({value}))"
    error = f"{high_part} * {scale} - {scaled} + ({value} - {high_part}) * {scale}"
    tie_correction = (
        f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) * 0.5D, 0D)"
    )
    return f"if(abs({value}) < {sql_double(2**33)}, rint({scaled} + {tie_correction}) / {scale}, {value})"
