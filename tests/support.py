"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quadrille.plans.regression_sql import GOOD_ROWS
from quadrille.sources.tables import SCHEMAS
from tests.brute_force import solve_exact_least_squares

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables as Parquet, write all other tables empty, and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its rows."""
    return run_sql(data_dir, sql)[1]


class NumericFile(NamedTuple):
    """A file's valid rows and their least-squares fit; ``x`` has a leading intercept column of ones."""

    line_ids: list[int]
    x: np.ndarray
    y: np.ndarray
    coefficients: np.ndarray
    residuals: np.ndarray


@cache
def numeric_files(data_dir: str) -> dict[str, NumericFile]:
    """Fit least squares to each numeric file in ``data_dir``, solving exactly unless it has too many columns."""
    files = {}
    query = f"SELECT file_name, list(line_id), list(numbers) FROM ({GOOD_ROWS}) GROUP BY file_name"
    for name, line_ids, rows in fetch_sql_rows(data_dir, query):
        y = np.array(rows)[:, 0]
        x = np.array([[1, *row[1:]] for row in rows], dtype=float)
        coefficients = (
            np.array(solve_exact_least_squares(rows))
            if x.shape[1] < 20
            else np.linalg.lstsq(x, y)[0]
        )
        files[name] = NumericFile(line_ids, x, y, coefficients, y - x @ coefficients)
    return files


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing doubles within a relative or absolute ``tolerance``."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(got, want, strict=True)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert actual.dtypes == expected_dtypes
    assert_rows(actual, expected_rows)


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the intermediate tables in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("quadrille-*/*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; once ``df`` has been collected, it shows the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return (
            non_floats,
            [value for value in row if isinstance(value, float)],
            [value is None for value in row],
        )

    return sorted(map(tuple, rows), key=sort_key)
