"""Shared helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of coefficients or centres, that can be read without running a task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_struct_array(
    spark: SparkSession, rows: Iterable[Sequence[Any]], fields: str
) -> Column:
    """Return rows as an array of structs, using a scalar subquery to avoid inlining literals in the query plan."""
    return create_local_df(
        spark, [(list(map(tuple, rows)),)], f"rows array<struct<{fields}>>"
    ).scalar()


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst inlines an expression into every filter that references its column. It does not push these
    filters through a generator, so the values are wrapped in a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [f"`{name}`" for name in input_df.columns if name not in columns]
    return input_df.select(*passthrough_cols, F.inline(F.array(values)))
