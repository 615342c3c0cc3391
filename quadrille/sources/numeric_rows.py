"""Parse headerless numeric CSV files with lines of the form ``y,x1,...,xp``.

A file's expected width (field count) is inferred from its first numeric line, the one with the lowest
``line_id``. Its *valid rows* are the numeric lines of that width.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.bad_rows import OK, OnError, filter_valid_rows
from quadrille.frames import with_columns_evaluated_once
from quadrille.functions.text import all_finite, parse_decimal_fields
from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged
from quadrille.sources.lines import LoadResult, read_lines, write_with_quarantine


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Add the response ``y`` and the ``features`` array; both are null unless all fields are finite."""
    parsed_df = with_columns_evaluated_once(lines, numbers=parse_decimal_fields("line"))
    is_numeric = all_finite("numbers")
    field_exprs = {"y": "numbers[0]", "features": "slice(numbers, 2, size(numbers))"}
    return parsed_df.withColumns(
        {name: F.when(is_numeric, F.expr(expr)) for name, expr in field_exprs.items()}
    ).drop("numbers")


def parse_numeric_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep the numeric ones, regardless of width."""
    return parse_numbers(lines).filter("y IS NOT NULL").drop("line")


def filter_to_first_width(summaries: DataFrame) -> DataFrame:
    """Keep the summary for each file's expected width. Aggregating all widths avoids an extra pass to infer it."""
    first_width = F.expr("min_by(n_features, first_line) OVER (PARTITION BY file_name)")
    return (
        summaries.withColumn("_first", first_width)
        .filter("n_features = _first")
        .drop("_first")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``not_numeric`` or ``wrong_width``), plus ``y`` and ``features`` for valid rows."""
    widths_df = (
        parse_numeric_lines(lines)
        .groupBy("file_name")
        .agg(F.expr("min_by(size(features), line_id) AS width"))
    )
    return _classify_with_width(
        join_lookup(lines, Staged(widths_df), ["file_name"], "left"), F.col("width")
    ).drop("width")


def parse_valid_rows(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse lines from any number of files and return the valid rows."""
    return filter_valid_rows(classify_lines(lines), on_error).drop("line")


def stage_valid_rows(lines: DataFrame) -> DataFrame:
    """Return the valid rows of a single file, materialized so that repeated reads avoid reparsing."""
    numeric_df = parse_numeric_lines(lines).select("line_id", "y", "features")
    staged = Staged(numeric_df, width=F.expr("min_by(size(features), line_id)"))
    return staged.frame.filter(F.size("features") == F.lit(staged.metrics["width"]))


def load_rows(lines: DataFrame, path: str, on_error: OnError = "fail") -> LoadResult:
    """Write the valid rows to a table. With ``on_error="drop"``, invalid lines are quarantined."""
    return write_with_quarantine(
        classify_lines(lines), ["y", "features"], path, on_error
    )


def read_numeric_file(
    spark: SparkSession, path: str, on_error: OnError = "fail"
) -> DataFrame:
    """Read the valid rows of a single file, or of a directory of part files treated as one file in name order."""
    lines = read_lines(spark, path)
    first_rows = (
        parse_numeric_lines(read_lines(spark, part)).head()
        for part in sorted(map(unquote, lines.inputFiles()))
    )
    width = next((len(row.features) for row in first_rows if row), 0)
    return filter_valid_rows(
        _classify_with_width(lines, F.lit(width)), on_error
    ).select("y", "features")


def _classify_with_width(lines: DataFrame, width: Column) -> DataFrame:
    status = (
        F.when(F.isnull("y"), "not_numeric")
        .when(F.size("features") != width, "wrong_width")
        .otherwise(OK)
    )
    valid_values = {
        name: F.when(F.col("status") == OK, F.col(name)) for name in ("y", "features")
    }
    return parse_numbers(lines).withColumn("status", status).withColumns(valid_values)
