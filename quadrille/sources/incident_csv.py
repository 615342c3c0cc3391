"""Read and write incident reports as CSV files with a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.bad_rows import OK, OnError
from quadrille.functions.csv_fields import unquoted
from quadrille.functions.text import parse_finite_number, parse_timestamp
from quadrille.scratch import Staged
from quadrille.sources.headed_csv import (
    extract_headers,
    join_headers,
    parse_headers,
    read_multiline_records,
    parse_records,
)
from quadrille.sources.lines import (
    LoadResult,
    read_first_lines,
    read_lines,
    read_numbered_lines,
    write_with_quarantine,
)

# Maps the header names in a CSV export to column names.
HEADER_TO_COLUMN = {
    "IncidentId": "incident_id",
    "Occurred": "occurred",
    "Category": "category",
    "Details": "details",
    "DayOfWeek": "day_of_week",
    "PdDistrict": "pd_district",
    "Outcome": "outcome",
    "Address": "address",
    "X": "x",
    "Y": "y",
}

_COLUMN_TO_HEADER = {column: heading for heading, column in HEADER_TO_COLUMN.items()}

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_incident_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    on_error: OnError = "fail",
    multi_line: bool = False,
) -> DataFrame:
    """Read ``columns`` from CSV files as strings. Every file must contain them, in any order.

    The exception is ``incident_id``, which is numeric: if any file lacks it, all rows use their line number, counted
    across files in name order. An empty field is null. A quoted empty field is an empty string, unless the file's
    header is also quoted. ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    multiline_df = (
        Staged(read_multiline_records(spark, paths)).frame if multi_line else None
    )
    headers_df = (
        extract_headers(multiline_df)
        if multi_line
        else parse_headers(read_first_lines(spark, paths))
    )
    missing_counts = {
        column: F.expr(f"count_if({column}_at < 0)") for column in columns
    }
    headers = Staged(_with_column_positions(headers_df, columns), **missing_counts)
    if missing := [
        _COLUMN_TO_HEADER[column]
        for column in columns
        if headers.metrics[column] and column != "incident_id"
    ]:
        raise ValueError(f"a file of {paths} has no column headed {', '.join(missing)}")

    use_line_ids = headers.metrics.get("incident_id")
    lines = (
        multiline_df
        if multi_line
        else (read_numbered_lines if use_line_ids else read_lines)(spark, paths)
    )
    raw_fields_df = parse_records(lines, headers, on_error).withColumns(
        {name: F.get("fields", f"{name}_at") for name in columns}
    )
    quoted_empty = F.when(~F.col("header").startswith('"'), "")
    values = {
        name: F.when(F.col(name) == '""', quoted_empty).otherwise(unquoted(F.col(name)))
        for name in columns
    }
    if "incident_id" in columns:
        values["incident_id"] = (
            F.col("line_id") if use_line_ids else values["incident_id"].cast("bigint")
        )
    return raw_fields_df.select(*(value.alias(name) for name, value in values.items()))


def write_incident_csv(incidents: DataFrame, path: str) -> None:
    """Write incidents to a new directory of CSV files that round-trip through ``read_incident_csv``."""
    incidents.withColumnsRenamed(_COLUMN_TO_HEADER).write.csv(path, **_CSV_OPTIONS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Validate and parse raw lines against their file's header, the line with the lowest ``line_id``.

    Every other line gets a ``status``: ``header`` if it repeats the header, ``malformed`` if it is blank,
    is incorrectly quoted or has the wrong field count, and ``ok`` otherwise. An ``ok`` line gets the typed
    report columns; empty or missing fields, invalid timestamps and non-numeric coordinates are null.
    """
    columns = [column for column in _COLUMN_TO_HEADER if column != "incident_id"]
    joined_df = join_headers(
        lines, Staged(_with_column_positions(extract_headers(lines), columns))
    ).filter("line_id != header_id")
    field_exprs = (
        f"if(status = '{OK}', get(fields, {column}_at), NULL) AS {column}"
        for column in columns
    )
    raw_fields_df = joined_df.selectExpr(*lines.columns, "status", *field_exprs)
    unquoted_df = raw_fields_df.withColumns(
        {column: unquoted(F.col(column)) for column in columns}
    )
    return unquoted_df.withColumns(
        {
            "occurred": parse_timestamp("occurred"),
            "x": parse_finite_number("x"),
            "y": parse_finite_number("y"),
        }
    )


def load_exports(lines: DataFrame, path: str, on_error: OnError = "drop") -> LoadResult:
    """Load CSV exports with differing headers into one typed table and quarantine the rejected lines."""
    classified_df = classify_lines(lines)
    return write_with_quarantine(
        classified_df,
        [name for name in classified_df.columns if name in _COLUMN_TO_HEADER],
        path,
        on_error,
    )


def _with_column_positions(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    position_exprs = (
        f"int(array_position(headings, '{_COLUMN_TO_HEADER[column]}')) - 1 AS {column}_at"
        for column in columns
    )
    return headers_df.selectExpr("*", *position_exprs)
