"""Strict CSV reader that parses each file against its own header. All fields are read as strings.

A line is ``malformed`` if it is blank, is incorrectly quoted or has a different field count from its header. Repeated
header lines are never treated as data. Files are split across tasks unless fields may contain line breaks.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrille.bad_rows import OK, OnError, filter_valid_rows
from quadrille.frames import with_columns_evaluated_once
from quadrille.functions.csv_fields import split_fields, unquoted
from quadrille.functions.text import trimmed
from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged
from quadrille.sources.lines import read_first_lines, read_lines, read_numbered_lines


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], on_error: OnError = "fail"
) -> DataFrame:
    """Read the union of the files' columns as strings. Values are null if empty or missing from a file.

    Columns are ordered by position. Empty and duplicate column names get a suffix.
    """
    headers = Staged(
        parse_headers(read_first_lines(spark, paths)).withColumn(
            "slots", _header_occurrence_keys()
        )
    )
    positions_df = (
        headers.frame.select(F.posexplode("slots").alias("at", "slot"))
        .groupBy("slot")
        .min("at")
    )
    column_keys = [
        key for key, _ in sorted(positions_df.collect(), key=lambda row: row[::-1])
    ]
    records_df = parse_records(read_lines(spark, paths), headers, on_error)
    field_map_df = records_df.select(
        F.map_from_arrays("slots", "fields").alias("record")
    )
    names = _deduplicate_column_names([key.partition(":")[2] for key in column_keys])
    return field_map_df.select(
        *(unquoted(F.col("record")[key]) for key in column_keys)
    ).toDF(*names)


def explode_fields(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse raw lines into one ``line_id, column_no, file_name, heading, field_value`` row per data field."""
    records_df = parse_records(lines, Staged(extract_headers(lines)), on_error)
    exploded_df = records_df.select(
        "line_id", "file_name", "headings", F.posexplode("fields").alias("at", "field")
    )
    fields_df = exploded_df.withColumns(
        {"heading": F.expr("headings[at]"), "field_value": unquoted(F.col("field"))}
    )
    return fields_df.selectExpr(
        "line_id", "at + 1 AS column_no", "file_name", "heading", "field_value"
    )


def parse_headers(first_lines: DataFrame) -> DataFrame:
    """Return each file's raw ``header`` and parsed ``headings``, which are null if the header is malformed."""
    headings = F.when(
        trimmed("header") != "", F.transform(split_fields("header"), unquoted)
    )
    return first_lines.withColumnRenamed("line", "header").withColumn(
        "headings", headings
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Apply ``parse_headers`` to each file's line with the lowest ``line_id``, returning that ID as ``header_id``."""
    first_line_aggs = F.min("line_id").alias("header_id"), F.min_by(
        "line", "line_id"
    ).alias("line")
    return parse_headers(lines.groupBy("file_name").agg(*first_line_aggs))


def join_headers(lines: DataFrame, headers: Staged) -> DataFrame:
    """Join each line to its file's header and add its ``fields`` (still quoted) and ``status``."""
    status = (
        F.when(F.col("line") == F.col("header"), "header")
        .when(
            (trimmed("line") != "")
            & (F.array_size("fields") == F.array_size("headings")),
            OK,
        )
        .otherwise("malformed")
    )
    joined_df = join_lookup(lines, headers, ["file_name"])
    return with_columns_evaluated_once(
        joined_df, fields=split_fields("line")
    ).withColumn("status", status)


def parse_records(lines: DataFrame, headers: Staged, on_error: OnError) -> DataFrame:
    """Return the valid data rows from ``join_headers``, excluding header lines."""
    return filter_valid_rows(
        join_headers(lines, headers).filter("line != header"), on_error
    )


def read_multiline_records(
    spark: SparkSession, paths: str | Sequence[str]
) -> DataFrame:
    """Read numbered lines, appending each line that starts inside a quoted field to the previous one.

    The quote state depends on all preceding lines, so each file is reassembled by a single task.
    """
    window = Window.partitionBy("file_name").orderBy("line_id")
    quote_count = F.regexp_count("line", F.lit('"'))
    lines = read_numbered_lines(spark, paths, "\n").withColumn(
        "opens", (F.sum(quote_count).over(window) - quote_count) % 2 == 0
    )
    fragments_df = lines.withColumn(
        "start", F.max(F.when(F.col("opens"), F.col("line_id"))).over(window)
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"], "\n"
    )
    records_df = fragments_df.groupBy("file_name", "start").agg(
        F.regexp_replace(record_text, r"\r\z", "").alias("line")
    )
    return records_df.withColumnRenamed("start", "line_id")


def _header_occurrence_keys() -> Column:
    """Build unique column keys by prefixing each header name with its zero-based occurrence index."""
    occurrence_sql = "size(filter(slice(headings, 1, at), other -> other <=> heading))"
    return F.expr(
        f"transform(headings, (heading, at) -> concat({occurrence_sql}, ':', nvl(heading, '')))"
    )


def _deduplicate_column_names(headings: Sequence[str]) -> list[str]:
    """Add a suffix to empty and duplicate names, comparing case-insensitively as Spark does."""
    name_counts, names = Counter([""]), []
    for heading in headings:
        name = heading
        while name.lower() in name_counts:
            name_counts[heading.lower()] += 1
            name = f"{heading}_{name_counts[heading.lower()]}"
        name_counts[name.lower()] = 1
        names.append(name)
    return names
