"""Parse wiki dumps with one XML fragment per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.bad_rows import OK, OnError, filter_valid_rows
from quadrille.frames import with_columns_evaluated_once
from quadrille.functions.page_xml import parse_page_fields
from quadrille.functions.text import trimmed
from quadrille.sources.lines import LoadResult, write_with_quarantine


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, plus the trimmed ``title`` and the ``body`` for ``ok`` lines.

    The other statuses are ``malformed``, ``no_title`` (including blank lines and titles) and ``no_text``.
    """
    parsed_df = with_columns_evaluated_once(
        lines, page=parse_page_fields("line")
    ).withColumn("title", trimmed("page.title"))
    status = (
        F.when(~F.col("page.well_formed"), "malformed")
        .when(F.expr("title IS NULL OR title = ''"), "no_title")
        .when(F.isnull("page.body"), "no_text")
        .otherwise(OK)
    )
    is_valid = F.col("status") == OK
    fields = {
        "title": F.when(is_valid, F.col("title")),
        "body": F.when(is_valid, F.col("page.body")),
    }
    return parsed_df.withColumn("status", status).withColumns(fields).drop("page")


def parse_pages(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Return the valid pages, replacing ``line`` with the parsed ``title`` and ``body``."""
    return filter_valid_rows(classify_lines(lines), on_error).drop("line")


def load_pages(lines: DataFrame, path: str, on_error: OnError = "fail") -> LoadResult:
    """Load a dump into a page table. With ``on_error="drop"``, invalid lines are quarantined."""
    return write_with_quarantine(
        classify_lines(lines), ["title", "body"], path, on_error
    )
