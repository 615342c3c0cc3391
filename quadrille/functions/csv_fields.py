"""Strict parsing of single CSV lines. Spark's CSV reader silently repairs stray quotes instead of reporting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.functions.text import as_column

# A field is either quoted, with inner quotes escaped by doubling, or contains no quotes or commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes. Return null if it has an unclosed or stray quote."""
    line = as_column(line)
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field without trimming it. Return null if it is empty."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
