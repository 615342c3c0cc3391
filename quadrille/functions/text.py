"""Strict parsing of names, numbers and timestamps from string columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear on long runs of interior whitespace.
_PADDING_PATTERN = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"

# Spark's cast also accepts NaN, Infinity, hexadecimal and type suffixes. Restricted to these characters,
# it accepts exactly the decimal numbers.
_DECIMAL_CHARACTERS = r"0-9eE+\-. "

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020. Non-breaking spaces are preserved."""
    text = as_column(text)
    # Nearly all names are already trimmed, and checking two bytes is much cheaper than running the regex.
    is_trimmed = (text >= "!") & (F.substring(text.cast("binary"), -1, 1) > F.lit(b" "))
    return F.when(is_trimmed, text).otherwise(
        F.regexp_replace(text, _PADDING_PATTERN, "")
    )


def parse_finite_number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, or null. Allows a sign, fraction, exponent and surrounding spaces."""
    text = as_column(text)
    value = F.when(text.rlike(rf"\A[{_DECIMAL_CHARACTERS}]++\z"), text).try_cast(
        "double"
    )
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def parse_decimal_fields(line: Column | str) -> Column:
    """Parse a comma-separated line into an array of doubles. Validate the result with ``all_finite``."""
    line = as_column(line)
    fields = F.when(line.rlike(rf"\A[{_DECIMAL_CHARACTERS},]++\z"), F.split(line, ","))
    return fields.try_cast("array<double>")


def all_finite(numbers: Column | str) -> Column:
    """Return whether an array is non-null and contains only finite numbers."""
    # arrays_overlap returns null, rather than false, for a null array or a null element.
    return F.arrays_overlap(numbers, F.lit([-math.inf, math.inf, math.nan])).eqNullSafe(
        False
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse a string in the exact format ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``, or null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")
