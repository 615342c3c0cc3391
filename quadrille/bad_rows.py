"""Error handling for invalid input rows.

Readers *classify* each row with a ``status`` column (``ok`` or the rejection reason) and keep its raw
text in ``line``. The caller chooses whether invalid rows fail the job or are dropped.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = "ok"

OnError = Literal["fail", "drop"]


def enforce_error_policy(classified_df: DataFrame, on_error: OnError) -> DataFrame:
    """Return all rows. In ``fail`` mode, evaluating an invalid row's status raises with its reason and raw line."""
    if on_error == "drop":
        return classified_df
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    error_expr = F.raise_error(F.format_string("bad input (%s): %s", "status", "line"))
    return classified_df.withColumn(
        "status", F.when(F.col("status") == OK, OK).otherwise(error_expr)
    )


def filter_valid_rows(classified_df: DataFrame, on_error: OnError) -> DataFrame:
    """Apply the error policy and return the ``ok`` rows without the ``status`` column."""
    return (
        enforce_error_policy(classified_df, on_error)
        .filter(F.col("status") == OK)
        .drop("status")
    )
