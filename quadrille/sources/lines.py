"""Read raw text lines and load them into accepted and quarantine tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrille.bad_rows import OK, OnError, enforce_error_policy
from quadrille.scratch import Staged


class LoadResult(NamedTuple):
    """The accepted and quarantine tables written by a load, read back from storage."""

    accepted: DataFrame
    quarantine: DataFrame


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``file_name`` and ``line`` from text files, directories or glob patterns, decompressing as needed."""
    return _read_blocks(spark, paths).drop("block_start")


def read_first_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the ``file_name`` and first ``line`` of each non-empty file."""
    first_blocks_df = (
        _read_blocks(spark, paths)
        .filter("block_start = 0")
        .withColumn("serial", F.monotonically_increasing_id())
    )
    return first_blocks_df.groupBy("file_name").agg(
        F.min_by("line", "serial").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read lines like ``read_lines``, adding a sequential 1-based ``line_id`` across files in name order.

    Each task numbers the lines of its own file blocks, and these numbers are materialized before use.
    The global running sum covers only the line counts, one row per block.
    """
    block_key = ["file_name", "block_start"]
    lines = Staged(
        _read_blocks(spark, paths, line_end).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    ).frame
    block_counts_df = lines.groupBy(block_key).agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    cumulative_count = F.sum("n_lines").over(Window.orderBy(block_key))
    offsets = Staged(
        block_counts_df.select(
            *block_key, (cumulative_count - F.col("last_serial")).alias("shift")
        )
    )
    return lines.join(offsets.join_side(), block_key).selectExpr(
        "serial + shift AS line_id", "file_name", "line"
    )


def write_with_quarantine(
    classified_df: DataFrame, columns: Sequence[str], path: str, on_error: OnError
) -> LoadResult:
    """Write ``columns`` of the ``ok`` rows to ``path/table=accepted`` and all other rows to ``table=quarantine``.

    Quarantined rows keep their file name, raw line and rejection reason. Both tables are written in a single
    pass over the input and a single commit, so a failed load publishes neither.
    """
    is_valid = F.col("status") == OK
    routed_df = enforce_error_policy(classified_df, on_error).withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "table": F.when(is_valid, "accepted").otherwise("quarantine"),
        }
    )
    routed_df.write.partitionBy("table").parquet(path)
    stored_df = classified_df.sparkSession.read.schema(routed_df.schema).parquet(path)
    lineage_columns = [
        name for name in ("line_id", "file_name") if name in stored_df.columns
    ]
    return LoadResult(
        stored_df.filter("table = 'accepted'").select(*lineage_columns, *columns),
        stored_df.filter("table = 'quarantine'").select(
            *lineage_columns, "line", F.col("status").alias("reason")
        ),
    )


def get_load_statuses(result: LoadResult) -> DataFrame:
    """Return every loaded line with its ``status``. Parsed columns are null for quarantined lines."""
    quarantined_df = result.quarantine.drop("line").withColumnRenamed(
        "reason", "status"
    )
    return result.accepted.withColumn("status", F.lit(OK)).unionByName(
        quarantined_df, allowMissingColumns=True
    )


def _read_blocks(
    spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None
) -> DataFrame:
    text_df = spark.read.text(
        [paths] if isinstance(paths, str) else list(paths), lineSep=line_end
    )
    metadata_exprs = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
    )
    return text_df.selectExpr(*metadata_exprs, "value AS line")
