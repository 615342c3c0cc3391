"""Approximate aggregations using Spark's mergeable sketches, for when an exact result needs a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_MERGE_BUCKETS = 64


def estimate_distinct_sources(links: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Return the exact ``n_links`` and the approximate number of distinct source pages for each ``dst``.

    A theta sketch keeps the smallest hashes of a set, so duplicates and row order do not affect the estimate.
    It is exact up to ``2 ** log2_entries`` sources; beyond that, the standard error is 0.8% at the default of 14.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("src", log2_entries))
    return links.groupBy("dst").agg(
        F.count("*").alias("n_links"), estimate.alias("approx_sources")
    )


def find_heavy_hitters(df: DataFrame, value: Column, share: float) -> DataFrame:
    """Return ``value, approx_n, total`` for every value in over ``share`` of the rows, and none in under half that.

    Each task builds one frequent-items sketch, which avoids shuffling a row per value. The sketch is sized to
    keep the error below a quarter of ``share``, and the threshold lies midway between the two bounds.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie above 0 and be at most 1, not {share}")
    max_tracked = math.ceil(20 / share)
    max_reported = math.ceil(2 / share)
    values = df.select(
        value.alias("value"),
        (F.spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane"),
    )
    bucket_sketches = values.groupBy("lane").agg(
        F.expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
        F.expr("count(*) AS n"),
    )
    # Group by a constant so that empty partitions emit nothing; an empty sketch cannot be serialised.
    merged = bucket_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.expr("sum(n) AS total"),
    )
    estimates_sql = (
        f"inline(approx_top_k_estimate(sketch, {max_reported})) AS (value, approx_n)"
    )
    candidates = merged.selectExpr(estimates_sql, "total")
    return candidates.filter(F.col("approx_n") >= F.col("total") * (0.75 * share))


def estimate_quantiles(
    df: DataFrame,
    column: str,
    levels: Sequence[int],
    out_of: int,
    error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` and the approximate ``level / out_of`` quantile as ``value``, per group and ``level``.

    The value always occurs in the column, and its rank error is at most ``error * n``.
    """
    fractions = [level / out_of for level in levels]
    # Merging per-task sketches adds error, so use a higher accuracy than requested.
    quantiles = F.percentile_approx(column, fractions, math.ceil(4 / error))
    summary = df.groupBy(*by).agg(F.count(column).alias("n"), quantiles.alias("values"))
    exploded = summary.select(
        *by, "n", F.posexplode("values").alias("position", "value")
    )
    return exploded.select(
        *by, F.get(F.lit(list(levels)), "position").alias("level"), "n", "value"
    )
