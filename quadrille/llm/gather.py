"""Collect bounded samples and fixed-length vector sums to the driver for model fitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERM_SCHEMA = "index int, value double"

_HASH_RANGE = 1 << 62


def draw(df: DataFrame, limit: int) -> pa.Table:
    """Sample up to ``limit`` distinct rows in pseudorandom order, based on row content rather than input order."""
    return sample_per_stratum(df.withColumn("stratum", F.lit(0)), [limit])[0]


def sample_per_stratum(df: DataFrame, limits: list[int]) -> list[pa.Table]:
    """Sample up to ``limits[i]`` distinct rows for each ``stratum`` value ``i``, using two scans in total.

    Selects the rows with the lowest hashes. The first scan estimates a hash threshold per stratum so that few
    extra rows are shuffled and collected.
    """
    hashed_df = df.withColumn("lot", F.pmod(F.xxhash64("*"), F.lit(_HASH_RANGE)))
    stratum_hashes = [
        F.when(F.col("stratum") == stratum, F.col("lot"))
        for stratum in range(len(limits))
    ]
    counts = hashed_df.agg(*map(F.approx_count_distinct, stratum_hashes)).first()
    thresholds = [
        _HASH_RANGE * (1.3 * limit + 50) / max(count, 1)
        for limit, count in zip(limits, counts, strict=True)
    ]
    candidates = (
        hashed_df.filter(F.col("lot") < F.get(F.lit(thresholds), "stratum"))
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    stratum_ids = candidates["stratum"].to_numpy()
    samples = candidates.drop_columns(["stratum", "lot"])
    return [
        samples.filter(stratum_ids == stratum)[:limit]
        for stratum, limit in enumerate(limits)
    ]


def vector_to_terms(vector: np.ndarray) -> pa.RecordBatch:
    """Convert a task's partial vector sum to a sparse record batch matching ``TERM_SCHEMA``."""
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"index": indices.astype(np.int32), "value": vector[indices].astype(np.float64)}
    )


def sum_terms(terms_df: DataFrame, length: int) -> np.ndarray:
    """Combine partial sums into a dense vector. Spark aggregates by index, so only the totals are collected."""
    totals = terms_df.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(length)
    vector[totals["index"].to_numpy()] = totals["value"].to_numpy()
    return vector
