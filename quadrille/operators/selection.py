"""Row selection: filtering, top-k, latest record per key and sampling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrille.functions.ordering import random_key

SortOrder = Sequence[Column | str]

_NUM_SALT_BUCKETS = 256


def filter_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` exactly matches one of ``values``. The predicate is pushed down to the scan."""
    return df.filter(F.col(column).isin(list(values)))


def get_first_row(df: DataFrame, order: SortOrder) -> DataFrame:
    """Return the first row when sorted by ``order``."""
    return df.orderBy(*order).limit(1)


def top_k(
    df: DataFrame, order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task keeps a heap of ``k`` rows, which avoids a full sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1. ``order`` must break all ties.

    A skewed group is never sent whole to one task: Spark limits each group to ``k`` rows per task before the
    shuffle. That only applies to small ``k``; for larger values, groups are first salted and limited per bucket.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *by, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
    return limit_per_group(df, *by)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("latest")
    )
    return latest.select(*key, "latest.*").select(*df.columns)


def sample_rows(
    df: DataFrame, id_col: str, size: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample exactly ``size`` rows (per group) uniformly without replacement, numbered in ``draw``.

    The sample depends only on the seed and the unique ``id_col``, not on row order or partitioning.
    """
    keyed = df.withColumn("_lot", random_key(id_col, seed))
    order = ["_lot", id_col]
    sampled = (
        top_k_per_group(keyed, by, order, size, "draw")
        if by
        else top_k(keyed, order, size, "draw")
    )
    return sampled.drop("_lot")


def sample_fraction(
    df: DataFrame, id_col: str, fraction: float, seed: int
) -> DataFrame:
    """Sample each row with probability ``fraction``, deterministically for a given seed."""
    if fraction >= 1:
        return df
    return df.filter(random_key(id_col, seed) < int((fraction - 0.5) * 2**64))


def split_by_range(df: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """Split ``df`` into ``parts`` of roughly equal size by ascending ranges of a non-null numeric column."""
    if parts < 1:
        raise ValueError(f"parts must be at least 1, not {parts}")
    fractions = [part / parts for part in range(1, parts + 1)]
    boundaries = (
        df.select(F.percentile_approx(column, fractions)).first()[0] or [0] * parts
    )[:-1]
    lower_filters = [
        F.lit(True),
        *(F.col(column) > boundary for boundary in boundaries),
    ]
    upper_filters = [
        *(F.col(column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]
