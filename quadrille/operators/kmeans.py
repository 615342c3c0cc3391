"""Two-dimensional k-means (Lloyd, 1982) with a single set of centres.

*Points* have finite ``x`` and ``y``; an optional ``weight`` is the number of points a row represents. Each
iteration assigns points to the nearest centre and updates each centre to the mean of its points. Cluster ids
start at 1 and are stable across iterations; an empty cluster keeps its centre.

Centres are shipped with the tasks and one row per cluster is collected, so an iteration never shuffles the
points, however skewed the cluster sizes are.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.bad_rows import OK, OnError, filter_valid_rows
from quadrille.frames import (
    create_struct_array,
    create_local_df,
    with_columns_evaluated_once,
)
from quadrille.functions.geometry import Position, with_nearest_fixed_centre
from quadrille.functions.ordering import random_key
from quadrille.functions.text import parse_finite_number
from quadrille.operators.selection import SortOrder, top_k
from quadrille.scratch import Staged


class ClusterStats(NamedTuple):
    """A cluster's point count, mean position and sum of squared distances to its centre."""

    n: int
    mean: Position
    sse: float


class KMeansResult(NamedTuple):
    """The final centres of a run, its iteration count and whether it converged."""

    centres: list[Position]
    iterations: int
    converged: bool


def to_points(
    rows: DataFrame,
    *keep_cols: str,
    x: str = "x",
    y: str = "y",
    on_error: OnError = "fail",
) -> DataFrame:
    """Select ``keep_cols`` and parse two coordinate columns into numeric ``x`` and ``y``.

    Rows without two finite coordinates are invalid and handled according to ``on_error``.
    """
    raw = rows.select(*keep_cols, x, y, F.format_string("%s, %s", x, y).alias("line"))
    parsed = with_columns_evaluated_once(
        raw, x=parse_finite_number(x), y=parse_finite_number(y)
    )
    status = F.when(F.isnotnull("x") & F.isnotnull("y"), OK).otherwise("no_position")
    return filter_valid_rows(parsed.withColumn("status", status), on_error).select(
        *keep_cols, "x", "y"
    )


def aggregate_positions(points: DataFrame, *by: str) -> DataFrame:
    """Aggregate points by position, with their count as ``weight``, and stage the result for repeated passes."""
    return Staged(points.groupBy(*by, "x", "y").agg(F.count("*").alias("weight"))).frame


def cluster_label() -> Column:
    """Format ``cluster`` as a ``label`` column: C1, C2 and so on."""
    return F.format_string("C%d", "cluster").alias("label")


def number_centres(candidates: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Select the first ``k`` candidates as centres, assigning ``cluster`` and ``label`` in sort order."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return top_k(candidates, order_by, k, "cluster").select("*", cluster_label())


def init_random_centres(points: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    """Select ``k`` distinct points as numbered centres: the one with the lowest id, then a random sample of the rest."""
    min_id = points.select(F.min(id_col)).scalar()
    candidates = points.withColumns(
        {"_later": F.col(id_col) != min_id, "_lot": random_key(id_col, seed)}
    )
    return number_centres(candidates, ["_later", "_lot", id_col], k).drop(
        "_later", "_lot"
    )


def assign(points: DataFrame, centres: Sequence[Position]) -> DataFrame:
    """Assign each point to its nearest centre, adding ``cluster``, ``matched`` and ``squared_distance``."""
    return with_nearest_fixed_centre(points, centres)


def members(points: DataFrame, centres: Sequence[Position], cluster: int) -> DataFrame:
    """Return the points assigned to the given cluster."""
    assigned = with_columns_evaluated_once(
        assign(points, centres), cluster=F.col("cluster")
    )
    return assigned.filter(F.col("cluster") == cluster)


def compute_cluster_stats(
    points: DataFrame, centres: Sequence[Position]
) -> list[ClusterStats]:
    """Compute statistics for every cluster in a single pass. An empty cluster uses its centre as the mean."""
    agg_exprs = (
        "sum(weight)",
        "sum(weight * x)",
        "sum(weight * y)",
        "sum(weight * squared_distance)",
    )
    rows = (
        assign(_with_default_weight(points), centres)
        .groupBy("cluster")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )
    stats_by_id = {
        cluster_id: ClusterStats(n, (sum_x / n, sum_y / n), sse)
        for cluster_id, n, sum_x, sum_y, sse in rows
    }
    return [
        stats_by_id.get(cluster_id, ClusterStats(0, centre, 0.0))
        for cluster_id, centre in enumerate(centres, 1)
    ]


def move_centres(points: DataFrame, centres: Sequence[Position]) -> list[Position]:
    """Run one k-means iteration and return the updated centres."""
    return [cluster.mean for cluster in compute_cluster_stats(points, centres)]


def fit(
    points: DataFrame,
    centres: Sequence[Position],
    iterations: int,
    tolerance: float = 0.0,
) -> KMeansResult:
    """Run k-means for up to ``iterations`` steps, stopping early once no centre moves more than ``tolerance``."""
    if iterations < 0:
        raise ValueError(f"iterations must be at least 0, not {iterations}")
    for iteration in range(1, iterations + 1):
        previous_centres = centres
        centres = move_centres(points, centres)
        if max(map(math.dist, previous_centres, centres)) <= tolerance:
            return KMeansResult(centres, iteration, converged=True)
    return KMeansResult(list(centres), iterations, converged=False)


def create_centres_df(spark: SparkSession, centres: Sequence[Position]) -> DataFrame:
    """Create a ``cluster, cx, cy`` DataFrame from the centres."""
    rows = [(cluster_id, *centre) for cluster_id, centre in enumerate(centres, 1)]
    return create_local_df(spark, rows, "cluster int, cx double, cy double")


def summarize_clusters(points: DataFrame, centres: Sequence[Position]) -> DataFrame:
    """Return each cluster's centre, size ``n``, ``sse`` and the ``total`` point count, including empty clusters."""
    clusters = compute_cluster_stats(points, centres)
    total = sum(cluster.n for cluster in clusters)
    rows = [
        (i + 1, *centres[i], cluster.n, cluster.sse, total)
        for i, cluster in enumerate(clusters)
    ]
    schema = "cluster int, cx double, cy double, n bigint, sse double, total bigint"
    return create_local_df(points.sparkSession, rows, schema)


def compute_silhouette_scores(
    points: DataFrame, centres: Sequence[Position]
) -> DataFrame:
    """Compute each non-empty cluster's size ``n`` and mean ``silhouette`` using squared Euclidean distance.

    A point's mean squared distance to a cluster equals its squared distance to the cluster's mean plus the
    cluster's variance. This gives the exact score in three passes, without pairwise comparisons.
    """
    clusters = compute_cluster_stats(points, centres)
    spark = points.sparkSession
    schema = "cx double, cy double, n bigint"
    means = create_struct_array(
        spark, [(*cluster.mean, cluster.n) for cluster in clusters], schema
    )
    assigned = Staged(
        assign(_with_default_weight(points), centres).select(
            "cluster", "x", "y", "weight"
        )
    ).frame
    distances_to_means = "transform(means, mean -> (x - mean.cx) * (x - mean.cx) + (y - mean.cy) * (y - mean.cy)) AS to_means"
    assigned = assigned.withColumn("means", means).selectExpr(
        "cluster", "weight", distances_to_means, "means[cluster - 1].n n"
    )

    variance = F.expr("sum(weight * element_at(to_means, cluster)) / sum(weight)")
    variances = dict(assigned.groupBy("cluster").agg(variance).collect())
    offsets = create_struct_array(
        spark,
        [[variances.get(i + 1, math.inf)] for i in range(len(clusters))],
        "variance double",
    )

    distances = assigned.withColumn("offsets", offsets)
    distances = distances.withColumn(
        "to_all", F.expr("zip_with(to_means, offsets.variance, (a, b) -> a + b)")
    )
    intra_cluster = "element_at(to_all, cluster) * try_divide(n, n - 1)"
    inter_cluster = "concat(slice(to_all, 1, cluster - 1), slice(to_all, cluster + 1, size(to_all)))"
    score_inputs = distances.selectExpr(
        "cluster", "weight", f"{intra_cluster} AS a", f"array_min({inter_cluster}) AS b"
    )
    # a is null for a singleton cluster; b is null or infinite if there is no other non-empty cluster.
    score = "nvl(nanvl(try_divide(b - a, greatest(a, b)), 0D), 0D)"
    return score_inputs.groupBy("cluster").agg(
        F.expr("sum(weight) AS n"),
        F.expr(f"sum(weight * {score}) / sum(weight) AS silhouette"),
    )


def _with_default_weight(points: DataFrame) -> DataFrame:
    return (
        points if "weight" in points.columns else points.withColumn("weight", F.lit(1))
    )
