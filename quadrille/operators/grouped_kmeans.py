"""Grouped k-means: fit one model per category, year, value of k or random restart in shared passes over the data.

The number of groups is unbounded, so centres are kept in a DataFrame (``<by>, cluster, cx, cy``) and joined to
the points on the group key. Skewed groups stay distributed, because their centres are replicated to the points.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.frames import create_struct_array
from quadrille.functions import geometry
from quadrille.functions.geometry import (
    Position,
    centre_columns,
    match_key,
    with_nearest_centre,
)
from quadrille.functions.ordering import random_key
from quadrille.operators.joins import join_lookup
from quadrille.operators.kmeans import aggregate_positions
from quadrille.operators.selection import top_k, top_k_per_group
from quadrille.scratch import Staged


def fit_groups(
    positions: DataFrame, centres: DataFrame, by: Sequence[str], iterations: int
) -> DataFrame:
    """Run k-means on each group's weighted positions from its initial centres, then do a final assignment pass.

    Returns the centres table with the final ``cx`` and ``cy``, plus each cluster's ``n`` and ``sse``.
    """
    if iterations < 0:
        raise ValueError(f"iterations must be at least 0, not {iterations}")
    by = list(by)
    current = Staged(
        centres,
        k=F.expr("nvl(max(cluster), 1)"),
        groups=F.expr("count_if(cluster = 1)"),
    )
    k = current.metrics["k"]
    n_groups = current.metrics["groups"]

    def aggregate_clusters(*agg_exprs: Column) -> DataFrame:
        stats = (
            _assign_clusters(positions, current, by, k, n_groups)
            .groupBy(*by, "cluster")
            .agg(*agg_exprs)
        )
        return current.frame.join(
            current.derive(stats).join_side(), [*by, "cluster"], "left"
        )

    for _ in range(iterations):
        means = aggregate_clusters(
            *(F.expr(f"sum({axis} * weight) / sum(weight) AS _{axis}") for axis in "xy")
        )
        updated = means.withColumns(
            {f"c{axis}": F.coalesce(f"_{axis}", f"c{axis}") for axis in "xy"}
        )
        current = Staged(updated.drop("_x", "_y")).replacing(current)
    clusters = aggregate_clusters(
        F.expr("sum(weight) AS n"), F.expr("sum(weight * squared_distance) AS sse")
    )
    return clusters.fillna(0, ["n", "sse"])


def replicate_centres_per_group(
    positions: DataFrame, by: Sequence[str], centres: Sequence[Position]
) -> DataFrame:
    """Build a centres table that gives every group the same initial centres."""
    centre_rows = [
        (cluster_id, *centre) for cluster_id, centre in enumerate(centres, 1)
    ]
    centre_array = create_struct_array(
        positions.sparkSession, centre_rows, "cluster int, cx double, cy double"
    )
    return (
        positions.select(*by)
        .distinct()
        .withColumn("_all", centre_array)
        .select(*by, F.inline("_all"))
    )


def aggregate_positions_with_first_id(
    points: DataFrame, id_col: str, *by: str
) -> DataFrame:
    """Aggregate points into weighted distinct positions, with the minimum id as ``first_id``, and stage the result."""
    positions = points.groupBy(*by, "x", "y").agg(
        F.count("*").alias("weight"), F.min(id_col).alias("first_id")
    )
    return Staged(positions).frame


def fit_groups_from_first_positions(
    points: DataFrame, id_col: str, by: Sequence[str], k: int, iterations: int
) -> DataFrame:
    """Fit k-means per group, using the group's first ``k`` distinct positions as initial centres."""
    positions = aggregate_positions_with_first_id(points, id_col, *by)
    initial = top_k_per_group(positions, by, ["first_id"], k, "cluster")
    return fit_groups(
        positions,
        initial.selectExpr(*by, "cluster", "x AS cx", "y AS cy"),
        by,
        iterations,
    )


def fit_groups_from_random_points(
    points: DataFrame, id_col: str, by: str, k: int, iterations: int, seed: int
) -> DataFrame:
    """Fit k-means per group from its first point and ``k - 1`` random others, returned as ``start_x, start_y``."""
    group_stats = Staged(
        points.groupBy(by).agg(
            F.min(id_col).alias("_lowest"), F.count("*").alias("total")
        )
    )
    sort_keys = {
        "_later": F.col(id_col) != F.col("_lowest"),
        "_lot": random_key(id_col, seed),
    }
    initial = top_k_per_group(
        join_lookup(points, group_stats, [by]).withColumns(sort_keys),
        [by],
        [*sort_keys, id_col],
        k,
        "cluster",
    )
    centres = initial.selectExpr(
        by, "cluster", "x AS start_x", "y AS start_y", "x AS cx", "y AS cy", "total"
    )
    return fit_groups(aggregate_positions(points, by), centres, [by], iterations)


def evaluate_k_values(
    points: DataFrame, id_col: str, max_k: int, iterations: int
) -> DataFrame:
    """Return the ``sse`` and the smallest and largest cluster size for each ``k`` up to ``max_k``.

    Each run is initialized from the first ``k`` distinct positions.
    """
    positions = aggregate_positions_with_first_id(points, id_col)
    initial = top_k(positions, ["first_id"], max_k, "cluster").withColumn(
        "found", F.expr("count(*) OVER ()")
    )
    centres = initial.selectExpr(
        "explode(sequence(cluster, int(found))) AS k", "cluster", "x AS cx", "y AS cy"
    )
    clusters = fit_groups(
        _replicate_per_run(positions, "k", max_k), centres, ["k"], iterations
    )
    return clusters.groupBy("k").agg(
        F.sum("sse").alias("sse"),
        F.min("n").alias("smallest"),
        F.max("n").alias("largest"),
    )


def fit_with_restarts(
    points: DataFrame, id_col: str, k: int, n_runs: int, iterations: int, seed: int
) -> DataFrame:
    """Run k-means ``n_runs`` times from ``k`` random points and flag the run with the lowest ``run_sse`` as ``best``."""
    points = Staged(points.select(id_col, "x", "y")).frame

    def sample_centres(run_no: int) -> DataFrame:
        sampled = top_k(
            points.withColumn("lot", random_key(id_col, seed, run_no)),
            ["lot", id_col],
            k,
            "cluster",
        )
        return sampled.selectExpr(
            f"{run_no} AS run_no",
            "cluster",
            f"{id_col} AS start_id",
            "x AS cx",
            "y AS cy",
        )

    centres = reduce(DataFrame.union, map(sample_centres, range(1, n_runs + 1)))
    clusters = fit_groups(
        _replicate_per_run(aggregate_positions(points), "run_no", n_runs),
        centres,
        ["run_no"],
        iterations,
    )
    run_window = Window.partitionBy("run_no")
    totals = clusters.withColumns(
        {"total": F.sum("n").over(run_window), "run_sse": F.sum("sse").over(run_window)}
    )
    return totals.withColumn(
        "best", F.dense_rank().over(Window.orderBy("run_sse", "run_no")) == 1
    )


def _replicate_per_run(positions: DataFrame, run_col: str, n_runs: int) -> DataFrame:
    return positions.withColumn(run_col, F.expr(f"explode(sequence(1, {n_runs}))"))


def _assign_clusters(
    positions: DataFrame, centres: Staged, by: list[str], k: int, n_groups: int
) -> DataFrame:
    """Assign each position to the nearest centre in its group.

    Centres are joined as one row per group: NaN-padded columns if that keeps the table small, otherwise an array.
    """
    sorted_centres = F.expr(
        f"sort_array(collect_list(struct(cluster, cx, cy, {match_key('cx', 'cy')} AS key))) AS _all"
    )
    centre_arrays = centres.frame.groupBy(by).agg(sorted_centres)
    if k > geometry.CENTRES_AS_COLUMNS or k * n_groups > scratch.BROADCAST_ROWS:
        return with_nearest_centre(
            join_lookup(positions, centres.derive(centre_arrays), by),
            "_all",
            "_all.key",
        )
    centre_cols = centre_columns(k)
    coordinate_exprs = (
        f"nvl(get(_all, {i}).c{axis}, double('NaN')) AS {name}"
        for i, centre in enumerate(centre_cols)
        for axis, name in centre._asdict().items()
    )
    wide_centres = centre_arrays.selectExpr(*by, *coordinate_exprs, "_all.key AS _keys")
    return with_nearest_centre(
        join_lookup(positions, centres.derive(wide_centres), by), centre_cols, "_keys"
    )
