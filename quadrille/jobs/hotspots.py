"""Find incident hotspots with k-means: cluster centres and sizes from a CSV, and resumable long runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.bad_rows import OnError
from quadrille.frames import create_local_df
from quadrille.functions.geometry import Position
from quadrille.operators import kmeans
from quadrille.operators.joins import join_lookup
from quadrille.operators.running_totals import SortedRuns
from quadrille.operators.selection import filter_in
from quadrille.scratch import Staged
from quadrille.sources.incident_csv import read_incident_csv
from quadrille.store import VersionedStore

SEED = 42

_RADIUS_TOLERANCE = 1e-9
_HOTSPOT_SCHEMA = "cluster_id int, label string, start_id bigint, cx double, cy double, n bigint, total bigint"


def find_hotspots(
    incidents: DataFrame,
    k: int,
    iterations: int,
    category: str,
    seed: int = SEED,
    on_error: OnError = "fail",
) -> DataFrame:
    """Cluster one category's incidents, using its first point and ``k - 1`` random others as initial centres.

    Returns each cluster's label, initial incident, final centre and size. Fewer than ``k`` points yield fewer clusters.
    """
    category_incidents = filter_in(incidents, "category", [category])
    with scratch.scope():
        points = Staged(
            kmeans.to_points(category_incidents, "incident_id", on_error=on_error)
        ).frame
        initial_centres = (
            kmeans.init_random_centres(points, "incident_id", k, seed)
            .orderBy("cluster")
            .collect()
        )
        rows = []
        if initial_centres:
            positions = kmeans.aggregate_positions(points)
            centres = kmeans.fit(
                positions,
                [(initial.x, initial.y) for initial in initial_centres],
                iterations,
            ).centres
            sizes = [
                cluster.n
                for cluster in kmeans.compute_cluster_stats(positions, centres)
            ]
            for initial, centre, n in zip(initial_centres, centres, sizes, strict=True):
                rows.append(
                    (
                        initial.cluster,
                        initial.label,
                        initial.incident_id,
                        *centre,
                        n,
                        sum(sizes),
                    )
                )
    return create_local_df(incidents.sparkSession, rows, _HOTSPOT_SCHEMA)


def hotspots_from_csv(
    spark: SparkSession,
    path: str,
    k: int,
    iterations: int,
    category: str,
    seed: int = SEED,
    on_error: OnError = "fail",
    multi_line: bool = False,
) -> DataFrame:
    """Run ``find_hotspots`` on incident CSV files. Without an ``IncidentId`` column, line numbers are used as IDs."""
    incidents = read_incident_csv(
        spark, path, ["incident_id", "category", "x", "y"], on_error, multi_line
    )
    return find_hotspots(incidents, k, iterations, category, seed, on_error)


def back_test(
    points: DataFrame,
    is_train: Column,
    initial_centres: Sequence[Position],
    iterations: int,
) -> DataFrame:
    """Fit centres on the points matching ``is_train`` and evaluate how well they cover the held-out points.

    A cluster's ``radius`` is the exact minimum distance that covers half its training points, or null if it has
    none. ``train_inside`` and ``test_inside`` count its training and test points within that radius.
    """
    positions = kmeans.aggregate_positions(
        points.withColumn("trains", is_train), "trains"
    )
    centres = kmeans.fit(
        positions.filter("trains"), initial_centres, iterations
    ).centres
    distances = kmeans.assign(positions, centres).withColumn(
        "distance", F.sqrt("squared_distance")
    )
    assignments = Staged(
        distances.select("cluster", "trains", "weight", "distance")
    ).frame

    runs = SortedRuns(
        assignments.filter("trains"), ["cluster"], ["distance"], F.col("weight")
    )
    median_runs = runs.with_totals(
        F.expr("2 * run_start < total AND total <= 2 * run_end")
    )
    median_candidates = median_runs.filter("total <= 2 * (before + weight)")
    radii = Staged(
        median_candidates.groupBy("cluster").agg(F.min("distance").alias("radius"))
    )

    within_radius = f"distance <= radius + {_RADIUS_TOLERANCE}"
    count_filters = {"n_train": "trains", "n_test": "NOT trains"}
    count_filters |= {
        "train_inside": f"trains AND {within_radius}",
        "test_inside": f"NOT trains AND {within_radius}",
    }
    aggregations = (
        F.expr(f"sum(weight) FILTER (WHERE {condition}) AS {name}")
        for name, condition in count_filters.items()
    )
    counts = (
        join_lookup(assignments, radii, ["cluster"], "left")
        .groupBy("cluster", "radius")
        .agg(*aggregations)
    )
    clusters = (
        kmeans.create_centres_df(points.sparkSession, centres)
        .join(counts, "cluster", "left")
        .fillna(0, list(count_filters))
    )
    return clusters.select(
        "cluster",
        "cx",
        "cy",
        "n_train",
        "n_test",
        "radius",
        "train_inside",
        "test_inside",
    )


def resume_fit(
    positions: DataFrame,
    initial_centres: Sequence[Position],
    iterations: int,
    checkpoint_dir: str,
) -> list[Position]:
    """Run k-means up to a total of ``iterations``, saving the centres to ``checkpoint_dir`` after each iteration.

    A new run starts from ``initial_centres``; an existing run resumes from its last completed iteration.
    """
    store, initial_centres = VersionedStore(positions.sparkSession, checkpoint_dir), [
        list(centre) for centre in initial_centres
    ]
    snapshot = store.latest() or store.commit(
        None, {}, iteration=0, centres=initial_centres, start=initial_centres
    )
    if snapshot.notes["start"] != initial_centres:
        raise ValueError(f"the run in {checkpoint_dir} began at other centres")
    while (completed_iterations := snapshot.notes["iteration"]) < iterations:
        updated_centres = kmeans.move_centres(positions, snapshot.notes["centres"])
        snapshot = store.commit(
            snapshot,
            {},
            iteration=completed_iterations + 1,
            centres=updated_centres,
            start=initial_centres,
        )
    return [(cx, cy) for cx, cy in snapshot.notes["centres"]]
