"""Build a patrol briefing from CSV exports: a district's most likely incident categories and their hotspots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quadrille.bad_rows import OnError
from quadrille.jobs.category_forecast import (
    FEATURES,
    LABEL,
    TOP_K,
    create_evidence_df,
    train_model,
)
from quadrille.jobs.hotspots import SEED
from quadrille.operators.grouped_kmeans import fit_groups_from_random_points
from quadrille.operators.kmeans import to_points
from quadrille.operators.naive_bayes import check_alpha
from quadrille.scratch import Staged
from quadrille.sources.incident_csv import read_incident_csv


def build_patrol_briefing(
    spark: SparkSession,
    path: str | Sequence[str],
    district: str,
    weekday: str,
    alpha: float | str = 1.0,
    k: int = 3,
    iterations: int = 3,
    seed: int = SEED,
    on_error: OnError = "fail",
    multi_line: bool = False,
) -> DataFrame:
    """Return the three most likely categories for a district and weekday, each with ``k`` citywide hotspots.

    Incidents without a category are excluded. Given the same files and seed, the result is the same on any cluster.
    """
    smoothing = check_alpha(alpha)
    raw_incidents = read_incident_csv(
        spark, path, ["incident_id", LABEL, *FEATURES, "x", "y"], on_error, multi_line
    )
    incidents = Staged(raw_incidents.filter("category != ''")).frame
    top_categories = Staged(
        train_model(incidents).forecast(
            create_evidence_df(spark, district, weekday), TOP_K, smoothing
        )
    )
    matched_incidents = incidents.join(top_categories.join_side(), LABEL, "semi")
    points = Staged(
        to_points(matched_incidents, LABEL, "incident_id", on_error=on_error)
    ).frame
    clusters = fit_groups_from_random_points(
        points, "incident_id", LABEL, k, iterations, seed
    ).join(top_categories.join_side(), LABEL)
    centre_columns = "start_x", "start_y", "cx", "cy"
    return clusters.selectExpr(
        "place",
        "cluster AS cluster_id",
        LABEL,
        "score",
        *centre_columns,
        "n AS n_points",
        "total"
    )
