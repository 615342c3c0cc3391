"""K-means hot spot reports: incident clusters around patrol posts, per category, per year and with random restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.functions.geometry import distance_to
from quadrille.functions.ordering import decimal_key
from quadrille.jobs.hotspots import SEED, back_test, resume_fit
from quadrille.operators import grouped_kmeans, kmeans, sketches
from quadrille.operators.incident_reports import filter_valid_timestamps
from quadrille.operators.naive_bayes import NaiveBayes
from quadrille.operators.posts import Posts
from quadrille.operators.selection import (
    filter_in,
    sample_rows,
    sample_fraction,
    top_k_per_group,
)
from quadrille.scratch import Staged
from quadrille.sources.tables import load_table

ITERATIONS = 3
COMMONEST_CATEGORY = "PETTY THEFT"


def located_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with valid coordinates as points."""
    return _load_points(spark, data_dir, "incident_id")


def category_samples(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of each category's points, for initial centres or inspection."""
    points = Staged(
        _load_points(spark, data_dir, "category", "incident_id").filter(
            "category IS NOT NULL"
        )
    ).frame
    populations = points.groupBy("category").agg(F.count("*").alias("population"))
    samples = sample_rows(points, "incident_id", size, seed, by=["category"]).join(
        populations, "category"
    )
    return samples.select("category", "draw", "incident_id", "x", "y", "population")


def starting_centres(
    spark: SparkSession,
    data_dir: str,
    category: str = COMMONEST_CATEGORY,
    k: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return a category's first point and ``k - 1`` random others as labelled initial centres."""
    centres = kmeans.init_random_centres(
        _load_points(spark, data_dir, "incident_id", category=category),
        "incident_id",
        k,
        seed,
    )
    return centres.selectExpr(
        "cluster AS cluster_id",
        "label",
        "incident_id AS start_id",
        "x AS cx",
        "y AS cy",
    )


def busiest_positions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` positions by incident count, labelled as centres in rank order."""
    positions = (
        _load_points(spark, data_dir).groupBy("x", "y").agg(F.count("*").alias("n"))
    )
    centres = kmeans.number_centres(positions, [F.desc("n"), "x", "y"], k)
    return centres.selectExpr(
        "cluster AS cluster_id", "label", "x AS cx", "y AS cy", "n"
    )


def distances_to_first_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance to the post with the lowest id."""
    distance = distance_to(*_load_posts(spark, data_dir).centres[0])
    return located_incidents(spark, data_dir).select(
        "incident_id", distance.alias("distance")
    )


def nearest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's assigned post, whether their coordinates match, and the distance between them."""
    posts = _load_posts(spark, data_dir)
    assignments = posts.identify(
        kmeans.assign(located_incidents(spark, data_dir), posts.centres)
    )
    return assignments.selectExpr(
        "incident_id", "post_id", "matched", "sqrt(squared_distance) AS distance"
    )


def matching_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first post matching each point's coordinates to six decimal places, or null."""
    return nearest_posts(spark, data_dir).selectExpr(
        "incident_id", "if(matched, post_id, NULL) AS post_id"
    )


def post_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points assigned to each post, including posts with none."""
    posts = _load_posts(spark, data_dir)
    clusters = kmeans.summarize_clusters(_load_points(spark, data_dir), posts.centres)
    return posts.identify(clusters.select("cluster", kmeans.cluster_label(), "n"))


def moved_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each post to the centroid of its assigned points, leaving posts with no points unchanged."""
    posts = _load_posts(spark, data_dir)
    centres = kmeans.move_centres(_load_points(spark, data_dir), posts.centres)
    return posts.identify(kmeans.create_centres_df(spark, centres))


def post_radii(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the radius around each post that contains each given percentage of its points."""
    radii = sketches.estimate_quantiles(
        nearest_posts(spark, data_dir),
        "distance",
        percents,
        100,
        error=0.005,
        by=["post_id"],
    )
    return radii.selectExpr("post_id", "level AS pct", "n", "value AS approx_radius")


def post_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each post's cluster."""
    posts = _load_posts(spark, data_dir)
    return posts.identify(
        kmeans.compute_silhouette_scores(
            kmeans.aggregate_positions(_load_points(spark, data_dir)), posts.centres
        )
    )


def fitted_posts(
    spark: SparkSession, data_dir: str, iterations: int = 10, state: str | None = None
) -> DataFrame:
    """Fit k-means initialized from the posts. Pass the same ``state`` directory to resume an interrupted run."""
    posts = _load_posts(spark, data_dir)
    positions = kmeans.aggregate_positions(_load_points(spark, data_dir))
    centres = resume_fit(
        positions, posts.centres, iterations, state or scratch.new_temp_path(spark)
    )
    return posts.identify(kmeans.summarize_clusters(positions, centres)).drop("total")


def converged_posts(
    spark: SparkSession,
    data_dir: str,
    category: str = COMMONEST_CATEGORY,
    tolerance: float = 0.0005,
    max_iterations: int = 40,
) -> DataFrame:
    """Fit a category's hot spots, initialized from the posts, until convergence or ``max_iterations``."""
    posts = _load_posts(spark, data_dir)
    positions = kmeans.aggregate_positions(
        _load_points(spark, data_dir, category=category)
    )
    fit_result = kmeans.fit(positions, posts.centres, max_iterations, tolerance)
    clusters = posts.identify(
        kmeans.summarize_clusters(positions, fit_result.centres)
    ).drop("sse", "total")
    return clusters.withColumns(
        {
            "rounds": F.lit(fit_result.iterations),
            "converged": F.lit(fit_result.converged),
        }
    )


def sampled_fit(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.1,
    at_least: int = 20_000,
    seed: int = SEED,
) -> DataFrame:
    """Fit centres on a random sample, then compute exact cluster sizes and SSE over all points."""
    posts = _load_posts(spark, data_dir)
    points = Staged(located_incidents(spark, data_dir))
    sample = sample_fraction(
        points.frame, "incident_id", max(share, at_least / max(points.rows, 1)), seed
    )
    centres = kmeans.fit(
        kmeans.aggregate_positions(sample), posts.centres, ITERATIONS
    ).centres
    return posts.identify(kmeans.summarize_clusters(points.frame, centres))


def largest_hotspot(
    spark: SparkSession, data_dir: str, category: str = "CAR BREAK-IN"
) -> DataFrame:
    """Return the incidents in a category's largest hot spot."""
    posts = _load_posts(spark, data_dir)
    points = _load_points(spark, data_dir, "incident_id", category=category)
    positions = kmeans.aggregate_positions(points)
    centres = kmeans.fit(positions, posts.centres, ITERATIONS).centres
    sizes = [cluster.n for cluster in kmeans.compute_cluster_stats(positions, centres)]
    members = kmeans.members(points, centres, sizes.index(max(sizes)) + 1)
    return posts.identify(members).select("incident_id", "post_id", "x", "y")


def first_post_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points assigned to the post with the lowest id."""
    posts = _load_posts(spark, data_dir)
    members = kmeans.members(located_incidents(spark, data_dir), posts.centres, 1)
    return posts.identify(members).select("incident_id", "post_id", "x", "y")


def nearest_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's hot spot, identified by its initial post, and the distance to its centre."""
    posts = _load_posts(spark, data_dir)
    points = located_incidents(spark, data_dir)
    centres = kmeans.fit(
        kmeans.aggregate_positions(points), posts.centres, ITERATIONS
    ).centres
    assignments = posts.identify(kmeans.assign(points, centres))
    return assignments.selectExpr(
        "incident_id", "post_id", "sqrt(squared_distance) AS distance"
    )


def outliers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each hot spot's ``k`` incidents farthest from its centre, which likely have incorrect coordinates."""
    distances = nearest_hotspots(spark, data_dir).withColumn(
        "key", decimal_key("distance")
    )
    farthest = top_k_per_group(
        distances, ["post_id"], [F.desc("key"), "incident_id"], k
    )
    return farthest.select("post_id", "place", "incident_id", "distance")


def yearly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hot spots per year, initialized from the posts, and compute each centre's year-over-year shift."""
    posts = _load_posts(spark, data_dir)
    points = filter_valid_timestamps(
        _load_points(spark, data_dir, "occurred")
    ).withColumn("incident_year", F.year("occurred"))
    positions = kmeans.aggregate_positions(points, "incident_year")
    centres = grouped_kmeans.replicate_centres_per_group(
        positions, ["incident_year"], posts.centres
    )
    clusters = grouped_kmeans.fit_groups(
        positions, centres, ["incident_year"], ITERATIONS
    )
    prev_year_window = (
        Window.partitionBy("cluster").orderBy("incident_year").rangeBetween(-1, -1)
    )
    shift = F.hypot(
        *(F.col(axis) - F.first(axis).over(prev_year_window) for axis in ("cx", "cy"))
    )
    return posts.identify(
        clusters.select(
            "incident_year", "cluster", "cx", "cy", "n", shift.alias("shift")
        )
    )


def hotspot_back_test(
    spark: SparkSession, data_dir: str, first_test_year: int = 2024
) -> DataFrame:
    """Fit hot spot centres and radii on years before ``first_test_year`` and count the test incidents inside them."""
    posts = _load_posts(spark, data_dir)
    points = filter_valid_timestamps(_load_points(spark, data_dir, "occurred"))
    return posts.identify(
        back_test(
            points, F.year("occurred") < first_test_year, posts.centres, ITERATIONS
        )
    )


def category_hotspots(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fit hot spots per category, processing all categories in the same passes over the data."""
    points = _load_points(spark, data_dir, "category", "incident_id").filter(
        "category IS NOT NULL"
    )
    clusters = grouped_kmeans.fit_groups_from_first_positions(
        points, "incident_id", ["category"], k, ITERATIONS
    )
    return clusters.selectExpr("category", "cluster AS cluster_id", "cx", "cy", "n")


def cluster_counts(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Compute the SSE for each k up to ``max_k``, to help choose the number of hot spots."""
    return grouped_kmeans.evaluate_k_values(
        located_incidents(spark, data_dir), "incident_id", max_k, ITERATIONS
    )


def restarts(
    spark: SparkSession, data_dir: str, k: int = 8, runs: int = 5, seed: int = SEED
) -> DataFrame:
    """Fit k-means with random restarts and flag the best run, since a single initialization can give a poor fit."""
    points = located_incidents(spark, data_dir)
    clusters = grouped_kmeans.fit_with_restarts(
        points, "incident_id", k, runs, ITERATIONS, seed
    )
    return clusters.selectExpr(
        "run_no",
        "cluster AS cluster_id",
        "start_id",
        "cx",
        "cy",
        "n",
        "total",
        "run_sse",
        "best",
    )


def hotspot_forecast(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Predict the top ``k`` categories per hot spot and weekday, using fitted clusters in place of districts."""
    posts = _load_posts(spark, data_dir)
    points = _load_points(spark, data_dir, "category", "day_of_week")
    points = points.filter("category IS NOT NULL")
    centres = kmeans.fit(
        kmeans.aggregate_positions(points), posts.centres, ITERATIONS
    ).centres
    model = NaiveBayes.train(
        posts.identify(kmeans.assign(points, centres)),
        "category",
        ["post_id", "day_of_week"],
    )
    forecast = model.forecast(model.grid(), k)
    return forecast.selectExpr(
        "bigint(post_id) AS post_id", "day_of_week", "place", "category", "score"
    )


def _load_posts(spark: SparkSession, data_dir: str) -> Posts:
    return Posts.from_table(load_table(spark, data_dir, "patrol_posts"))


def _load_points(
    spark: SparkSession, data_dir: str, *kept: str, category: str | None = None
) -> DataFrame:
    incidents = load_table(spark, data_dir, "incidents")
    filtered_incidents = (
        incidents if category is None else filter_in(incidents, "category", [category])
    )
    return kmeans.to_points(filtered_incidents, *kept, on_error="drop")
