"""Tests for k-means on small hand-computed datasets, including resumed and sampled runs."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quadrille.jobs.hotspots import resume_fit, find_hotspots
from quadrille.operators import grouped_kmeans, kmeans
from quadrille.plans import hotspots
from tests import brute_force
from tests.support import assert_rows, get_physical_plan, get_sample_data_dir

POINTS = [
    (0.0, 0.0),
    (0.0, 2.0),
    (2.0, 0.0),
    (2.0, 2.0),
    (10.0, 10.0),
    (10.0, 12.0),
    (13.0, 11.0),
]


def create_points_df(spark, positions):
    rows = [(i, *position) for i, position in enumerate(positions)]
    return spark.createDataFrame(rows, "id bigint, x double, y double")


def create_incidents_df(spark, positions):
    rows = [(i, "it's", str(x), str(y)) for i, (x, y) in enumerate(positions)]
    return spark.createDataFrame(
        rows, "incident_id bigint, category string, x string, y string"
    )


@pytest.fixture(scope="module")
def positions(spark):
    return kmeans.aggregate_positions(create_points_df(spark, POINTS))


@pytest.mark.parametrize(
    ("start", "iterations", "clusters"),
    [
        ([(0, 0), (2, 2)], 0, [(0, 0, 1), (2, 2, 6)]),
        ([(0, 0), (2, 2)], 1, [(0, 0, 4), (37 / 6, 37 / 6, 3)]),
        ([(0, 0), (2, 2)], 2, [(1, 1, 4), (11, 11, 3)]),
        ([(0, 0), (0, 0)], 0, [(0, 0, 1), (0, 0, 6)]),
        ([(0, 0), (100, 100), (10, 10)], 1, [(1, 1, 4), (100, 100, 0), (11, 11, 3)]),
    ],
    ids=[
        "ties to the last",
        "mean",
        "fixed point",
        "match to the first",
        "empty cluster stays",
    ],
)
def test_fit_returns_expected_clusters(positions, start, iterations, clusters):
    summary_df = kmeans.summarize_clusters(
        positions, kmeans.fit(positions, start, iterations).centres
    )
    expected = [
        (i, float(cx), float(cy), n) for i, (cx, cy, n) in enumerate(clusters, 1)
    ]
    assert_rows(summary_df.select("cluster", "cx", "cy", "n"), expected)


def test_assign_prefers_six_decimal_match_over_nearest_centre(spark):
    points_df = create_points_df(
        spark,
        [(1.0000004, -0.0000001), (1.0000006, 0.0), (1.000003, 0.0), (1e200, 0.0)],
    )
    assigned_df = kmeans.assign(
        points_df, [(0.9999996, 0.0), (1.0000006, 0.0), (1.0000006, 0.0)]
    )
    assert_rows(
        assigned_df.select("id", "cluster", "matched"),
        [(0, 1, True), (1, 2, True), (2, 3, False), (3, 3, False)],
    )


@pytest.mark.parametrize("far_centres", [0, 100], ids=["as columns", "as data"])
def test_six_decimal_match_rounds_binary_value_half_to_even(spark, far_centres):
    values = [
        28.6333845,
        0.0078125,
        0.0234375,
        -2.5000005,
        7.0000015,
        1e-7,
        4.5e9 + 0.25,
    ]
    centres = [(round(value, 6), 0.0) for value in values] + [
        (1e12, i) for i in range(far_centres)
    ]
    assert centres[:3] == [(28.633384, 0), (0.007812, 0), (0.023438, 0)]
    assigned_df = kmeans.assign(
        create_points_df(spark, [(value, -1e-9) for value in values]), centres
    )
    assert_rows(
        assigned_df.select("id", "cluster", "matched"),
        [(i, i + 1, True) for i in range(len(values))],
    )


def test_plan_size_does_not_grow_with_centre_count(spark):
    small_k_df, large_k_df = (
        kmeans.assign(create_points_df(spark, POINTS), [(i, 0) for i in range(k)])
        for k in (100, 150_000)
    )
    assert len(get_physical_plan(large_k_df)) < 1.1 * len(get_physical_plan(small_k_df))
    assert_rows(
        large_k_df.select("id", "cluster"),
        [(i, int(x) + 1) for i, (x, _) in enumerate(POINTS)],
    )


def test_to_points_accepts_custom_column_names(spark):
    df = spark.createDataFrame(
        [("a", 1.5, "2"), ("b", float("nan"), "2")], ["shop name", "lon", "lat"]
    )
    points_df = kmeans.to_points(df, "shop name", x="lon", y="lat", on_error="drop")
    assert_rows(
        kmeans.assign(points_df, [(1.5, 0.0)]), [("a", 1.5, 2.0, 1, False, 4.0)]
    )


def test_fit_with_too_many_centres_to_inline(spark):
    rng = random.Random(3)
    coordinates = [(rng.random(), rng.random()) for _ in range(600)]
    expected = brute_force.run_kmeans(coordinates, coordinates[:150], 2)
    points_df = create_points_df(spark, coordinates)
    assert_rows(
        kmeans.fit(kmeans.aggregate_positions(points_df), coordinates[:150], 2).centres,
        expected,
    )
    grouped_df = grouped_kmeans.fit_groups_from_first_positions(
        points_df.selectExpr("*", "id < 0 AS side"), "id", ["side"], 150, 2
    )
    assert_rows(grouped_df.select("cx", "cy"), expected)


def test_resume_fit_skips_completed_iterations(tmp_path, positions, monkeypatch):
    initial_centres = [(0.0, 0.0), (0.0, 2.0)]
    calls = []
    original_move_centres = kmeans.move_centres
    monkeypatch.setattr(
        kmeans,
        "move_centres",
        lambda *args: calls.append(1) or original_move_centres(*args),
    )
    for iterations in (1, 3, 3):
        centres = resume_fit(positions, initial_centres, iterations, str(tmp_path))
        assert_rows(
            centres, brute_force.run_kmeans(POINTS, initial_centres, iterations)
        )
    assert len(calls) == 3
    with pytest.raises(ValueError, match="other centres"):
        resume_fit(positions, initial_centres[:1], 4, str(tmp_path))


@pytest.mark.parametrize("k", [1, 3, 9])
def test_hotspots_match_brute_force_from_same_initial_centres(spark, k):
    rows = sorted(
        find_hotspots(create_incidents_df(spark, POINTS), k, 2, "it's").collect()
    )
    start_ids = [row.start_id for row in rows]
    assert (start_ids[0], len(set(start_ids))) == (0, min(k, 7))
    centres = brute_force.run_kmeans(POINTS, [POINTS[i] for i in start_ids], 2)
    clusters = brute_force.summarise_clusters(POINTS, centres)
    assert_rows(
        rows,
        [
            (i + 1, f"C{i + 1}", start_ids[i], *cluster[:3], 7)
            for i, cluster in enumerate(clusters)
        ],
    )


def test_invalid_coordinates_raise_unless_dropped(spark):
    incidents_df = create_incidents_df(spark, [(1, 2), ("n/a", 2)])
    with pytest.raises((PySparkException, Py4JJavaError), match="n/a, 2"):
        find_hotspots(incidents_df, 2, 1, "it's")
    assert_rows(
        find_hotspots(incidents_df, 2, 1, "it's", on_error="drop"),
        [(1, "C1", 0, 1.0, 2.0, 1, 1)],
    )
    assert find_hotspots(incidents_df, 2, 1, "other").isEmpty()


def test_k_is_capped_at_distinct_position_count(spark):
    metrics_df = grouped_kmeans.evaluate_k_values(
        create_points_df(spark, POINTS[:2] * 2), "id", 4, 1
    )
    assert_rows(metrics_df, [(1, 4.0, 4, 4), (2, 0.0, 2, 2)])


def test_sampled_fit_sse_is_close_to_full_fit(spark):
    data_dir = get_sample_data_dir("sf0.1")
    sampled = hotspots.sampled_fit(spark, data_dir).collect()
    full = hotspots.fitted_posts(spark, data_dir, 3).collect()
    assert sum(row.n for row in sampled) == sum(row.n for row in full)
    assert sum(row.sse for row in sampled) <= 1.05 * sum(row.sse for row in full)
