"""Compare reports that SQL cannot express with Python reference results on typical, edge-case and empty tables."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from quadrille.plans import hotspots, hotspots_sql, link_graph, ranking, regression
from quadrille.plans.inputs_sql import EXPORTED_LINKS, POINTS, parse_finite_number_sql
from quadrille.plans.regression import MAIN_FILE, WIDE_FILE
from tests import brute_force
from tests.support import assert_rows, numeric_files, fetch_sql_rows


@pytest.fixture
def links(data_dir):
    return fetch_sql_rows(data_dir, f"WITH {EXPORTED_LINKS} FROM links")


@pytest.fixture
def files(data_dir):
    return numeric_files(data_dir)


@pytest.fixture
def posts(data_dir):
    return {
        row[0]: row[1:]
        for row in fetch_sql_rows(
            data_dir, "SELECT post_id, x, y FROM patrol_posts ORDER BY 1"
        )
    }


def load_points(data_dir, condition="true"):
    rows = fetch_sql_rows(
        data_dir,
        f"WITH {POINTS} SELECT incident_id, x, y FROM points WHERE {condition}",
    )
    return {row[0]: row[1:] for row in rows}


def fit_least_squares(x, y):
    return np.linalg.lstsq(x, y)[0]


def rmse(residuals):
    return math.sqrt(np.mean(residuals**2))


def assert_rank_within_tolerance(sorted_values, value, expected_rank, tolerance):
    min_rank = bisect_left(sorted_values, value * (1 - 1e-9)) + 1
    max_rank = bisect_right(sorted_values, value * (1 + 1e-9))
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert min_rank - tolerance <= expected_rank <= max_rank + tolerance


def test_new_predictions(spark, data_dir, files):
    features_sql = (
        f"[{parse_finite_number_sql('field')} FOR field IN string_split(line, ',')]"
    )
    expected = []
    for line_id, name, features in fetch_sql_rows(
        data_dir, f"SELECT line_id, model_name, {features_sql} FROM x_lines"
    ):
        if name not in files:
            outcome = "no_model", None
        elif None in features:
            outcome = "not_numeric", None
        elif len(features) + 1 != len(files[name].coefficients):
            outcome = "wrong_width", None
        else:
            outcome = "ok", files[name].coefficients @ [1, *features]
        expected.append((line_id, name, *outcome))
    assert_rows(regression.new_predictions(spark, data_dir), expected, 1e-7)


def test_components(spark, data_dir, links):
    assert_rows(
        link_graph.components(spark, data_dir), brute_force.find_components(links)
    )


def test_traps(spark, data_dir, links):
    assert_rows(link_graph.traps(spark, data_dir), brute_force.find_traps(links))


def test_estimated_sources(spark, data_dir, links):
    in_degrees = Counter(dst for _, dst in links)
    source_counts = Counter(dst for _, dst in set(links))
    assert_rows(
        link_graph.estimated_sources(spark, data_dir),
        [(dst, n, source_counts[dst]) for dst, n in in_degrees.items()],
    )


def test_heavy_targets(spark, data_dir, links):
    in_degrees = Counter(dst for _, dst in links)
    total_links = len(links)
    rows = link_graph.heavy_targets(spark, data_dir).collect()
    assert {dst for dst, n in in_degrees.items() if n > 0.002 * total_links} <= {
        row.dst for row in rows
    }
    for row in rows:
        assert row.total_links == total_links
        assert (
            in_degrees[row.dst]
            >= 0.001 * total_links
            >= abs(row.approx_links - in_degrees[row.dst])
        )


def test_published_ranking(spark, data_dir, links):
    rows = ranking.published_ranking(spark, data_dir).orderBy("line_no").collect()
    assert_rows(
        [row[:2] for row in rows], brute_force.compute_page_ranks(links, 3).items()
    )
    assert [row.line_no for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.page_rank, row.page))


def test_settled_ranks(spark, data_dir, links):
    actual = {
        row.page: row.page_rank
        for row in ranking.settled_ranks(spark, data_dir).collect()
    }
    assert actual == pytest.approx(brute_force.compute_page_ranks(links, 120), rel=0.01)
    assert all(rank >= 0.15 for rank in actual.values())
    assert all(
        actual[page] == 0.15 for page in actual.keys() - {dst for _, dst in links}
    )


def test_rank_quantiles(spark, data_dir, links):
    ranks = sorted(brute_force.compute_page_ranks(links, 3).values())
    rows = ranking.rank_quantiles(spark, data_dir).collect()
    assert [row.per_mille for row in rows] == ([500, 900, 990, 999] if links else [])
    for row in rows:
        assert row.n_pages == len(ranks)
        assert_rank_within_tolerance(
            ranks,
            row.approx_rank,
            len(ranks) * row.per_mille / 1000,
            0.0002 * len(ranks) + 1,
        )


def test_rank_degree_regression(spark, data_dir, links):
    expected = []
    if ranks := brute_force.compute_page_ranks(links, 3):
        out_degrees = Counter(src for src, _ in links)
        in_degrees = Counter(dst for _, dst in links)
        x = np.array(
            [
                [1, math.log1p(in_degrees[page]), math.log1p(out_degrees[page])]
                for page in ranks
            ]
        )
        y = np.log(list(ranks.values()))
        r2 = 1 - np.var(y - x @ fit_least_squares(x, y)) / np.var(y)
        expected = [
            (term, value, len(ranks), r2)
            for term, value in enumerate(fit_least_squares(x, y))
        ]
    assert_rows(ranking.rank_degree_regression(spark, data_dir), expected)


def test_fits_per_file(spark, data_dir, files):
    expected = [
        (name, *entry, len(file.y))
        for name, file in files.items()
        for entry in enumerate(file.coefficients)
    ]
    assert_rows(regression.fits_per_file(spark, data_dir), expected)


def test_predictions(spark, data_dir, files):
    expected = [
        (line_id, name, y, y - residual, residual)
        for name, file in files.items()
        for line_id, y, residual in zip(
            file.line_ids, file.y, file.residuals, strict=True
        )
    ]
    assert_rows(regression.predictions(spark, data_dir), expected)


def test_fit_statistics(spark, data_dir, files):
    def compute_r2(file):
        return (
            1 - np.mean(file.residuals**2) / np.var(file.y) if np.ptp(file.y) else None
        )

    expected = [
        (
            name,
            *file.x.shape,
            rmse(file.residuals),
            np.abs(file.residuals).mean(),
            compute_r2(file),
        )
        for name, file in files.items()
        if file.x.shape[0] > file.x.shape[1]
    ]
    assert_rows(regression.fit_statistics(spark, data_dir), expected)


def test_coefficient_errors(spark, data_dir, files):
    expected = []
    if file := files.get(MAIN_FILE):
        x, residuals = file.x, file.residuals
        gram_inverse = np.linalg.inv(x.T @ x)
        classical_se = np.sqrt(
            np.diag(gram_inverse) * (residuals @ residuals) / (x.shape[0] - x.shape[1])
        )
        robust_se = np.sqrt(
            np.diag(gram_inverse @ (x.T * residuals**2) @ x @ gram_inverse)
        )
        columns = (
            file.coefficients,
            classical_se,
            robust_se,
            file.coefficients / classical_se,
        )
        expected = zip(range(x.shape[1]), *columns, strict=True)
    assert_rows(regression.coefficient_errors(spark, data_dir), expected)


def test_influential_rows(spark, data_dir, files):
    expected = []
    if file := files.get(MAIN_FILE):
        x, residuals, (n, k) = file.x, file.residuals, file.x.shape
        gram_inverse = np.linalg.inv(x.T @ x)
        leverage = np.array([row @ gram_inverse @ row for row in x])
        cooks_distance = (
            residuals**2
            * leverage
            / (k * (residuals @ residuals) / (n - k) * (1 - leverage) ** 2)
        )
        rows = sorted(
            zip(file.line_ids, residuals, leverage, cooks_distance, strict=True),
            key=lambda row: (-round(row[3], 13), row[0]),
        )
        expected = [(rank, *row) for rank, row in enumerate(rows[:100], 1)]
    assert_rows(regression.influential_rows(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, files):
    expected = []
    if file := files.get(MAIN_FILE):
        for fold in range(5):
            is_test = np.array(file.line_ids) % 5 == fold
            residuals = file.y - file.x @ fit_least_squares(
                file.x[~is_test], file.y[~is_test]
            )
            baseline_rmse = rmse(file.y[is_test] - file.y[~is_test].mean())
            expected.append(
                (
                    fold,
                    int((~is_test).sum()),
                    int(is_test.sum()),
                    rmse(residuals[~is_test]),
                    rmse(residuals[is_test]),
                    baseline_rmse,
                )
            )
    assert_rows(regression.cross_validation(spark, data_dir), expected)


def test_robust_fit(spark, data_dir, files):
    expected = []
    if file := files.get(MAIN_FILE):
        sqrt_weights = np.ones(len(file.y))
        for iteration in range(6):
            coefficients = fit_least_squares(
                file.x * sqrt_weights[:, None], file.y * sqrt_weights
            )
            expected += [(iteration, *entry) for entry in enumerate(coefficients)]
            sqrt_weights = np.sqrt(
                3 / np.maximum(np.abs(file.y - file.x @ coefficients), 3)
            )
    assert_rows(regression.robust_fit(spark, data_dir), expected)


def test_ridge_path(spark, data_dir, files):
    expected = []
    if file := files.get(WIDE_FILE):
        n, k = file.x.shape
        for penalty in (0.01, 0.1, 1.0, 10.0, 100.0):
            ridge_gram = file.x.T @ file.x / n + penalty * np.diag([0] + [1] * (k - 1))
            expected += [
                (penalty, *entry)
                for entry in enumerate(
                    np.linalg.solve(ridge_gram, file.x.T @ file.y / n)
                )
            ]
    assert_rows(regression.ridge_path(spark, data_dir), expected)


def test_feature_selection(spark, data_dir, files):
    expected, selected = [], [0]
    if file := files.get(WIDE_FILE):

        def compute_r2_with(feature):
            x = file.x[:, [*selected, feature]]
            return 1 - np.var(file.y - x @ fit_least_squares(x, file.y)) / np.var(
                file.y
            )

        for step in range(1, 11):
            candidates = [
                feature for feature in range(file.x.shape[1]) if feature not in selected
            ]
            best_feature = max(
                candidates, key=lambda feature: round(compute_r2_with(feature), 9)
            )
            expected.append((step, best_feature, compute_r2_with(best_feature)))
            selected.append(best_feature)
    assert_rows(regression.feature_selection(spark, data_dir), expected)


def test_category_samples(spark, data_dir):
    points_by_category = defaultdict(set)
    points_sql = f"WITH {POINTS} SELECT category, incident_id, x, y FROM points WHERE category IS NOT NULL"
    for category, *point in fetch_sql_rows(data_dir, points_sql):
        points_by_category[category].add(tuple(point))
    rows = hotspots.category_samples(spark, data_dir).collect()
    expected = [
        (name, i + 1, len(points))
        for name, points in points_by_category.items()
        for i in range(min(20, len(points)))
    ]
    assert_rows([(row.category, row.draw, row.population) for row in rows], expected)
    assert all(
        (row.incident_id, row.x, row.y) in points_by_category[row.category]
        for row in rows
    )
    assert len({row.incident_id for row in rows}) == len(rows)


def test_starting_centres(spark, data_dir):
    points = load_points(data_dir, "category = 'PETTY THEFT'")
    rows = sorted(hotspots.starting_centres(spark, data_dir).collect())
    assert [row.label for row in rows] == ["C1", "C2", "C3"][: len(points)]
    assert [row.start_id for row in rows[:1]] == sorted(points)[:1]
    assert len({row.start_id for row in rows}) == len(rows)
    assert all(points[row.start_id] == (row.cx, row.cy) for row in rows)


def test_post_radii(spark, data_dir):
    distances_by_post = defaultdict(list)
    for _, post_id, _, distance in fetch_sql_rows(data_dir, hotspots_sql.NEAREST_POSTS):
        distances_by_post[post_id].append(distance)
    rows = hotspots.post_radii(spark, data_dir).collect()
    expected = [
        (post, pct, len(distances))
        for post, distances in distances_by_post.items()
        for pct in (50, 90, 99)
    ]
    assert_rows([row[:3] for row in rows], expected)
    for row in rows:
        sorted_distances = sorted(distances_by_post[row.post_id])
        assert_rank_within_tolerance(
            sorted_distances,
            row.approx_radius,
            row.n * row.pct / 100,
            0.005 * row.n + 1,
        )


def test_converged_posts(spark, data_dir, posts):
    points = list(load_points(data_dir, "category = 'PETTY THEFT'").values())
    centres = list(posts.values())
    iterations, converged = 0, False
    while iterations < 40 and not converged:
        previous_centres = centres
        centres = brute_force.run_kmeans(points, centres, 1)
        iterations, converged = (
            iterations + 1,
            max(map(math.dist, previous_centres, centres)) <= 0.0005,
        )
    clusters = zip(posts, brute_force.summarise_clusters(points, centres), strict=True)
    expected = [
        (post, *cluster[:3], iterations, converged) for post, cluster in clusters
    ]
    assert_rows(hotspots.converged_posts(spark, data_dir), expected)


def test_sampled_fit_uses_all_points_for_small_table(spark, data_dir, posts):
    points = list(load_points(data_dir).values())
    clusters = brute_force.summarise_clusters(
        points, brute_force.run_kmeans(points, list(posts.values()), 3)
    )
    expected = [
        (post, *cluster, len(points))
        for post, cluster in zip(posts, clusters, strict=True)
    ]
    assert_rows(hotspots.sampled_fit(spark, data_dir), expected)


def test_restarts_match_brute_force_from_same_initial_centres(spark, data_dir):
    points = load_points(data_dir)
    rows = sorted(hotspots.restarts(spark, data_dir).collect())
    start_ids_by_run = defaultdict(list)
    for row in rows:
        start_ids_by_run[row.run_no].append(row.start_id)
    assert len(
        {frozenset(ids) for ids in start_ids_by_run.values() if len(set(ids)) == 8}
    ) == (5 if points else 0)
    expected = []
    for run_no, ids in start_ids_by_run.items():
        centres = brute_force.run_kmeans(
            points.values(), [points[start_id] for start_id in ids], 3
        )
        clusters = brute_force.summarise_clusters(points.values(), centres)
        sse = sum(cluster[3] for cluster in clusters)
        expected += [
            (run_no, i + 1, ids[i], *cluster[:3], len(points), sse)
            for i, cluster in enumerate(clusters)
        ]
    best_run = min(((row[-1], row[0]) for row in expected), default=None)
    assert_rows(rows, [(*row, (row[-1], row[0]) == best_run) for row in expected])
