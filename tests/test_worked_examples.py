"""Tests for reports on small tables with hand-calculated expected results."""

from math import log

import pytest

from quadrille.plans import forecasting, hotspots, incidents, ranking, regression
from tests.support import assert_rows, write_tables

# Standard PageRank scores are 0.15, 0.235 and 0.32 after one iteration, and 0.15, 0.235 and 0.39225 from then on.
LINKS = [("Help:A", "B"), ("Help:A", "B"), ("Help:A", "C"), ("B", "C")]
INITIAL_CENTRES = [(1, "west", 0.0, 0.0), (2, "east", 10.0, 0.0)]


def make_incident_row(day=None, category=None, district=None, weekday=None, x=0, y=0):
    return (
        day and f"{day} 12:00:00",
        category,
        None,
        weekday,
        district,
        None,
        None,
        str(x),
        str(y),
    )


TRAINING_ROWS = [
    *[make_incident_row("2023-05-01", "THEFT", "NORTH", "Monday")] * 2,
    make_incident_row("2023-05-02", "THEFT", "SOUTH", "Tuesday"),
    make_incident_row("2023-05-02", "ARSON", "SOUTH", "Tuesday"),
]


@pytest.fixture
def graph_dir(tmp_path):
    return write_tables(tmp_path, link_pairs=LINKS)


@pytest.fixture
def reported(tmp_path):
    return lambda *rows: write_tables(
        tmp_path,
        incidents=[(n, *row) for n, row in enumerate(rows)],
        patrol_posts=INITIAL_CENTRES,
    )


def test_saved_state_has_non_uniform_ranks_and_contributions(spark, graph_dir):
    assert_rows(
        ranking.saved_ranks(spark, graph_dir),
        [(0.15, "Help:A"), (0.235, "B"), (0.32, "C")],
    )
    expected_contributions = [
        ("Help:A", "B", 0.1),
        ("Help:A", "C", 0.05),
        ("B", "C", 0.235),
    ]
    assert_rows(ranking.saved_contributions(spark, graph_dir), expected_contributions)


def test_dangling_node_rank_is_redistributed_uniformly(spark, graph_dir):
    expected = [
        ("Help:A", 0.05 + 0.85 / 9),
        ("B", 0.05 + 0.85 * 3 / 9),
        ("C", 0.05 + 0.85 * 5 / 9),
    ]
    assert_rows(ranking.normalized_ranks(spark, graph_dir, iterations=1), expected)


def test_topic_sensitive_pagerank_teleports_only_to_topic_pages(spark, graph_dir):
    expected = [
        ("Help:", "Help:A", 0.15),
        ("Help:", "B", 0.085),
        ("Help:", "C", 0.85 * (0.05 + 0.085)),
    ]
    assert_rows(ranking.topic_ranks(spark, graph_dir), expected)


def test_trace_of_two_iterations(spark, graph_dir):
    expected = [(1, 0.705, 0.32, 0.255, 0.17), (2, 0.77725, 0.39225, 0.07225, 0.07225)]
    assert_rows(ranking.iteration_trace(spark, graph_dir, iterations=2), expected)


def test_top_contributors(spark, graph_dir):
    contributions_to_c = [
        ("C", 1, "B", 0.19975, 0.19975 / 0.39225),
        ("C", 2, "Help:A", 0.0425, 0.0425 / 0.39225),
    ]
    assert_rows(
        ranking.top_contributors(spark, graph_dir),
        [("B", 1, "Help:A", 0.085, 0.085 / 0.235), *contributions_to_c],
    )


def test_labelled_links_and_redirects_resolve_to_same_page(spark, tmp_path):
    pages = {"A": "[[b_c|label]] [[Old#part]]", "Old": "#REDIRECT [[B c]]"}
    lines = [
        (n, "dump", f"<title>{title}</title><text>{pages[title]}</text>")
        for n, title in enumerate(pages)
    ]
    assert_rows(
        ranking.resolved_ranks(spark, write_tables(tmp_path, wiki_lines=lines)),
        [("A", 0.15), ("B c", 0.2775)],
    )


def test_rarest_matches_are_sorted_by_ascending_count(spark, reported):
    data_dir = reported(
        *TRAINING_ROWS, *[make_incident_row(None, "ARSON", "NORTH")] * 3
    )
    rows = forecasting.rarest_matches(spark, data_dir, "NORTH", "Tuesday").collect()
    expected = [
        ("ARSON", "Tuesday", 1),
        ("THEFT", "Tuesday", 1),
        ("THEFT", "NORTH", 2),
        ("ARSON", "NORTH", 3),
    ]
    assert [(row.category, row.feature_value, row.cnt) for row in rows] == expected


def test_back_test_with_one_correct_and_one_incorrect_prediction(spark, reported):
    holdout_rows = make_incident_row(
        "2024-01-01", "THEFT", "NORTH", "Monday"
    ), make_incident_row("2024-01-02", "ARSON", "SOUTH", "Tuesday")
    data_dir = reported(*TRAINING_ROWS, *holdout_rows)
    # Theft scores 3/4 * 3/5 * 3/5 and 3/4 * 2/5 * 2/5; arson scores 1/4 * 1/3 * 1/3 and 1/4 * 2/3 * 2/3.
    log_loss = -(log(0.27 / (0.27 + 1 / 36)) + log(1 / 9 / (0.12 + 1 / 9))) / 2
    assert_rows(
        forecasting.monthly_back_test(spark, data_dir), [("2024-01", 2, 1, 2, log_loss)]
    )
    assert_rows(
        forecasting.confusion(spark, data_dir),
        [(actual, "THEFT", 1, 1.0, 0.5) for actual in ("THEFT", "ARSON")],
    )


def test_suggests_category_from_district_only(spark, reported):
    suggestions = forecasting.suggested_categories(
        spark, reported(*TRAINING_ROWS, make_incident_row(district="SOUTH"))
    )
    assert_rows(suggestions, [(4, "THEFT", 0.3 / (0.3 + 1 / 6))])


def test_silhouette_scores(spark, reported):
    silhouettes = hotspots.post_silhouettes(
        spark,
        reported(
            make_incident_row(x=0), make_incident_row(x=2), make_incident_row(x=10)
        ),
    )
    assert_rows(silhouettes, [(1, 2, (96 / 100 + 60 / 64) / 2), (2, 1, 0.0)])


def test_trend_counts_days_without_incidents_as_zero(spark, reported):
    data_dir = reported(
        make_incident_row("2020-02-28", "THEFT", "NORTH"),
        *[make_incident_row("2020-03-01", "THEFT", "NORTH")] * 3,
    )
    assert_rows(
        incidents.trends(spark, data_dir), [("NORTH", "THEFT", 4, 3, 1 / 3, 1.0)]
    )


def test_drift_is_measured_between_consecutive_years_only(spark, reported):
    data_dir = reported(
        *(
            make_incident_row(f"{year}-06-01", x=x, y=y)
            for year, x, y in [(2020, 1, 0), (2021, 4, 4), (2023, 3, 0)]
        )
    )
    expected_west = [
        (2020, 1, 1.0, 0.0, 1, None),
        (2021, 1, 4.0, 4.0, 1, 5.0),
        (2023, 1, 3.0, 0.0, 1, None),
    ]
    expected_east = [
        (year, 2, 10.0, 0.0, 0, shift)
        for year, shift in [(2020, None), (2021, 0.0), (2023, None)]
    ]
    assert_rows(hotspots.yearly_drift(spark, data_dir), expected_west + expected_east)


def test_hotspot_radius_covers_half_of_training_incidents(spark, reported):
    training_rows = [make_incident_row("2023-01-01", x=x) for x in (-3, 0, 3, 4)]
    holdout_rows = [make_incident_row("2024-01-01", x=x) for x in (3, 4, 9)]
    expected = [(1, 1.0, 0.0, 4, 2, 2.0, 2, 1), (2, 10.0, 0.0, 0, 1, None, 0, 0)]
    assert_rows(
        hotspots.hotspot_back_test(spark, reported(*training_rows, *holdout_rows)),
        expected,
    )


@pytest.mark.parametrize(
    ("x_offset", "y_offset", "spread"),
    [(17 * 10**14, 1, 1000), (0, 10**13, 10), (10**9, 1, 10)],
)
def test_exact_linear_fit_is_numerically_stable_with_large_offsets(
    spark, tmp_path, configure, x_offset, y_offset, spread
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "170"})
    file_name = regression.MAIN_FILE
    lines = [
        (n, file_name, f"{y_offset + 2 * (n % spread)},{x_offset + n % spread}")
        for n in range(3000)
    ]
    data_dir = write_tables(tmp_path, yx_lines=lines)
    terms = [(0, float(y_offset - 2 * x_offset)), (1, 2.0)]
    assert_rows(
        regression.fits_per_file(spark, data_dir),
        [(file_name, *term, 3000) for term in terms],
        1e-12,
    )
    assert_rows(
        regression.fit_statistics(spark, data_dir),
        [(file_name, 3000, 2, 0.0, 0.0, 1.0)],
    )
    assert_rows(
        regression.coefficient_errors(spark, data_dir),
        [(*term, 0.0, 0.0, None) for term in terms],
    )
    assert_rows(
        regression.feature_correlations(spark, data_dir), [(file_name, 0, 1, 3000, 1.0)]
    )


def test_hash_collisions_are_not_counted_as_duplicates(spark, tmp_path):
    # Spark's hash functions skip nulls, so moving a value into an adjacent null column produces the same hash.
    shared_fields = "Monday", "NORTH", None, None, "0", "0"
    original = ("2023-05-01 12:00:00", "THEFT", None, *shared_fields)
    colliding = ("2023-05-01 12:00:00", None, "THEFT", *shared_fields)
    data_dir = write_tables(
        tmp_path,
        incidents=[(1, *original), (2, *original), (3, *original), (4, *colliding)],
    )
    assert_rows(
        incidents.quality_report(spark, data_dir), [("NORTH", 4, 1, 0, 0, 0, 2)]
    )
