"""Tests for the strict CSV reader and the jobs that use it. The malformed lines are synthetic."""

from collections import Counter, defaultdict

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quadrille.jobs.briefing import build_patrol_briefing
from quadrille.jobs.hotspots import hotspots_from_csv
from quadrille.plans.incidents_sql import LOADED_EXPORTS
from quadrille.sources.headed_csv import read_csv
from quadrille.sources.incident_csv import read_incident_csv
from tests import brute_force
from tests.support import assert_rows, get_sample_data_dir, fetch_sql_rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "9000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Write the sample exports as raw CSV files; return their directory and valid incidents sorted by line number."""
    csv_dir = tmp_path_factory.mktemp("exports")
    data_dir = get_sample_data_dir("sf0.01")
    files_sql = "SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_id) FROM incident_lines GROUP BY 1"
    for name, text in fetch_sql_rows(data_dir, files_sql):
        (csv_dir / name).write_text(text)
    incidents_sql = f"""
        SELECT row_number() OVER (ORDER BY file_name, line_id), category, pd_district, day_of_week, x, y
        FROM incident_lines LEFT JOIN ({LOADED_EXPORTS}) USING (line_id) QUALIFY status = 'ok'"""
    return str(csv_dir), sorted(fetch_sql_rows(data_dir, incidents_sql))


@pytest.mark.parametrize("broken", ["THE", "A,1,2,surplus", 'A"B,1,2', '"A,1,2', ""])
def test_malformed_lines_raise_unless_dropped(spark, tmp_path, broken):
    (tmp_path / "a.csv").write_text(
        f"Category,X,Y\nA,1,2\n{broken}\nCategory,X,Y\nB,3,4\n"
    )
    assert_rows(
        read_incident_csv(spark, str(tmp_path), ["category"], "drop"), [("A",), ("B",)]
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="malformed"):
        read_incident_csv(spark, str(tmp_path), ["category"]).collect()


def test_multiline_mode_parses_line_breaks_and_drops_malformed_records(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'Category,X\r\n"two\r\n""lines""",1\r\ncut\r\nB,2\r\n'
    )
    df = read_incident_csv(
        spark, str(tmp_path), ["incident_id", "category", "x"], "drop", multi_line=True
    )
    assert_rows(df, [(2, 'two\r\n"lines"', "1"), (5, "B", "2")])


def test_preserves_columns_with_duplicate_empty_or_dotted_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a.b,N,N,\n" 1 ",2,3,4\n')
    (tmp_path / "b.csv").write_text("N,n\n5,6\nN,n\n,7\n")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["N", "a.b", "n_2", "N_3", "_2"]
    expected = [
        ("2", " 1 ", None, "3", "4"),
        ("5", None, "6", None, None),
        (None, None, "7", None, None),
    ]
    assert_rows(df, expected)


def test_raw_exports_are_split_across_partitions(spark, exports, configure):
    configure(SMALL_SPLITS_CONF)
    csv_dir, incidents = exports
    df = read_incident_csv(
        spark, csv_dir, ["category", "pd_district", "day_of_week"], "drop"
    )
    assert_rows(df, [incident[1:4] for incident in incidents])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 8


def test_hotspot_start_ids_match_line_numbers_regardless_of_partitioning(
    spark, exports, configure
):
    csv_dir, incidents = exports
    rows = hotspots_from_csv(
        spark, csv_dir, 3, 0, "PETTY THEFT", on_error="drop"
    ).collect()
    coordinates = {
        incident[0]: incident[4:]
        for incident in incidents
        if incident[1] == "PETTY THEFT"
    }
    assert len(rows) == 3 and all(
        coordinates[row.start_id] == (row.cx, row.cy) for row in rows
    )
    configure(SMALL_SPLITS_CONF)
    assert_rows(
        hotspots_from_csv(spark, csv_dir, 3, 0, "PETTY THEFT", on_error="drop"), rows
    )


def test_briefing_matches_reference_kmeans_regardless_of_partitioning(
    spark, exports, configure
):
    csv_dir, incidents = exports
    incidents = [incident for incident in incidents if incident[1]]
    totals = Counter(incident[1] for incident in incidents)
    district_counts = Counter(
        incident[1] for incident in incidents if incident[2] == "ARVENMOOR"
    )
    weekday_counts = Counter(
        incident[1] for incident in incidents if incident[3] == "Tuesday"
    )
    scores = {
        name: district_counts[name] * weekday_counts[name] / n / len(incidents)
        for name, n in totals.items()
    }

    rows = sorted(
        build_patrol_briefing(
            spark, csv_dir, "ARVENMOOR", "Tuesday", 0, on_error="drop"
        ).collect()
    )
    init_centroids, expected = defaultdict(list), []
    for row in rows:
        init_centroids[row.category].append((row.start_x, row.start_y))
    for rank, name in enumerate(
        sorted(scores, key=lambda name: (-scores[name], name))[:3], 1
    ):
        points = [
            incident[4:]
            for incident in incidents
            if incident[1] == name and None not in incident[4:]
        ]
        assert (
            len(init_centroids[name]) == 3
            and init_centroids[name][0] == points[0]
            and set(init_centroids[name]) <= set(points)
        )
        clusters = brute_force.summarise_clusters(
            points, brute_force.run_kmeans(points, init_centroids[name], 3)
        )
        for i, cluster in enumerate(clusters):
            expected.append(
                (
                    rank,
                    i + 1,
                    name,
                    scores[name],
                    *init_centroids[name][i],
                    *cluster[:3],
                    len(points),
                )
            )
    assert_rows(rows, expected)
    configure(SMALL_SPLITS_CONF)
    assert_rows(
        build_patrol_briefing(
            spark, csv_dir, "ARVENMOOR", "Tuesday", 0, on_error="drop"
        ),
        expected,
    )
