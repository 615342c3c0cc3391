"""Tests for readers and writers. The malformed lines are synthetic test data."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quadrille.functions.page_xml import extract_title_and_text
from quadrille.sources.incident_csv import (
    load_exports,
    read_incident_csv,
    write_incident_csv,
)
from quadrille.sources.lines import read_lines, read_numbered_lines
from quadrille.sources.numeric_rows import load_rows, read_numeric_file
from quadrille.sources.ranking_file import read_numbered_ranking, write_ranking
from quadrille.sources.tables import SCHEMAS, load_table, query_view, registered
from quadrille.sources.wiki_dump import load_pages, parse_pages
from tests.support import assert_rows

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


def create_wiki_lines_df(spark, *lines):
    return spark.createDataFrame(
        [(line_id, "f", line) for line_id, line in enumerate(lines)],
        SCHEMAS["wiki_lines"],
    )


@pytest.mark.parametrize(
    ("fragment", "expected"),
    [
        (
            "<a><title>A&amp;&#66;</title></a><text>x</text><text>y</text>",
            {"title": "A&B", "text": "x"},
        ),
        ("<text>a<b>c</b><!-- d --><![CDATA[<e>]]><?f?></text>", {"text": "ac<e>"}),
        (
            "<title>a<title>b</title><text>c</text></title>",
            {"title": "abc", "text": "c"},
        ),
        ("<x:title>no</x:title><title xmlns='u'/><Text>no</Text>", {"title": ""}),
        ("<!-- <title>no</title> -->", {}),
        *((malformed, None) for malformed in ["<a>", "a & b", "&nbsp;", "&#1;", "]]>"]),
        *(
            (malformed, None)
            for malformed in ["</line><line>", "<!DOCTYPE a>", "<a b=c/>"]
        ),
    ],
)
def test_extracts_first_title_and_text_from_xml_fragment(fragment, expected):
    assert extract_title_and_text(fragment.encode()) == expected


def test_reads_lines_from_multiple_paths_and_compressed_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\n\n two \n")
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"three"))
    lines = read_lines(spark, [str(tmp_path / "a.txt"), str(tmp_path / "*.gz")])
    assert_rows(lines.select("line"), [("one",), ("",), (" two ",), ("three",)])


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, numbers in {
        "a": range(1, 4),
        "b": range(4, 400),
        "c": range(400, 410),
    }.items():
        (tmp_path / name).write_text("\n".join(map(str, numbers)))
    numbered_df = read_numbered_lines(spark, str(tmp_path)).select("line_id", "line")
    assert_rows(numbered_df, [(number, str(number)) for number in range(1, 410)])


@pytest.mark.parametrize(
    ("load", "lines", "reason"),
    [
        (load_pages, ["<title>A</title><text/>", "<title>A</title>"], "no_text"),
        (load_rows, ["1,2", "1,2,3"], "wrong_width"),
        (load_exports, ["Category,X", "A,1", '"A,1'], "malformed"),
    ],
)
def test_loaders_quarantine_or_fail_on_invalid_lines(
    spark, tmp_path, load, lines, reason
):
    lenient_result = load(
        create_wiki_lines_df(spark, *lines), str(tmp_path / "lenient"), "drop"
    )
    assert lenient_result.accepted.count() == 1
    assert_rows(lenient_result.quarantine, [(len(lines) - 1, "f", lines[-1], reason)])
    with pytest.raises(SPARK_JOB_ERRORS, match=reason):
        load(create_wiki_lines_df(spark, *lines), str(tmp_path / "strict"), "fail")
    assert not list((tmp_path / "strict").glob("table=*"))
    assert (
        load(
            create_wiki_lines_df(spark, *lines[:-1]), str(tmp_path / "clean"), "fail"
        ).quarantine.count()
        == 0
    )


def test_rejects_unknown_error_policy(spark):
    with pytest.raises(ValueError, match="on_error"):
        parse_pages(create_wiki_lines_df(spark, ""), "ignore")


def test_infers_column_count_from_first_numeric_line_across_part_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    input_dir = tmp_path / "data 100%"
    input_dir.mkdir()
    (input_dir / "part-0").write_text("y,x\n")
    (input_dir / "part-1").write_text("\n1,2\n" + "1,2,3\n" * 30)
    (input_dir / "part-2").write_text("4,5,6\n" * 100 + "7,8\n")
    assert_rows(
        read_numeric_file(spark, str(input_dir), "drop"), [(1.0, [2.0]), (7.0, [8.0])]
    )


def test_incident_csv_round_trip(spark, tmp_path, awkward_dir):
    incidents = load_table(spark, awkward_dir, "incidents").drop("incident_id")
    write_incident_csv(incidents.repartition(3), str(tmp_path / "csv"))
    reloaded_df = read_incident_csv(
        spark, str(tmp_path / "csv"), incidents.columns, multi_line=True
    )
    assert_rows(reloaded_df, incidents.collect())


def test_incident_csv_rejects_missing_required_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Category,x\nA,1\n")
    with pytest.raises(ValueError, match="headed X, Y"):
        read_incident_csv(spark, str(tmp_path / "a.csv"), ["category", "x", "y"])


def test_incident_csv_handles_different_column_order_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("X,Y\n1,2\n")
    (tmp_path / "b.csv").write_text("Y,X\n2,1\n")
    assert_rows(
        read_incident_csv(spark, str(tmp_path), ["x", "y"]), [("1", "2"), ("1", "2")]
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_ranking_preserves_page_names_and_is_globally_sorted(
    spark, tmp_path, configure, single_file
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "700",
        }
    )
    ranks = [(f'"p",\t{i} ', 0.15 if i % 2 else i / 7e-7) for i in range(400)]
    output_dir = tmp_path / "ranking"
    write_ranking(
        spark.createDataFrame(ranks, "page string, page_rank double"),
        str(output_dir),
        single_file,
    )

    sorted_ranks = sorted(ranks, key=lambda row: (-row[1], row[0]))
    part_files = sorted(output_dir.glob("[!._]*"))
    assert (len(part_files) == 1) == single_file
    written_rows = [
        line.split("\t", 1)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert [(page, float(rank)) for rank, page in written_rows] == sorted_ranks
    assert_rows(
        read_numbered_ranking(spark, str(output_dir)),
        [(*row, i) for i, row in enumerate(sorted_ranks, 1)],
    )


def test_write_ranking_rejects_line_breaks_and_existing_directories(spark, tmp_path):
    ranks = spark.createDataFrame([("a\nb", 1.0)], "page string, page_rank double")
    with pytest.raises(SPARK_JOB_ERRORS, match="line break"):
        write_ranking(ranks, str(tmp_path / "new"))
    with pytest.raises(FileExistsError):
        write_ranking(ranks, str(tmp_path))


def test_query_parameters_prevent_sql_injection(spark):
    payload = "x' OR '{1}' = '{1}"
    df = spark.createDataFrame([("x",), (payload,)], "name string")
    result_df = query_view(
        df,
        "names",
        "SELECT name, '{}' FROM names WHERE name = :wanted -- only",
        {"wanted": payload},
    )
    assert_rows(result_df, [(payload, "{}")])
    assert not spark.catalog.tableExists("names")


def test_queries_allow_trailing_semicolon_and_run_after_view_is_dropped(spark):
    assert_rows(query_view(spark.range(3), "t", "SELECT count(*) FROM t; "), [(3,)])
    with registered(spark.range(3), "numbers") as run_query:
        count_df = run_query("SELECT count(*) FROM numbers;")
        total_df = run_query("SELECT sum(id), :sql FROM numbers", sql="';")
    assert not spark.catalog.tableExists("numbers")
    assert (count_df.first(), total_df.first()) == ((3,), (3, "';"))
