"""End-to-end CLI tests covering input files, printed output and exit codes."""

import re
from pathlib import Path

import pytest

from quadrille.cli import REPORTS, main
from quadrille.sources.tables import SCHEMAS

INCIDENTS_CSV = """\
Y,Category,Note,PdDistrict,DayOfWeek,X
0,THEFT,"a, ""b"" c",O'HARA,Monday,0
2,THEFT,,O'HARA,Monday,0
9,THEFT,,SOUTH,Friday,9
oops,ARSON,,SOUTH,Monday,1
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, input_text, *args):
        (tmp_path / "input").write_text(input_text)
        code = main([*command.split(), str(tmp_path / "input"), *args])
        captured = capsys.readouterr()
        return (
            code,
            [line.split("\t") for line in captured.out.splitlines()],
            captured.err,
        )

    return run_command


def test_rank(run, tmp_path):
    dump = "<title>A</title><text>[[B]]</text>\n<title>cut"
    output = str(tmp_path / "out")
    code, _, stderr = run("rank", dump, output)
    assert (code, "malformed" in stderr, (tmp_path / "out").exists()) == (
        1,
        True,
        False,
    )
    assert run("rank", dump, output, "--on-error", "drop", "--damping", "0.5")[0] == 0
    assert (tmp_path / "out" / "ranking.tsv").read_text() == "0.75\tB\n0.5\tA\n"
    assert run("rank", dump, output, "--on-error", "drop")[0] == 1


def test_regress(run):
    code, (header, *rows), _ = run("regress", "1,0\n3,1\n5,2\n8,3\n")
    assert (code, header) == (0, ["term", "coefficient", "n_rows"])
    assert [float(row[1]) for row in rows] == pytest.approx([0.8, 2.3])
    code, _, stderr = run("regress", "1,0\n3,1,4\n")
    assert (code, "wrong_width" in stderr) == (1, True)


def test_forecast(run):
    code, (_, *rows), _ = run("forecast", INCIDENTS_CSV, "O'HARA", "Monday", "0")
    assert code == 0
    assert [(row[1], float(row[2])) for row in rows] == [
        ("THEFT", pytest.approx(1 / 3)),
        ("ARSON", 0),
    ]
    assert run("forecast", INCIDENTS_CSV, "SOUTH", "Monday", "-1")[0] == 1
    assert run("forecast", INCIDENTS_CSV + "1,THE", "SOUTH", "Monday", "1")[0] == 1
    assert (
        len(
            run(
                "forecast",
                INCIDENTS_CSV + "1,THE",
                "SOUTH",
                "Monday",
                "1",
                "--on-error",
                "drop",
            )[1]
        )
        == 3
    )


def test_briefing(run):
    code, (_, *rows), _ = run(
        "briefing",
        INCIDENTS_CSV,
        "O'HARA",
        "Monday",
        "0",
        "-k",
        "1",
        "--on-error",
        "drop",
    )
    assert (code, [(row[2], row[6], row[8]) for row in rows]) == (
        0,
        [("THEFT", "3.0", "3")],
    )


def test_hotspots(run):
    code, (_, *rows), _ = run("hotspots", INCIDENTS_CSV, "2", "3", "THEFT")
    assert (code, [(row[1], row[5]) for row in rows]) == (0, [("C1", "2"), ("C2", "1")])
    assert run("hotspots", INCIDENTS_CSV, "2", "3", "ARSON")[0] == 1
    assert run("hotspots", INCIDENTS_CSV, "0", "3", "THEFT")[0] == 1


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        ("pages", "<title>A</title><text/>\n<"),
        ("numbers", "1,2\n3"),
        ("incidents", "Category,X\nA,1\nB"),
    ],
)
def test_load(run, tmp_path, kind, text):
    code, stdout_rows, _ = run(
        f"load {kind}", text, str(tmp_path / "out"), "--on-error", "drop"
    )
    assert (code, stdout_rows) == (
        0,
        [[f"1 lines accepted and 1 quarantined under {tmp_path / 'out'}"]],
    )


def test_report(spark, tmp_path, awkward_dir):
    assert main(["report", "incident_count", awkward_dir, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).first().n == 320
    assert main(["report", "incident_count", awkward_dir, str(tmp_path / "out")]) == 1


def test_docs_list_every_report_and_table():
    reports_doc = (Path(__file__).parents[1] / "docs" / "reports.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", reports_doc, re.MULTILINE)) == {
        *REPORTS,
        *SCHEMAS,
    }
