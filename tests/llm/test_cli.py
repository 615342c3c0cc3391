"""End-to-end tests of each corpus command on Parquet tables. The email address and key are dummy values."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadrille.llm.cli import main
from tests.llm.corpus import generate_text

EMAIL_ADDRESS = "jo.doe81@example.com"
ENGLISH = [generate_text(n) for n in range(12)]
GERMAN = [generate_text(n, lang="de") for n in range(12)]


@pytest.fixture
def table(tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, table, tmp_path):
    def run_command(command, texts, *options):
        docs_path = table(
            "docs",
            doc_id=range(len(texts)),
            text=texts,
            site=["north", "south"] * (len(texts) // 2),
        )
        assert main([command, docs_path, str(tmp_path / "result"), *options]) == 0
        return spark.read.parquet(str(tmp_path / "result")).collect()

    return run_command


def test_dedup(run):
    assert sorted(
        row.doc_id for row in run("dedup", ENGLISH[:2] * 2, "--max-distance", "2")
    ) == [0, 1]


def test_filter(run, table):
    labels_path = table("labels", doc_id=range(0, 24, 2), quality=[1] * 6 + [0] * 6)
    rows = run(
        "filter",
        ENGLISH + [text.upper() for text in ENGLISH],
        labels_path,
        "--metadata",
        "site",
    )
    assert sorted(row.doc_id for row in rows) == list(range(12))


def test_mix(run, table, capsys):
    labels_path = table(
        "labels", doc_id=range(0, 24, 2), domain=["en"] * 6 + ["de"] * 6
    )
    rows = run("mix", ENGLISH + GERMAN, labels_path, "en=1", "de=3", "--budget", "3840")
    assert sum(row.doc_id < 12 for row in rows) == pytest.approx(12, abs=2)
    assert sum(row.doc_id >= 12 for row in rows) == pytest.approx(36, abs=2)
    assert "2880 wanted" in capsys.readouterr().out


def test_hide(run, tmp_path):
    (tmp_path / "key").write_text("test key\n")
    masked, unchanged = (
        row.text
        for row in sorted(run("hide", [EMAIL_ADDRESS, "plain"], str(tmp_path / "key")))
    )
    assert (
        masked != EMAIL_ADDRESS
        and masked.index("@") == EMAIL_ADDRESS.index("@")
        and unchanged == "plain"
    )


def test_shard(run):
    rows = run("shard", ["same size"] * 8, "site", "--shards", "2")
    assert (
        sorted((row.site, row.shard) for row in rows)
        == [("north", 0)] * 4 + [("south", 1)] * 4
    )


def test_fingerprint(run):
    fingerprints = dict(run("fingerprint", ENGLISH[:2] * 2))
    assert fingerprints[0] == fingerprints[2] != fingerprints[1] == fingerprints[3]


def test_pack(run, subwords_of):
    (sequence,) = run("pack", ["one two"] * 2, "--lengths", "8", "64")
    assert (sequence.capacity, sequence.token_ids) == (8, subwords_of("one two") * 2)


def test_trim(run):
    assert [
        row.text for row in sorted(run("trim", ["a b c d", "b c d e"], "--window", "3"))
    ] == ["a b c d", "e"]


def test_score_gives_out_of_domain_text_higher_perplexity(run, table, subwords_of):
    training_path = table("training", doc_id=range(11), text=ENGLISH[1:])
    in_domain, out_of_domain = sorted(
        run("score", [ENGLISH[0], GERMAN[0]], "--learn-from", training_path)
    )
    assert in_domain.n_subwords == len(subwords_of(ENGLISH[0]))
    assert 1 < in_domain.perplexity < out_of_domain.perplexity / 10


def test_search(spark, table, tmp_path):
    vectors_path = table(
        "vectors", vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [4.0, 4.0], [9.0, 9.0]]
    )
    queries_path = table("queries", vec_id=[1], embedding=[[1.0, 0.0]])
    assert (
        main(
            ["search", vectors_path, str(tmp_path / "result"), queries_path, "-k", "1"]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(1, 1, 2, 5.0)]


def test_rejects_existing_output_dir_before_reading_input(spark, tmp_path, capsys):
    assert main(["dedup", str(tmp_path / "missing"), str(tmp_path)]) == 1
    assert "already exists" in capsys.readouterr().err
