"""Tests for PageRank on small hand-computed graphs, including checkpointed runs."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quadrille.jobs import rank_state
from quadrille.jobs.rank_dump import rank_dump
from quadrille.operators import pagerank
from quadrille.operators.graph import LinkGraph
from quadrille.operators.pagerank import ConvergenceError, Walk, rank_pages
from quadrille.sources.tables import SCHEMAS
from quadrille.store import VersionedStore
from tests import brute_force
from tests.support import assert_rows, list_scratch_tables

WIKI_DUMP = """\
<title>A</title><text>[[B]] [[B]] &amp; [[C]] [[Red]]</text>
<title>B</title><revision><text xml:space="preserve">[[C]] [[A|alias]]</text></revision>
<title>C</title><text>[[A]]</text><text>[[Ignored]]</text>
<title>C</title><text>[[C]]</text>
<title>D</title><text>[[C]]</text>
<title>Lonely</title><text>no links</text>
"""
LINKS = [
    *map(tuple, ["AB", "AB", "AC", "BC", "CA", "CC", "DC"]),
    ("A", "Red"),
    ("B", "A|alias"),
]
EXPECTED_RANKS = {
    "C": 0.7059498046875,
    "A": 0.4047609375,
    "B": 0.292660546875,
    "A|alias": 0.25235859375,
    "Red": 0.2213302734375,
    "D": 0.15,
}


@pytest.fixture
def links(spark):
    return spark.createDataFrame(LINKS, SCHEMAS["link_pairs"])


def test_rank_dump_writes_single_sorted_file_and_leaves_no_scratch_tables(
    spark, tmp_path
):
    (tmp_path / "dump.xml").write_text(WIKI_DUMP)
    tables_before = list_scratch_tables(spark)
    assert_rows(
        rank_dump(spark, str(tmp_path / "dump.xml"), str(tmp_path / "out")),
        EXPECTED_RANKS.items(),
    )
    (output_file,) = (tmp_path / "out").glob("[!.]*")
    assert [
        line.split("\t")[1] for line in output_file.read_text().splitlines()
    ] == list(EXPECTED_RANKS)
    assert list_scratch_tables(spark) == tables_before


def test_title_with_line_break_is_written_as_single_line(spark, tmp_path):
    (tmp_path / "dump.xml").write_text("<title>a&#13;&#10;b</title><text>[[c]]</text>")
    assert_rows(
        rank_dump(spark, str(tmp_path / "dump.xml"), str(tmp_path / "out")),
        [("a\r\nb", 0.15), ("c", 0.2775)],
    )


@pytest.mark.parametrize(
    ("iterations", "damping"), [(0, 0.85), (1, 0.85), (2, 0.5), (9, 0.95)]
)
def test_ranks_match_brute_force_across_iteration_counts(links, iterations, damping):
    ranks_df = rank_pages(links, iterations, [Walk.damped(damping)]).select(
        "page", "page_rank"
    )
    assert_rows(
        ranks_df, brute_force.compute_page_ranks(LINKS, iterations, damping).items()
    )


def test_hub_adjacency_is_split_into_bounded_slices(spark, monkeypatch):
    monkeypatch.setattr("quadrille.operators.graph.SLICE_LINKS", 100)
    pages = [f"p{i}" for i in range(1000)]
    pairs = [
        link for page in pages for link in [("hub", page), ("hub", "p0"), (page, "hub")]
    ]
    links_df = spark.createDataFrame(pairs, SCHEMAS["link_pairs"])
    with LinkGraph.from_links(links_df) as graph:
        slices = graph.adjacency.select(
            "page", F.size("targets"), F.spark_partition_id()
        ).collect()
    assert max(size for _, size, _ in slices) <= 100
    assert len({partition_id for page, _, partition_id in slices if page == "hub"}) > 4
    assert_rows(
        rank_pages(links_df).select("page", "page_rank"),
        brute_force.compute_page_ranks(pairs, 3).items(),
    )


def test_tight_tolerance_converges_or_raises(links):
    converged_df = pagerank.rank_until_converged(links, tolerance=1e-5).select(
        "page", "page_rank"
    )
    assert dict(converged_df.collect()) == pytest.approx(
        brute_force.compute_page_ranks(LINKS, 200), rel=1e-5
    )
    with pytest.raises(ConvergenceError):
        pagerank.rank_until_converged(links, tolerance=1e-12, max_iterations=8)


def test_rejects_invalid_parameters(links):
    with pytest.raises(ValueError, match="damping"):
        Walk.damped(1.5)
    with pytest.raises(ValueError, match="iterations"):
        rank_pages(links, -1)


def test_initial_state_is_saved_without_caching_links(
    spark, tmp_path, links, monkeypatch
):
    java_context = spark.sparkContext._jsc
    original_commit = VersionedStore.commit
    cached_rdd_ids = []

    def commit_spy(*args, **kwargs):
        cached_rdd_ids.append(set(java_context.getPersistentRDDs()) - rdd_ids_before)
        return original_commit(*args, **kwargs)

    rdd_ids_before = set(java_context.getPersistentRDDs())
    monkeypatch.setattr(VersionedStore, "commit", commit_spy)
    state = rank_state.start_run(links, str(tmp_path))
    assert cached_rdd_ids == [set()]
    assert_rows(
        state.ranks, [("A", 4, 0.15), ("B", 2, 0.15), ("C", 2, 0.15), ("D", 1, 0.15)]
    )


def test_step_run_preserves_links(spark, tmp_path, links):
    old_state = rank_state.start_run(links, str(tmp_path / "old"))
    new_state = rank_state.step_run(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert_rows(new_state.links, old_state.links.collect())
    assert all(
        "/new/" in path
        for path in new_state.links.inputFiles() + new_state.ranks.inputFiles()
    )
    with pytest.raises(FileExistsError):
        rank_state.start_run(links, str(tmp_path / "old"))


@pytest.mark.parametrize("slice_links", [1, 1000], ids=["hubs", "no hubs"])
@pytest.mark.parametrize("max_buckets", [1, 1000], ids=["plain files", "buckets"])
def test_step_run_handles_null_empty_and_duplicate_names(
    spark, tmp_path, monkeypatch, configure, slice_links, max_buckets
):
    monkeypatch.setattr("quadrille.operators.graph.SLICE_LINKS", slice_links)
    configure({"spark.sql.sources.bucketing.maxBuckets": max_buckets})
    pairs = [("A", ""), ("A", ""), ("A", None), ("", ""), ("", ""), (None, "A")]
    rank_state.start_run(
        spark.createDataFrame(pairs, SCHEMAS["link_pairs"]), str(tmp_path / "old")
    )
    new_state = rank_state.step_run(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert_rows(
        new_state.ranks.select("page", "out_degree", "inbound"),
        [("A", 3, 0.15), ("", 2, 0.25), (None, 1, 0.05)],
    )


def test_resumes_from_state_without_bucket_metadata(spark, tmp_path, links):
    store = VersionedStore(spark, str(tmp_path))
    graph = LinkGraph.from_links(links)
    parts = {
        "links": store.write(graph.adjacency),
        "ranks": store.write(pagerank.init_ranks(graph)),
    }
    store.commit(None, parts, iteration=0)
    state, _ = rank_state.resume_run(spark, str(tmp_path), 3)
    assert_rows(state.ranks.select("page", "page_rank"), EXPECTED_RANKS.items())


def test_state_directory_is_self_contained(spark, tmp_path, links):
    tables_before = spark.catalog.listTables()
    state_dir = tmp_path / "it's 100% saved"
    saved_state = rank_state.start_run(links, os.path.relpath(state_dir))
    assert spark.catalog.listTables() == tables_before
    state, _ = rank_state.resume_run(
        spark, str(shutil.copytree(state_dir, tmp_path / "copy")), 3
    )
    assert_rows(state.links, saved_state.links.collect())
    assert_rows(state.ranks.select("page", "page_rank"), EXPECTED_RANKS.items())


def test_resumes_from_last_committed_state_after_interrupted_save(
    spark, tmp_path, links, monkeypatch
):
    def interrupt_commit(*_args, **_kwargs):
        raise InterruptedError

    state_dir = str(tmp_path)
    rank_state.start_run(links, state_dir)
    rank_state.resume_run(spark, state_dir, 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedStore, "commit", interrupt_commit)
        rank_state.resume_run(spark, state_dir, 3)

    state, resumed_after = rank_state.resume_run(spark, state_dir, 3)
    assert (resumed_after, state.iteration) == (2, 3)
    assert_rows(state.ranks.select("page", "page_rank"), EXPECTED_RANKS.items())

    paths_before = set(tmp_path.rglob("*"))
    assert rank_state.resume_run(spark, state_dir, 3)[1] == 3
    assert set(tmp_path.rglob("*")) == paths_before


def test_refresh_run_saves_updated_links(spark, tmp_path, links):
    rank_state.start_run(links, str(tmp_path), iterations=3)
    edited_at = datetime(2025, 1, 1)
    edits_df = spark.createDataFrame(
        [(1, edited_at, "D", True, None), (2, edited_at, " A", False, "[[New]]")],
        SCHEMAS["wiki_edits"],
    )
    changes_by_page = {
        row.page: row
        for row in rank_state.refresh_run(edits_df, str(tmp_path)).collect()
    }
    assert {page for page, row in changes_by_page.items() if row.new_rank is None} == {
        "D",
        "Red",
    }
    assert {page for page, row in changes_by_page.items() if row.old_rank is None} == {
        "New"
    }
    saved_state = rank_state.load_state(spark, str(tmp_path))
    assert_rows(
        saved_state.links.select("page", "out_degree"), [("A", 1), ("B", 2), ("C", 2)]
    )
