"""Tests for staged tables, versioned stores and incrementally updated tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.jobs.incident_table import IncidentTable, ModelCounts
from quadrille.jobs.link_table import LinkTable
from quadrille.operators.naive_bayes import NaiveBayes
from quadrille.operators.selection import split_by_range
from quadrille.plans import forecasting_sql, incidents_sql, link_graph_sql
from quadrille.plans.inputs import load_wiki_pages
from quadrille.scratch import Staged
from quadrille.sources.changing_tables import UpsertTable, SummingTable
from quadrille.sources.tables import load_table
from quadrille.store import VersionedStore
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_scratch_tables,
    fetch_sql_rows,
)


def test_staged_tables_are_removed_from_checkpoint_dir_on_scope_exit(spark):
    outer_staged = Staged(spark.range(2))
    tables_before = list_scratch_tables(spark)
    with scratch.scope():
        staged = Staged(spark.range(5), top=F.max("id"))
        assert (staged.rows, staged.metrics, staged.small) == (5, {"top": 4}, True)
        assert len(list_scratch_tables(spark) - tables_before) == 1
    assert list_scratch_tables(spark) == tables_before
    assert outer_staged.frame.count() == 2


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 800)",
        "array_repeat(1D, 100)",
        "array(struct(array(repeat('x', 800)), string(NULL)))",
    ],
)
def test_broadcast_threshold_uses_uncompressed_size(spark, monkeypatch, value):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 100_000)
    assert Staged(spark.range(100).selectExpr(f"{value} AS value")).small
    assert not Staged(spark.range(150).selectExpr(f"{value} AS value")).small


def test_metrics_are_recomputed_from_table_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(scratch, "METRICS_WAIT_SECONDS", 0)
    staged = Staged(spark.range(5), top=F.max("id"))
    assert (staged.rows, staged.metrics, staged.small) == (5, {"top": 4}, True)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_creates_temp_dir_deleted_on_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = scratch.get_shared_dir(
        SimpleNamespace(conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc)
    )
    fs, hadoop_path = scratch.files.resolve_path(spark, shared_dir)
    assert [f"file:{path}" for path in tmp_path.iterdir()] == [shared_dir]
    assert fs.cancelDeleteOnExit(hadoop_path)


def test_store_exposes_only_committed_data_and_rejects_conflicting_commits(
    spark, tmp_path
):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    first_version = store.commit(None, {"ids": store.write(spark.range(3))}, note="é")
    uncommitted_part = store.write(spark.range(9))
    assert store.current() == first_version
    assert [Path(folder).name for folder in store.unused_folders()] == [
        uncommitted_part.folder
    ]
    store.commit(first_version, first_version.parts)
    with pytest.raises(FileExistsError):
        store.commit(first_version, {"ids": uncommitted_part})
    assert store.read(store.current().parts["ids"]).count() == 3


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = SummingTable(spark, str(tmp_path), ["id"])
    df = spark.range(4).selectExpr("id", "1L AS n")
    table.create(df)
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.merge(df.selectExpr("id", "if(id = 3, raise_error('stopped'), n) AS n"))
    assert_rows(table.read(), df.collect())
    table.merge(df)
    assert_rows(table.read(), [(i, 2) for i in range(4)])
    with pytest.raises(FileExistsError):
        table.create(df)


def test_upsert_ignores_stale_updates_after_compaction(spark, tmp_path):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key int, version int, value string")

    table = UpsertTable(spark, str(tmp_path), ["key"], ["version"])
    table.create(
        create_df((1, None, "a"), (1, None, "b"), (2, None, "c"), (2, None, "d"))
    )
    table.merge(create_df((1, 5, "new"), (1, 4, "old")), batch_id=7)
    table.compact()
    table.merge(create_df((1, 3, "late"), (1, 5, "new"), (3, -1, "added")))
    assert_rows(
        table.read(), [(1, 5, "new"), (2, None, "c"), (2, None, "d"), (3, -1, "added")]
    )
    assert table.store.current().notes == {"batch_id": 7}


@pytest.fixture(params=[12, 2], ids=["layered", "compacting"])
def out_of_order(request, monkeypatch):
    """Return a function that splits a change feed into out-of-order batches: newest first, with the oldest replayed."""
    monkeypatch.setattr("quadrille.sources.changing_tables.MAX_LAYERS", request.param)

    def make_batches(changes_df):
        first, second, third = split_by_range(changes_df, changes_df.columns[0], 3)
        return [third, first, second, first]

    return make_batches


def test_incident_table_and_model_counts_handle_out_of_order_and_duplicate_batches(
    spark, tmp_path, awkward_dir, out_of_order
):
    incidents = load_table(spark, awkward_dir, "incidents")
    table = IncidentTable(spark, str(tmp_path / "table"))
    model = ModelCounts(spark, str(tmp_path / "model"))
    table.create(incidents)
    model.create(incidents)
    for updates in out_of_order(load_table(spark, awkward_dir, "incident_updates")):
        table.merge(updates)
        model.merge(updates, incidents)
    assert_matches_sql(
        table.reports(), awkward_dir, incidents_sql.INCIDENTS_AFTER_UPDATES
    )
    table.compact()
    assert_matches_sql(
        table.reports(), awkward_dir, incidents_sql.INCIDENTS_AFTER_UPDATES
    )
    expected_counts = fetch_sql_rows(
        awkward_dir,
        forecasting_sql.model_counts_sql(f"({incidents_sql.INCIDENTS_AFTER_UPDATES})"),
    )
    assert_rows(NaiveBayes.load(spark, str(tmp_path / "model")).counts, expected_counts)


def test_model_counts_merge_does_not_rewrite_earlier_updates(
    spark, tmp_path, awkward_dir
):
    incidents = load_table(spark, awkward_dir, "incidents")
    model = ModelCounts(spark, str(tmp_path))
    model.create(incidents)
    versions = []
    for updates in split_by_range(
        load_table(spark, awkward_dir, "incident_updates"), "update_id", 2
    ):
        model.merge(updates, incidents)
        versions.append(VersionedStore(spark, str(tmp_path)).current().parts)
    assert list(versions[1]) == ["counts", "applied_0", "applied_1"]
    assert versions[1]["applied_0"] == versions[0]["applied_0"]


def test_link_table_handles_out_of_order_and_duplicate_batches(
    spark, tmp_path, awkward_dir, out_of_order
):
    table = LinkTable(spark, str(tmp_path))
    table.create(load_wiki_pages(spark, awkward_dir))
    for edits in out_of_order(load_table(spark, awkward_dir, "wiki_edits")):
        table.merge(edits)
    assert_matches_sql(table.link_counts(), awkward_dir, link_graph_sql.EDITED_LINKS)
    table.compact()
    assert_matches_sql(table.link_counts(), awkward_dir, link_graph_sql.EDITED_LINKS)


def test_store_returns_latest_version_after_each_commit(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    version = None
    for _ in range(20):
        version = store.commit(version, {})
        assert store.latest() == version


def test_small_batches_are_compacted_without_rewriting_large_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quadrille.sources.changing_tables.MAX_LAYERS", 3)
    table = SummingTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(50_000).selectExpr("id", "1L AS n"))
    base_layer = table.store.current().parts["layer_0"]
    for _ in range(5):
        table.merge(spark.range(2).selectExpr("id", "1L AS n"))
    layers = table.store.current().parts
    assert (layers["layer_0"], len(layers)) == (base_layer, 2)
    assert_rows(table.read().filter("id < 3"), [(0, 6), (1, 6), (2, 1)])
