"""Tests for streaming jobs with out-of-order input and failures injected around commits."""

import pytest
from pyspark.errors import StreamingQueryException

from quadrille.jobs.category_forecast import train_model
from quadrille.operators.naive_bayes import NaiveBayes
from quadrille.operators.posts import Posts
from quadrille.operators.selection import split_by_range
from quadrille.sources.tables import load_table
from quadrille.store import VersionedStore
from quadrille.streaming import results_sql
from quadrille.streaming.forecasting import ClassCounts, RequestAnswers
from quadrille.streaming.hotspots import StreamingKMeans, WindowCounts
from quadrille.streaming.regression import StreamingRegression
from quadrille.streaming.wiki import InlinkCounts, LatestPages
from tests.support import assert_matches_sql, assert_rows, numeric_files


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Return a streaming job runner that fails batch 1 twice: just before its commit, then just after it."""
    original_commit = VersionedStore.commit
    pending_failures = ["after", "before"]

    def commit_with_injected_failure(store, previous, parts, **notes):
        if notes.get("batch_id") != 1 or not pending_failures:
            return original_commit(store, previous, parts, **notes)
        if pending_failures.pop() == "after":
            original_commit(store, previous, parts, **notes)
        raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(VersionedStore, "commit", commit_with_injected_failure)

    def run_job(job_factory, batches, *args):
        input_dir = str(tmp_path / "inbox")
        job = job_factory(spark, str(tmp_path / "state"))
        for batch_id, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(input_dir)
            stream = spark.readStream.schema(batch_df.schema).parquet(input_dir)
            while batch_id == 1 and pending_failures:
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    job.start(stream, *args).awaitTermination()
            job.start(stream, *args).awaitTermination()
        return job.read()

    return run_job


@pytest.fixture
def newest_first(spark, awkward_dir):
    def make_batches(table_name):
        df = load_table(spark, awkward_dir, table_name)
        return [*split_by_range(df, df.columns[0], 3)[::-1], df.limit(0)]

    return make_batches


def test_inlink_counts(follow, newest_first, awkward_dir):
    assert_matches_sql(
        follow(InlinkCounts, newest_first("wiki_lines")),
        awkward_dir,
        results_sql.INLINK_COUNTS,
    )


def test_latest_pages(follow, newest_first, awkward_dir):
    edits = newest_first("wiki_edits")
    assert_matches_sql(
        follow(LatestPages, [*edits, edits[1]]), awkward_dir, results_sql.LATEST_PAGES
    )


def test_class_counts_load_as_naive_bayes_model(
    spark, tmp_path, follow, newest_first, awkward_dir
):
    counts = follow(ClassCounts, newest_first("incidents"))
    assert_matches_sql(counts, awkward_dir, results_sql.CLASS_COUNTS)
    assert_rows(
        NaiveBayes.load(spark, str(tmp_path / "state")).counts, counts.collect()
    )


def test_request_answers(spark, follow, newest_first, awkward_dir):
    model = train_model(load_table(spark, awkward_dir, "incidents"))
    requests = newest_first("forecast_requests")
    predictions = follow(RequestAnswers, [*requests, requests[1]], model, "as_written")
    assert_matches_sql(predictions, awkward_dir, results_sql.REQUEST_ANSWERS)


def test_window_counts(spark, follow, newest_first, awkward_dir, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    posts = Posts.from_table(load_table(spark, awkward_dir, "patrol_posts"))
    assert_matches_sql(
        follow(WindowCounts, newest_first("incidents"), posts),
        awkward_dir,
        results_sql.WINDOW_COUNTS,
    )


def test_streaming_regression_matches_batch_fit(spark, follow, awkward_dir):
    lines = load_table(spark, awkward_dir, "yx_lines")
    fits = follow(
        StreamingRegression,
        [lines.filter(f"pmod(line_id, 4) = {batch_id}") for batch_id in range(5)],
    )
    files = numeric_files(awkward_dir).items()
    assert_rows(
        fits,
        [
            (name, *term, len(file.y))
            for name, file in files
            for term in enumerate(file.coefficients)
        ],
    )


def test_late_arriving_first_line_changes_expected_column_count(spark, follow):
    lines = [[(2, "f", "1,0"), (3, "f", "3,1")], [(1, "f", "4")], [(4, "f", "6")]]
    batches = [
        spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
        for rows in lines
    ]
    assert_rows(follow(StreamingRegression, batches), [("f", 0, 5.0, 2)])


def test_streaming_kmeans_updates_centres_with_decay(spark, follow):
    batch_rows = [[("2", "0")] * 4 + [("99", "99")], [("8", "3")] * 2, [("n/a", "1")]]
    batches = [spark.createDataFrame(rows, "x string, y string") for rows in batch_rows]
    centres = follow(
        StreamingKMeans,
        batches,
        Posts([5, 6, 7], [(0.0, 0.0), (90.0, 90.0), (-50.0, 0.0)]),
        0.5,
    )
    assert_rows(
        centres,
        [(5, 5.0, 1.5, 4.0, 6), (6, 99.0, 99.0, 0.5, 1), (7, -50.0, 0.0, 0.0, 0)],
    )


def test_stream_fails_when_table_is_ahead_of_checkpoint(
    spark, tmp_path, follow, newest_first
):
    VersionedStore(spark, str(tmp_path / "state")).commit(None, {}, batch_id=5)
    with pytest.raises(StreamingQueryException, match="holds batch 5"):
        follow(LatestPages, newest_first("wiki_edits"))
