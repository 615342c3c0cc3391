"""Fixtures for the shared Spark session and the four datasets used to test reports."""

from contextlib import ExitStack, contextmanager, nullcontext

import pytest

from quadrille.session import build_session
from tests.awkward_tables import EDGE_CASE_TABLES, POSTS
from tests.support import get_sample_data_dir, write_tables

# The tests run thousands of tiny jobs, so these settings trade peak throughput for fast startup.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.artifact.isolation.enabled": "false",
}

LOW_THRESHOLD_OVERRIDES = {
    "quadrille.scratch.BROADCAST_ROWS": 2,
    "quadrille.operators.joins.OPTIONS_PER_BLOCK": 3,
    "quadrille.operators.graph.SLICE_LINKS": 3,
    "quadrille.operators.connectivity.LINKS_IN_MEMORY": 5,
    "quadrille.operators.least_squares.TASKS_PER_LANE": 1,
    "quadrille.operators.least_squares.UNROLLED_TERMS": 1,
    "quadrille.functions.geometry.CENTRES_AS_COLUMNS": 2,
    "quadrille.operators.posts.CENTRES_AS_COLUMNS": 2,
    "quadrille.sources.changing_tables.MAX_LAYERS": 1,
}
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Europe/Berlin",
}


@contextmanager
def changed_settings(spark, settings):
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


@contextmanager
def tiny_limits(spark):
    with pytest.MonkeyPatch.context() as patch, changed_settings(
        spark, LOW_THRESHOLD_CONF
    ):
        for name, value in LOW_THRESHOLD_OVERRIDES.items():
            patch.setattr(name, value)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
    }
    session = build_session("quadrille tests", {**settings, **FAST_STARTUP_CONF})
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_huge(spark):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    with tiny_limits(spark):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), patrol_posts=POSTS)


@pytest.fixture(scope="module", params=["sample", "awkward", "huge", "empty"])
def data_dir(request, spark, awkward_dir, empty_dir):
    """Yield each dataset directory: sample, edge-case, edge-case with lowered size thresholds, and empty."""
    data_dirs = {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": awkward_dir,
        "huge": awkward_dir,
        "empty": empty_dir,
    }
    with tiny_limits(spark) if request.param == "huge" else nullcontext():
        yield data_dirs[request.param]
