"""SparkSession builder with the settings the jobs are tuned for, and helpers to read and override session config."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches reuse the same generated code, so keep it cached to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quadrille", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def at_most_partitions(spark: SparkSession, limit: int) -> Iterator[None]:
    """Cap the session's shuffle partition count at ``limit`` for the duration of the block."""
    original_partitions = get_shuffle_partitions(spark)
    with ExitStack() as cleanup:
        if original_partitions > limit:
            cleanup.callback(
                spark.conf.set, _SHUFFLE_PARTITIONS_KEY, original_partitions
            )
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, limit)
        yield


def limit_batch_bytes(spark: SparkSession, limit: int) -> None:
    """Cap the session's Arrow batch size setting at ``limit`` bytes. Rows are never split across batches."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > limit:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, limit)


@contextmanager
def restoring_batch_bytes(spark: SparkSession) -> Iterator[None]:
    """Restore the Arrow batch size setting on exit, undoing any ``limit_batch_bytes`` calls in the block."""
    original_limit = spark.conf.get(_MAX_BATCH_BYTES_KEY, None)
    try:
        yield
    finally:
        if original_limit is None:
            spark.conf.unset(_MAX_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_MAX_BATCH_BYTES_KEY, original_limit)
