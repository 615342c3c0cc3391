"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate their lineage by writing a table and reading it back. Unlike cached blocks, such a
table survives executor loss, and its size is known, so the next join can decide whether to broadcast it.

All tables are written under one randomly named directory that this process creates. Nothing outside that
directory is ever deleted, and the directory itself is deleted when the application exits.
"""

import tempfile
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from copy import copy
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quadrille import files

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
METRICS_WAIT_SECONDS = 30

# Only the job that wrote a table reads it, so no _SUCCESS marker is needed.
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_process_dirs: dict[str, str] = {}
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        _register_exit_cleanup(spark, f"file:{tempfile.mkdtemp(prefix='quadrille-')}")
    )
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the enclosing ``scope`` or the application exits."""
    path = f"{_get_process_dir(spark)}/{uuid4().hex}"
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(_delete_path, spark, path)
    return path


@contextmanager
def scope() -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


class Staged:
    """A DataFrame materialized as a temporary Parquet table.

    ``frame`` reads the table. The row count (``rows``), uncompressed size and any aggregates passed as keywords
    are observed during the write, without an extra pass; the aggregates are stored in ``metrics``. ``small``
    indicates whether the table is small enough to broadcast.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        spark = df.sparkSession
        self._path = new_temp_path(spark)
        observation = Observation()
        size_exprs = F.expr("count(*) AS rows"), F.expr(
            f"nvl(sum({_row_size_sql(df.schema)}), 0) AS bytes"
        )
        metric_exprs = [
            *size_exprs,
            *(metric.alias(name) for name, metric in metrics.items()),
        ]
        df.observe(observation, *metric_exprs).write.option(
            _MARK_SUCCESS, False
        ).parquet(self._path)
        self.frame = spark.read.schema(df.schema).parquet(self._path)
        self.metrics: dict[str, Any] = (
            _get_observed_metrics(observation)
            or self.frame.agg(*metric_exprs).first().asDict()
        )
        self.rows: int = self.metrics.pop("rows")
        self.small: bool = (
            self.metrics.pop("bytes") <= BROADCAST_BYTES and self.rows <= BROADCAST_ROWS
        )

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.small else self.frame

    def derive(self, df: DataFrame) -> Self:
        """Wrap a filter, projection or aggregation of this table, reusing the table's size as an upper bound."""
        derived = copy(self)
        derived.frame = df
        return derived

    def select(self, *expressions: str) -> Self:
        """Project the given SQL expressions and wrap the result with ``derive``."""
        return self.derive(self.frame.selectExpr(*expressions))

    def replacing(self, previous: "Staged | None") -> Self:
        """Delete the previous iteration's table and return this one. ``previous`` must not be read afterwards."""
        if previous is not None:
            _delete_path(self.frame.sparkSession, previous._path)
        return self


def _get_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Wait for a completed write's metrics. Return None on timeout, since a busy listener bus can drop events."""
    future = observation._jo.future()
    deadline = time.monotonic() + METRICS_WAIT_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return dict(observation.get)
        time.sleep(0.002)
    return None


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Return SQL that estimates a row's in-memory size: 8 bytes per field plus any variable-length data."""
    variable_sizes = (
        _variable_size_sql(f"{prefix}`{field.name}`", field.dataType)
        for field in schema
    )
    return " + ".join([f"{8 * len(schema)}L", *filter(None, variable_sizes)])


def _variable_size_sql(value: str, kind: DataType) -> str | None:
    match kind:
        case StringType() | BinaryType() | MapType():
            return f"nvl(octet_length(string({value})), 0)"
        case StructType():
            return _row_size_sql(kind, f"{value}.")
        case ArrayType() if element_size := _variable_size_sql(
            "element", kind.elementType
        ):
            return f"nvl(aggregate({value}, 0L, (total, element) -> total + 8 + {element_size}), 0)"
        case ArrayType():
            return f"8L * nvl(array_size({value}), 0)"
    return None


def _get_process_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _process_dirs:
        _process_dirs[shared_dir] = _register_exit_cleanup(
            spark, f"{shared_dir}/quadrille-{uuid4().hex}"
        )
    return _process_dirs[shared_dir]


def _register_exit_cleanup(spark: SparkSession, own_path: str) -> str:
    """Create a directory owned by this process, mark it for deletion on exit, and return its fully qualified path."""
    fs, hadoop_path = files.resolve_path(spark, own_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def _delete_path(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, own_path)
    fs.delete(hadoop_path, True)
