"""A versioned directory of Parquet tables with atomic multi-table commits.

Data is written to new directories under ``data/`` and becomes visible only when a numbered manifest under
``versions/`` references it. An interrupted run leaves orphaned directories that readers never see. A new
version can reference directories from an earlier one, so unchanged data is not rewritten.

A store supports one writer at a time. It never overwrites or deletes anything; ``unused_folders`` lists
the deletion candidates for a retention job.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadrille import files


class TablePart(NamedTuple):
    """The data directory and schema of a table written to a store."""

    folder: str
    schema: dict[str, Any]


class BucketSpec(NamedTuple):
    """Hash partitioning of rows into ``number`` buckets by their ``key`` columns."""

    number: int
    key: list[str]


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a store: an ordered mapping of names to tables, plus the commit metadata."""

    number: int
    parts: dict[str, TablePart]
    notes: dict[str, Any]


class VersionedStore:
    """A store of versioned table snapshots under a single root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or ``None`` if there is none."""
        count = self._version_count()
        if not count:
            return None
        manifest = json.loads(files.read_text(self.spark, self._entry(count - 1)))
        parts = {name: TablePart(*part) for name, part in manifest["parts"].items()}
        return Snapshot(manifest["number"], parts, manifest["notes"])

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, raising ``FileNotFoundError`` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"no complete state under {self.path}")
        return snapshot

    def write(self, df: DataFrame) -> TablePart:
        """Write a table, which is not visible to readers until a commit references it."""
        part = TablePart(uuid4().hex, df.schema.jsonValue())
        df.write.parquet(self._data(part.folder))
        return part

    def read(self, part: TablePart) -> DataFrame:
        """Read a table with its stored schema."""
        reader = self.spark.read.schema(StructType.fromJson(part.schema))
        return reader.parquet(self._data(part.folder))

    def write_buckets(self, df: DataFrame, bucket_spec: BucketSpec) -> TablePart:
        """Write a table like ``write``, but bucketed. Input with matching partitioning produces one file per bucket."""
        part = TablePart(uuid4().hex, df.schema.jsonValue())
        with _temp_external_table(self.spark) as name:
            df.write.bucketBy(*bucket_spec).saveAsTable(
                name, format="parquet", path=self._location(part)
            )
        return part

    def read_buckets(self, part: TablePart, bucket_spec: BucketSpec) -> DataFrame:
        """Read a table written by ``write_buckets``. Joins and aggregations on the bucket key need no shuffle."""
        with _temp_external_table(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({StructType.fromJson(part.schema).toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(bucket_spec.key)}) INTO {bucket_spec.number} BUCKETS LOCATION :location",
                args={"location": self._location(part)},
            )
            return self.spark.table(name)

    def size_in_bytes(self, part: TablePart) -> int:
        """Return the storage size of a table in bytes."""
        return files.size_in_bytes(self.spark, self._data(part.folder))

    def commit(
        self, previous: Snapshot | None, parts: dict[str, TablePart], **metadata: Any
    ) -> Snapshot:
        """Commit the version after ``previous``, failing if that version already exists."""
        snapshot = Snapshot(previous.number + 1 if previous else 0, parts, metadata)
        files.write_text_atomically(
            self.spark, self._entry(snapshot.number), json.dumps(vars(snapshot))
        )
        return snapshot

    def unused_folders(self) -> list[str]:
        """List data directories the latest snapshot does not reference: superseded, partially written or in progress."""
        snapshot = self.latest()
        referenced = (
            {part.folder for part in snapshot.parts.values()} if snapshot else set()
        )
        names = files.list_visible_names(self.spark, f"{self.path}/data")
        return [self._data(name) for name in names if name not in referenced]

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _location(self, part: TablePart) -> str:
        """Return a table's fully qualified path, since the catalog resolves relative paths against its warehouse."""
        fs, hadoop_path = files.resolve_path(self.spark, self._data(part.folder))
        return fs.makeQualified(hadoop_path).toString()

    def _entry(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _version_count(self) -> int:
        """Count versions by exponential search. They are contiguous, so even a long history takes few lookups."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._entry(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Spark supports bucketing only through its catalog.

    The table must be created with an explicit location, so that dropping it leaves the data files in place.
    """
    name = f"spark_catalog.default.quadrille_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
