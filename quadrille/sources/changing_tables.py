"""Stored tables whose merge cost scales with the batch size rather than the table size.

Each batch is written as a separate layer and merged with the earlier layers on read. When there are
too many layers, the newer ones are compacted into one. A large layer is included only once the later
layers reach its size, so each row is rewritten O(log n) times. Every change is a single
``VersionedStore`` commit, so an interrupted merge leaves the previous version readable.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.operators.selection import get_latest_per_key
from quadrille.store import TablePart, VersionedStore

MAX_LAYERS = 12


def count_layers_to_keep(store: VersionedStore, layers: Sequence[TablePart]) -> int:
    """Return the number of leading layers to leave unchanged. Any remaining layers should be compacted."""
    if len(layers) <= MAX_LAYERS:
        return len(layers)
    sizes = [store.size_in_bytes(layer) for layer in layers]
    candidate_indices = (
        i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
    )
    return next(candidate_indices, len(sizes) - 2)


class LayeredTable(ABC):
    """A merge-on-read table made of a base layer and subsequent delta layers."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = VersionedStore(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.store.latest() is not None

    def create(self, df: DataFrame) -> None:
        """Create the table, writing ``df`` unchanged as its base layer."""
        if self.exists():
            raise FileExistsError(f"{self.store.path} already holds a table")
        self.store.commit(None, {"layer_0": self.store.write(df)})

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch into the table. A streaming ``batch_id`` is committed atomically with the rows."""
        previous = self.store.latest()
        layers = dict(previous.parts) if previous else {}
        metadata = dict(previous.notes) if previous else {}
        if batch_id is not None:
            metadata["batch_id"] = batch_id
        layers[f"layer_{len(layers)}"] = self.store.write(self._condense(batch_df))
        self.store.commit(previous, layers, **metadata)
        if (
            num_to_keep := count_layers_to_keep(self.store, list(layers.values()))
        ) < len(layers):
            self.compact(num_to_keep)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        base_df, *delta_dfs = (
            self.store.read(part) for part in self.store.current().parts.values()
        )
        return (
            self._combine(base_df, reduce(DataFrame.unionByName, delta_dfs))
            if delta_dfs
            else base_df
        )

    def compact(self, num_to_keep: int = 0) -> None:
        """Compact all layers after the first ``num_to_keep`` into one. After a full compaction, reads are plain scans."""
        previous = self.store.current()
        layers = list(previous.parts.items())
        delta_dfs = (self.store.read(part) for _, part in layers[num_to_keep:])
        compacted_df = (
            self._condense(reduce(DataFrame.unionByName, delta_dfs))
            if num_to_keep
            else self.read()
        )
        parts = {
            **dict(layers[:num_to_keep]),
            f"layer_{num_to_keep}": self.store.write(compacted_df),
        }
        self.store.commit(previous, parts, **previous.notes)

    @abstractmethod
    def _condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to the rows that need to be stored."""

    @abstractmethod
    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Apply the rows of all delta layers to the base layer."""


class AppendOnlyTable(LayeredTable):
    """A table whose rows are appended and never updated or deleted."""

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return base_df.unionByName(delta_df)


class SummingTable(LayeredTable):
    """A table with one row per key, whose non-key columns are summed across all batches."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in batch_df.columns if name not in self.key
        )
        return batch_df.groupBy(self.key).agg(*sums)

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return self._condense(base_df.unionByName(delta_df))


class UpsertTable(LayeredTable):
    """A table that keeps the highest ``version`` of each key, even with out-of-order or duplicate changes.

    A null version is older than any other. Deletes are flagged tombstone rows that readers filter out;
    they are retained so that an older, late-arriving change cannot restore a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version_columns: Sequence[str],
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.version = list(version_columns)

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_per_key(batch_df, self.key, self.version)

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        old_df = base_df.alias("old")
        new_df = self._condense(delta_df).alias("new")
        old_version, new_version = (
            F.struct(*(f"{side}.{name}" for name in self.version))
            for side in ("old", "new")
        )
        key_conditions = [F.expr(f"old.{name} = new.{name}") for name in self.key]
        versioned_df = old_df.filter(F.isnotnull(self.version[0]))
        unchanged_df = old_df.join(
            delta_df.alias("new"), [*key_conditions, new_version > old_version], "anti"
        )
        upserts_df = new_df.join(
            versioned_df, [*key_conditions, new_version <= old_version], "anti"
        )
        return unchanged_df.unionByName(upserts_df)
