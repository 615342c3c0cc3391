"""Partition documents into size-balanced shards clustered by metadata, using a k-d tree (Bentley, 1975).

A node represents a range of shard ids: its first ``shard`` and the number of ``leaves`` below it. Only the DataFrame
API is used, and the tree is fitted on metadata alone, so text is shuffled only when the shards are written.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from quadrille.frames import with_columns_evaluated_once
from quadrille.operators.joins import join_lookup
from quadrille.operators.running_totals import SortedRuns
from quadrille.scratch import Staged

RECORD_OVERHEAD_BYTES = 8

_NODE_KEYS = ["shard", "leaves"]
_TIE_BREAKERS = ["text_crc32", "doc_id"]
_LEFT_BYTES = "double(total) * (leaves DIV 2) / leaves"


class ShardTree(NamedTuple):
    """A fitted k-d tree. Each entry in ``levels`` holds the split ``axis`` and split point (``cut``) per inner node."""

    dimensions: Sequence[Column | str]
    shards: int
    levels: list[Staged]
    points: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: Sequence[Column | str],
        target_bytes: int = 1 << 30,
        shards: int | None = None,
    ) -> Self:
        """Fit a tree with leaves of up to roughly ``target_bytes``, or with exactly ``shards`` leaves if given.

        A document's size is its text's UTF-8 length (0 if null) plus ``RECORD_OVERHEAD_BYTES``. A node splits
        at the exact size-weighted median of its widest dimension, shifted proportionally if it has an odd number
        of leaves. Width is the range for numeric and temporal types and the distinct count otherwise, normalised
        by the width over the whole corpus. Nulls sort first.

        Ties are broken by text checksum, then by ``doc_id``. As a result, skewed values can be split, documents
        with identical text and metadata are separated only if a split point falls among them, and duplicate rows
        stay together. Each split is off by at most half a document. A shard can be empty if the documents are too
        few or too large.
        """
        if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
            raise ValueError(
                "a tree needs a dimension, a positive target size and at least one shard"
            )
        metadata_df = docs.select(
            *_point_columns(dimensions), F.monotonically_increasing_id().alias("serial")
        )
        corpus = Staged(metadata_df, total=F.sum("size"))
        shards = shards or max(
            1, math.ceil((corpus.metrics["total"] or 0) / target_bytes)
        )
        axes = range(len(dimensions))
        widths = [_dimension_range(corpus.frame, f"dimension_{axis}") for axis in axes]
        relative_widths = [
            width / (corpus_width or 1)
            for width, corpus_width in zip(
                widths, corpus.frame.agg(*widths).first(), strict=True
            )
        ]
        widest_axis = (
            F.array_position(
                F.array(*relative_widths), F.array_max(F.array(*relative_widths))
            )
            - 1
        ).alias("axis")

        points_df = _assign_to_root(corpus.frame, shards)
        levels = []
        runs = None
        for _ in range(math.ceil(math.log2(shards))):
            with_axis_df = join_lookup(
                points_df,
                Staged(points_df.groupBy("shard").agg(widest_axis)),
                ["shard"],
            )
            runs = SortedRuns(
                with_axis_df,
                _NODE_KEYS,
                [*_position_columns(axes), "serial"],
                F.col("size"),
            ).replacing(runs)
            levels.append(Staged(_weighted_medians(runs, axes)))
            points_df = _assign_to_children(
                runs.rows.drop("axis", "run"), levels[-1], axes
            )
        return cls(dimensions, shards, levels, points_df)

    def assignments(self) -> DataFrame:
        """Return ``doc_id, size, text_crc32, shard, slot`` per fitted row. Slots are 0-based, in ``doc_id`` order."""
        runs = SortedRuns(
            self.points, ["shard"], ["doc_id", "text_crc32", "serial"], F.lit(1)
        )
        return runs.with_totals().selectExpr(
            "doc_id", "size", "text_crc32", "shard", "before AS slot"
        )

    def route(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``shard`` column. Works for both fitted and new documents."""
        metadata_df = docs.select(
            *_point_columns(self.dimensions), F.struct("*").alias("row")
        )
        points_df = _assign_to_root(metadata_df, self.shards)
        for splits in self.levels:
            points_df = _assign_to_children(
                points_df, splits, range(len(self.dimensions))
            )
        return points_df.select(
            F.col("row").withField("shard", F.col("shard")).alias("row")
        ).select("row.*")

    def write(self, docs: DataFrame, path: str) -> None:
        """Write one Parquet file per shard to ``<path>/shard=<n>``, sorted by ``doc_id``. ``path`` must not exist."""
        routed_df = self.route(docs).repartitionById(self.shards, "shard")
        routed_df.sortWithinPartitions("shard", "doc_id").write.partitionBy(
            "shard"
        ).parquet(path)


def _point_columns(dimensions: Sequence[Column | str]) -> list[Column]:
    columns = [
        F.col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    return [
        F.col("doc_id"),
        F.expr(f"octet_length(nvl(text, '')) + {RECORD_OVERHEAD_BYTES}L AS size"),
        F.expr("crc32(nvl(text, '')) AS text_crc32"),
        *(column.alias(f"dimension_{axis}") for axis, column in enumerate(columns)),
    ]


def _assign_to_root(points_df: DataFrame, shards: int) -> DataFrame:
    return with_columns_evaluated_once(points_df, shard=F.lit(0), leaves=F.lit(shards))


def _dimension_range(points_df: DataFrame, column_name: str) -> Column:
    match points_df.schema[column_name].dataType:
        case NumericType():
            value = F.col(column_name).cast("double")
        case DateType() | TimestampType() | TimestampNTZType():
            value = F.col(column_name).cast("timestamp").cast("double")
        case _:
            return F.approx_count_distinct(F.xxhash64(column_name)) - 1
    finite = F.when(F.abs(value) < math.inf, value / 2)
    return F.nvl(F.max(finite) - F.min(finite), F.lit(0))


def _position_columns(axes: range) -> list[Column]:
    """Return the sort columns for a node's split axis. Types differ by dimension, so the others are kept as nulls."""
    return [
        *(F.expr(f"if(axis = {axis}, dimension_{axis}, NULL)") for axis in axes),
        *map(F.col, _TIE_BREAKERS),
    ]


def _position_key(axes: range) -> Column:
    return F.struct(
        *(
            column.alias(f"part_{index}")
            for index, column in enumerate(_position_columns(axes))
        )
    )


def _weighted_medians(runs: SortedRuns, axes: range) -> DataFrame:
    """Return the size-weighted median point of each inner node. Only the run containing the median is sorted."""
    median_runs_df = runs.with_totals(
        F.expr(f"leaves > 1 AND run_start <= {_LEFT_BYTES} AND {_LEFT_BYTES} < run_end")
    )
    medians_df = median_runs_df.filter(
        f"before <= {_LEFT_BYTES} AND {_LEFT_BYTES} < before + size"
    )
    goes_left = F.expr(f"before + size / 2 < {_LEFT_BYTES} AS cut_goes_left")
    return medians_df.select(
        "shard", "axis", _position_key(axes).alias("cut"), goes_left
    )


def _assign_to_children(points_df: DataFrame, splits: Staged, axes: range) -> DataFrame:
    """Assign each point to a child of its node. Points already at a leaf match no split and are unchanged."""
    position = _position_key(axes)
    n_left_leaves = F.expr("int(leaves DIV 2)")
    goes_left = (position < F.col("cut")) | (
        (position == F.col("cut")) & F.col("cut_goes_left")
    )
    child_columns = {
        "shard": F.when(goes_left, F.col("shard")).otherwise(
            F.col("shard") + n_left_leaves
        ),
        "leaves": F.when(goes_left, n_left_leaves).otherwise(
            F.col("leaves") - n_left_leaves
        ),
    }
    return (
        join_lookup(points_df, splits, ["shard"], "left")
        .withColumns(child_columns)
        .drop("axis", "cut", "cut_goes_left")
    )
