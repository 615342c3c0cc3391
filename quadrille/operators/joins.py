"""Skew-aware joins that choose a strategy based on measured table size."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from quadrille.operators.sketches import find_heavy_hitters
from quadrille.scratch import Staged
from quadrille.session import get_shuffle_partitions

OPTIONS_PER_BLOCK = 10_000

# Spark's frequent-items sketch cannot resolve frequencies below this.
_MIN_HOT_KEY_FRACTION = 2.5e-5
_KEYS_PER_PARTITION = 4

JoinType = Literal["inner", "left", "semi", "anti"]


def get_hot_key_threshold(spark: SparkSession) -> float:
    """Return the fraction of rows at which a key counts as hot: half of an average shuffle partition."""
    return max(0.5 / get_shuffle_partitions(spark), _MIN_HOT_KEY_FRACTION)


def join_lookup(
    df: DataFrame, lookup: Staged, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with at most one row per join key.

    A small lookup table is broadcast. For a large one, a sketch detects the hot keys. Their lookup rows are
    broadcast if small enough, which avoids shuffling the matching rows of ``df``; otherwise they use a salted join.
    All other rows are shuffled by key. The sketch only affects the join strategy, never the result.

    Adaptive query execution alone is not enough: it detects skew by compressed size, and repeated keys compress well.
    """
    on = list(on)
    if lookup.small:
        return df.join(lookup.join_side(), on, how)
    if df.select(on).dtypes != lookup.frame.select(on).dtypes:
        raise TypeError(f"both sides must have the same types in {on}")
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    hot_hashes = [
        f"{row.value}L"
        for row in find_heavy_hitters(
            df, F.expr(key_hash), get_hot_key_threshold(df.sparkSession)
        ).collect()
    ]
    if not hot_hashes:
        return df.join(lookup.frame, on, how)
    is_hot = F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})")
    hot_joined = _join_hot_keys(df.filter(is_hot), lookup.frame.filter(is_hot), on, how)
    return hot_joined.unionByName(df.filter(~is_hot).join(lookup.frame, on, how))


def join_candidates(
    df: DataFrame, candidates: Staged, on: Sequence[str] = ()
) -> DataFrame:
    """Pair each row with every candidate it must be scored against, such as each class of a model.

    This is a Cartesian product, so deduplicate the input first. ``on`` restricts each row to the candidates in its
    group. Candidates are broadcast if their measured size is small. Otherwise both sides are hashed into blocks,
    with enough block pairs to use every shuffle partition.
    """
    if candidates.small:
        left = df.withColumn("_block", F.expr("explode(array(0))"))
        right = candidates.frame.withColumn("_block", F.expr("explode(array(0))"))
        return left.join(F.broadcast(right), [*on, "_block"]).drop("_block")
    min_block_pairs = _KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    n_blocks = max(1, math.ceil(candidates.frame.count() / OPTIONS_PER_BLOCK))
    n_salts = math.ceil(min_block_pairs / n_blocks)
    left = df.withColumn("_lane", F.expr(f"pmod(hash(*), {n_salts})")).withColumn(
        "_block", _explode_range(n_blocks)
    )
    right = candidates.frame.withColumn("_block", F.expr(f"pmod(hash(*), {n_blocks})"))
    right = right.withColumn("_lane", _explode_range(n_salts)).hint("shuffle_hash")
    repartitioned = left.repartition(
        get_shuffle_partitions(df.sparkSession), *on, "_lane", "_block"
    )
    return repartitioned.join(right, [*on, "_lane", "_block"]).drop("_lane", "_block")


def _join_hot_keys(
    df: DataFrame, lookup: DataFrame, on: list[str], how: JoinType
) -> DataFrame:
    """Join hot-key rows with a broadcast join, falling back to a salted join if the lookup is too large.

    There are few hot keys, so a lookup with only numeric or boolean columns is broadcast without a size check.
    """
    if all(
        isinstance(field.dataType, NumericType | BooleanType) for field in lookup.schema
    ):
        return df.join(F.broadcast(lookup), on, how)
    if (staged_lookup := Staged(lookup)).small:
        return df.join(staged_lookup.join_side(), on, how)
    n_salts = get_shuffle_partitions(df.sparkSession)
    # Salt by partition id, because a retried task may emit its rows in a different order.
    salted = df.withColumn("_lane", F.spark_partition_id() % n_salts)
    return salted.join(
        staged_lookup.frame.withColumn("_lane", _explode_range(n_salts)),
        [*on, "_lane"],
        how,
    ).drop("_lane")


def _explode_range(stop: int) -> Column:
    return F.expr(f"explode(sequence(0, {stop - 1}))")
