"""Tests for sampling, range splitting and sketch-based estimates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadrille.operators import sketches
from quadrille.operators.selection import sample_rows, sample_fraction, split_by_range
from tests.support import assert_rows


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS part")
    sample = sample_rows(df, "id", 10, 1, ["part"]).collect()
    assert_rows(
        sample_rows(df.orderBy("part").repartition(7), "id", 10, 1, ["part"]), sample
    )
    assert set(sample_rows(df, "id", 10, 2, ["part"]).collect()) != set(sample)
    assert [row.draw for row in sample_rows(df, "id", 4, 1).collect()] == [1, 2, 3, 4]


def test_sampling_is_uniform(spark):
    df = spark.range(50_000).selectExpr("id", "id DIV 10 AS part")
    sample_counts = Counter(
        row.id % 10 for row in sample_rows(df, "id", 2, 5, ["part"]).collect()
    )
    assert sample_counts == pytest.approx(dict.fromkeys(range(10), 1000), rel=0.12)
    assert sample_fraction(df, "id", 0.1, 5).count() == pytest.approx(5000, rel=0.05)


@pytest.mark.parametrize("size", [0, 1, 100])
def test_range_splits_contain_each_row_exactly_once(spark, size):
    splits = split_by_range(spark.range(size), "id", 3)
    assert [row.id for split_df in splits for row in split_df.collect()] == list(
        range(size)
    )


def test_distinct_source_estimates_ignore_duplicates_and_partitioning(spark):
    links = spark.range(300_000).selectExpr(
        "string(id) AS src", "if(id % 3 = 0, 'a', 'b') AS dst"
    )
    baseline = dict(
        sketches.estimate_distinct_sources(links.coalesce(1))
        .select("dst", "approx_sources")
        .collect()
    )
    assert baseline == pytest.approx({"a": 100_000, "b": 200_000}, rel=0.03)
    estimates_df = sketches.estimate_distinct_sources(links.union(links).repartition(5))
    assert dict(estimates_df.select("dst", "approx_sources").collect()) == baseline


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    target_expr = "CASE WHEN id % 450 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END"
    (row,) = sketches.find_heavy_hitters(
        spark.range(900_000), F.expr(target_expr), 0.002
    ).collect()
    assert tuple(row) == ("heavy", pytest.approx(2000, abs=450), 900_000)
