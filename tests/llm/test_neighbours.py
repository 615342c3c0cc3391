"""Test k-means tree nearest-neighbour search against exact brute-force search."""

import math

import numpy as np
import pytest

from quadrille.frames import create_local_df
from quadrille.llm import neighbours, reports
from quadrille.llm.kmeans_tree import KMeansTree
from quadrille.llm.neighbours import NeighbourIndex, find_nearest_neighbours
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, get_sample_data_dir


def table(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)


def find_exact_neighbours(rows, query_stride, k):
    results = []
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return results


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    points = np.random.default_rng(0).normal(size=(500, 5))
    tree = KMeansTree(points, 3, 10, 0)
    visit_orders = [list(tree.best_bins_first(point)) for point in points[:20]]
    assert [order[0] for order in visit_orders] == tree.assign(points[:20]).tolist()
    assert all(sorted(order) == list(range(tree.leaves)) for order in visit_orders)
    assert np.bincount(tree.assign(points)).max() <= 10


def test_calibration_generalises_to_unseen_queries_and_skips_most_leaves(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(4000, 6)).tolist()))
    vectors_df = table(spark, rows)
    index = NeighbourIndex(vectors_df, branching=8, leaf_rows=32, sample_rows=1500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    visits = index.calibrate(vectors_df.filter("vec_id % 20 = 1"), 10)
    assert 1 < visits < index.leaves / 4
    assert (
        compute_recall(
            index.search(queries_df, 10, visits).collect(),
            find_exact_neighbours(rows, 20, 10),
        )
        >= 0.9
    )


def test_recall_on_the_sample_embeddings(spark):
    rows = (
        reports.read_table(spark, get_sample_data_dir("sf0.1"), "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = reports.similar_embeddings(spark, get_sample_data_dir("sf0.1")).collect()
    expected = find_exact_neighbours(rows, 100, 10)
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    vectors_by_id = dict(rows)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), 1e-14
        )


@pytest.mark.usefixtures("as_if_huge")
def test_partitioned_search_handles_ties_and_duplicates_with_large_coordinates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 16)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 8)
    rows = [
        (n, [1e9, 1e9] if n % 3 == 0 else [1e9 + n % 11, 1e9 + n % 7])
        for n in range(200)
    ]
    index = NeighbourIndex(table(spark, rows), branching=3, leaf_rows=8)
    assert_rows(
        index.search(table(spark, rows[::10]), 5, index.leaves),
        find_exact_neighbours(rows, 10, 5),
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, -1.0]), (-3, [1e30, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = add_conflicting_columns(
        table(
            spark,
            [
                *valid_rows,
                valid_rows[1],
                *enumerate(invalid_vectors, 10),
                (None, [1.0, 1.0]),
            ],
        )
    )
    assert_rows(
        NeighbourIndex(vectors_df, leaf_rows=1).search(vectors_df, 10, visits=1),
        find_exact_neighbours(valid_rows, 1, 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(table(spark, rows), table(spark, rows)).collect() == []
    )
