"""Tests for connected components and rank traps on graphs where naive label propagation converges slowly."""

import random

import pytest
from pyspark.sql import functions as F

from quadrille.operators import connectivity, page_ids
from quadrille.scratch import Staged
from quadrille.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_rows


def make_path_graph(prefix, length):
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)]


def make_cycle_graph(prefix, length):
    return [
        *make_path_graph(prefix, length - 1),
        (f"{prefix}{length - 1}", f"{prefix}0"),
    ]


def make_sparse_graph(seed):
    rng = random.Random(seed)
    sources = (i for i in range(300) for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2])))
    return [(f"n{i}", f"n{i + rng.randrange(-4, 5)}") for i in sources]


GRAPHS = {
    "long shapes": [
        *make_cycle_graph("trap", 1500),
        *make_path_graph("in", 700),
        *[("in700", "trap9")] * 2,
        *make_cycle_graph("leaky", 600),
        ("leaky5", "out0"),
        *make_path_graph("out", 600),
    ],
    "rings in a row": [
        *make_cycle_graph("a", 3),
        *make_cycle_graph("b", 4),
        *make_cycle_graph("c", 2),
        *[("a0", "b0"), ("b1", "c0"), ("a1", "s"), ("s", "s")],
    ],
    "sparse 1": make_sparse_graph(1),
    "sparse 2": make_sparse_graph(2),
}


@pytest.fixture
def passes(monkeypatch):
    """Record each intermediate table that the algorithms write."""
    staged_tables = []

    def stage_and_record(*args, **metrics):
        staged_tables.append(Staged(*args, **metrics))
        return staged_tables[-1]

    monkeypatch.setattr(connectivity, "Staged", stage_and_record)
    return staged_tables


@pytest.fixture
def scattered(monkeypatch, configure):
    """Limit tasks to one edge at a time to simulate edges spread across a very large table."""
    monkeypatch.setattr(connectivity, "LINKS_IN_MEMORY", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_reference(spark, shape, passes):
    edges_df = spark.createDataFrame(GRAPHS[shape], SCHEMAS["link_pairs"])
    assert_rows(
        connectivity.find_connected_components(edges_df),
        brute_force.find_components(GRAPHS[shape]),
    )
    assert len(passes) < 50


def test_components_converge_in_few_passes_with_single_edge_batches(
    spark, passes, scattered
):
    edges_df = spark.createDataFrame(make_path_graph("p", 500), SCHEMAS["link_pairs"])
    assert_rows(
        connectivity.find_connected_components(edges_df),
        brute_force.find_components(make_path_graph("p", 500)),
    )
    assert len(passes) < 50


@pytest.mark.parametrize("shape", GRAPHS)
def test_rank_traps_match_reference(spark, shape, passes):
    edges_df = spark.createDataFrame(GRAPHS[shape], SCHEMAS["link_pairs"])
    assert_rows(
        connectivity.find_rank_traps(edges_df), brute_force.find_traps(GRAPHS[shape])
    )
    assert len(passes) < 80


def test_rank_traps_converge_in_few_passes_with_single_edge_batches(
    spark, passes, scattered
):
    edges_df = spark.createDataFrame(GRAPHS["long shapes"], SCHEMAS["link_pairs"])
    assert_rows(
        connectivity.find_rank_traps(edges_df),
        brute_force.find_traps(GRAPHS["long shapes"]),
    )
    assert len(passes) < 80


def test_hash_collisions_do_not_merge_nodes(spark, monkeypatch):
    monkeypatch.setattr(page_ids, "fingerprint", lambda name: F.xxhash64(name) % 3)
    edges = [*GRAPHS["rings in a row"], ("x", "y")]
    edges_df = spark.createDataFrame(edges, SCHEMAS["link_pairs"])
    assert_rows(
        connectivity.find_connected_components(edges_df),
        brute_force.find_components(edges),
    )
    assert_rows(connectivity.find_rank_traps(edges_df), brute_force.find_traps(edges))
