"""Tests for the block link matrix and the long-running PageRank computations that use it."""

import random
from collections import Counter

import pytest

from quadrille.frames import create_local_df
from quadrille.operators import pagerank
from quadrille.operators.link_matrix import LinkMatrix
from quadrille.operators.page_ids import assign_page_ids
from quadrille.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_rows

_RNG = random.Random(0)
RANDOM_LINKS = [
    (f"p{_RNG.randrange(2000)}", f"p{_RNG.randrange(4000)}") for _ in range(10_000)
]


def create_links_df(spark, pairs):
    return create_local_df(spark, pairs, SCHEMAS["link_pairs"])


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the number of shuffle records written by its stages."""
    scala_context = spark.sparkContext._jsc.sc()
    first_stage_id = scala_context.dagScheduler().nextStageId()
    action()
    scala_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, scala_context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        scala_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def test_tighter_tolerance_adds_no_per_page_shuffle_records(spark):
    links_df = create_links_df(spark, RANDOM_LINKS)
    loose_count = count_shuffled_rows(
        spark, lambda: pagerank.rank_until_converged(links_df, tolerance=0.9)
    )
    tight_count = count_shuffled_rows(
        spark, lambda: pagerank.rank_until_converged(links_df, tolerance=0.01)
    )
    assert 0 < tight_count - loose_count < 1000


@pytest.mark.parametrize(
    "ranking", [pagerank.trace_iterations, pagerank.rank_as_probabilities]
)
def test_extra_iterations_add_no_per_page_shuffle_records(spark, ranking):
    links_df = create_links_df(spark, RANDOM_LINKS)
    one_iteration_records = count_shuffled_rows(spark, lambda: ranking(links_df, 1))
    three_iteration_records = count_shuffled_rows(spark, lambda: ranking(links_df, 3))
    assert 0 < three_iteration_records - one_iteration_records < 1000


def test_iterates_until_dangling_node_converges(spark):
    chain = [(f"p{i}", f"p{i + 1}") for i in range(4)]
    converged_df = pagerank.rank_until_converged(create_links_df(spark, chain))
    assert_rows(
        converged_df,
        [
            (page, rank, 11)
            for page, rank in brute_force.compute_page_ranks(chain, 11).items()
        ],
    )


def test_hubs_and_duplicate_links_are_split_into_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr("quadrille.operators.link_matrix.TILE_LINKS", 500)
    pairs = [
        link
        for i in range(1000)
        for link in [("hub", f"end{i}"), ("hub", "p0"), (f"p{i}", "hub")]
    ]
    indexed_links = assign_page_ids(create_links_df(spark, pairs))
    with LinkMatrix(indexed_links) as matrix:
        cells = matrix._tiles.selectExpr(
            "tile", "inline(concat(onward, final))"
        ).collect()
        inbound = indexed_links.with_names(
            matrix.per_page(matrix.inbound(matrix.filled(2.0)), "inbound")
        ).collect()
    assert (
        max(
            Counter(
                cell.tile for cell in cells for _ in cell.n_links[:: cell.n_links[-1]]
            ).values()
        )
        <= 500
    )
    expected = {src: 0.0 for src, _ in pairs}
    out_degrees = Counter(src for src, _ in pairs)
    for src, dst in pairs:
        expected[dst] = expected.get(dst, 0.0) + 2 / out_degrees[src]
    assert_rows(inbound, expected.items())
