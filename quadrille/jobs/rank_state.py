"""Checkpointed PageRank runs that can be advanced step by step, resumed, or refreshed after edits.

A checkpoint is a ``VersionedStore`` snapshot with two typed tables, ``links`` and ``ranks``, and the number of
completed iterations. Checkpoints of the same run share the ``links`` table as long as the links are unchanged.
That table keeps the graph's bucketing, so later iterations do not need to count or shuffle the links again.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quadrille import scratch
from quadrille.operators import pagerank
from quadrille.operators.graph import LinkGraph
from quadrille.operators.joins import join_lookup
from quadrille.operators.links import extract_links, get_latest_edits
from quadrille.scratch import Staged
from quadrille.store import BucketSpec, VersionedStore, Snapshot

_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


class RankState(NamedTuple):
    """A loaded checkpoint: adjacency rows, ranks, the iteration count and the adjacency bucket spec, if any."""

    links: DataFrame
    ranks: DataFrame
    iteration: int
    buckets: BucketSpec | None = None


def save_state(
    graph: LinkGraph, ranks: DataFrame, checkpoint_dir: str, iteration: int
) -> RankState:
    """Save a graph's links and the given ranks to a new checkpoint directory."""
    store = VersionedStore(ranks.sparkSession, checkpoint_dir)
    if store.latest():
        raise FileExistsError(f"{checkpoint_dir} already holds a ranking state")
    return _commit_state(store, None, graph, ranks, iteration)


def load_state(spark: SparkSession, checkpoint_dir: str) -> RankState:
    """Load the latest committed checkpoint, ignoring partial writes."""
    store = VersionedStore(spark, checkpoint_dir)
    return _read_state(store, store.current())


def start_run(links: DataFrame, checkpoint_dir: str, iterations: int = 0) -> RankState:
    """Checkpoint the links with each source page's initial rank, or with the ranks after ``iterations``."""
    with scratch.scope():
        graph = LinkGraph.from_links(links)
        if not iterations:
            # Skip caching because the adjacency rows are only used once, for the write.
            return save_state(
                graph, pagerank.init_ranks(graph), checkpoint_dir, iterations
            )
        with graph:
            return save_state(
                graph,
                pagerank.run_iterations(graph, iterations),
                checkpoint_dir,
                iterations,
            )


def step_run(spark: SparkSession, source_dir: str, target_dir: str) -> RankState:
    """Run one iteration from ``source_dir`` and write a self-contained checkpoint to ``target_dir``."""
    state = load_state(spark, source_dir)
    with scratch.scope(), LinkGraph.from_adjacency(state.links, state.buckets) as graph:
        return save_state(
            graph, _next_ranks(graph, state.ranks), target_dir, state.iteration + 1
        )


def resume_run(
    spark: SparkSession, checkpoint_dir: str, iterations: int
) -> tuple[RankState, int]:
    """Resume a run up to a total of ``iterations``, checkpointing after each one. A finished run is unchanged.

    Returns the final state and the iteration it resumed from.
    """
    store = VersionedStore(spark, checkpoint_dir)
    snapshot = store.current()
    state = initial_state = _read_state(store, snapshot)
    if initial_state.iteration < iterations:
        with scratch.scope(), LinkGraph.from_adjacency(
            initial_state.links, initial_state.buckets
        ) as graph:
            while state.iteration < iterations:
                parts = {
                    **snapshot.parts,
                    "ranks": store.write(_next_ranks(graph, state.ranks)),
                }
                snapshot = store.commit(
                    snapshot,
                    parts,
                    iteration=state.iteration + 1,
                    buckets=state.buckets,
                )
                state = _read_state(store, snapshot)
    return state, initial_state.iteration


def refresh_run(
    edits: DataFrame, checkpoint_dir: str, iterations: int = pagerank.ITERATIONS
) -> DataFrame:
    """Apply edits made since the links were saved, warm-start from the saved ranks, and save the new links and ranks.

    Returns ``page, old_rank, new_rank``. A rank is null if the page is absent from the corresponding graph.
    """
    store = VersionedStore(edits.sparkSession, checkpoint_dir)
    snapshot = store.current()
    old_state = _read_state(store, snapshot)
    with scratch.scope():
        latest_edits = Staged(get_latest_edits(edits).select("title", "targets"))
        unchanged_adjacency = join_lookup(
            old_state.links, latest_edits.select("title AS page"), ["page"], "anti"
        )
        updated_adjacency = LinkGraph.from_links(
            extract_links(latest_edits.frame)
        ).adjacency
        with LinkGraph.from_adjacency(
            unchanged_adjacency.unionByName(updated_adjacency)
        ) as graph:
            ranks = pagerank.run_iterations(
                graph, iterations, old_state.ranks.select("page", "page_rank")
            )
            new_state = _commit_state(
                store, snapshot, graph, ranks, old_state.iteration + iterations
            )
    old_ranks = old_state.ranks.selectExpr("page", "page_rank AS old_rank")
    return old_ranks.join(
        new_state.ranks.selectExpr("page", "page_rank AS new_rank"), "page", "full"
    )


def _next_ranks(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    return pagerank.compute_inbound_rank(graph, ranks).withColumn(
        "page_rank", pagerank.Walk().next_rank("inbound")
    )


def _commit_state(
    store: VersionedStore,
    previous: Snapshot | None,
    graph: LinkGraph,
    ranks: DataFrame,
    iteration: int,
) -> RankState:
    bucket_spec = (
        graph.buckets()
        if graph.buckets().number <= int(store.spark.conf.get(_MAX_BUCKETS_CONF))
        else None
    )
    # Write the ranks first to materialise the graph's cache, so that no task sorts for both caching and bucketing.
    parts = {"ranks": store.write(ranks)}
    parts["links"] = (
        store.write_buckets(graph.adjacency, bucket_spec)
        if bucket_spec
        else store.write(graph.adjacency)
    )
    return _read_state(
        store, store.commit(previous, parts, iteration=iteration, buckets=bucket_spec)
    )


def _read_state(store: VersionedStore, snapshot: Snapshot) -> RankState:
    parts, metadata = snapshot.parts, snapshot.notes
    bucket_spec = BucketSpec(*metadata["buckets"]) if metadata.get("buckets") else None
    links = (
        store.read_buckets(parts["links"], bucket_spec)
        if bucket_spec
        else store.read(parts["links"])
    )
    return RankState(
        links, store.read(parts["ranks"]), metadata["iteration"], bucket_spec
    )
