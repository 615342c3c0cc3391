"""Link graph connectivity: connected components and rank traps (sets of pages that rank enters but never leaves)."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.link_combiners import (
    REACH_SCHEMA,
    STAR_SCHEMA,
    local_reach,
    to_stars,
)
from quadrille.operators.joins import JoinType, join_lookup
from quadrille.operators.page_ids import IndexedLinks, assign_page_ids
from quadrille.scratch import Staged

LINKS_IN_MEMORY = 1_000_000

# Pruning continues while a pass retains less than this fraction of the links, so its total cost is a few passes.
_PEELING_PAYS_BELOW = 0.8


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``page`` with its weakly connected ``component`` (the smallest page name in it) and ``n_pages``."""
    indexed = assign_page_ids(links)
    labels = compute_component_labels(indexed.links)
    return _summarize_components(
        indexed.pages.frame.join(labels.join_side(), "id"), "component"
    )


def compute_component_labels(edges: DataFrame) -> Staged:
    """Label each ``id`` in the long-typed ``src, dst`` edges with a ``leader`` that identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour that
    comes first in a new random order. The graph shrinks by a constant factor per level regardless of
    topology, so even a long chain takes O(log n) levels. Before each shuffle, tasks contract their
    local edges, which eliminates most edges and most levels.
    """
    contracted, levels = None, []
    while contracted is None or contracted.rows:
        combine = partial(to_stars, seed=len(levels), max_links=LINKS_IN_MEMORY)
        stars = Staged(edges.mapInArrow(combine, STAR_SCHEMA)).replacing(contracted)
        level_labels = Staged(
            stars.frame.groupBy(F.col("src").alias("id")).agg(
                F.expr("min_by(dst, lot) AS leader")
            )
        )
        cross_edges = _join_endpoint_labels(stars.frame, level_labels).filter(
            "src_leader != dst_leader"
        )
        undirected = cross_edges.selectExpr(
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        contracted = Staged(undirected.distinct()).replacing(stars)
        edges = contracted.frame
        levels.append(level_labels)

    labels = levels.pop()
    for level in reversed(levels):
        with_roots = join_lookup(
            level.frame,
            labels.select("id AS leader", "leader AS top"),
            ["leader"],
            "left",
        )
        labels = Staged(
            with_roots.selectExpr("id", "nvl(top, leader) AS leader")
        ).replacing(labels)
    return labels


def find_rank_traps(links: DataFrame) -> DataFrame:
    """Return the pages of every strongly connected component that has an internal link and no outgoing links.

    Each row includes its ``trap`` (the smallest page name in it), ``n_pages`` and the trap's ``entering_links``.
    All pages of a trap have the same minimum reachable id and are reachable from that page. Sets with this
    property are strongly connected, and those without outgoing links are the traps.
    """
    indexed = assign_page_ids(links)
    edges = _prune_pages_reaching_dead_ends(indexed)
    forward_labels = _find_min_reachable_ids(edges)
    same_label_edges = _join_endpoint_labels(
        _add_shortcut_edges(edges, forward_labels), forward_labels
    ).filter("src_leader = dst_leader")
    backward_labels = _find_min_reachable_ids(
        Staged(same_label_edges.selectExpr("dst AS src", "src AS dst")).frame
    )
    scc_labels = Staged(
        backward_labels.frame.select("id", "leader").join(
            forward_labels.join_side(), ["id", "leader"], "semi"
        )
    )
    sink_components = (
        _join_endpoint_labels(edges, scc_labels, "left")
        .groupBy(F.col("src_leader").alias("leader"))
        .agg(F.expr("every(src_leader <=> dst_leader) AS closed"))
        .filter("closed")
    )
    trap_labels = scc_labels.derive(
        join_lookup(
            scc_labels.frame, scc_labels.derive(sink_components), ["leader"], "semi"
        )
    )
    # A trap has no outgoing links, so total in-degree minus total out-degree counts the links from outside.
    entering_links = F.expr("sum(in_degree - out_degree)")
    return _summarize_components(
        indexed.pages.frame.join(trap_labels.join_side(), "id"),
        "trap",
        entering_links=entering_links,
    )


def _prune_pages_reaching_dead_ends(indexed: IndexedLinks) -> DataFrame:
    """Iteratively prune pages that link to a dead end or a pruned page; return all distinct links of the rest."""
    pages = indexed.pages
    candidates = pages.derive(pages.frame.filter("out_degree > 0"))
    edges = indexed.links
    remaining = None
    previous_count = math.inf
    while True:
        flagged_edges = join_lookup(
            edges, candidates.select("id AS dst", "true AS stays"), ["dst"], "left"
        )
        sources = flagged_edges.groupBy(F.col("src").alias("id")).agg(
            F.expr("every(stays IS NOT NULL) AS tight")
        )
        candidates = Staged(sources.filter("tight"))
        remaining = Staged(
            join_lookup(
                edges, candidates.select("id AS src"), ["src"], "semi"
            ).distinct()
        ).replacing(remaining)
        if remaining.rows >= _PEELING_PAYS_BELOW * previous_count:
            return remaining.frame
        edges = remaining.frame
        previous_count = remaining.rows


def _find_min_reachable_ids(edges: DataFrame) -> Staged:
    """Return each ``id`` with its minimum reachable id, including itself, as ``leader``.

    Each node also tracks its ``origin``, the minimum id known to reach it, and stores edges for all past leaders
    and origins as ``shortcuts``. These span longer paths with each iteration, so a long cycle or chain takes
    a few dozen iterations rather than one per page. Labels are initialized from each task's local edges.
    """
    min_exprs = F.expr("least(id, min(leader)) AS leader"), F.expr(
        "least(id, min(origin)) AS origin"
    )
    shortcuts_sql = (
        "array(struct(id AS src, leader AS dst), struct(origin AS src, id AS dst))"
    )
    local_labels = edges.mapInArrow(
        partial(local_reach, max_links=LINKS_IN_MEMORY), REACH_SCHEMA
    )
    labels = Staged(
        local_labels.groupBy("id")
        .agg(*min_exprs)
        .selectExpr("*", f"{shortcuts_sql} AS shortcuts")
    )
    while True:
        augmented_edges = _add_shortcut_edges(edges, labels)
        bidirectional = augmented_edges.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (id, other, onward)"
        )
        neighbours = join_lookup(
            bidirectional, labels.select("id AS other", "leader", "origin"), ["other"]
        )
        messages = neighbours.selectExpr(
            "id",
            "if(onward, leader, NULL) AS leader",
            "if(onward, NULL, origin) AS origin",
        )
        previous_labels = labels.select(
            "id", "leader AS old_leader", "shortcuts"
        ).join_side()
        new_labels = messages.groupBy("id").agg(*min_exprs).join(previous_labels, "id")
        updated = new_labels.withColumn(
            "shortcuts", F.expr(f"array_union(shortcuts, {shortcuts_sql})")
        )
        labels = Staged(
            updated, changed=F.expr("count_if(leader != old_leader)")
        ).replacing(labels)
        if not labels.metrics["changed"]:
            return labels


def _add_shortcut_edges(edges: DataFrame, labels: Staged) -> DataFrame:
    return edges.select("src", "dst").union(
        labels.frame.selectExpr("inline(shortcuts)")
    )


def _join_endpoint_labels(
    edges: DataFrame, labels: Staged, dst_join_type: JoinType = "inner"
) -> DataFrame:
    """Add ``src_leader`` and ``dst_leader`` to each edge."""
    with_src = join_lookup(
        edges, labels.select("id AS src", "leader AS src_leader"), ["src"]
    )
    if not labels.small:
        with_src = Staged(with_src).frame
    return join_lookup(
        with_src,
        labels.select("id AS dst", "leader AS dst_leader"),
        ["dst"],
        dst_join_type,
    )


def _summarize_components(
    members: DataFrame, component_col: str, **aggregates: Column
) -> DataFrame:
    """Return each page with its component's smallest page name, page count and any additional ``aggregates``."""
    pages = Staged(members).frame
    aggregates = {component_col: F.min("page"), "n_pages": F.count("*"), **aggregates}
    component_stats = Staged(
        pages.groupBy("leader").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return join_lookup(pages, component_stats, ["leader"]).select("page", *aggregates)
