"""PageRank (Brin and Page, 1998) and its variants.

An iteration sets each page's rank to ``0.15 + 0.85 * inbound``, where ``inbound`` sums, over its
incoming links, the source's rank divided by its out-degree. Link targets that are not known pages are ranked
too. Dead ends (pages with no outgoing links) propagate no rank, so ranks do not sum to a fixed total.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.frames import create_local_df
from quadrille.functions.ordering import decimal_key
from quadrille.operators.graph import LinkGraph
from quadrille.operators.link_matrix import LinkMatrix
from quadrille.operators.page_ids import assign_page_ids
from quadrille.operators.selection import top_k, top_k_per_group
from quadrille.scratch import Staged

# PageRank defaults: damping factor, base (teleport) rank of every page, and iteration count.
DAMPING = 0.85
BASE_RANK = 0.15
ITERATIONS = 3

ITERATIONS_PER_PLAN = 4

# Rounding precision for rank deltas, as a fraction of the tolerance. Finer digits are not worth shuffling.
_EPSILON = 1e-10

_BLOCK_SUM_SQL = "aggregate(values, 0D, (total, value) -> total + value)"


class ConvergenceError(RuntimeError):
    """Raised when the ranks do not converge within the iteration limit."""


@dataclass(frozen=True, eq=False)
class Walk:
    """One PageRank configuration: ``column = base + damping * inbound``, initialised to ``start`` (default: base).

    ``base`` and ``start`` may be expressions over ``page``. Multiple walks share one pass over the links.
    """

    column: str = "page_rank"
    damping: float = DAMPING
    base: Column | float = BASE_RANK
    start: Column | float | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.damping <= 1:
            raise ValueError(f"damping must lie between 0 and 1, not {self.damping}")

    @classmethod
    def damped(cls, damping: float, column: str = "page_rank") -> "Walk":
        """Create a walk with a base rank of ``1 - damping``."""
        return cls(column, damping, round(1 - damping, 15))

    def first_rank(self) -> Column:
        """Return a page's initial rank."""
        return F.lit(self.base if self.start is None else self.start).cast("double")

    def next_rank(self, inbound_col: str) -> Column:
        """Return a page's updated rank from the sum of its inbound contributions in ``inbound_col``."""
        return F.col(inbound_col) * self.damping + self.base


DEFAULT_WALKS = (Walk(),)


def init_ranks(graph: LinkGraph, walks: Sequence[Walk] = DEFAULT_WALKS) -> DataFrame:
    """Return the source pages with their initial ranks."""
    return graph.sources().withColumns(_initial_rank_columns(walks))


def compute_inbound_rank(graph: LinkGraph, ranks: DataFrame | None = None) -> DataFrame:
    """Compute ``page, out_degree, inbound`` for the default walk, from ``ranks`` or else the initial ranks."""
    return graph.inbound(ranks, _initial_rank_columns(DEFAULT_WALKS)).withColumnRenamed(
        "page_rank", "inbound"
    )


def step(
    graph: LinkGraph, ranks: DataFrame | None, walks: Sequence[Walk] = DEFAULT_WALKS
) -> DataFrame:
    """Run one iteration. Pages missing from ``ranks``, or all pages if it is None, start at their initial rank."""
    inbound = graph.inbound(ranks, _initial_rank_columns(walks))
    return inbound.withColumns(
        {walk.column: walk.next_rank(walk.column) for walk in walks}
    )


def run_iterations(
    graph: LinkGraph,
    iterations: int,
    ranks: DataFrame | None = None,
    walks: Sequence[Walk] = DEFAULT_WALKS,
) -> DataFrame:
    """Run several iterations, truncating lineage periodically. The last few stay lazy until the caller's action."""
    if iterations < 0:
        raise ValueError(f"iterations must be at least 0, not {iterations}")
    if iterations == 0 and ranks is None:
        return graph.inbound(None, _initial_rank_columns(walks)).withColumns(
            _initial_rank_columns(walks)
        )
    checkpoint = None
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            checkpoint = Staged(ranks).replacing(checkpoint)
            ranks = checkpoint.frame
        ranks = step(graph, ranks, walks)
    return ranks


def rank_pages(
    links: DataFrame,
    iterations: int = ITERATIONS,
    walks: Sequence[Walk] = DEFAULT_WALKS,
) -> DataFrame:
    """Return ``page``, ``out_degree`` and each walk's rank after a fixed number of iterations."""
    with LinkGraph.from_links(links) as graph:
        return Staged(run_iterations(graph, iterations, walks=walks)).frame


def rank_until_converged(
    links: DataFrame, tolerance: float = 0.01, max_iterations: int = 200
) -> DataFrame:
    """Return ``page_rank`` within a relative ``tolerance`` of its limit, and the number of ``iterations`` run.

    Iterations run in batches, starting from ranks of 0. A batch maps ranks x to g + Bx, where g is the
    first batch's result (the baseline) and B is non-negative. So once a batch changes no rank by more than
    ``tolerance`` times its g, the relative error of every rank is at most ``tolerance``.

    Each batch's delta is B times the previous one, so only deltas are shuffled, and they take fewer bytes as they
    shrink. No rank depends on dead ends, so their deltas are checked only once all other pages have converged.
    """
    indexed = assign_page_ids(links)
    rounding = tolerance * _EPSILON
    with LinkMatrix(indexed) as matrix:
        n_iter = ITERATIONS_PER_PLAN - 1
        # The ranks lag by one iteration, because the final iteration computes the ranks of the dead ends.
        lagged = Staged(
            _run_power_iterations(
                matrix, matrix.filled(BASE_RANK), n_iter - 1, BASE_RANK, dead_ends=False
            )
        )
        baseline = Staged(
            _run_power_iterations(matrix, lagged.frame, base=BASE_RANK)
        ).frame
        propagated, max_change = None, float("inf") if matrix.n_pages else 0.0
        while max_change > tolerance:
            if n_iter + ITERATIONS_PER_PLAN > max_iterations:
                raise ConvergenceError(
                    f"ranks have not settled to {tolerance} within {max_iterations} iterations"
                )
            delta = propagated.frame if propagated else baseline
            delta = _run_power_iterations(
                matrix,
                delta,
                ITERATIONS_PER_PLAN - 1,
                dead_ends=False,
                rounding=rounding,
            )
            sums = F.expr("zip_with(values, gain, (rank, more) -> rank + more)")
            lagged = Staged(
                matrix.side_by_side(lagged.frame, gain=delta).withColumn("values", sums)
            ).replacing(lagged)
            delta = lagged.frame.selectExpr("block", "gain AS values")
            propagated = _propagate_deltas(
                matrix, delta, baseline, rounding, dead_ends=False
            ).replacing(propagated)
            if propagated.metrics["change"] <= tolerance:
                propagated = _propagate_deltas(
                    matrix, delta, baseline, rounding, dead_ends=True
                ).replacing(propagated)
            n_iter, max_change = (
                n_iter + ITERATIONS_PER_PLAN,
                propagated.metrics["change"],
            )
        ranks = (
            Staged(_run_power_iterations(matrix, lagged.frame, base=BASE_RANK))
            .replacing(lagged)
            .replacing(propagated)
        )
    return indexed.with_names(
        matrix.per_page(ranks.frame, "page_rank").withColumn(
            "iterations", F.lit(n_iter)
        )
    )


def rank_as_probabilities(links: DataFrame, iterations: int) -> DataFrame:
    """Compute ranks that sum to 1 by redistributing the rank of dead ends uniformly across all pages."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    indexed = assign_page_ids(links)
    with LinkMatrix(indexed) as matrix:
        # Ranks are scaled to a mean of 1, so the dead ends' rank mass is the page count minus the source pages' mass.
        n_pages, checkpoint = max(matrix.n_pages, 1), None
        ranks, source_mass = matrix.filled(1.0), matrix.n_pages - matrix.n_dead_ends
        for iteration in range(1, iterations + 1):
            adjusted_base = BASE_RANK + DAMPING * (1 - source_mass / n_pages)
            ranks = _run_power_iterations(
                matrix, ranks, base=adjusted_base, dead_ends=iteration == iterations
            )
            checkpoint = Staged(
                ranks, total=F.expr(f"nvl(sum({_BLOCK_SUM_SQL}), 0)")
            ).replacing(checkpoint)
            ranks, source_mass = checkpoint.frame, checkpoint.metrics["total"]
    return indexed.with_names(
        matrix.per_page(ranks, "rank").selectExpr(
            "page", f"rank / {n_pages} AS page_rank"
        )
    )


def trace_iterations(links: DataFrame, iterations: int) -> DataFrame:
    """Return the total rank, dead-end rank, total change and maximum change for each ``iteration``."""
    trace = []
    with LinkMatrix(assign_page_ids(links)) as matrix:
        # Each delta is the previous delta propagated along the links, and a rank is the sum of its deltas.
        total_rank, dead_end_rank = (
            BASE_RANK * matrix.n_pages,
            BASE_RANK * matrix.n_dead_ends,
        )
        metric_exprs = {
            "total": F.sum("total"),
            "dead_ends": F.sum(F.when(matrix.has_links, 0.0).otherwise(F.col("total"))),
            "greatest": F.max("greatest"),
        }
        staged = None
        for iteration in range(1, iterations + 1 if matrix.n_pages else 0):
            deltas = _run_power_iterations(
                matrix, staged.frame if staged else matrix.filled(BASE_RANK)
            )
            block_stats = deltas.selectExpr(
                "*", f"{_BLOCK_SUM_SQL} AS total", "array_max(values) AS greatest"
            )
            source_deltas = block_stats.withColumn(
                "values", F.when(matrix.has_links, F.col("values"))
            )
            staged = Staged(source_deltas, **metric_exprs).replacing(staged)
            total_rank += staged.metrics["total"]
            dead_end_rank += staged.metrics["dead_ends"]
            trace.append(
                (
                    iteration,
                    total_rank,
                    dead_end_rank,
                    staged.metrics["total"],
                    staged.metrics["greatest"],
                )
            )
    schema = "iteration int, total_rank double, dead_end_rank double, total_change double, max_change double"
    return create_local_df(links.sparkSession, trace, schema)


def rank_by_topic(
    links: DataFrame, topics: Mapping[str, Column], iterations: int = ITERATIONS
) -> DataFrame:
    """Compute topic-sensitive PageRank as ``topic, page, page_rank``. Only a topic's pages get the base rank.

    ``topics`` maps each topic name to a predicate on ``page``. Pages that a topic does not reach are omitted.
    """
    walks = {
        name: Walk(f"topic_{index}", base=F.when(in_topic, BASE_RANK).otherwise(0.0))
        for index, (name, in_topic) in enumerate(topics.items())
    }
    ranks = rank_pages(links, iterations, list(walks.values()))
    topic_structs = [
        F.struct(F.lit(name).alias("topic"), F.col(walk.column).alias("page_rank"))
        for name, walk in walks.items()
    ]
    topic_ranks = ranks.select("page", F.inline(F.array(topic_structs)))
    return topic_ranks.filter("page_rank > 0").select("topic", "page", "page_rank")


def get_top_pages(ranks: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` pages (per group) with their ``place``. Ties at nine decimals are broken by name."""
    keyed = ranks.withColumn("_key", decimal_key("page_rank"))
    order = [F.desc("_key"), "page"]
    return (
        top_k_per_group(keyed, by, order, k) if by else top_k(keyed, order, k)
    ).drop("_key")


def get_top_contributors(
    links: DataFrame, k: int, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each page's top ``k`` sources by contribution in the last iteration, with their share of its rank."""
    with LinkGraph.from_links(links) as graph:
        undamped = graph.contributions(
            run_iterations(graph, iterations - 1), _initial_rank_columns(DEFAULT_WALKS)
        )
        contribs = Staged(
            undamped.selectExpr(
                "dst AS page", "src", f"page_rank * {DAMPING}D AS contribution"
            )
        ).frame
    ranks = contribs.groupBy("page").agg(
        (F.sum("contribution") + BASE_RANK).alias("page_rank")
    )
    top_sources = top_k_per_group(
        contribs, ["page"], [decimal_key("contribution").desc(), "src"], k
    )
    return top_sources.join(ranks, "page").selectExpr(
        "page", "place", "src", "contribution", "contribution / page_rank AS share"
    )


def _initial_rank_columns(walks: Sequence[Walk]) -> dict[str, Column]:
    return {walk.column: walk.first_rank() for walk in walks}


def _run_power_iterations(
    matrix: LinkMatrix,
    vector: DataFrame,
    iterations: int = 1,
    base: float = 0.0,
    dead_ends: bool = True,
    rounding: float = 0.0,
) -> DataFrame:
    """Apply power iterations to a rank vector or, without ``base``, to a delta vector."""
    damped = F.expr(
        f"transform(values, inbound -> inbound * {DAMPING}D + {base}D) AS values"
    )
    for _ in range(iterations):
        vector = matrix.inbound(vector, dead_ends, rounding).select("block", damped)
    return vector


def _propagate_deltas(
    matrix: LinkMatrix,
    delta: DataFrame,
    baseline: DataFrame,
    rounding: float,
    dead_ends: bool,
) -> Staged:
    """Propagate a delta vector by one iteration and record the maximum ``change`` relative to ``baseline``."""
    propagated = _run_power_iterations(
        matrix, delta, dead_ends=dead_ends, rounding=rounding
    )
    joined = matrix.side_by_side(
        propagated, gauge=baseline if dead_ends else baseline.filter(matrix.has_links)
    )
    max_change_sql = (
        "array_max(zip_with(values, gauge, (change, unit) -> change / unit)) AS change"
    )
    return Staged(
        joined.selectExpr("block", "values", max_change_sql), change=F.max("change")
    )
