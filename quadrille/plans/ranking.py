"""PageRank reports for the wiki dump and the link export."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.functions.markup import namespace_of
from quadrille.jobs import rank_state
from quadrille.operators import pagerank, sketches
from quadrille.operators.graph import LinkGraph, format_adjacency_lists
from quadrille.operators.least_squares import explode_coefficients, fit
from quadrille.operators.links import extract_links, find_missing_pages, resolve_links
from quadrille.operators.pagerank import BASE_RANK, ITERATIONS, Walk, rank_pages
from quadrille.plans.inputs import (
    load_exported_links,
    load_wiki_page_targets,
    load_wiki_pages,
)
from quadrille.sources.ranking_file import (
    read_numbered_ranking,
    sort_by_rank,
    write_ranking,
)
from quadrille.sources.tables import load_table

TARGET_SEPARATOR = "####"


def dump_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages in the dump, sorted by descending rank."""
    return sort_by_rank(
        rank_pages(extract_links(load_wiki_page_targets(spark, data_dir)))
    )


def top_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` highest-ranked pages in the dump."""
    ranks = rank_pages(extract_links(load_wiki_page_targets(spark, data_dir)))
    return pagerank.get_top_pages(ranks, k).select("place", "page", "page_rank")


def missing_pages_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link targets that are missing from the dump, with their ranks."""
    page_targets = load_wiki_page_targets(spark, data_dir)
    ranks = rank_pages(extract_links(page_targets))
    return (
        find_missing_pages(page_targets)
        .join(ranks, "page")
        .select("page", "page_rank", "n_sources")
    )


def resolved_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump's pages after resolving piped links, section links and redirects to their canonical targets."""
    return rank_pages(resolve_links(load_wiki_pages(spark, data_dir))).select(
        "page", "page_rank"
    )


def starting_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the dump's source pages with their targets and initial ranks, and read the state back.

    The state stores a hub's adjacency list in chunks. Only this view concatenates them into one string per page.
    """
    links = extract_links(load_wiki_page_targets(spark, data_dir))
    state = rank_state.start_run(links, output or scratch.new_temp_path(spark))
    adjacency_lists = format_adjacency_lists(state.links, TARGET_SEPARATOR)
    return state.ranks.join(adjacency_lists, "page").select(
        "page", "page_rank", "out_degree", "out_links"
    )


def refreshed_ranks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each page's rank before and after refreshing the dump's saved ranking with the edit feed."""
    state_dir = output or scratch.new_temp_path(spark)
    rank_state.start_run(
        extract_links(load_wiki_page_targets(spark, data_dir)), state_dir, ITERATIONS
    )
    return rank_state.refresh_run(load_table(spark, data_dir, "wiki_edits"), state_dir)


def ranks(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute the PageRank of every page in the link export."""
    return rank_pages(load_exported_links(spark, data_dir), iterations).select(
        "page", "page_rank"
    )


def sorted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages in the link export, sorted by descending rank."""
    return sort_by_rank(ranks(spark, data_dir))


def published_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ranking as tab-separated text and read it back with line numbers."""
    output_dir = output or scratch.new_temp_path(spark)
    write_ranking(ranks(spark, data_dir), output_dir)
    return read_numbered_ranking(spark, output_dir)


def saved_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a completed ranking and its links as resumable state, and read back the ranks."""
    state = rank_state.start_run(
        load_exported_links(spark, data_dir),
        output or scratch.new_temp_path(spark),
        ITERATIONS,
    )
    return state.ranks.select("page", "page_rank", "out_degree")


def stepped_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the initial state, write the result of one iteration to a separate directory, and read it back."""
    initial_state_dir = scratch.new_temp_path(spark)
    rank_state.start_run(load_exported_links(spark, data_dir), initial_state_dir)
    state = rank_state.step_run(
        spark, initial_state_dir, output or scratch.new_temp_path(spark)
    )
    return state.ranks.select("page", "inbound", "page_rank", "out_degree")


def resumed_ranks(
    spark: SparkSession, data_dir: str, pause_after: int = 2, output: str | None = None
) -> DataFrame:
    """Run PageRank in two phases, resuming from only the state directory and the target iteration count."""
    state_dir = output or scratch.new_temp_path(spark)
    rank_state.start_run(load_exported_links(spark, data_dir), state_dir)
    rank_state.resume_run(spark, state_dir, pause_after)
    state, resumed_after = rank_state.resume_run(spark, state_dir, ITERATIONS)
    return state.ranks.select(
        "page", "page_rank", F.lit(resumed_after).alias("resumed_after")
    )


def saved_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the state after one iteration and read back only the ranks."""
    state = rank_state.start_run(
        load_exported_links(spark, data_dir), scratch.new_temp_path(spark), 1
    )
    return state.ranks.select("page_rank", "page")


def saved_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the state after one iteration and return each edge's rank contribution to the next iteration."""
    state = rank_state.start_run(
        load_exported_links(spark, data_dir), scratch.new_temp_path(spark), 1
    )
    source_ranks = state.ranks.withColumnRenamed("page_rank", "contribution")
    return LinkGraph.from_adjacency(state.links).contributions(
        source_ranks, {"contribution": F.lit(BASE_RANK)}
    )


def first_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's out-degree and inbound rank in the first iteration; either may be 0."""
    return pagerank.compute_inbound_rank(_load_graph(spark, data_dir))


def first_inbound_of_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link target's inbound rank in the first iteration."""
    return (
        first_inbound(spark, data_dir).filter("inbound > 0").select("page", "inbound")
    )


def ranks_after_one_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks by applying damping to the first iteration's inbound sums."""
    return pagerank.step(_load_graph(spark, data_dir), None).select("page", "page_rank")


def settled_ranks(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Run PageRank until it converges within ``tolerance``, and return the ranks and the iteration count."""
    converged_ranks = pagerank.rank_until_converged(
        load_exported_links(spark, data_dir), tolerance
    )
    return converged_ranks.withColumnRenamed("iterations", "rounds")


def iteration_trace(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Return per-iteration convergence metrics, to help choose the iteration count for a graph."""
    trace = pagerank.trace_iterations(load_exported_links(spark, data_dir), iterations)
    return trace.withColumnRenamed("iteration", "round_no")


def normalized_ranks(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Return ranks normalized to probabilities, so they can be compared across graphs."""
    return pagerank.rank_as_probabilities(
        load_exported_links(spark, data_dir), iterations
    )


def topic_ranks(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = ("Category:", "Portal:", "Help:"),
) -> DataFrame:
    """Compute topic-sensitive PageRank for each prefix, seeded from the pages whose names start with it."""
    topics = {prefix: F.col("page").startswith(prefix) for prefix in prefixes}
    return pagerank.rank_by_topic(load_exported_links(spark, data_dir), topics)


def damping_sweep(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (50, 70, 85, 95),
    k: int = 100,
) -> DataFrame:
    """Return the top ``k`` pages for each damping factor. All factors share each pass over the links."""
    walks = {
        percent: Walk.damped(percent / 100, f"rank_{percent}") for percent in percents
    }
    all_ranks = rank_pages(
        load_exported_links(spark, data_dir), walks=list(walks.values())
    )

    def get_top_pages_for_damping(percent: int) -> DataFrame:
        top_ranked = pagerank.get_top_pages(
            all_ranks.selectExpr("page", f"{walks[percent].column} AS page_rank"), k
        )
        return top_ranked.select(
            F.lit(percent).alias("damping_pct"), "place", "page", "page_rank"
        )

    return reduce(DataFrame.union, map(get_top_pages_for_damping, walks))


def top_contributors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` source pages that contribute the most to each page's rank."""
    return pagerank.get_top_contributors(load_exported_links(spark, data_dir), k)


def namespace_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each namespace's top pages and their share of its rank, so other namespaces don't crowd out articles."""
    pages = ranks(spark, data_dir).withColumn("namespace", namespace_of("page"))
    totals = pages.groupBy("namespace").agg(F.sum("page_rank").alias("total"))
    top_ranked = pagerank.get_top_pages(pages, k, by=["namespace"]).join(
        totals, "namespace"
    )
    return top_ranked.selectExpr(
        "namespace", "place", "page", "page_rank", "page_rank / total AS share"
    )


def rank_quantiles(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return approximate rank quantiles, by default p50, p90, p99 and p99.9."""
    estimates = sketches.estimate_quantiles(
        ranks(spark, data_dir), "page_rank", per_mille, out_of=1000, error=0.0002
    )
    return estimates.selectExpr(
        "level AS per_mille", "n AS n_pages", "value AS approx_rank"
    )


def rank_degree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ln(rank) on log1p(in-degree) and log1p(out-degree), and return the coefficients and R-squared."""
    links = load_exported_links(spark, data_dir)
    in_degrees = links.groupBy(F.col("dst").alias("page")).agg(
        F.count("*").alias("in_degree")
    )
    pages = rank_pages(links).join(in_degrees, "page", "left")
    training_rows = pages.selectExpr(
        "ln(page_rank) AS y",
        "array(log1p(nvl(in_degree, 0)), log1p(out_degree)) AS features",
    )
    return explode_coefficients(fit(training_rows), "n_rows", "r2").selectExpr(
        "term", "coefficient", "n_rows AS n_pages", "r2"
    )


def _load_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    return LinkGraph.from_links(load_exported_links(spark, data_dir))
