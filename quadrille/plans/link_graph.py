"""Reports on wiki pages and the structure of their link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.jobs.link_table import LinkTable
from quadrille.operators import connectivity, links, sketches
from quadrille.operators.graph import LinkGraph, count_links_per_edge
from quadrille.operators.selection import split_by_range
from quadrille.plans.inputs import load_exported_links, load_wiki_pages
from quadrille.sources.lines import get_load_statuses
from quadrille.sources.tables import load_lines, load_table
from quadrille.sources.wiki_dump import load_pages


def loaded_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the dump into page and quarantine tables, and return each line's load status."""
    lines = load_lines(spark, data_dir, "wiki_lines")
    load_result = load_pages(
        lines, output or scratch.new_temp_path(spark), on_error="drop"
    )
    return get_load_statuses(load_result).select("line_id", "status", "title", "body")


def numbered_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link occurrence in the dump, numbered within its line."""
    return links.extract_links(
        links.extract_page_targets(load_wiki_pages(spark, data_dir)), "line_id"
    )


def edited_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dump's links to a table, merge in the edit feed, and read back the link counts."""
    table = LinkTable(spark, output or scratch.new_temp_path(spark))
    table.create(load_wiki_pages(spark, data_dir))
    table.merge(load_table(spark, data_dir, "wiki_edits"))
    return table.link_counts()


def compacted_links(
    spark: SparkSession, data_dir: str, runs: int = 8, output: str | None = None
) -> DataFrame:
    """Merge the edit feed in batches, compact halfway and at the end, then replay the first batch and compact again."""
    table = LinkTable(spark, output or scratch.new_temp_path(spark))
    table.create(load_wiki_pages(spark, data_dir))
    batches = split_by_range(load_table(spark, data_dir, "wiki_edits"), "edit_id", runs)
    for batch_group in (batches[: runs // 2], batches[runs // 2 :], batches[:1]):
        for edits in batch_group:
            table.merge(edits)
        table.compact()
    return table.link_versions()


def unlinked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's orphan, dead-end and isolated pages."""
    return links.find_unlinked_pages(
        links.extract_page_targets(load_wiki_pages(spark, data_dir))
    )


def trimmed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the source and target names in the link export, keeping rows with null or empty names."""
    return links.trim_names(load_table(spark, data_dir, "link_pairs"), ["src", "dst"])


def all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pages that appear as a source or target in the link export."""
    return links.get_link_endpoints(load_exported_links(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each source page."""
    return links.compute_out_degrees(load_exported_links(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source page's distinct targets, with the link count per target and the page's out-degree."""
    return count_links_per_edge(
        LinkGraph.from_links(load_exported_links(spark, data_dir)).adjacency
    )


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming and outgoing link counts of every page."""
    return links.compute_page_degrees(load_exported_links(spark, data_dir))


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph, between which no rank can flow."""
    return connectivity.find_connected_components(load_exported_links(spark, data_dir))


def traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank traps: groups of pages whose ranks are inflated because no link leaves the group."""
    return connectivity.find_rank_traps(load_exported_links(spark, data_dir))


def estimated_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct source count per target, as a cheap measure of popularity."""
    return sketches.estimate_distinct_sources(load_exported_links(spark, data_dir))


def heavy_targets(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: targets that each receive more than ``share`` of all links."""
    heavy_hitters = sketches.find_heavy_hitters(
        load_exported_links(spark, data_dir), F.col("dst"), share
    )
    return heavy_hitters.toDF("dst", "approx_links", "total_links")
