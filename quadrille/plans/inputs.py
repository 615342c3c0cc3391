"""Cleaned inputs shared by several reports. Reports drop invalid rows rather than fail."""

from pyspark.sql import DataFrame, SparkSession

from quadrille.jobs.rank_dump import parse_dump_pages
from quadrille.operators.links import clean_links
from quadrille.sources.tables import load_lines, load_table
from quadrille.sources.wiki_dump import parse_pages


def load_exported_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the exported links."""
    return clean_links(load_table(spark, data_dir, "link_pairs"))


def load_wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the page lines of the wiki dump."""
    return parse_pages(load_lines(spark, data_dir, "wiki_lines"), on_error="drop")


def load_wiki_page_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each wiki page's title and link targets, for reports that read them more than once."""
    return parse_dump_pages(load_lines(spark, data_dir, "wiki_lines"), on_error="drop")
