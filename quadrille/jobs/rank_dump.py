"""Compute PageRank from raw wiki dump files and publish the ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import files, scratch
from quadrille.bad_rows import OnError
from quadrille.operators.links import extract_links, extract_page_targets
from quadrille.operators.pagerank import DAMPING, ITERATIONS, Walk, rank_pages
from quadrille.scratch import Staged
from quadrille.sources.lines import read_lines
from quadrille.sources.ranking_file import read_ranking, write_ranking
from quadrille.sources.wiki_dump import parse_pages

# Titles can contain line breaks via character references such as "&#10;", but the ranking file is
# line-delimited. Line breaks are therefore written as control characters that are never valid in XML.
_LINE_BREAKS = "\n\r"
_LINE_BREAK_PLACEHOLDERS = "\x01\x02"


def parse_dump_pages(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Return the ``title`` and ``targets`` of every page line, staged so that the dump is parsed only once."""
    return Staged(
        extract_page_targets(parse_pages(lines, on_error)).select("title", "targets")
    ).frame


def rank_dump(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    on_error: OnError = "fail",
    single_file: bool = True,
) -> DataFrame:
    """Rank all pages in a dump, write the ranking to the new directory ``output`` and return it as read back.

    On failure, an exception is raised and no ranking is published. Intermediate tables are always cleaned up.
    """
    walk = Walk.damped(damping)
    if files.exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    with scratch.scope():
        links = extract_links(parse_dump_pages(read_lines(spark, inputs), on_error))
        ranks = rank_pages(links, iterations, [walk])
        write_ranking(
            ranks.withColumn(
                "page", F.translate("page", _LINE_BREAKS, _LINE_BREAK_PLACEHOLDERS)
            ),
            output,
            single_file,
        )
    return read_ranking(spark, output).withColumn(
        "page", F.translate("page", _LINE_BREAK_PLACEHOLDERS, _LINE_BREAKS)
    )
