"""Link extraction from pages and edits, and basic link graph statistics.

*Links* are ``src, dst`` rows, one per occurrence: duplicates and self-links are included, and names are
matched exactly. *Outlines* are pages reduced to a ``title`` and an array of link ``targets``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.frames import with_columns_evaluated_once
from quadrille.functions.markup import (
    LINK_PATTERN,
    canonical_name,
    is_redirect,
    extract_link_targets,
)
from quadrille.functions.text import trimmed
from quadrille.operators.joins import join_lookup
from quadrille.operators.page_ids import assign_page_ids
from quadrille.operators.selection import get_latest_per_key
from quadrille.scratch import Staged

EDIT_VERSION_COLUMNS = ("edited_at", "edit_id")


def trim_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the given name columns."""
    return df.withColumns({name: trimmed(name) for name in columns})


def clean_links(raw_links: DataFrame) -> DataFrame:
    """Trim ``src`` and ``dst`` in a raw export and drop links where either is null or empty."""
    return trim_names(raw_links.select("src", "dst"), ["src", "dst"]).filter(
        "src != '' AND dst != ''"
    )


def extract_page_targets(pages: DataFrame, pattern: str = LINK_PATTERN) -> DataFrame:
    """Replace each page's ``body`` with the link ``targets`` extracted from it."""
    return with_columns_evaluated_once(
        pages, targets=extract_link_targets("body", pattern)
    ).drop("body")


def extract_links(outlines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode outlines into one row per link occurrence, with its 1-based position in the page as ``link_no``."""
    occurrences = outlines.select(
        *keep_cols, "title", F.posexplode("targets").alias("position", "dst")
    )
    return occurrences.selectExpr(
        *keep_cols, "position + 1 AS link_no", "title AS src", "dst"
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each title as an outline. Pages that are deleted or have no body have no targets."""
    valid_edits = trim_names(edits, ["title"]).filter("title != ''")
    latest = get_latest_per_key(valid_edits, ["title"], EDIT_VERSION_COLUMNS)
    return extract_page_targets(
        latest.withColumn("body", F.expr("if(deleted OR body IS NULL, '', body)"))
    )


def resolve_links(pages: DataFrame) -> DataFrame:
    """Extract links and resolve them to canonical page names.

    Labels and sections are stripped, spelling variants are normalized, and each target follows at most one redirect.
    Redirect pages produce no links. If a title has several redirects, the one with the lowest ``line_id`` is used.
    """
    outlines = extract_page_targets(pages.withColumn("redirect", is_redirect("body")))
    raw_links = extract_links(
        with_columns_evaluated_once(outlines, title=canonical_name("title")),
        "line_id",
        "redirect",
    )
    normalized = Staged(
        with_columns_evaluated_once(raw_links, dst=canonical_name("dst")).filter(
            "src != '' AND dst != ''"
        )
    ).frame
    redirects = Staged(
        normalized.filter("redirect")
        .groupBy(F.col("src").alias("dst"))
        .agg(F.min_by("dst", F.struct("line_id", "link_no")).alias("forward"))
    )
    joined = join_lookup(normalized.filter("NOT redirect"), redirects, ["dst"], "left")
    links = joined.selectExpr("src", "coalesce(forward, dst) AS dst")
    return links if redirects.small else Staged(links).frame


def get_link_endpoints(links: DataFrame) -> DataFrame:
    """Return each distinct ``page`` that is the source or target of a link."""
    return links.select(F.explode(F.array("src", "dst")).alias("page")).distinct()


def compute_out_degrees(links: DataFrame) -> DataFrame:
    """Compute the ``out_degree`` of each ``page`` with outgoing links."""
    return links.groupBy(F.col("src").alias("page")).agg(
        F.count("*").alias("out_degree")
    )


def link_counts(links: DataFrame, *keep_cols: str) -> DataFrame:
    """Count the occurrences of each distinct link as ``n_links``."""
    return links.groupBy("src", "dst", *keep_cols).agg(F.count("*").alias("n_links"))


def compute_page_degrees(links: DataFrame) -> DataFrame:
    """Compute each page's in- and out-degree, distinct source and target counts, and self-link count.

    The distinct neighbour count is the degree minus the duplicate links, so links are shuffled only as id pairs,
    to find the duplicates. The input is read twice, so stage it first if it is expensive to compute.
    """
    indexed = assign_page_ids(links)
    duplicate_or_self_links = link_counts(indexed.links).filter(
        "n_links > 1 OR src = dst"
    )
    endpoints = duplicate_or_self_links.selectExpr(
        "n_links", "src = dst AS to_self", "posexplode(array(src, dst)) AS (side, id)"
    )
    duplicate_counts = endpoints.groupBy("id").agg(
        F.expr("sum(if(side = 0, n_links - 1, 0)) AS out_repeats"),
        F.expr("sum(if(side = 1, n_links - 1, 0)) AS in_repeats"),
        F.expr("sum(if(side = 0 AND to_self, n_links, 0)) AS self_links"),
    )
    pages = indexed.pages.frame.join(duplicate_counts, "id", "left")
    return pages.selectExpr(
        "page",
        "out_degree",
        "in_degree",
        "out_degree - nvl(out_repeats, 0) AS n_targets",
        "in_degree - nvl(in_repeats, 0) AS n_sources",
        # Null names share an id but do not compare equal, so they never count as self-links.
        "if(page IS NULL, 0, nvl(self_links, 0)) AS self_links",
    )


def find_unlinked_pages(outlines: DataFrame) -> DataFrame:
    """Find existing pages that lack incoming links (``orphan``), outgoing links (``dead_end``) or both (``isolated``).

    Self-links are ignored.
    """
    references = outlines.selectExpr(
        "title", "array_except(targets, array(title)) AS others"
    ).selectExpr(
        "size(others) > 0 AS has_links",
        "posexplode(array_prepend(others, title)) AS (position, page)",
    )
    pages = references.groupBy("page").agg(
        F.expr("count_if(position = 0) AS n_lines"),
        F.expr("any(position = 0 AND has_links) AS links_out"),
        F.expr("any(position > 0) AS linked_to"),
    )
    kind = F.expr(
        "CASE WHEN links_out THEN 'orphan' WHEN linked_to THEN 'dead_end' ELSE 'isolated' END"
    )
    unlinked = pages.filter("n_lines > 0 AND NOT (links_out AND linked_to)")
    return unlinked.select("page", kind.alias("kind"), "n_lines")


def find_missing_pages(outlines: DataFrame) -> DataFrame:
    """Find link targets that have no page, with their distinct source count as ``n_sources``.

    Targets with a label or section are ignored.
    """
    plain_links = extract_links(outlines).filter(
        "NOT contains(dst, '|') AND NOT contains(dst, '#')"
    )
    targets = plain_links.groupBy(F.col("dst").alias("page")).agg(
        F.count_distinct("src").alias("n_sources")
    )
    return targets.join(outlines.selectExpr("title AS page").distinct(), "page", "anti")
