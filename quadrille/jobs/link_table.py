"""A persistent link table, loaded from a wiki dump and updated incrementally from edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.operators.links import (
    EDIT_VERSION_COLUMNS,
    extract_links,
    get_latest_edits,
    link_counts,
    extract_page_targets,
)
from quadrille.sources.changing_tables import UpsertTable


class LinkTable:
    """Wiki links, keyed by page because an edit replaces all of a page's links."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["title"], EDIT_VERSION_COLUMNS)

    def create(self, pages: DataFrame) -> None:
        """Write the initial links from a dump's pages. Any edit supersedes them."""
        null_version_columns = [
            "CAST(NULL AS TIMESTAMP_NTZ) AS edited_at",
            "CAST(NULL AS BIGINT) AS edit_id",
        ]
        self._table.create(
            extract_page_targets(pages).selectExpr(
                "title", "targets", *null_version_columns
            )
        )

    def merge(self, edits: DataFrame) -> None:
        """Apply edits and deletions without rereading the dump. The merge is idempotent and order-independent."""
        self._table.merge(
            get_latest_edits(edits).select("title", "targets", *EDIT_VERSION_COLUMNS)
        )

    def compact(self) -> None:
        """Compact merged changes into the base table to speed up repeated reads."""
        self._table.compact()

    def links(self) -> DataFrame:
        """Return one row per link occurrence, with its ``origin``: ``dump`` or ``edit``."""
        page_targets = self._table.read().withColumn(
            "origin", F.expr("if(edit_id IS NULL, 'dump', 'edit')")
        )
        return extract_links(page_targets, "origin").select("src", "dst", "origin")

    def link_counts(self) -> DataFrame:
        """Return one row per distinct link: ``src, dst, n_links, origin``."""
        return link_counts(self.links(), "origin").select(
            "src", "dst", "n_links", "origin"
        )

    def link_versions(self) -> DataFrame:
        """Return ``src, dst, n_links`` with the edit ID and timestamp. An edit that left no links has ``dst`` = ''."""
        pages = self._table.read().filter("edit_id IS NOT NULL OR size(targets) > 0")
        links = pages.selectExpr(
            "title AS src", "explode_outer(targets) AS target", *EDIT_VERSION_COLUMNS
        )
        counts = links.groupBy("src", "target", *EDIT_VERSION_COLUMNS).agg(
            F.count("target").alias("n_links")
        )
        return counts.selectExpr(
            "src", "nvl(target, '') AS dst", "n_links", "edit_id", "edited_at"
        )
