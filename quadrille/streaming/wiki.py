"""Tables maintained incrementally from streams of wiki dump files and edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrille.operators.links import (
    EDIT_VERSION_COLUMNS,
    get_latest_edits,
    extract_page_targets,
)
from quadrille.sources.changing_tables import UpsertTable, SummingTable
from quadrille.sources.wiki_dump import parse_pages
from quadrille.streaming.sink import AVAILABLE_NOW, Trigger, start_foreach_batch


class InlinkCounts:
    """Running counts of each target's inbound links and of the page lines that link to it.

    Target cardinality is too high for a state store, so each batch's counts are added to the stored table instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SummingTable(spark, path, ["dst"])

    def start(
        self, lines_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start counting links from a stream of dump lines, dropping malformed lines."""
        page_targets_df = extract_page_targets(parse_pages(lines_df, on_error="drop"))
        # Concatenate each line's targets with its distinct targets so one aggregation computes both counts.
        exploded_df = page_targets_df.selectExpr(
            "size(targets) AS n",
            "posexplode(concat(targets, array_distinct(targets))) AS (position, dst)",
        )
        counts_df = exploded_df.selectExpr(
            "dst", "int(position < n) AS n_links", "int(position >= n) AS n_lines"
        )
        return start_foreach_batch(
            counts_df, self._table.store, self._table.merge, trigger
        )

    def read(self) -> DataFrame:
        """Return ``dst, n_links, n_lines`` as of the last batch."""
        return self._table.read()


class LatestPages:
    """The latest edit of each page. Late edits are always accepted but never overwrite a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["page"], EDIT_VERSION_COLUMNS)

    def start(
        self, edits_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start upserting a stream of edits into the table."""
        return start_foreach_batch(edits_df, self._table.store, self._upsert, trigger)

    def read(self) -> DataFrame:
        """Return ``page, edit_id, edited_at, deleted, out_degree`` as of the last batch, including deleted pages."""
        return self._table.read()

    def _upsert(self, edits_df: DataFrame, batch_id: int) -> None:
        out_degree = F.size("targets").cast("bigint").alias("out_degree")
        pages_df = get_latest_edits(edits_df).select(
            F.col("title").alias("page"), "edit_id", "edited_at", "deleted", out_degree
        )
        self._table.merge(pages_df, batch_id)
