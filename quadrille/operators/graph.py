"""The link graph as adjacency lists, partitioned for iteratively propagating values along its links.

The links are shuffled once, into one *adjacency* row per source page. A page with more than
``SLICE_LINKS`` links is a *hub*: its row is split into slices spread across tasks, and its duplicate
links are aggregated. Row and task sizes are therefore independent of any one page's degree. There is at
least one partition per ``LINKS_PER_TASK`` links, so task size does not grow with the graph either.

A row's ``targets`` are pairs of ``dst`` and ``n_links``. They always include the page itself with 0
links, so that a page without inbound links still appears in every aggregation over targets.
"""

import math
from collections.abc import Iterable, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.operators.joins import join_lookup
from quadrille.operators.links import link_counts, compute_out_degrees
from quadrille.scratch import Staged
from quadrille.session import get_core_count, get_shuffle_partitions
from quadrille.store import BucketSpec

SLICE_LINKS = 50_000
LINKS_PER_TASK = 500_000

_MIN_LINKS_PER_TASK = 100_000


class LinkGraph:
    """A graph's adjacency rows (``page, slice, out_degree, targets``) and its hub pages.

    Inside a ``with`` block the rows are cached, partitioned and sorted for a sort-merge join, so that an
    iteration shuffles and sorts only values, never the links. Lost cache blocks are recomputed from the input.
    """

    def __init__(self, adjacency: DataFrame, degrees: "_Degrees"):
        self.adjacency = adjacency
        self._degrees = degrees

    @classmethod
    def from_links(cls, links: DataFrame) -> Self:
        """Build a graph from ``src, dst`` rows. They are read more than once, so stage them if costly to compute."""
        degrees = _Degrees.measure(compute_out_degrees(links))
        self_link_sql = "struct(page AS dst, 0L AS n_links)"
        targets = F.expr(
            f"concat(collect_list(struct(dst, n_links)), array({self_link_sql})) AS targets"
        )
        if degrees.hubs is None:
            by_page = degrees.placed(
                links.selectExpr("src AS page", "dst", "1L AS n_links")
            ).groupBy("page")
            return cls(
                by_page.agg(
                    F.expr("0 AS slice"), F.expr("count(*) AS out_degree"), targets
                ),
                degrees,
            )

        hubs = degrees.hubs.select("page AS src", "out_degree", "slices")
        non_hub_links = join_lookup(links, hubs, ["src"], "anti").selectExpr(
            "src AS page", "0 AS slice", "dst", "1L AS n_links"
        )
        hub_links = link_counts(
            join_lookup(links, hubs, ["src"]), "out_degree", "slices"
        ).selectExpr(
            "src AS page",
            "int(pmod(xxhash64(dst), slices)) AS slice",
            "dst",
            "n_links",
            "out_degree",
        )
        by_slice = degrees.placed(
            non_hub_links.unionByName(hub_links, allowMissingColumns=True)
        ).groupBy("page", "slice")
        return cls(
            by_slice.agg(
                F.expr("coalesce(max(out_degree), count(*)) AS out_degree"), targets
            ),
            degrees,
        )

    @classmethod
    def from_adjacency(
        cls, adjacency: DataFrame, buckets: BucketSpec | None = None
    ) -> Self:
        """Build a graph from stored adjacency rows, reusing their partitioning if still bucketed by ``buckets``."""
        if buckets is None:
            degrees = _Degrees.measure(_get_page_sizes(adjacency))
            return cls(degrees.placed(adjacency), degrees)
        hubs = (
            Staged(_get_page_sizes(adjacency.filter("slice > 0")))
            if "slice" in buckets.key
            else None
        )
        return cls(
            adjacency, _Degrees(_get_page_sizes(adjacency), hubs, buckets.number)
        )

    def __enter__(self) -> Self:
        self.adjacency = self.adjacency.sortWithinPartitions(
            self._degrees.row_key
        ).persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.adjacency.unpersist()

    def buckets(self) -> BucketSpec:
        """Return the bucket spec that preserves the partitioning of the adjacency rows on write."""
        return BucketSpec(self._degrees.partitions, self._degrees.row_key)

    def sources(self) -> DataFrame:
        """Return ``page`` and ``out_degree`` for the pages with outgoing links."""
        return self._degrees.sources.select("page", "out_degree")

    def contributions(
        self, values: DataFrame | None, defaults: Mapping[str, Column]
    ) -> DataFrame:
        """Return each distinct ``src, dst`` edge with its contribution for each value column.

        A page divides its values evenly among its links. ``defaults`` maps each value column to its
        default for pages missing from ``values``. If ``values`` includes this graph's
        ``out_degree``, dead ends are filtered out before the join.
        """
        # Duplicate links share a slice, so including the slice in the grouping key avoids a shuffle.
        by_edge = (
            self._flows(values, defaults)
            .filter("n_links > 0")
            .groupBy("src", "slice", "dst")
        )
        return by_edge.agg(*_build_sum_exprs(defaults)).drop("slice")

    def inbound(
        self, values: DataFrame | None, defaults: Mapping[str, Column]
    ) -> DataFrame:
        """Return every page with its ``out_degree`` and the sum of its inbound contributions, or 0 if it has none.

        Contributions are aggregated map-side, so a target with high in-degree shuffles only one row per task.
        """
        out_degree = F.expr("max(if(n_links = 0, out_degree, 0L)) AS out_degree")
        return (
            self._flows(values, defaults)
            .groupBy(F.expr("dst AS page"))
            .agg(out_degree, *_build_sum_exprs(defaults))
        )

    def _flows(
        self, values: DataFrame | None, defaults: Mapping[str, Column]
    ) -> DataFrame:
        if values is None:
            rows = self.adjacency.withColumns(dict(defaults))
        else:
            source_values = (
                values.filter("out_degree > 0")
                if "out_degree" in values.columns
                else values
            )
            rows = self.adjacency.join(
                self._per_row(source_values.select("page", *defaults)),
                self._degrees.row_key,
                "left",
            )
            rows = rows.withColumns(
                {name: F.coalesce(name, default) for name, default in defaults.items()}
            )
        links = rows.selectExpr(
            "page", "slice", "out_degree", *defaults, "inline(targets)"
        )
        contribution_exprs = (
            f"{name} / out_degree * n_links AS {name}" for name in defaults
        )
        return links.selectExpr(
            "page AS src", "slice", "dst", "out_degree", "n_links", *contribution_exprs
        )

    def _per_row(self, values: DataFrame) -> DataFrame:
        """Replicate each hub's values across its slices for the join with the adjacency rows."""
        if (hubs := self._degrees.hubs) is not None:
            with_slice_counts = values.join(
                hubs.select("page", "slices").join_side(), "page", "left"
            )
            values = with_slice_counts.selectExpr(
                *values.columns, "explode(sequence(0, nvl(slices, 1) - 1)) AS slice"
            )
        return self._degrees.beside_links(values).hint("merge")


def count_links_per_edge(adjacency: DataFrame) -> DataFrame:
    """Return one ``page, out_degree, dst, n_links`` row per distinct edge, regardless of how pages are sliced."""
    links = adjacency.selectExpr(
        "page", "slice", "out_degree", "inline(targets)"
    ).filter("n_links > 0")
    return (
        links.groupBy("page", "slice", "out_degree", "dst")
        .agg(*_build_sum_exprs(["n_links"]))
        .drop("slice")
    )


def format_adjacency_lists(adjacency: DataFrame, separator: str) -> DataFrame:
    """Return each ``page`` with ``out_links``, a delimited string of its sorted targets, including duplicates.

    A hub's targets are range-partitioned, then sorted and formatted in parallel; one task concatenates the results.
    """
    links = adjacency.selectExpr("page", "inline(targets)").filter("n_links > 0")
    partitioned = links.repartitionByRange("page", "dst").withColumn(
        "piece", F.spark_partition_id()
    )
    targets_sql = "transform(sort_array(collect_list(struct(dst, n_links))), to -> array_repeat(to.dst, int(to.n_links)))"
    chunks = partitioned.groupBy("page", "piece").agg(
        F.array_join(F.flatten(F.expr(targets_sql)), separator).alias("text")
    )
    sorted_chunks = F.expr("sort_array(collect_list(struct(piece, text))).text")
    return chunks.groupBy("page").agg(
        F.array_join(sorted_chunks, separator).alias("out_links")
    )


def _build_sum_exprs(columns: Iterable[str]) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def _get_page_sizes(adjacency: DataFrame) -> DataFrame:
    return adjacency.groupBy("page").agg(
        F.expr("max(out_degree) AS out_degree"), F.expr("max(slice) + 1 AS slices")
    )


class _Degrees:
    """A graph's source pages and the partitioning derived from their out-degrees."""

    def __init__(self, sources: DataFrame, hubs: Staged | None, partitions: int):
        self.sources = sources
        self.hubs = hubs
        self.partitions = partitions
        # Without hubs, partition by page alone to match the aggregation key, which saves a shuffle per iteration.
        self.row_key = ["page"] if self.hubs is None else ["page", "slice"]

    @classmethod
    def measure(cls, sources: DataFrame) -> Self:
        """Identify hubs and choose the partitioning from one pass over the source pages."""
        if "slices" not in sources.columns:
            sources = sources.withColumn(
                "slices", F.expr(f"int(ceil(out_degree / {SLICE_LINKS}))")
            )
        staged = Staged(
            sources,
            links=F.expr("nvl(sum(out_degree), 0)"),
            hubs=F.expr("count_if(slices > 1)"),
        )
        hubs = (
            Staged(staged.frame.filter("slices > 1"))
            if staged.metrics["hubs"]
            else None
        )
        return cls(
            staged.frame,
            hubs,
            _choose_partition_count(sources.sparkSession, staged.metrics["links"]),
        )

    def placed(self, links: DataFrame) -> DataFrame:
        """Repartition links before aggregation, with an explicit partition count to prevent AQE coalescing."""
        return links.repartition(self.partitions, *self.row_key)

    def beside_links(self, values: DataFrame) -> DataFrame:
        """Co-partition values with links. Skipped at the session's partition count, where page sums may already match."""
        return (
            values
            if self.partitions == get_shuffle_partitions(values.sparkSession)
            else self.placed(values)
        )


def _choose_partition_count(spark: SparkSession, n_links: int) -> int:
    """Return the session's shuffle partition count, scaled down for a small graph or up for a large one."""
    target_count = max(get_core_count(spark), math.ceil(n_links / _MIN_LINKS_PER_TASK))
    default_count = get_shuffle_partitions(spark)
    return max(
        target_count if 2 * target_count < default_count else default_count,
        math.ceil(n_links / LINKS_PER_TASK),
    )
