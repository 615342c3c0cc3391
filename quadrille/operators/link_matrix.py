"""The link graph as a sparse block matrix, for ranking algorithms that run many iterations.

It is more expensive to build than a ``LinkGraph``, but each iteration shuffles arrays of partial sums instead of
one row per target, and can skip links to dead ends (dangling nodes), which propagate no rank.

Pages are partitioned into *blocks* by id, with separate blocks for dead ends. A *vector* is a ``block, values``
DataFrame with one value per page. A block's outgoing links form one *tile*, or several if a high-degree page skews
the block. The block count scales with the number of links, so row and task sizes do not grow with the graph.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.functions import link_cells
from quadrille.operators.links import link_counts
from quadrille.operators.page_ids import IndexedLinks
from quadrille.scratch import Staged
from quadrille.session import get_core_count

TILE_LINKS = 4_000_000

_MIN_LINKS_PER_TASK = 200_000


class LinkMatrix:
    """Tiled adjacency matrix of a graph with ``n_pages`` pages, of which ``n_dead_ends`` have no outgoing links.

    Use it as a context manager to cache the tiles, so that iterations shuffle only values, never links. Lost cache
    blocks are recomputed from the input.
    """

    def __init__(self, indexed: IndexedLinks):
        pages = indexed.pages.frame.select("id", "out_degree", "in_degree")
        n_links = pages.agg(F.expr("nvl(sum(out_degree), 0)")).first()[0]
        self._n_blocks = n = _choose_block_count(
            n_links, get_core_count(pages.sparkSession)
        )
        partitioned = self._by_block(
            pages.withColumn(
                "block", F.expr(f"int(pmod(id, {n})) + if(out_degree = 0, {n}, 0)")
            )
        )
        block_metadata = partitioned.groupBy("block").applyInArrow(
            link_cells.describe_block, from_arrow_schema(link_cells.BLOCK_SCHEMA)
        )
        self._blocks = Staged(block_metadata).frame

        self._sizes = {}
        links_out = [0] * n
        links_in = [0] * n
        for row in self._blocks.drop("ids", "out_degrees").collect():
            self._sizes[row.block] = row.n_pages
            links_out[row.block % n] += row.links_out
            links_in[row.block % n] += row.links_in
        self.n_pages: int = indexed.pages.rows
        self.n_dead_ends: int = sum(
            size for block, size in self._sizes.items() if block >= n
        )
        self._leaving = _Tiling(links_out)
        self._tiles = self._lay_out(indexed.links, _Tiling(links_in))

    def __enter__(self) -> Self:
        self._tiles = self._tiles.persist()
        # Materialize the cache: later query plans only see its partitioning once it is populated.
        self._tiles.count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._tiles.unpersist()

    @property
    def has_links(self) -> Column:
        """Whether a vector row holds pages with outgoing links rather than dead ends."""
        return F.col("block") < self._n_blocks

    def filled(self, value: float) -> DataFrame:
        """Return a vector with the same value for every page."""
        return self._blocks.select(
            "block",
            F.array_repeat(F.lit(value), F.expr("int(n_pages)")).alias("values"),
        )

    def inbound(
        self, vector: DataFrame, include_dead_ends: bool = True, tolerance: float = 0.0
    ) -> DataFrame:
        """Sum each page's incoming contributions, with every page's value split evenly across its outgoing links.

        If ``include_dead_ends`` is false, the resulting vector covers only pages with outgoing links, which is all
        the next iteration needs. Each tile's contribution to a page may have a rounding error of up to
        ``tolerance``; with rounding, smaller values take fewer bytes to shuffle.
        """
        block_sizes = self._sizes
        cells_expr = "concat(onward, final)" if include_dead_ends else "onward"
        offset = (
            2.0 ** math.floor(math.log2(tolerance / math.ulp(1.0)))
            if tolerance > 0
            else 0.0
        )
        tiles = self._tiles.join(
            self._leaving.copies(vector.where(self.has_links)).hint("merge"), "tile"
        )
        partial_sums = tiles.selectExpr(
            "block", "values", "out_degrees", f"{cells_expr} AS cells"
        ).mapInArrow(
            lambda batches: link_cells.compute_partial_sums(batches, offset),
            from_arrow_schema(link_cells.PARTIAL_SUM_SCHEMA),
        )
        grouped_sums = self._by_block(partial_sums).groupBy("block")
        return grouped_sums.applyInArrow(
            lambda partials: link_cells.merge_partial_sums(
                partials, block_sizes, offset
            ),
            from_arrow_schema(link_cells.VECTOR_SCHEMA),
        )

    def side_by_side(self, vector: DataFrame, **others: DataFrame) -> DataFrame:
        """Inner-join vectors on ``block``, adding the values of each of ``others`` under its keyword name."""
        joined = self._by_block(vector.select("block", "values"))
        for name, other in others.items():
            joined = joined.join(
                self._by_block(other.selectExpr("block", f"values AS {name}")).hint(
                    "merge"
                ),
                "block",
            )
        return joined

    def per_page(self, vector: DataFrame, value_col: str) -> DataFrame:
        """Explode a vector into one row per page, with the id in ``page`` and the value in ``value_col``."""
        blocks = self.side_by_side(
            vector, ids=self._blocks.selectExpr("block", "ids AS values")
        )
        return blocks.selectExpr("inline(arrays_zip(ids, values))").toDF(
            "page", value_col
        )

    def _lay_out(self, links: DataFrame, inbound_tiling: "_Tiling") -> DataFrame:
        """Build one row per tile, with cells targeting dead ends in ``final`` and all other cells in ``onward``."""
        n = self._n_blocks
        source_blocks = self._blocks.where(self.has_links)
        links = links.withColumn("block", F.expr(f"int(pmod(src, {n}))"))
        weighted_links = links.withColumn("n_links", F.expr("1L"))
        if self._leaving.crowded:
            # Hashing by target cannot spread duplicates of a link, so pre-aggregate them before the shuffle.
            is_skewed = F.col("block").isin(self._leaving.crowded)
            weighted_links = weighted_links.where(~is_skewed).unionByName(
                link_counts(links.where(is_skewed), "block")
            )
        source_cells = self._leaving.cells(
            weighted_links,
            "dst",
            source_blocks,
            lambda rows, ids: link_cells.partition_into_cells(rows, ids, n),
        )
        source_cells = source_cells.withColumnRenamed("tile", "source_tile")
        cells = self._leaving.placed(
            inbound_tiling.cells(
                source_cells, "source_tile", self._blocks, link_cells.locate_targets
            )
        )
        cell = F.struct("block", "targets", "lengths", "sources", "n_links")
        tiles = cells.groupBy("tile").agg(
            F.collect_list(F.when(self.has_links, cell)).alias("onward"),
            F.collect_list(F.when(~self.has_links, cell)).alias("final"),
        )
        degrees = self._leaving.copies(
            source_blocks.select("block", "out_degrees")
        ).drop("block")
        return tiles.join(degrees.hint("merge"), "tile")

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")


class _Tiling:
    """Assigns tile ids to each block based on its link count. Each tile maps to its own partition."""

    def __init__(self, links_per_block: Sequence[int]):
        tile_counts = [
            max(1, round(n_links / TILE_LINKS)) for n_links in links_per_block
        ]
        self.crowded = [block for block, count in enumerate(tile_counts) if count > 1]
        self._n_tiles = sum(tile_counts)
        bounds = F.expr(
            f"array({', '.join(map(str, accumulate(tile_counts, initial=0)))})"
        )
        self._first, self._stop = (
            F.get(bounds, F.col("block") % len(tile_counts) + offset)
            for offset in (0, 1)
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Repartition rows by ``tile``."""
        return df.repartitionById(self._n_tiles, "tile")

    def copies(self, blocks: DataFrame) -> DataFrame:
        """Replicate each row to every tile of its ``block``."""
        return self.placed(
            blocks.withColumn(
                "tile", F.explode(F.sequence(self._first, self._stop - 1))
            )
        )

    def cells(
        self,
        df: DataFrame,
        hash_col: str,
        blocks: DataFrame,
        build_cells: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Hash rows across the tiles of their ``block`` and apply ``build_cells`` to each tile's rows and page ids."""
        tile = self._first + F.pmod(F.hash(hash_col), self._stop - self._first)
        grouped_rows = self.placed(df.withColumn("tile", tile).drop("block")).groupBy(
            "tile"
        )
        grouped_ids = self.copies(blocks.select("block", "ids")).groupBy("tile")
        return grouped_rows.cogroup(grouped_ids).applyInArrow(
            build_cells, from_arrow_schema(link_cells.CELL_SCHEMA)
        )


def _choose_block_count(n_links: int, n_cores: int) -> int:
    """Return enough blocks for at most ``TILE_LINKS`` links per tile.

    The count is rounded up to a multiple of ``n_cores`` unless the graph is small.
    """
    min_blocks = max(1, math.ceil(n_links / TILE_LINKS))
    return max(
        min_blocks,
        min(n_cores * math.ceil(min_blocks / n_cores), n_links // _MIN_LINKS_PER_TASK),
    )
