"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

Rows are partitioned into cells of bounded size, each a contiguous range of leaves; a large leaf spans several cells.
A query is routed once to each cell containing leaves it visits. Only the tree is broadcast.
"""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrille.frames import create_local_df
from quadrille.llm.batches import as_matrix, lengths_to_bounds, concat_ranges
from quadrille.llm.gather import sum_terms, draw
from quadrille.llm.kmeans_tree import KMeansTree
from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged

CELL_ROWS = 4096
QUERIES_PER_TASK = 4096

_QUERIES_AT_ONCE = 256
_SAMPLE_ROWS_PER_LEAF = 8
_RESULT = "query_id long, rank int, vec_id long, score double"


class NeighbourIndex:
    """A nearest neighbour index over the valid rows (``vec_id, embedding``) of a table.

    The tree is fitted on at most ``sample_rows`` distinct vectors, and splits nodes ``branching`` ways until they
    represent ``leaf_rows`` rows or have too few samples. Rows are excluded if their id is null, or if their vector
    is null, zero, contains a null or non-finite component, or does not have the most common dimension. Rows are
    deduplicated, and extra columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 32,
        leaf_rows: int = 64,
        sample_rows: int = 65_536,
        seed: int = 0,
    ):
        if branching < 2 or leaf_rows < 1 or sample_rows < 1:
            raise ValueError(
                "a tree needs two branches per node, a row per leaf and a row to be fitted on"
            )
        staged = Staged(_filter_valid_vectors(vectors))
        width_counts = staged.frame.groupBy(
            F.array_size("vector").alias("width")
        ).count()
        self.width, self.rows = width_counts.orderBy(
            F.desc("count"), "width"
        ).first() or (0, 0)
        if not self.rows:
            return
        valid_df = staged.frame.filter(F.array_size("vector") == self.width)
        width = self.width
        sample = as_matrix(
            draw(valid_df.select("vector"), sample_rows)["vector"], width
        )
        leaf_size = max(
            min(leaf_rows, _SAMPLE_ROWS_PER_LEAF),
            math.ceil(leaf_rows * len(sample) / self.rows),
        )
        self._tree = tree = KMeansTree(sample, branching, leaf_size, seed)

        @F.arrow_udf("int")
        def assign_leaf(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.assign(as_matrix(vectors, width)))

        self._entries = (
            Staged(valid_df.distinct().withColumn("leaf", assign_leaf("vector")))
            .replacing(staged)
            .frame
        )
        leaf_sizes = sum_terms(
            self._entries.selectExpr("leaf AS index", "1 AS value"), tree.leaves
        )
        self._leaf_bounds = lengths_to_bounds(leaf_sizes.astype(np.int64))

    @property
    def leaves(self) -> int:
        """The number of leaves. A search that visits them all is exact."""
        return self._tree.leaves if self.rows else 0

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest rows in each query's first ``visits`` leaves.

        Queries have the schema of the indexed rows and never match their own id. More leaves are visited if there are
        too few candidates. ``score`` is the exact distance in double precision, and ties go to the smaller ``vec_id``.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        if not self.rows:
            return create_local_df(queries.sparkSession, [], _RESULT)
        return self._nearest(self._fitting(queries).distinct(), k, visits).drop("leaf")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, max_queries: int = 128
    ) -> int:
        """Return the minimum number of leaf visits for similar queries to reach the target ``recall`` at ``k``.

        An exact search on at most ``max_queries`` sampled queries provides the ground truth. The visit count
        increases until their mean recall, minus its standard error, reaches the target.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must lie above 0 and be at most 1, not {recall}")
        valid_df = self._fitting(queries)
        if not len(sample := draw(valid_df, max_queries)):
            return 1
        sample_df = queries.sparkSession.createDataFrame(sample, valid_df.schema)
        ground_truth = (
            self._nearest(sample_df, k, self.leaves)
            .select("query_id", "leaf")
            .toArrow()
        )
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        recall_curves = []
        for query_id, query in zip(
            sample["id"].to_pylist(),
            as_matrix(sample["vector"], self.width),
            strict=True,
        ):
            leaf_ranks = np.argsort(
                np.fromiter(self._tree.best_bins_first(query), np.intp)
            )
            if len(hit_ranks := leaf_ranks[true_leaves[query_ids == query_id]]):
                recall_curves.append(
                    np.bincount(hit_ranks, minlength=self.leaves).cumsum()
                    / len(hit_ranks)
                )
        if not recall_curves:
            return 1
        lower_bound = np.mean(recall_curves, axis=0) - np.std(
            recall_curves, axis=0
        ) / math.sqrt(len(recall_curves))
        return int(np.argmax(lower_bound >= recall)) + 1

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.array_size("vector") == self.width
        )

    def _nearest(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Find each query's top ``k``. Hot cells are salted by ``lane``: rows are replicated and queries are split."""
        width = self.width
        routed_df = Staged(self._route(queries, k, visits)).frame
        salt_counts = Staged(
            routed_df.groupBy("cell").agg(
                F.expr(f"int(ceil(count(*) / {QUERIES_PER_TASK})) AS lanes")
            )
        )
        salted_df = join_lookup(routed_df, salt_counts, ["cell"]).withColumn(
            "lane", F.expr("int(pmod(xxhash64(id), lanes))")
        )
        replicated_df = join_lookup(self._cells(), salt_counts, ["cell"]).withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        )

        def search_cell(cell_queries: pa.Table, entries: pa.Table) -> pa.Table:
            cell = _Cell(entries, width)
            starts = range(0, max(len(cell_queries), 1), _QUERIES_AT_ONCE)
            return pa.concat_tables(
                [
                    cell.nearest(cell_queries[start : start + _QUERIES_AT_ONCE], k)
                    for start in starts
                ]
            )

        cogrouped = (
            salted_df.drop("lanes")
            .groupBy("cell", "lane")
            .cogroup(replicated_df.drop("lanes").groupBy("cell", "lane"))
        )
        candidates_df = cogrouped.applyInArrow(
            search_cell, "query_id long, vec_id long, score double, leaf int"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
        ).filter(F.col("rank") <= k)

    def _cells(self) -> DataFrame:
        """Assign rows to cells by hashing each to an offset in its leaf's range, then range-partitioning the offsets."""
        bounds = self._leaf_bounds
        leaf_ranges = pa.table(
            {
                "leaf": np.arange(self.leaves, dtype=np.int32),
                "first": bounds[:-1],
                "end": bounds[1:],
            }
        )
        joined_df = self._entries.join(
            F.broadcast(self._entries.sparkSession.createDataFrame(leaf_ranges)), "leaf"
        )
        cell_expr = (
            f"(first + pmod(xxhash64(id, vector), end - first)) DIV {CELL_ROWS} AS cell"
        )
        return joined_df.selectExpr(cell_expr, "leaf", "id", "vector")

    def _route(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return one row per query and ``cell``, with the ``leaves`` to visit in that cell."""
        tree = self._tree
        width = self.width
        bounds = self._leaf_bounds
        leaf_sizes = np.diff(bounds)
        first_cells = bounds[:-1] // CELL_ROWS
        cell_counts = np.where(
            leaf_sizes > 0, (bounds[1:] - 1) // CELL_ROWS - first_cells + 1, 0
        )

        def route_query(query: np.ndarray) -> list[dict]:
            leaf_order = tree.best_bins_first(query)
            leaves = list(islice(leaf_order, max(visits, 1)))
            while leaf_sizes[leaves].sum() <= k and len(leaves) < len(leaf_sizes):
                leaves.append(next(leaf_order))
            leaves = np.sort(leaves).astype(np.int32)
            cells, starts = np.unique(
                concat_ranges(first_cells[leaves], cell_counts[leaves]),
                return_index=True,
            )
            leaf_groups = np.split(leaves.repeat(cell_counts[leaves]), starts)[1:]
            return [
                {"cell": cell, "leaves": group}
                for cell, group in zip(cells, leaf_groups, strict=True)
            ]

        @F.arrow_udf("array<struct<cell: long, leaves: array<int>>>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            return_type = pa.list_(
                pa.struct({"cell": pa.int64(), "leaves": pa.list_(pa.int32())})
            )
            return pa.array(map(route_query, as_matrix(vectors, width)), return_type)

        return queries.select("id", "vector", F.inline(route_queries("vector")))


class _Cell:
    """The rows of one cell, sorted by leaf."""

    def __init__(self, entries: pa.Table, width: int):
        entries = entries.sort_by("leaf")
        self._ids = entries["id"].to_numpy()
        self._leaves = entries["leaf"].to_numpy()
        self._vectors = as_matrix(entries["vector"], width)

    def nearest(self, batch: pa.Table, k: int) -> pa.Table:
        """Return each query's top ``k`` in its leaves. Matrix products find candidates; exact distances rerank them."""
        ids = batch["id"].to_numpy()
        queries = as_matrix(batch["vector"], self._vectors.shape[1])
        indices = [np.empty(0, np.intp)]
        scores = [np.empty(0)]
        for query, candidate_mask in zip(
            queries, self._shortlists(ids, queries, batch["leaves"], k), strict=True
        ):
            rows = np.flatnonzero(candidate_mask)
            distances = np.sqrt(np.square(self._vectors[rows] - query).sum(axis=1))
            top_k = np.lexsort([self._ids[rows], distances])[:k]
            indices.append(rows[top_k])
            scores.append(distances[top_k])
        query_ids = ids.repeat([len(top_k) for top_k in indices[1:]])
        neighbour_rows = np.concatenate(indices)
        columns = [
            query_ids,
            self._ids[neighbour_rows],
            np.concatenate(scores),
            self._leaves[neighbour_rows],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "leaf"])

    def _shortlists(
        self, ids: np.ndarray, queries: np.ndarray, leaves: pa.ChunkedArray, k: int
    ) -> np.ndarray:
        """Return a query-by-row mask of the visited rows that are among the ``k`` nearest, within rounding error."""
        leaf_ids = pc.list_flatten(leaves).to_numpy()
        query_indices = pc.list_parent_indices(leaves).to_numpy()
        visited = np.zeros((len(queries), len(self._ids)), bool)
        dot_products = np.zeros(visited.shape)
        for leaf in np.unique(leaf_ids):
            query_rows = query_indices[leaf_ids == leaf]
            rows = slice(*np.searchsorted(self._leaves, [leaf, leaf + 1]))
            visited[query_rows, rows] = ids[query_rows, None] != self._ids[rows]
            dot_products[query_rows, rows] = queries[query_rows] @ self._vectors[rows].T
        if len(self._ids) <= k:
            return visited
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(
            self._vectors
        ).sum(axis=1)
        estimates = sq_norms - 2 * dot_products
        error_bound = sq_norms * (4 * (queries.shape[1] + 2) * np.finfo(float).eps)
        thresholds = np.partition(
            np.where(visited, estimates + error_bound, np.inf), k - 1, axis=1
        )[:, [k - 1]]
        return visited & ~(estimates - error_bound > thresholds)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors``, calibrate the index to ``recall`` and search it; see ``NeighbourIndex``."""
    index = NeighbourIndex(vectors)
    return index.search(queries, k, index.calibrate(queries, k, recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(vector, part -> nvl(abs(part) < double('infinity'), false))"
    df = vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, part -> part != 0)"
    )
