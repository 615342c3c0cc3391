"""Running totals over groups of any size."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged


class SortedRuns:
    """Rows range-partitioned into consecutive runs by ``order``, so that no task has to process a whole group.

    ``rows`` holds the data with its partition id in ``run``. The grouping columns ``by`` must be non-null.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        weight: Column,
    ):
        self._by = list(by)
        self._order = list(order)
        self._weight = weight
        self._staged = Staged(
            rows.repartitionByRange(*by, *order).withColumn(
                "run", F.spark_partition_id()
            )
        )
        self.rows = self._staged.frame

    def with_totals(self, run_filter: Column | None = None) -> DataFrame:
        """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's weight.

        ``run_filter`` limits the result to matching runs. It may reference the grouping columns, ``total``, and
        ``run_start`` and ``run_end``, the cumulative weights at which a run begins and ends.
        """
        run_weights = self.rows.groupBy(*self._by, "run").agg(
            F.sum(self._weight).alias("weight")
        )
        group_window = Window.partitionBy(*self._by)
        run_end = F.sum("weight").over(group_window.orderBy("run"))
        bounds = run_weights.withColumns(
            {
                "run_start": run_end - F.col("weight"),
                "run_end": run_end,
                "total": F.sum("weight").over(group_window),
            }
        )
        offsets = Staged(
            (bounds if run_filter is None else bounds.filter(run_filter)).drop(
                "weight", "run_end"
            )
        )
        window = (
            Window.partitionBy(*self._by, "run")
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        before = F.col("run_start") + F.sum(self._weight).over(window) - self._weight
        return (
            join_lookup(self.rows, offsets, [*self._by, "run"])
            .withColumn("before", before)
            .drop("run", "run_start")
        )

    def replacing(self, previous: "SortedRuns | None") -> Self:
        """Release the staged data of ``previous``, the runs from the preceding loop iteration."""
        self._staged.replacing(previous and previous._staged)
        return self
