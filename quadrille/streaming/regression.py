"""Per-file linear regressions, updated incrementally from a stream of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrille.operators.least_squares import (
    explode_coefficients,
    solve_summaries,
    summarize,
)
from quadrille.sources.changing_tables import UpsertTable
from quadrille.sources.numeric_rows import parse_numeric_lines, filter_to_first_width
from quadrille.streaming.sink import AVAILABLE_NOW, Trigger, start_foreach_batch


class StreamingRegression:
    """Per-file coefficients, refitted after each batch from a summary whose size is independent of the row count.

    The line that determines a file's width may arrive last, so a summary is kept for each width seen.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["file_name", "n_features"], ["n_rows"])

    def start(
        self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that refits the models from a stream of raw lines, skipping invalid lines."""
        return start_foreach_batch(lines, self._table.store, self._refit, trigger)

    def read(self) -> DataFrame:
        """Return ``file_name, term, coefficient, n_rows`` as of the latest batch."""
        coefficients_df = explode_coefficients(
            filter_to_first_width(self._table.read()), "file_name", "n_rows"
        )
        return coefficients_df.select("file_name", "term", "coefficient", "n_rows")

    def _refit(self, lines: DataFrame, batch_id: int) -> None:
        summaries = summarize(parse_numeric_lines(lines), ["file_name"])
        if self._table.exists():
            stored_summaries = self._table.read().join(
                lines.select("file_name").distinct(), "file_name", "semi"
            )
            summaries = summaries.union(stored_summaries.select(summaries.columns))
        self._table.merge(solve_summaries(summaries, ["file_name"]), batch_id)
