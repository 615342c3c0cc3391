"""Streaming category forecasts: incremental training on incident reports, and scoring of forecast requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrille.jobs.category_forecast import FEATURES, LABEL, MODEL_METADATA
from quadrille.operators.forecasts import predict_top_k, with_smoothing
from quadrille.operators.naive_bayes import NaiveBayes, Scoring, compute_feature_counts
from quadrille.scratch import Staged
from quadrille.sources.changing_tables import AppendOnlyTable
from quadrille.store import VersionedStore
from quadrille.streaming.sink import AVAILABLE_NOW, Trigger, start_foreach_batch


class ClassCounts:
    """The forecast model's counts, committed after every batch and readable with ``NaiveBayes.load``.

    The streaming state is the model itself and does not grow with the report count, so late data is never dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedStore(spark, path)

    def start(
        self, incidents: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that updates the counts from a stream of incident reports."""
        counts_df = compute_feature_counts(incidents, LABEL, FEATURES)
        return start_foreach_batch(
            counts_df, self._store, self._publish, trigger, output_mode="complete"
        )

    def read(self) -> DataFrame:
        """Return ``feature, feature_value, category, cnt`` as of the latest batch."""
        return self._store.read(self._store.current().parts["counts"])

    def _publish(self, counts_df: DataFrame, batch_id: int) -> None:
        parts = {"counts": self._store.write(counts_df)}
        self._store.commit(
            self._store.latest(), parts, batch_id=batch_id, **MODEL_METADATA
        )


class RequestAnswers:
    """Stores one prediction per forecast request, even with duplicate or late delivery.

    Requests are deduplicated against the stored predictions. A watermark would evict old request IDs,
    and a state store without one would hold a second copy of every ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendOnlyTable(spark, path)

    def start(
        self,
        requests: DataFrame,
        model: NaiveBayes,
        scoring: Scoring = "laplace",
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start a query that scores a stream of requests with a pretrained model."""
        return start_foreach_batch(
            requests, self._table.store, partial(self._answer, model, scoring), trigger
        )

    def read(self) -> DataFrame:
        """Return ``request_id, status, category, score``; the status is ``ok``, ``bad_alpha`` or ``no_match``."""
        return self._table.read()

    def _answer(
        self, model: NaiveBayes, scoring: Scoring, requests: DataFrame, batch_id: int
    ) -> None:
        predictions_df = predict_top_k(
            model, self._unanswered(requests), k=1, scoring=scoring
        )
        top_predictions_df = predictions_df.selectExpr(
            "request_id",
            "smoothing",
            "if(answers[0].score > 0, answers[0], NULL) AS leader",
        )
        status = "CASE WHEN smoothing IS NULL THEN 'bad_alpha' WHEN leader IS NULL THEN 'no_match' ELSE 'ok' END"
        results_df = top_predictions_df.selectExpr(
            "request_id", f"{status} AS status", "leader.category", "leader.score"
        )
        self._table.merge(results_df, batch_id)

    def _unanswered(self, requests: DataFrame) -> DataFrame:
        distinct_df = with_smoothing(
            requests.select("request_id", *FEATURES, "alpha").distinct()
        )
        batch = Staged(distinct_df, lowest=F.min("request_id"))
        if not self._table.exists():
            return batch.frame
        # IDs increase over time, so the range filter lets the scan skip older predictions.
        # The rest are joined without a shuffle when the batch is broadcast.
        recent_ids_df = (
            self.read()
            .select("request_id")
            .filter(F.col("request_id") >= batch.metrics["lowest"])
        )
        duplicate_ids = batch.derive(
            recent_ids_df.join(batch.join_side(), "request_id", "semi")
        )
        return Staged(
            batch.frame.join(duplicate_ids.join_side(), "request_id", "anti")
        ).frame
