"""Streaming hotspot analysis: windowed incident counts per patrol post, and online k-means clustering."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrille.frames import create_local_df
from quadrille.operators import kmeans
from quadrille.operators.incident_reports import filter_valid_timestamps
from quadrille.operators.posts import Posts
from quadrille.sources.changing_tables import UpsertTable
from quadrille.store import VersionedStore
from quadrille.streaming.sink import AVAILABLE_NOW, Trigger, start_foreach_batch


class WindowCounts:
    """Incident counts per nearest post over sliding event-time windows of whole days.

    Reports can arrive years late and must still be counted, so there is no watermark. The state holds one
    count per post and day, and each batch upserts only the counts that changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["post_id", "window_start"], ["n"])

    def start(
        self,
        incidents: DataFrame,
        posts: Posts,
        days: int = 7,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start a query that counts incident reports, skipping those with an invalid timestamp or coordinates."""
        points = filter_valid_timestamps(
            kmeans.to_points(incidents, "occurred", on_error="drop")
        )
        assigned_df = posts.identify(kmeans.assign(points, posts.centres))
        counts_df = assigned_df.groupBy(
            "post_id", F.window("occurred", f"{days} days", "1 day")
        ).count()
        output_df = counts_df.selectExpr(
            "post_id", "date(window.start) AS window_start", "count AS n"
        )
        return start_foreach_batch(
            output_df,
            self._table.store,
            self._table.merge,
            trigger,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return ``post_id, window_start, n`` as of the latest batch."""
        return self._table.read()


class _Centre(NamedTuple):
    post_id: int
    cx: float
    cy: float
    weight: float = 0.0
    n: int = 0

    def after(self, stats: kmeans.ClusterStats, decay: float) -> "_Centre":
        weight = self.weight * decay + stats.n
        learning_rate = stats.n / weight if stats.n else 0.0
        cx, cy = (
            old + learning_rate * (new - old)
            for old, new in zip((self.cx, self.cy), stats.mean, strict=True)
        )
        return _Centre(self.post_id, cx, cy, weight, self.n + stats.n)


class StreamingKMeans:
    """Online k-means with exponential decay.

    Each batch is assigned to the current centroids. A centroid then moves to the weighted mean of its new points
    and its previous position, which is weighted by its accumulated ``weight`` times ``decay``. A decay of 1
    retains all history; 0 uses only the latest batch. A batch without points leaves the centroids unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedStore(spark, path)

    def start(
        self,
        incidents: DataFrame,
        posts: Posts,
        decay: float = 0.5,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start a query that clusters incident reports, initializing centroids from ``posts`` if none are stored."""
        if not 0 <= decay <= 1:
            raise ValueError(f"decay must lie between 0 and 1, not {decay}")
        if not self._store.latest():
            centroids = [
                _Centre(post_id, *position)
                for post_id, position in zip(posts.ids, posts.centres, strict=True)
            ]
            self._store.commit(None, {}, centres=centroids)
        points = kmeans.to_points(incidents, on_error="drop")
        return start_foreach_batch(
            points, self._store, partial(self._follow, decay), trigger
        )

    def read(self) -> DataFrame:
        """Return each centroid, keyed by its initial post, with its decayed ``weight`` and total point count ``n``."""
        schema = "post_id bigint, cx double, cy double, weight double, n bigint"
        return create_local_df(
            self._store.spark, self._store.current().notes["centres"], schema
        )

    def _follow(self, decay: float, points: DataFrame, batch_id: int) -> None:
        snapshot = self._store.current()
        centroids = [_Centre(*fields) for fields in snapshot.notes["centres"]]
        batch_stats = kmeans.compute_cluster_stats(
            points, [(centroid.cx, centroid.cy) for centroid in centroids]
        )
        if any(stats.n for stats in batch_stats):
            centroids = [
                centroid.after(stats, decay)
                for centroid, stats in zip(centroids, batch_stats, strict=True)
            ]
        self._store.commit(snapshot, {}, batch_id=batch_id, centres=centroids)
