"""Incrementally maintain the incident table and the forecast model's counts from a change feed.

Each update either upserts a full incident record or deletes it. For each incident, the latest update by
``changed_at``, then ``update_id``, takes precedence, regardless of arrival order or duplicate delivery.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.jobs.category_forecast import FEATURES, LABEL, MODEL_METADATA
from quadrille.operators.naive_bayes import compute_feature_counts
from quadrille.operators.selection import get_latest_per_key
from quadrille.scratch import Staged
from quadrille.sources.changing_tables import UpsertTable, count_layers_to_keep
from quadrille.sources.tables import REPORT_FIELDS
from quadrille.store import TablePart, VersionedStore

UPDATE_VERSION = ("changed_at", "update_id")

_MODEL_UPDATE_COLUMNS = ("incident_id", *UPDATE_VERSION, "deleted", LABEL, *FEATURES)


class IncidentTable:
    """Persistent table of the incident reports used as model input."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["incident_id"], UPDATE_VERSION)

    def create(self, incidents: DataFrame) -> None:
        """Write the initial incident records. Any update supersedes them."""
        self._table.create(_as_updates(incidents.select("incident_id", *REPORT_FIELDS)))

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of upserts and deletes."""
        self._table.merge(
            updates.select("incident_id", *REPORT_FIELDS, *UPDATE_VERSION, "deleted")
        )

    def compact(self) -> None:
        """Compact merged changes into the base table to speed up repeated reads."""
        self._table.compact()

    def reports(self) -> DataFrame:
        """Return the non-deleted incidents, each with the ID of its latest update, if any, as ``last_update_id``."""
        active_incidents = self._table.read().filter("NOT deleted")
        return active_incidents.selectExpr(
            "incident_id", *REPORT_FIELDS, "update_id AS last_update_id"
        )


class ModelCounts:
    """A stored forecast model that is updated incrementally instead of retrained. Load it with ``NaiveBayes.load``.

    Applied updates are logged alongside the counts, one layer per batch. The log is used to retract counts when an
    incident changes again and to ignore stale or duplicate updates. The counts and log are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedStore(spark, path)

    def create(self, incidents: DataFrame) -> None:
        """Compute and store the initial feature counts."""
        counts = self._store.write(compute_feature_counts(incidents, LABEL, FEATURES))
        self._store.commit(None, {"counts": counts}, **MODEL_METADATA)

    def counts(self) -> DataFrame:
        """Return the current counts as ``feature, feature_value, category, cnt``."""
        return self._store.read(self._store.current().parts["counts"])

    def merge(self, updates: DataFrame, incidents: DataFrame) -> None:
        """Subtract the changed incidents' previous contributions from the counts and add their new ones.

        ``incidents`` must be the records the model was created from; only the changed ones are recounted.
        """
        store = self._store
        snapshot = self._store.current()
        update_layers = [
            part for name, part in snapshot.parts.items() if name.startswith("applied")
        ]
        with scratch.scope():
            batch = Staged(_get_latest_updates(updates.select(*_MODEL_UPDATE_COLUMNS)))
            history = reduce(
                DataFrame.unionByName,
                map(store.read, update_layers),
                _as_updates(incidents).select(*_MODEL_UPDATE_COLUMNS),
            )
            old_records = Staged(
                _get_latest_updates(
                    history.join(batch.join_side(), "incident_id", "semi")
                )
            ).frame
            new_records = _get_latest_updates(old_records.unionByName(batch.frame))

            signed_records = old_records.withColumn("sign", F.lit(-1)).unionByName(
                new_records.withColumn("sign", F.lit(1))
            )
            count_deltas = compute_feature_counts(
                signed_records.filter("NOT deleted"), LABEL, FEATURES, weight="sign"
            )
            grouped_counts = (
                self.counts()
                .unionByName(count_deltas)
                .groupBy("feature", "feature_value", LABEL)
            )
            counts = store.write(
                grouped_counts.agg(F.sum("cnt").alias("cnt")).filter("cnt != 0")
            )
            update_layers = self._folded([*update_layers, store.write(batch.frame)])
        layers_by_name = {
            f"applied_{index}": layer for index, layer in enumerate(update_layers)
        }
        store.commit(snapshot, {"counts": counts, **layers_by_name}, **snapshot.notes)

    def _folded(self, layers: list[TablePart]) -> list[TablePart]:
        if (n_retained := count_layers_to_keep(self._store, layers)) == len(layers):
            return layers
        recent_updates = reduce(
            DataFrame.unionByName, map(self._store.read, layers[n_retained:])
        )
        return [
            *layers[:n_retained],
            self._store.write(_get_latest_updates(recent_updates)),
        ]


def _as_updates(incidents: DataFrame) -> DataFrame:
    null_version_columns = {
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
    }
    return incidents.withColumns({**null_version_columns, "deleted": F.lit(False)})


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return get_latest_per_key(updates, ["incident_id"], UPDATE_VERSION)
