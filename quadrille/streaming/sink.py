"""Exactly-once delivery of micro-batches into a ``VersionedStore``.

Spark's checkpoint tracks the input offsets of each batch and replays the last batch after a restart.
Each batch's result is committed together with its id, so a replay of a committed batch is skipped.
"""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quadrille import scratch
from quadrille.session import at_most_partitions, get_core_count
from quadrille.store import VersionedStore

Trigger = Mapping[str, Any]

# Process all available data and stop. Pass ``{"processingTime": "1 minute"}`` instead to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Session config key for the maximum number of state store partitions in a new streaming aggregation.
STATE_PARTITIONS_KEY = "spark.quadrille.streaming.statePartitions"

_DEFAULT_STATE_PARTITIONS = 64


def start_foreach_batch(
    stream_df: DataFrame,
    store: VersionedStore,
    commit_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``commit_batch`` for each uncommitted micro-batch.

    The callback must record the batch id under ``batch_id`` in the committed version's ``notes``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = store.latest()
        last_batch_id = (
            latest_version.notes.get("batch_id", -1) if latest_version else -1
        )
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{store.path} holds batch {last_batch_id}, but its checkpoint is back at {batch_id}"
            )
        if last_batch_id == batch_id:
            # Spark only updates its state store if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch.scope():
            commit_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query's shuffle partition count is fixed when it starts. These aggregations hold little state, and each
    # shuffle partition adds a state store to commit in every batch, so cap the count.
    spark = stream_df.sparkSession
    limit = spark.conf.get(STATE_PARTITIONS_KEY, None) or min(
        get_core_count(spark), _DEFAULT_STATE_PARTITIONS
    )
    partition_cap = at_most_partitions(spark, int(limit))
    with nullcontext() if output_mode == "append" else partition_cap:
        return writer.start(checkpointLocation=f"{store.path}/checkpoint")
