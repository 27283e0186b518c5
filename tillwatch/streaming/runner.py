"""Helpers for starting, running and stopping streaming queries."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.sources.files import SharedPath
from tillwatch.sources.store import Batch, ParquetTable

# A trigger is a processing-time interval, or AVAILABLE_NOW to process all available data and then stop.
DEFAULT_TRIGGER = "5 seconds"
WITHOUT_PAUSE = "0 seconds"
AVAILABLE_NOW = "available-now"

COMPACT_EVERY = 100

# State grows with the number of accounts or buckets, so keep it off-heap unless the session overrides this.
OFF_HEAP_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new checkpoints, unless the session already configures a provider."""
    for key, value in OFF_HEAP_STATE.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def bind_output_to_checkpoint(
    spark: SparkSession, output: str, checkpoint: str
) -> None:
    """Bind a stateful query's output directory to its checkpoint. Raise `ValueError` if it is bound to another.

    A new checkpoint starts with empty state, so its aggregates would silently mix with the existing ones.
    """
    stream_id = (SharedPath(spark, checkpoint) / "stream_id").remember(uuid.uuid4().hex)
    if (SharedPath(spark, output) / "_stream_id").remember(stream_id) != stream_id:
        raise ValueError(
            f"{output} was written from another checkpoint. Resume that one, or choose a new output"
        )


def start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Start a query, resuming from the checkpoint if one exists."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", str(checkpoint))
        .trigger(**trigger_options)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger: str,
    mode: str = "append",
    first_id: int = 0,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` for each micro-batch, flagging possible retries."""
    # Spark logs a batch's offsets before running it, so only a logged batch can be a retry.
    logged_ids = (SharedPath(stream.sparkSession, checkpoint) / "offsets").numbered()
    last_logged_id = max(logged_ids, default=-1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cached batches are too short-lived to benefit from compression. This only affects the stream's cloned session.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        batch_handler(
            batch_df, Batch(first_id + batch_id, is_retry=batch_id <= last_logged_id)
        )

    return start_query(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        trigger,
    )


def compact_when_due(table: ParquetTable, batch: Batch) -> None:
    """Periodically compact a table of running aggregates so that it does not grow with the number of batches.

    Call this before the batch writes. Retries skip compaction, so that the table's pre-batch state
    stays readable. Buckets are compacted round-robin, so no batch rewrites the whole table.
    """
    num_buckets = table.spec.buckets
    cycle_index = batch.id % COMPACT_EVERY
    due_buckets = range(
        cycle_index * num_buckets // COMPACT_EVERY,
        (cycle_index + 1) * num_buckets // COMPACT_EVERY,
    )
    if due_buckets and batch.id and not batch.is_retry:
        table.compact(list(map(str, due_buckets)))


def run_until(
    query: StreamingQuery, stop_event: threading.Event, poll_seconds: float = 0.2
) -> None:
    """Block until the query terminates. If `stop_event` is set, let the current batch finish and stop the query."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress and progress.batchId

    while not stop_event.is_set():
        if query.awaitTermination(poll_seconds):
            return
    last_completed_id = get_last_batch_id()
    while query.status["isTriggerActive"] and get_last_batch_id() == last_completed_id:
        if query.awaitTermination(poll_seconds):
            return
    query.stop()
