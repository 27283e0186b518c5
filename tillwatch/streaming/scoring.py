"""Score topic messages and write transactions, alerts and batch metrics to the store.

Decoding and scoring are stateless and need no shuffle, so the stream scales with its source's
partitions. Late events are never dropped: each is written to the partition for its event date.
"""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    isnotnull,
    isnull,
    lit,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import bucket_start, add_seconds, utc_date
from tillwatch.model.bundle import Model, score_forest
from tillwatch.operators.alerts import route_alerts
from tillwatch.operators.events import (
    filter_accepted_events,
    decode_events,
    filter_rejected_messages,
)
from tillwatch.operators.ordering import with_row_number
from tillwatch.schemas import BATCH_METRIC_COLUMNS, INT, LONG, build_schema
from tillwatch.scratch import persisted
from tillwatch.session import run_concurrently
from tillwatch.sources.feed import LATEST
from tillwatch.sources.files import SharedPath
from tillwatch.sources.store import Batch, Store
from tillwatch.sources.tables import create_single_row_df
from tillwatch.sources.topic import Topic
from tillwatch.streaming.runner import DEFAULT_TRIGGER, start_foreach_batch

log = logging.getLogger(__name__)


def score_messages(messages: DataFrame, model: Model) -> DataFrame:
    """Decode and score every message. Only rejected messages keep their raw key and value."""
    raw_cols = {
        name: when(isnotnull("reject_reason"), col(name))
        for name in ("msg_key", "msg_value")
    }
    return score_forest(decode_events(messages).withColumns(raw_cols), model)


def score_accepted(messages: DataFrame, model: Model) -> DataFrame:
    """Decode messages and score those that pass validation."""
    return score_forest(filter_accepted_events(decode_events(messages)), model)


def _arrival_order() -> list[Column | str]:
    return [unix_micros("arrived_at"), "msg_offset", "partition_no"]


def _batch_aggregations(accepted: Column) -> list[Column]:
    # Use days since the epoch, because Python dates only support the years 1 to 9999.
    return [
        F.min(when(accepted, unix_date("txn_date"))).alias("first_day"),
        count_if(accepted).alias("records"),
        count_if(accepted & col("is_flagged")).alias("alerts"),
    ]


def _to_batch_metrics(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "metric_date": date_from_unix_date("first_day"),
            "records_in_batch": col("records").cast("int"),
            "alerts_in_batch": col("alerts").cast("int"),
        }
    )


def batch_metrics(scored: DataFrame, trigger_seconds: int = 5) -> DataFrame:
    """Count records and alerts per micro-batch for archived messages, simulating the given trigger interval."""
    batches = scored.groupBy(
        add_seconds(bucket_start("arrived_at", trigger_seconds), trigger_seconds).alias(
            "processed_at"
        )
    ).agg(*_batch_aggregations(lit(True)))
    return _to_batch_metrics(
        with_row_number(batches, "number", ["processed_at"])
    ).select(
        (col("number") - 1).alias("batch_id"),
        "metric_date",
        "processed_at",
        "records_in_batch",
        "alerts_in_batch",
    )


def write_transactions(accepted: DataFrame, store: Store, batch: Batch) -> None:
    """Upsert scored events without their labels, keeping the latest arrival for each key."""
    store.transactions.upsert(accepted, _arrival_order(), batch)


def write_alerts(
    accepted: DataFrame, threshold: float, store: Store, batch: Batch
) -> None:
    """Upsert an alert with a severity level for each flagged event."""
    store.alerts.upsert(route_alerts(accepted, threshold), _arrival_order(), batch)


def write_rejects(scored: DataFrame, store: Store, batch: Batch) -> None:
    """Write rejected messages to the quarantine table, partitioned by arrival date."""
    store.quarantine.upsert(
        filter_rejected_messages(scored).withColumn(
            "arrival_date", utc_date("arrived_at")
        ),
        batch=batch,
    )


def write_batch_metrics(
    spark: SparkSession, counts: Row, start_time: float, store: Store, batch: Batch
) -> None:
    """Upsert a batch's counts and the time elapsed since `start_time`."""
    metrics_df = create_single_row_df(
        spark,
        build_schema(**BATCH_METRIC_COLUMNS, first_day=INT, records=LONG, alerts=LONG),
        **counts.asDict(),
        batch_id=batch.id,
        processed_at=datetime.now(UTC),
        avg_latency_ms=(time.monotonic() - start_time) * 1000,
    )
    store.metrics.upsert(_to_batch_metrics(metrics_df), batch=batch)


def store_batch(
    scored: DataFrame, batch: Batch, threshold: float, store: Store
) -> None:
    """Write one persisted micro-batch of `score_messages` output to the store.

    The writes are not atomic, but each is idempotent. The metrics row is written last to mark
    the batch as complete. Tables with no rows to write are skipped.
    """
    spark = scored.sparkSession
    start_time = time.monotonic()
    counts = scored.agg(
        *_batch_aggregations(isnull("reject_reason")),
        count("reject_reason").alias("rejects"),
    ).first()
    accepted = filter_accepted_events(scored)
    writes: list[tuple[int, Callable[[], None]]] = [
        (counts.records, partial(write_transactions, accepted, store, batch)),
        (counts.alerts, partial(write_alerts, accepted, threshold, store, batch)),
        (counts.rejects, partial(write_rejects, scored, store, batch)),
    ]
    run_concurrently(spark, [write for row_count, write in writes if row_count])
    if counts.records:
        write_batch_metrics(spark, counts, start_time, store, batch)
    log.info(
        "Batch %d: %d stored, %d flagged, %d quarantined",
        batch.id,
        *(row_count for row_count, _ in writes),
    )


def first_batch_id(spark: SparkSession, store: Store, checkpoint: str) -> int:
    """Return a checkpoint's first batch id. New checkpoints start after the stored ids to avoid overwriting metrics."""
    marker = SharedPath(spark, checkpoint) / "first_batch_id"
    is_new = (
        not marker.exists() and not (SharedPath(spark, checkpoint) / "offsets").names()
    )
    last_batch_id = (
        store.metrics.read().agg(F.max("batch_id")).first()[0] if is_new else None
    )
    return int(marker.remember(str(0 if last_batch_id is None else last_batch_id + 1)))


def score_stream(
    messages: DataFrame,
    model: Model,
    store: Store,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a query that scores a stream of messages and writes the results to the store.

    Restarting with the same checkpoint resumes processing, even with a different model.
    """

    def process_batch(scored: DataFrame, batch: Batch) -> None:
        with persisted(scored):
            store_batch(scored, batch, model.threshold, store)

    first_id = first_batch_id(messages.sparkSession, store, checkpoint)
    return start_foreach_batch(
        score_messages(messages, model),
        process_batch,
        checkpoint,
        trigger,
        first_id=first_id,
    )


def score_topic(
    topic: Topic,
    model: Model,
    store: Store,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    starting_offsets: str = LATEST,
) -> StreamingQuery:
    """Subscribe to a topic from its latest or earliest offsets and start scoring it."""
    return score_stream(
        topic.read_stream(starting_offsets, checkpoint),
        model,
        store,
        checkpoint,
        trigger,
    )
