"""Streaming aggregations that are kept in Spark's state store and written out as they change.

Rows are pre-aggregated before reaching the state store, so a hot account or bucket costs one row per
task. Tables receive totals rather than increments, so a replayed batch does not double count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import bucket_start
from tillwatch.functions.quality import confusion_counts, f2_from_counts, is_labelled
from tillwatch.operators.accounts import (
    count_by_account,
    select_fraud_counts,
    account_txn_counts,
    hot_accounts,
)
from tillwatch.operators.alerts import score_by_rules
from tillwatch.operators.reports import (
    VELOCITY_SECONDS,
    compute_kpi_counters,
    with_alert_rate,
)
from tillwatch.schemas import DOUBLE, LONG, TIMESTAMP
from tillwatch.scratch import persisted
from tillwatch.sources.snapshots import SnapshotStore
from tillwatch.sources.store import Batch, ParquetTable, TableSpec
from tillwatch.streaming.runner import (
    DEFAULT_TRIGGER,
    bind_output_to_checkpoint,
    compact_when_due,
    configure_rocksdb_state_store,
    start_foreach_batch,
    start_query,
)

VELOCITY = TableSpec(
    "velocity",
    {"bucket_start": TIMESTAMP, "bucket_end": TIMESTAMP, "txn_count": LONG},
    ("bucket_start",),
)
DETECTION_QUALITY = TableSpec(
    "detection_quality",
    {
        "hour_start": TIMESTAMP,
        **dict.fromkeys(("unlabelled", "tn", "fp", "fn", "tp"), LONG),
        "f2_score": DOUBLE,
    },
    ("hour_start",),
)


def _upsert_totals(table: ParquetTable, updates_df: DataFrame, batch: Batch) -> None:
    compact_when_due(table, batch)
    table.upsert(updates_df, [lit(batch.id)], batch)


def _prepare_stateful_query(
    spark: SparkSession, output_path: str, checkpoint: str
) -> None:
    configure_rocksdb_state_store(spark)
    bind_output_to_checkpoint(spark, output_path, checkpoint)


def _start_upsert_query(
    totals: DataFrame, table: ParquetTable, checkpoint: str, trigger: str
) -> StreamingQuery:
    _prepare_stateful_query(totals.sparkSession, table.path, checkpoint)
    return start_foreach_batch(
        totals,
        lambda df, batch: _upsert_totals(table, df, batch),
        checkpoint,
        trigger,
        "update",
    )


def _count_by_window(events: DataFrame, window_seconds: int) -> DataFrame:
    return (
        events.groupBy(window("event_time", f"{window_seconds} seconds"))
        .agg(count("*").alias("txn_count"))
        .select(
            col("window.start").alias("bucket_start"),
            col("window.end").alias("bucket_end"),
            "txn_count",
        )
    )


def stream_velocity(
    events: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    window_seconds: int = VELOCITY_SECONDS,
) -> StreamingQuery:
    """Upsert window counts into a VELOCITY table. With no watermark, late events count and state is never evicted."""
    return _start_upsert_query(
        _count_by_window(events, window_seconds), table, checkpoint, trigger
    )


def stream_final_velocity(
    events: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    window_seconds: int = VELOCITY_SECONDS,
    lateness: str = "10 minutes",
) -> StreamingQuery:
    """Append each window's final count to Parquet and evict its state once the `lateness` watermark passes it."""
    _prepare_stateful_query(events.sparkSession, path, checkpoint)
    watermarked_df = (
        events.dropna(subset="event_time")
        .select("event_time")
        .withWatermark("event_time", lateness)
    )
    writer = (
        _count_by_window(watermarked_df, window_seconds)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return start_query(writer, checkpoint, trigger)


def stream_account_counts(
    scored_df: DataFrame,
    txn_counts: ParquetTable,
    fraud_counts: ParquetTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain the transaction and fraud count tables, upserting only the accounts updated in each batch."""

    def upsert_counts(updates_df: DataFrame, batch: Batch) -> None:
        with persisted(updates_df):
            _upsert_totals(txn_counts, account_txn_counts(updates_df), batch)
            _upsert_totals(fraud_counts, select_fraud_counts(updates_df), batch)

    _prepare_stateful_query(scored_df.sparkSession, txn_counts.path, checkpoint)
    return start_foreach_batch(
        count_by_account(scored_df), upsert_counts, checkpoint, trigger, "update"
    )


def stream_detection_quality(
    scored_df: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain a DETECTION_QUALITY table of hourly confusion matrices and F2 scores from the stream's labels."""
    hourly_counts = scored_df.groupBy(
        bucket_start("event_time", 3600).alias("hour_start")
    ).agg(
        (count("*") - count_if(is_labelled("is_fraud_label"))).alias("unlabelled"),
        *confusion_counts("is_fraud_label", "is_flagged"),
    )
    return _start_upsert_query(
        hourly_counts.withColumn("f2_score", f2_from_counts()),
        table,
        checkpoint,
        trigger,
    )


def stream_kpis(
    events: DataFrame, folder: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> tuple[StreamingQuery, SnapshotStore]:
    """Publish totals and counts by type and severity for rule-scored events after each batch."""
    return _start_snapshot_query(
        with_alert_rate(compute_kpi_counters(score_by_rules(events))),
        f"{folder}/kpis",
        checkpoint,
        trigger,
    )


def stream_hot_accounts(
    events: DataFrame, folder: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> tuple[StreamingQuery, SnapshotStore]:
    """Publish the most frequent senders and recipients after each batch. The state consists of two sketches."""
    return _start_snapshot_query(
        hot_accounts(events), f"{folder}/hot_accounts", checkpoint, trigger
    )


def _start_snapshot_query(
    summary: DataFrame, folder: str, checkpoint: str, trigger: str
) -> tuple[StreamingQuery, SnapshotStore]:
    bind_output_to_checkpoint(summary.sparkSession, folder, checkpoint)
    snapshots = SnapshotStore(summary.sparkSession, folder, summary.schema)
    return (
        start_foreach_batch(
            summary, snapshots.publish, checkpoint, trigger, "complete"
        ),
        snapshots,
    )
