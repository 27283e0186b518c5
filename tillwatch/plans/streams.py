"""Streaming jobs, each run to completion over its archived input.

Jobs that are independent of arrival order stream the archive files in place.
Jobs that depend on arrival order or need to stop midway use a `Replay`.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, octet_length

from tillwatch.model.bundle import load_model
from tillwatch.plans.inputs import CANDIDATE_VERSION, DEPLOYED_VERSION
from tillwatch.schemas import TABLES, build_schema
from tillwatch.scratch import scratch_folder
from tillwatch.sources.feed import LATEST
from tillwatch.sources.store import FRAUD_COUNTS, TXN_COUNTS, ParquetTable, Store
from tillwatch.sources.tables import BOUNDED_BATCHES, read_table, stream_table
from tillwatch.streaming import aggregates
from tillwatch.streaming.baselines import AccountBaselines
from tillwatch.streaming.dashboard import LiveDashboard
from tillwatch.streaming.drill import crash_and_resume, count_store_contents
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.resends import DEDUP_WINDOW_SECONDS, EventDeduplicator
from tillwatch.streaming.retraining import RetrainingPolicy, RetrainingScorer
from tillwatch.streaming.runner import AVAILABLE_NOW, WITHOUT_PAUSE, start_query
from tillwatch.streaming.scoring import score_accepted, score_stream

# Default timestamp for a late subscription or model rollover during a replay.
CHANGEOVER = datetime(2024, 4, 2, tzinfo=UTC)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages", spread=True)


def _arrival_segment_index(*boundaries: datetime) -> Column:
    return sum((col("arrived_at") >= boundary).cast("int") for boundary in boundaries)


def _create_run_dirs(spark: SparkSession) -> tuple[str, str]:
    """Return new output and checkpoint paths for a single job run."""
    run_dir = scratch_folder(spark, "stream")
    return f"{run_dir}/output", f"{run_dir}/checkpoint"


def _summarize_scores_by_model(store: Store, *by: str) -> DataFrame:
    return (
        store.transactions.read()
        .groupBy(*by, "model_version")
        .agg(
            count("*").alias("txn_count"),
            count_if("is_flagged").alias("flagged_count"),
            avg("anomaly_score").alias("mean_score"),
        )
    )


def score_stream_job(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Score topic messages into a store and return the transactions joined with their alert severities."""
    output_dir, checkpoint_dir = _create_run_dirs(spark)
    messages = stream_table(spark, data_dir, "topic_messages", spread=True)
    store = Store.open(spark, output_dir)
    score_stream(
        messages,
        load_model(spark, data_dir, version),
        store,
        checkpoint_dir,
        AVAILABLE_NOW,
    ).awaitTermination()

    join_keys = ["event_time", "transaction_id"]
    transactions = store.transactions.read()
    severities = store.alerts.read().select(
        *join_keys, col("severity").alias("alert_severity")
    )
    return transactions.join(severities, join_keys, "left").select(
        *transactions.columns, "alert_severity"
    )


def score_stream_restart(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Simulate a scorer crash between writes, resume the query and return the store's row counts."""
    replay = Replay.in_equal_parts(
        read_table(spark, data_dir, "topic_messages"), ["msg_offset", "partition_no"]
    )
    store = Store.open(spark, replay.folder)
    crash_and_resume(replay, load_model(spark, data_dir, version), store)
    return count_store_contents(store)


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    changeover: datetime = CHANGEOVER,
    deployed: str = DEPLOYED_VERSION,
    candidate: str = CANDIDATE_VERSION,
) -> DataFrame:
    """Restart the scorer with the candidate model at `changeover` and summarize scores by day and model."""
    replay = Replay(_read_messages(spark, data_dir), _arrival_segment_index(changeover))
    messages = replay.stream(options=BOUNDED_BATCHES)
    store = Store.open(spark, replay.folder)
    for segment_index, version in enumerate([deployed, candidate]):
        model = load_model(spark, data_dir, version)
        replay.run(
            score_stream(messages, model, store, replay.checkpoint, WITHOUT_PAUSE),
            parts=[segment_index],
        )
    return _summarize_scores_by_model(store, "txn_date")


def stream_retraining(
    spark: SparkSession,
    data_dir: str,
    version: str = DEPLOYED_VERSION,
    refit_hours: int = 24,
    window_hours: int = 48,
) -> DataFrame:
    """Retrain at fixed arrival-time intervals and return each model's evaluation results and score summary."""
    policy = RetrainingPolicy(
        every_seconds=3600 * refit_hours, window_seconds=3600 * window_hours
    )
    replay = Replay.by_period(_read_messages(spark, data_dir), policy.every_seconds)
    store = Store.open(spark, replay.folder)
    end_period = max(replay.pending, default=0) + 1
    scorer = RetrainingScorer(
        spark,
        f"{replay.folder}/retraining",
        load_model(spark, data_dir, version),
        store,
        policy,
    )

    def refit() -> None:
        # A replay has no idle time for a refit to finish in, so block until each one completes.
        scorer.enter_period(min(replay.pending, default=end_period))
        scorer.wait_for_refit()

    replay.run(
        scorer.start(
            replay.stream(options=BOUNDED_BATCHES), replay.checkpoint, WITHOUT_PAUSE
        ),
        after_each=refit,
    )
    model_summary = scorer.trials.read().join(
        _summarize_scores_by_model(store), "model_version", "full"
    )
    return model_summary.fillna(0, ["txn_count", "flagged_count"])


def read_stream_from_latest(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = CHANGEOVER
) -> DataFrame:
    """Return per-partition stats for a consumer that starts at the latest offset and is down for its second hour."""
    boundaries = [subscribed_at + timedelta(hours=hours) for hours in range(3)]
    replay = Replay(
        read_table(spark, data_dir, "topic_messages"),
        _arrival_segment_index(*boundaries),
    )
    output_dir = f"{replay.folder}/received"
    # The initial backlog and one later segment arrive while the consumer is offline.
    for offline_segment, online_segments in ((0, [1]), (2, None)):
        replay.deliver(offline_segment)
        writer = (
            replay.stream(LATEST)
            .writeStream.format("parquet")
            .option("path", output_dir)
        )
        replay.run(
            start_query(writer, replay.checkpoint, WITHOUT_PAUSE), online_segments
        )
    return (
        spark.read.schema(TABLES["topic_messages"])
        .parquet(output_dir)
        .groupBy("partition_no")
        .agg(
            count("*").alias("delivered"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
        )
    )


def running_account_counts(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Compute running transaction and fraud counts per sender from the scored stream."""
    output_dir, checkpoint_dir = _create_run_dirs(spark)
    messages = stream_table(spark, data_dir, "topic_messages", spread=True)
    scored_df = score_accepted(messages, load_model(spark, data_dir, version))
    txn_counts, fraud_counts = (
        ParquetTable(spark, output_dir, spec) for spec in (TXN_COUNTS, FRAUD_COUNTS)
    )
    aggregates.stream_account_counts(
        scored_df, txn_counts, fraud_counts, checkpoint_dir, AVAILABLE_NOW
    ).awaitTermination()
    return txn_counts.read().join(fraud_counts.read(), "name_orig", "left").fillna(0)


def stream_detection_quality(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Compute the model's confusion matrix counts for each hour of the stream."""
    output_dir, checkpoint_dir = _create_run_dirs(spark)
    messages = stream_table(spark, data_dir, "topic_messages", spread=True)
    scored_df = score_accepted(messages, load_model(spark, data_dir, version))
    table = ParquetTable(spark, output_dir, aggregates.DETECTION_QUALITY)
    aggregates.stream_detection_quality(
        scored_df, table, checkpoint_dir, AVAILABLE_NOW
    ).awaitTermination()
    return table.read()


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live dashboard over the event feed and return its final snapshot."""
    output_dir, checkpoint_dir = _create_run_dirs(spark)
    dashboard = LiveDashboard(spark, output_dir)
    dashboard.start(
        stream_table(spark, data_dir, "txn_events"), checkpoint_dir, AVAILABLE_NOW
    ).awaitTermination()
    return dashboard.snapshot()


def running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the running rule score KPIs, using a single row of streaming state."""
    events = stream_table(spark, data_dir, "txn_events")
    query, kpis = aggregates.stream_kpis(
        events, *_create_run_dirs(spark), AVAILABLE_NOW
    )
    query.awaitTermination()
    return kpis.latest()


def stream_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per two-second bucket, including all late-arriving events."""
    output_dir, checkpoint_dir = _create_run_dirs(spark)
    events = stream_table(spark, data_dir, "txn_events")
    table = ParquetTable(spark, output_dir, aggregates.VELOCITY)
    aggregates.stream_velocity(
        events, table, checkpoint_dir, AVAILABLE_NOW
    ).awaitTermination()
    return table.read()


def stream_velocity_lateness(
    spark: SparkSession, data_dir: str, batch_hours: int = 168
) -> DataFrame:
    """Return the final event count per two-second bucket, with ten minutes of allowed lateness.

    Buckets are finalized between micro-batches, each of which covers `batch_hours` of arrival time.
    """
    events = read_table(spark, data_dir, "txn_events").select(
        "arrived_at", "event_time"
    )
    replay = Replay.by_period(events, 3600 * batch_hours)
    output_dir = f"{replay.folder}/closed_buckets"
    replay.run(
        aggregates.stream_final_velocity(
            replay.stream(), output_dir, replay.checkpoint, WITHOUT_PAUSE
        )
    )
    return spark.read.schema(build_schema(**aggregates.VELOCITY.columns)).parquet(
        output_dir
    )


def stream_account_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment with its account's prior amounts, preserving state across a restart."""
    events = read_table(spark, data_dir, "txn_events").select(
        "arrived_at", "arrival_id", "name_orig", "amount"
    )
    replay = Replay.in_equal_parts(events, ["arrival_id"])
    baselines = AccountBaselines(spark, replay.folder)
    for segments in ([0], None):
        replay.run(
            baselines.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE), segments
        )
    return baselines.deviations.read().drop("arrival_date")


def stream_resend_filter(
    spark: SparkSession, data_dir: str, horizon_seconds: int = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Deduplicate events redelivered within `horizon_seconds`, preserving state across a restart."""
    replay = Replay.in_equal_parts(
        read_table(spark, data_dir, "txn_events"), ["arrival_id"]
    )
    deduplicator = EventDeduplicator(spark, replay.folder, horizon_seconds)
    for segments in ([0], None):
        replay.run(
            deduplicator.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE),
            segments,
        )
    return deduplicator.passed()


def approx_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate heavy hitters among the stream's senders and recipients."""
    events = stream_table(spark, data_dir, "txn_events")
    query, hot_accounts = aggregates.stream_hot_accounts(
        events, *_create_run_dirs(spark), AVAILABLE_NOW
    )
    query.awaitTermination()
    return hot_accounts.latest()
