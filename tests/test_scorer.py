"""Tests for the scoring stream: output tables, graceful shutdown, crash recovery and model promotion."""

import threading
import time
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.support import (
    ACCOUNT_DRAIN_PAYMENT,
    NOON,
    assert_same_rows,
    collect_column,
    list_data_files,
    build_event_json,
    create_messages_df,
    only,
    get_query_plan,
    records,
    run_sql,
    settings,
)
from tillwatch.model.forest import ForestSettings
from tillwatch.plans import streams, streams_sql
from tillwatch.schemas import ALERT_COLUMNS, TRANSACTION_COLUMNS
from tillwatch.sources.store import Batch, Store
from tillwatch.sources.tables import read_table
from tillwatch.streaming.drill import (
    UnreachableTable,
    crash_and_resume,
    count_store_contents,
)
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.retraining import RetrainingPolicy, RetrainingScorer
from tillwatch.streaming.runner import WITHOUT_PAUSE, run_until, start_foreach_batch
from tillwatch.streaming.scoring import score_messages, score_stream, store_batch

# Synthetic test data: a normal payment, an account drain arriving a month late, its duplicate, and a malformed message.
LATE_DRAIN_EVENT = build_event_json(
    **ACCOUNT_DRAIN_PAYMENT, transaction_id="late", event_time="2024-03-01T08:00:00Z"
)
SAMPLE_MESSAGES = [build_event_json(), LATE_DRAIN_EVENT, LATE_DRAIN_EVENT, "junk"]


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, str(tmp_path))


def test_batch_writes_to_all_four_tables(spark, model, store):
    store_batch(
        score_messages(create_messages_df(spark, SAMPLE_MESSAGES), model),
        Batch(7),
        model.threshold,
        store,
    )

    transactions_df = store.transactions.read().orderBy("event_time")
    assert transactions_df.columns == list(TRANSACTION_COLUMNS)
    assert collect_column(transactions_df, "txn_date") == [
        date(2024, 3, 1),
        date(2024, 4, 1),
    ]
    assert collect_column(transactions_df, "is_flagged") == [True, False]

    alert = only(store.alerts.read())
    assert list(alert) == list(ALERT_COLUMNS)
    assert (alert["alert_date"], alert["reviewed"], alert["model_version"]) == (
        date(2024, 3, 1),
        False,
        model.version,
    )

    metrics = only(store.metrics.read())
    assert (metrics["metric_date"], metrics["batch_id"]) == (date(2024, 3, 1), 7)
    assert (metrics["records_in_batch"], metrics["alerts_in_batch"]) == (3, 2)
    assert metrics["avg_latency_ms"] > 0
    assert store.quarantine.read().select("msg_value", "reason").collect() == [
        ("junk", "not_json_object")
    ]


def test_scorer_handles_extreme_dates(spark, model, store):
    timestamps = [
        "0000-01-01T00:00:00+01:00",
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:30:00-02:00",
    ]
    scored_df = score_messages(
        create_messages_df(
            spark, [build_event_json(event_time=ts) for ts in timestamps]
        ),
        model,
    )
    for is_retry in (False, True):
        store_batch(scored_df, Batch(0, is_retry), model.threshold, store)
    dates_df = (
        store.transactions.writes()
        .orderBy("event_time")
        .select(col("txn_date").cast("string"))
    )
    assert collect_column(dates_df, "txn_date") == [
        "-0001-12-31",
        "0001-01-01",
        "1582-10-10",
        "+10000-01-01",
    ]
    assert store.metrics.read().select(col("metric_date").cast("string")).collect() == [
        ("-0001-12-31",)
    ]


def test_empty_batch_writes_nothing(spark, model, store, tmp_path):
    store_batch(
        score_messages(create_messages_df(spark, []), model),
        Batch(0),
        model.threshold,
        store,
    )
    assert list_data_files(tmp_path) == []


def test_count_store_contents_scans_each_table_once(spark, model, store):
    assert count_store_contents(store).collect() == [(0, 0, 0, 0, 0, 0)]
    store_batch(
        score_messages(create_messages_df(spark, SAMPLE_MESSAGES), model),
        Batch(0),
        model.threshold,
        store,
    )
    null_columns = {
        "transaction_id": lit(None).cast("string"),
        "is_flagged": lit(None).cast("boolean"),
    }
    store.transactions.upsert(store.transactions.read().withColumns(null_columns))

    counts_df = count_store_contents(store)
    assert get_query_plan(counts_df).count("ReadSchema") == 4
    assert counts_df.collect() == [(4, 1, 1, 1, 3, 2)]
    assert {dtype for _, dtype in counts_df.dtypes} == {"bigint"}


def test_store_contents_are_independent_of_batch_boundaries(spark, odd, model, store):
    replay = Replay(
        read_table(spark, odd, "topic_messages"), pmod(F.hash("msg_offset"), lit(3))
    )
    replay.run(
        score_stream(replay.stream(), model, store, replay.checkpoint, WITHOUT_PAUSE)
    )
    assert_same_rows(
        store.transactions.read(),
        run_sql(streams_sql.SCORE_STREAM_JOB, odd).drop("alert_severity"),
    )
    assert_same_rows(
        count_store_contents(store), run_sql(streams_sql.SCORE_STREAM_RESTART, odd)
    )


@pytest.mark.parametrize("lost", ["transactions", "alerts", "metrics"])
def test_failed_batch_recovers_without_duplicates(spark, model, store, tmp_path, lost):
    replay = Replay(create_messages_df(spark, SAMPLE_MESSAGES), lit(0))

    def run_scorer(target_store, parts=None):
        replay.run(
            score_stream(
                replay.stream(), model, target_store, replay.checkpoint, WITHOUT_PAUSE
            ),
            parts,
        )

    run_scorer(store, parts=[])
    with pytest.raises(StreamingQueryException, match="cut this table off"):
        run_scorer(replace(store, **{lost: UnreachableTable()}))
    assert list_data_files(tmp_path) and store.metrics.read().isEmpty()

    run_scorer(store)
    assert [table.writes().count() for table in vars(store).values()] == [3, 2, 1, 1]
    files = list_data_files(tmp_path)
    run_scorer(store)
    assert list_data_files(tmp_path) == files


def test_new_checkpoint_continues_from_stored_batch_ids(spark, model, store):
    for txn_ids in ("abc", "de"):
        replay = Replay(
            create_messages_df(
                spark, [build_event_json(transaction_id=txn_id) for txn_id in txn_ids]
            ),
            lit(0),
        )
        replay.run(
            score_stream(
                replay.stream(), model, store, replay.checkpoint, WITHOUT_PAUSE
            )
        )
    assert sorted(
        store.metrics.read().select("batch_id", "records_in_batch").collect()
    ) == [(0, 3), (1, 2)]


def test_alert_severity_uses_threshold_of_scoring_model(spark, model, store):
    replay = Replay(
        create_messages_df(
            spark,
            [
                build_event_json(**ACCOUNT_DRAIN_PAYMENT, transaction_id=txn_id)
                for txn_id in "ab"
            ],
        ),
        col("msg_offset"),
    )
    score = (
        score_messages(create_messages_df(spark, [LATE_DRAIN_EVENT]), model)
        .first()
        .anomaly_score
    )
    for part, threshold in enumerate([score, score / 2]):
        serving_model = replace(model, version=f"v{part}", threshold=threshold)
        replay.run(
            score_stream(
                replay.stream(), serving_model, store, replay.checkpoint, WITHOUT_PAUSE
            ),
            [part],
        )
    alerts_df = store.alerts.read().select(
        "transaction_id", "model_version", "severity"
    )
    assert sorted(alerts_df.collect()) == [
        ("a", "v0", "MEDIUM"),
        ("b", "v1", "CRITICAL"),
    ]


def test_graceful_shutdown_commits_in_flight_batch(spark):
    replay = Replay(create_messages_df(spark, SAMPLE_MESSAGES), lit(0))
    stop_event = threading.Event()
    processed_batches = []

    def process_batch(batch_df, batch):
        stop_event.set()
        time.sleep(1)
        processed_batches.append((batch, batch_df.count()))

    replay.deliver(0)
    query = start_foreach_batch(
        replay.stream(), process_batch, replay.checkpoint, WITHOUT_PAUSE
    )
    run_until(query, stop_event)
    assert not query.isActive
    replay.run(
        start_foreach_batch(
            replay.stream(), process_batch, replay.checkpoint, WITHOUT_PAUSE
        )
    )
    assert processed_batches == [(Batch(0), 4)]


def test_crash_is_injected_mid_stream_even_with_identical_arrival_times(
    spark, model, store
):
    messages_df = create_messages_df(
        spark, [build_event_json(transaction_id=str(i)) for i in range(30)]
    )
    crash_and_resume(
        Replay.in_equal_parts(
            messages_df.withColumn("arrived_at", lit(NOON)), ["msg_offset"]
        ),
        model,
        store,
    )
    assert collect_column(store.metrics.read(), "records_in_batch") == [10, 10, 10]


def test_crash_and_resume_raises_if_no_crash_occurs(spark, model, store, monkeypatch):
    monkeypatch.setattr(UnreachableTable, "upsert", lambda *args, **kwargs: None)
    with pytest.raises(RuntimeError, match="without crashing"):
        crash_and_resume(
            Replay(create_messages_df(spark, SAMPLE_MESSAGES), lit(0)), model, store
        )


def test_better_model_is_promoted_while_scorer_runs(spark, medium, model, store):
    replay = Replay.by_period(read_table(spark, medium, "topic_messages"), 86_400)
    no_alert_model = replace(model, threshold=1.0)
    forest = ForestSettings(n_trees=20)
    policy = RetrainingPolicy(
        every_seconds=3 * 86_400,
        window_seconds=86_400,
        min_held_out_fraud=1,
        forest=forest,
    )
    scorer = RetrainingScorer(spark, replay.folder, no_alert_model, store, policy)
    replay.run(
        scorer.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE),
        after_each=scorer.wait_for_refit,
    )

    trial = only(scorer.trials.read())
    assert (trial["refit_at"].date(), trial["promoted"], trial["rival_f2_score"]) == (
        date(2024, 4, 2),
        True,
        0,
    )
    assert trial["f2_score"] > 0.1
    assert set(collect_column(store.transactions.read(), "model_version")) == {
        no_alert_model.version,
        trial["model_version"],
    }
    assert set(collect_column(store.alerts.read(), "model_version")) == {
        trial["model_version"]
    }

    restored_model = RetrainingScorer(
        spark, replay.folder, no_alert_model, store, policy
    ).serving
    assert (restored_model.version, restored_model.threshold) == (
        trial["model_version"],
        trial["anomaly_threshold"],
    )


def test_retraining_keeps_all_rows_promotes_only_better_models_and_is_partition_independent(
    spark, odd, monkeypatch
):
    result = streams.stream_retraining(spark, odd, refit_hours=72).toArrow()
    monkeypatch.setattr(streams, "BOUNDED_BATCHES", {"maxFilesPerTrigger": "1"})
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.files.maxRecordsPerFile": "150",
        },
    ):
        assert_same_rows(streams.stream_retraining(spark, odd, refit_hours=72), result)

    models = records(result)
    expected = only(run_sql(streams_sql.SCORE_STREAM_RESTART, odd))
    assert (
        sum(model["txn_count"] for model in models) == expected["stored_transactions"]
    )
    trials = [model for model in models if model["refit_at"]]
    policy = RetrainingPolicy()
    assert trials
    for trial in trials:
        meets_min_gain = (
            trial["f2_score"] >= trial["rival_f2_score"] + policy.min_f2_gain
        )
        assert trial["promoted"] == (
            meets_min_gain and trial["held_out_fraud"] >= policy.min_held_out_fraud
        )
        assert trial["promoted"] or trial["txn_count"] == 0
