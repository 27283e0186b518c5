"""Streaming aggregates match batch results regardless of arrival order and across restarts."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, timestamp_seconds, when

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    list_data_files,
    only,
    records,
    run_sql,
    settings,
    read_stored_rows,
    table,
)
from tillwatch.cli import build_parser
from tillwatch.cli.options import build_topic
from tillwatch.plans import streams, streams_sql
from tillwatch.plans.rules_sql import LEDGER_VIEW
from tillwatch.sources import tables
from tillwatch.sources.store import FRAUD_COUNTS, TXN_COUNTS, Batch, ParquetTable
from tillwatch.sources.tables import read_table, stream_table, table_path
from tillwatch.streaming import aggregates, runner
from tillwatch.streaming.baselines import AccountBaselines
from tillwatch.streaming.dashboard import LiveDashboard
from tillwatch.streaming.drill import UnreachableTable
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.resends import EventDeduplicator
from tillwatch.streaming.runner import AVAILABLE_NOW, WITHOUT_PAUSE, start_foreach_batch
from tillwatch.streaming.scoring import score_accepted

# The first run processes part 0; the restarted run processes the remaining parts.
RUNS = ([0], None)


@pytest.fixture
def shuffled(spark, odd):
    """Return a replay of the edge-case events, hashed into three parts so they arrive out of order."""
    return Replay(
        read_table(spark, odd, "txn_events"), pmod(F.hash("arrival_id"), lit(3))
    )


def test_dashboard_publishes_after_each_batch(spark, odd, shuffled):
    dashboard = LiveDashboard(spark, shuffled.folder)
    totals = []

    def record_total():
        totals.append(only(dashboard.snapshot())["total_scored"])

    for parts in RUNS:
        shuffled.run(
            dashboard.start(shuffled.stream(), shuffled.checkpoint, WITHOUT_PAUSE),
            parts,
            record_total,
        )
    assert 0 < totals[0] < totals[1] < totals[2]
    assert_same_rows(dashboard.snapshot(), run_sql(streams_sql.LIVE_DASHBOARD_JOB, odd))

    ledger_by_id = {
        row["arrival_id"]: row for row in records(run_sql(LEDGER_VIEW, odd))
    }
    snapshot = only(dashboard.snapshot())
    assert records(dashboard.ledger()) == [
        ledger_by_id[arrival_id] for arrival_id in snapshot["ledger_ids"]
    ]
    assert records(dashboard.alert_feed()) == [
        ledger_by_id[arrival_id] for arrival_id in snapshot["alert_ids"]
    ]


def test_kpis(odd, shuffled):
    for parts in RUNS:
        query, kpis = aggregates.stream_kpis(
            shuffled.stream(), shuffled.folder, shuffled.checkpoint, WITHOUT_PAUSE
        )
        shuffled.run(query, parts)
    assert_same_rows(kpis.latest(), run_sql(streams_sql.RUNNING_KPIS, odd))


def test_velocity_counts_late_events_and_survives_compaction(
    spark, odd, shuffled, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    counts = ParquetTable(spark, shuffled.folder, aggregates.VELOCITY)
    for parts in RUNS:
        shuffled.run(
            aggregates.stream_velocity(
                shuffled.stream(), counts, shuffled.checkpoint, WITHOUT_PAUSE
            ),
            parts,
        )
    assert_same_rows(counts.read(), run_sql(streams_sql.STREAM_VELOCITY, odd))


def test_detection_quality(spark, odd, model):
    replay = Replay(
        read_table(spark, odd, "topic_messages"), pmod(F.hash("msg_offset"), lit(3))
    )
    hourly_quality = ParquetTable(spark, replay.folder, aggregates.DETECTION_QUALITY)
    scored_df = score_accepted(replay.stream(), model)
    replay.run(
        aggregates.stream_detection_quality(
            scored_df, hourly_quality, replay.checkpoint, WITHOUT_PAUSE
        )
    )
    assert_same_rows(
        hourly_quality.read(), run_sql(streams_sql.STREAM_DETECTION_QUALITY, odd)
    )


def test_account_counts_are_idempotent_on_batch_replay(spark, odd, model, monkeypatch):
    replay = Replay.in_equal_parts(
        read_table(spark, odd, "topic_messages"), ["msg_offset", "partition_no"]
    )
    scored_df = score_accepted(replay.stream(), model)
    txn_counts, fraud_counts = (
        ParquetTable(spark, replay.folder, spec) for spec in (TXN_COUNTS, FRAUD_COUNTS)
    )

    def start_query():
        return aggregates.stream_account_counts(
            scored_df, txn_counts, fraud_counts, replay.checkpoint, WITHOUT_PAUSE
        )

    replay.run(start_query(), [0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut this table off"
    ):
        patch.setattr(fraud_counts, "upsert", UnreachableTable().upsert)
        replay.run(start_query())
    replay.run(start_query())
    counts_df = (
        txn_counts.read().join(fraud_counts.read(), "name_orig", "left").fillna(0)
    )
    assert_same_rows(counts_df, run_sql(streams_sql.RUNNING_ACCOUNT_COUNTS, odd))


def test_account_counts_use_rocksdb_state_store(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "scratch_folder", lambda spark, label: str(tmp_path))
    new_session = spark.newSession()
    streams.running_account_counts(new_session, odd)
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert {path.name for path in tmp_path.iterdir()} == {"checkpoint", "output"}


def test_running_totals_reject_different_checkpoint(spark, shuffled, tmp_path):
    counts = ParquetTable(spark, shuffled.folder, aggregates.VELOCITY)
    shuffled.run(
        aggregates.stream_velocity(
            shuffled.stream(), counts, shuffled.checkpoint, WITHOUT_PAUSE
        ),
        [0],
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        aggregates.stream_velocity(
            shuffled.stream(), counts, str(tmp_path), WITHOUT_PAUSE
        )


def test_buckets_are_compacted_round_robin(spark, tmp_path, monkeypatch):
    counts = ParquetTable(spark, str(tmp_path), TXN_COUNTS)
    compacted = []
    monkeypatch.setattr(counts, "compact", compacted.append)
    for batch_id in range(runner.COMPACT_EVERY, 2 * runner.COMPACT_EVERY):
        runner.compact_when_due(counts, Batch(batch_id))
    assert compacted == [[str(bucket)] for bucket in range(TXN_COUNTS.buckets)]


def test_small_batch_reads_only_baseline_buckets_for_its_senders(spark, tmp_path):
    rows = [
        {"arrival_id": i, "arrived_at": at(i), "name_orig": f"C{i % 99}", "amount": 1.0}
        for i in range(100)
    ]
    replay = Replay(
        table(spark, "txn_events", rows), (col("arrival_id") == 99).cast("int")
    )
    baselines = AccountBaselines(spark, str(tmp_path))
    replay.run(baselines.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE), [0])

    # The other buckets are deliberately corrupted, so reading any of them would fail.
    other_bucket_files = [
        file
        for file in list_data_files(tmp_path / "account_moments")
        if b"C0" not in file.read_bytes()
    ]
    for file in other_bucket_files:
        file.write_bytes(b"unreadable")
    replay.run(baselines.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE))
    assert (
        len(other_bucket_files) > 10
        and only(baselines.deviations.read().filter("arrival_id = 99"))["prior_count"]
        == 1
    )


def test_replayed_batch_uses_same_baselines_as_first_attempt(spark, odd, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 1)
    replay = Replay.in_equal_parts(read_table(spark, odd, "txn_events"), ["arrival_id"])
    baselines = AccountBaselines(spark, replay.folder)

    replay.run(baselines.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE), [0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut this table off"
    ):
        patch.setattr(baselines, "deviations", UnreachableTable())
        replay.run(baselines.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE))
    replay.run(baselines.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE))
    expected = run_sql(streams_sql.STREAM_ACCOUNT_BASELINES, odd)
    assert_same_rows(baselines.deviations.read().drop("arrival_date"), expected)


def test_baselines_are_numerically_stable_for_large_amounts_with_low_variance(
    spark, like_a_cluster
):
    amounts = [1e9 + i % 2 for i in range(40)] + [1e9 + 3]
    rows = [
        {"arrival_id": i, "arrived_at": at(i), "name_orig": "C1", "amount": x}
        for i, x in enumerate(amounts)
    ]
    replay = Replay(
        table(spark, "txn_events", rows), (col("arrival_id") > 20).cast("int")
    )
    baselines = AccountBaselines(spark, replay.folder)
    replay.run(baselines.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE))
    assert only(baselines.deviations.read().filter("arrival_id = 40"))[
        "z_score"
    ] == pytest.approx(5, rel=1e-6)


def test_duplicate_extends_dedup_window_across_restarts_and_expired_state_is_evicted(
    spark,
):
    deliveries = [
        (0, "a", 1),
        (0, "a", 2),
        (10, "a", 1),
        (10, None, 1),
        (10, None, 1),
        (18, "a", 1),
        (29, "a", 1),
    ]
    rows = [
        {
            "arrival_id": i,
            "arrived_at": at(60 * minute),
            "transaction_id": txn_id,
            "amount": amount,
        }
        for i, (minute, txn_id, amount) in enumerate(deliveries)
    ]
    replay = Replay(table(spark, "txn_events", rows), floor(col("arrival_id") / 3))
    deduplicator = EventDeduplicator(spark, replay.folder)
    for parts in RUNS:
        replay.run(
            deduplicator.start(replay.stream(), replay.checkpoint, WITHOUT_PAUSE), parts
        )
    assert sorted(collect_column(deduplicator.passed(), "arrival_id")) == [
        0,
        1,
        3,
        4,
        6,
    ]
    assert collect_column(deduplicator.remembered.latest(), "arrived_at") == [
        at(60 * 29)
    ]


def test_closed_windows_are_emitted_once_and_include_all_on_time_events(spark, odd):
    allowed_lateness = timedelta(minutes=10)
    window_duration = timedelta(seconds=2)
    arrivals = sorted(
        read_stored_rows(odd, "txn_events"),
        key=lambda row: (row["arrived_at"], row["arrival_id"]),
    )
    event_times = [row["event_time"] for row in arrivals if row["event_time"]]
    total_counts = Counter()
    on_time_counts = Counter()
    for i, event_time in enumerate(event_times):
        end = (
            event_time.replace(second=event_time.second // 2 * 2, microsecond=0)
            + window_duration
        )
        total_counts[end] += 1
        on_time_counts[end] += event_time > max(event_times[: i + 1]) - allowed_lateness
    watermark = max(event_times) - allowed_lateness

    buckets = records(streams.stream_velocity_lateness(spark, odd, batch_hours=48))
    counts = {bucket["bucket_end"]: bucket["txn_count"] for bucket in buckets}
    assert len(counts) == len(buckets)
    assert counts.keys() >= {
        end for end, n in on_time_counts.items() if n and end < watermark
    }
    assert all(
        end <= watermark and max(on_time_counts[end], 1) <= n <= total_counts[end]
        for end, n in counts.items()
    )
    assert sum(counts.values()) < sum(
        n for end, n in total_counts.items() if end < watermark
    )


def test_finds_hot_accounts_when_cardinality_exceeds_state_capacity(spark):
    id_col = col("id")
    frequent_sender = (
        when(id_col % 3 == 0, "")
        .when(id_col % 750 < 3, "warm")
        .when(id_col % 1500 == 4, "cool")
    )
    sender = frequent_sender.otherwise(id_col.cast("string"))
    events_df = spark.range(90_000).select(
        id_col, sender.alias("name_orig"), when(id_col < 10, "M1").alias("name_dest")
    )
    replay = Replay(events_df, pmod(F.hash(id_col), lit(3)))
    for parts in RUNS:
        query, hot_accounts = aggregates.stream_hot_accounts(
            replay.stream(), replay.folder, replay.checkpoint, WITHOUT_PAUSE
        )
        replay.run(query, parts)

    actual = {
        (row.side, row.account, row.side_total): row.approx_count
        for row in hot_accounts.latest().collect()
    }
    expected = {
        ("sender", "", 90_000): 30_000,
        ("sender", "warm", 90_000): 240,
        ("recipient", "M1", 10): 10,
    }
    assert actual == pytest.approx(expected, abs=90)
    assert {
        progress.stateOperators[0].numRowsTotal
        for progress in query.recentProgress
        if progress.numInputRows
    } == {2}


def test_hot_accounts_match_exact_counts_on_edge_case_events(spark, odd):
    rows = read_stored_rows(odd, "txn_events")
    expected = []
    for side, column in (("sender", "name_orig"), ("recipient", "name_dest")):
        counts = Counter(row[column] for row in rows if row[column] is not None)
        expected += [
            (side, account, n, counts.total()) for account, n in counts.items()
        ]
    assert sorted(streams.approx_hot_accounts(spark, odd).collect()) == sorted(expected)


def test_large_table_is_streamed_in_bounded_batches(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BOUNDED_BATCHES", {"maxBytesPerTrigger": "1"})
    events_df = read_table(spark, odd, "txn_events")
    batches = []
    events_df.repartition(4).write.parquet(table_path(tmp_path, "txn_events"))

    def record_batch(batch_df, _):
        batches.append(collect_column(batch_df, "arrival_id"))

    stream_df = stream_table(spark, str(tmp_path), "txn_events")
    start_foreach_batch(
        stream_df, record_batch, str(tmp_path / "checkpoint"), AVAILABLE_NOW
    ).awaitTermination()
    assert len(batches) == 4
    assert sorted(sum(batches, [])) == sorted(collect_column(events_df, "arrival_id"))


def test_default_batch_size_does_not_overflow_metrics_on_large_cluster(spark, large):
    path = Path(table_path(large, "topic_messages"))
    bytes_per_message = (
        path.stat().st_size / read_table(spark, large, "topic_messages").count()
    )

    def get_reader_options(source):
        args = build_parser().parse_args(
            f"score {source} --registry r --store s --checkpoint c".split()
        )
        return build_topic(spark, args).reader_options()

    with settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        assert (
            int(get_reader_options("--kafka broker.invalid")["maxOffsetsPerTrigger"])
            < 2**31 / 10
        )
        assert (
            int(get_reader_options("--topic-folder t")["maxBytesPerTrigger"])
            / bytes_per_message
            < 2**31 / 10
        )


def test_replay_parts_scale_with_archive_size_and_cover_every_period(spark):
    archive_df = spark.range(-500, 500).select(
        "id", timestamp_seconds("id").alias("arrived_at")
    )
    assert Replay.in_equal_parts(archive_df, ["id"], most_rows=100).pending == list(
        range(10)
    )
    assert Replay.by_period(archive_df, 300).pending == [-2, -1, 0, 1]


def test_dropped_late_events_are_independent_of_shuffle_partitions(spark, odd):
    results = []
    for partitions in ("4", "24"):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            results.append(
                streams.stream_velocity_lateness(spark, odd, batch_hours=72).toArrow()
            )
    assert_same_rows(*results)
