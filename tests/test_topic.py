"""Tests for publishing to and consuming from the topic."""

import json
import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    PAYMENT,
    assert_same_rows,
    at,
    collect_column,
    list_data_files,
    get_query_plan,
    records,
    run_sql,
    read_stored_rows,
    table,
)
from tillwatch.jobs.history import History
from tillwatch.operators import ordering
from tillwatch.operators.events import KEY_FIELDS, decode_events
from tillwatch.plans import ingest
from tillwatch.plans.ingest_sql import SCAN_HISTORY
from tillwatch.schemas import EVENT_COLUMNS, PAYMENT_COLUMNS
from tillwatch.sources.feed import EARLIEST, LATEST
from tillwatch.sources.tables import read_table
from tillwatch.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    iter_kafka_batches,
)
from tillwatch.streaming.runner import AVAILABLE_NOW, start_query


def events(spark, event_numbers):
    """Build test events, newest first, with a third of them skewed to one sender."""
    rows = [
        {
            **PAYMENT,
            "transaction_id": f"t{i}",
            "event_time": at(i),
            "name_orig": f"C{i % 3 and i % 50}",
        }
        for i in reversed(event_numbers)
    ]
    return table(spark, "txn_events", rows)


def parse_sent_event(message):
    event = json.loads(message["msg_value"])
    assert event["event_time"].endswith("+00:00")
    assert message["msg_key"] == event["name_orig"]
    return {**event, "event_time": datetime.fromisoformat(event["event_time"])}


def test_publish_partitions_by_key_and_assigns_offsets_in_event_time_order(
    spark, like_a_cluster, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(events(spark, range(300)))
    topic.publish(events(spark, range(300, 400)))

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for message in records(decode_events(topic.read()).orderBy("event_time")):
        offsets_by_partition[message["partition_no"]].append(message["msg_offset"])
        partitions_by_key[message["msg_key"]].add(message["partition_no"])
    assert sorted(offsets_by_partition) == list(range(6))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert sum(map(len, offsets_by_partition.values())) == 400
    assert {len(partitions) for partitions in partitions_by_key.values()} == {1}
    assert all(file.name.endswith(".gz.parquet") for file in list_data_files(tmp_path))


def test_history_is_published_in_file_order(spark, like_a_cluster, odd):
    rows = records(run_sql(f"{SCAN_HISTORY} ORDER BY file_id, line_no", odd))
    complete_rows = [
        row
        for row in rows
        if None not in (row["step"], row["is_fraud"], row["is_flagged_fraud"])
    ]
    expected = [
        {
            "transaction_id": f"{row['name_orig'] or ''}-{row['step']}-{1704067200000 + 5 * i}",
            "event_time": datetime(2024, 1, 1, tzinfo=UTC)
            + timedelta(milliseconds=5 * i),
            **{name: row[name] for name in PAYMENT_COLUMNS},
            "is_fraud_label": row["is_fraud"],
            "is_flagged_fraud_label": row["is_flagged_fraud"],
        }
        for i, row in enumerate(complete_rows)
    ]
    published = ingest.publish_history_job(spark, odd).orderBy("event_time").toArrow()
    assert [parse_sent_event(message) for message in records(published)] == expected
    assert records(published.select(list(EVENT_COLUMNS))) == expected


def test_history_publish_sorts_once_and_matches_offsets_of_a_second_sort(
    spark, like_a_cluster, odd, tmp_path, monkeypatch
):
    checkpoint_plans = []
    checkpoint = ordering.checkpoint
    monkeypatch.setattr(
        ordering,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_query_plan(df)) or checkpoint(df),
    )
    single_sort_topic, double_sort_topic = (
        FolderTopic(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    published_df = History(read_table(spark, odd, "history_csv")).publish(
        single_sort_topic, str(tmp_path)
    )
    assert [plan.count("rangepartitioning") for plan in checkpoint_plans] == [1]
    double_sort_topic.publish(published_df)
    assert_same_rows(single_sort_topic.read(), double_sort_topic.read())


def test_republishes_only_latest_delivery_of_each_missing_event(
    spark, like_a_cluster, odd
):
    def get_event_key(row):
        return tuple(row[name] for name in KEY_FIELDS)

    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    stored_keys = set(map(get_event_key, read_stored_rows(odd, "txn_writes")))
    expected = {
        get_event_key(row): {
            name: nullify_non_finite(row[name]) for name in EVENT_COLUMNS
        }
        for row in sorted(
            read_stored_rows(odd, "txn_events"), key=lambda row: row["arrival_id"]
        )
        if None not in get_event_key(row) and get_event_key(row) not in stored_keys
    }
    published = [
        parse_sent_event(message)
        for message in records(ingest.republish_missing_events(spark, odd))
    ]
    assert len(published) == len(expected) > 0
    assert {get_event_key(event): event for event in published} == expected


@pytest.mark.parametrize(
    ("first_start", "restart", "first_seen"),
    [(LATEST, EARLIEST, 3), (EARLIEST, LATEST, 0)],
)
def test_checkpoint_overrides_starting_position(
    spark, tmp_path, first_start, restart, first_seen
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "checkpoint")
    output_path = str(tmp_path / "received")
    for event_numbers, starting_position in (
        (range(3), first_start),
        (range(3, 5), restart),
    ):
        topic.publish(events(spark, event_numbers))
        writer = (
            topic.read_stream(starting_position, checkpoint)
            .writeStream.format("parquet")
            .option("path", output_path)
        )
        start_query(writer, checkpoint, AVAILABLE_NOW).awaitTermination()
    received_ids = collect_column(
        decode_events(spark.read.parquet(output_path)), "transaction_id"
    )
    assert sorted(received_ids) == [f"t{i}" for i in range(first_seen, 5)]


def test_rejects_unknown_starting_position(spark, tmp_path):
    with pytest.raises(ValueError, match="starting position"):
        FolderTopic(spark, str(tmp_path)).read_stream("newest")


def test_kafka_batches_are_bounded_and_ordered_per_partition(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.sources.topic.MESSAGES_PER_WAVE", 40)
    times_by_partition = defaultdict(list)
    for batch_df in iter_kafka_batches(events(spark, range(200)), partitions=6):
        assert batch_df.dtypes == [
            ("key", "binary"),
            ("value", "binary"),
            ("partition", "int"),
        ]
        task_counts = (
            batch_df.groupBy(spark_partition_id(), "partition").count().collect()
        )
        assert len(task_counts) == len({row.partition for row in task_counts})
        assert max(row["count"] for row in task_counts) <= 40

        kafka_df = batch_df.withColumns({"offset": lit(0), "timestamp": lit(at(0))})
        for message in records(decode_events(from_kafka_records(kafka_df))):
            assert message["msg_key"] == message["name_orig"]
            times_by_partition[message["partition_no"]].append(message["event_time"])
    assert all(times == sorted(times) for times in times_by_partition.values())
    assert sorted(sum(times_by_partition.values(), [])) == list(map(at, range(200)))


def test_kafka_options_tolerate_data_loss_and_can_be_overridden(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", options={"kafka.retries": "9"})
    assert (
        topic.reader_options().items()
        >= {"subscribe": "transactions", "failOnDataLoss": "false"}.items()
    )
    assert (
        topic.writer_options().items()
        >= {"kafka.acks": "all", "kafka.retries": "9"}.items()
    )
