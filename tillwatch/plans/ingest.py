"""Ingestion queries that read, publish, decode and audit history files and topic messages."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.history import History
from tillwatch.jobs.maintenance import quarantine_messages, republish_missing
from tillwatch.operators import audits, events, history
from tillwatch.schemas import PAYMENT_COLUMNS
from tillwatch.scratch import scratch_folder
from tillwatch.sources.tables import read_table
from tillwatch.sources.topic import FolderTopic

_PAYMENT_AND_LABELS = (*PAYMENT_COLUMNS, "is_fraud_label", "is_flagged_fraud_label")


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the history files into typed rows, and quarantine the rest."""
    return History(read_table(spark, data_dir, "history_csv", spread=True)).scan(
        scratch_folder(spark, "scan")
    )


def history_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality of each history file as training input."""
    return history.audit_history_files(
        read_table(spark, data_dir, "history_csv", spread=True)
    )


def publish_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history files to a topic, and read its messages back."""
    output_dir = scratch_folder(spark, "publish")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    History(read_table(spark, data_dir, "history_csv", spread=True)).publish(
        topic, output_dir
    )
    return events.decode_events(topic.read()).select(
        "transaction_id",
        "partition_no",
        "msg_key",
        "msg_value",
        "event_time",
        *_PAYMENT_AND_LABELS,
    )


def republish_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archived events missing from the store, and read those messages back."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    republish_missing(
        read_table(spark, data_dir, "txn_events"),
        read_table(spark, data_dir, "txn_writes"),
        topic,
    )
    return events.decode_events(topic.read()).select(
        "msg_key",
        "transaction_id",
        "event_time",
        "partition_no",
        "msg_value",
        "type",
        "amount",
        "name_dest",
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic message into typed event fields."""
    return events.decode_events(
        read_table(spark, data_dir, "topic_messages", spread=True)
    ).select(
        "partition_no",
        "msg_offset",
        "transaction_id",
        "event_time",
        "txn_date",
        *_PAYMENT_AND_LABELS,
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages that cannot be stored to a quarantine table, each with its rejection reason."""
    messages = read_table(spark, data_dir, "topic_messages", spread=True)
    return quarantine_messages(messages, scratch_folder(spark, "audit"))


def apply_event_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the feature inputs of each JSON event, with defaults for missing keys."""
    return events.apply_event_defaults(
        read_table(spark, data_dir, "topic_messages", spread=True)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return audits.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly the account keys distribute messages across the topic's partitions."""
    return audits.compute_partition_balance(
        read_table(spark, data_dir, "topic_messages")
    )


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, and classify each as a resend or a collision of different payments."""
    return audits.find_transaction_id_collisions(
        read_table(spark, data_dir, "txn_events")
    )
