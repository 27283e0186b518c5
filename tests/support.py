"""Helpers for building test rows and comparing results."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch.schemas import TABLES
from tillwatch.sources.tables import create_small_df, table_path

NOON = datetime(2024, 4, 1, 12, tzinfo=UTC)

# Mimic a cluster on small data: disable partition coalescing and auto-broadcast joins, and use a non-UTC time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

# A typical payment. It is synthetic, as are all accounts in the tests.
PAYMENT = {
    "step": 1,
    "type": "TRANSFER",
    "amount": 1000.0,
    "name_orig": "C1",
    "oldbalance_org": 5000.0,
    "newbalance_orig": 4000.0,
    "name_dest": "M2",
    "oldbalance_dest": 0.0,
    "newbalance_dest": 1000.0,
}
ACCOUNT_DRAIN_PAYMENT = {
    **PAYMENT,
    "amount": 9e5,
    "oldbalance_org": 9e5,
    "newbalance_orig": 0.0,
    "name_dest": "C9",
}


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def table(spark, table_name, rows):
    """Create a DataFrame with the named table's schema. Missing columns are filled with nulls."""
    return create_small_df(spark, TABLES[table_name], rows)


def build_event_json(**overrides):
    return json.dumps(
        {"transaction_id": "t", "event_time": NOON.isoformat(), **PAYMENT, **overrides}
    )


def build_message_rows(values, first_offset=0):
    return [
        {
            "partition_no": 0,
            "msg_offset": offset,
            "arrived_at": at(offset),
            "msg_value": value,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def create_messages_df(spark, values, first_offset=0):
    return table(spark, "topic_messages", build_message_rows(values, first_offset))


def records(data):
    """Convert a DataFrame or Arrow table to a list of dicts with timezone-aware timestamps."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def only(data):
    (row,) = records(data)
    return row


def collect_column(data, column):
    return [row[column] for row in records(data)]


def read_stored_rows(data_dir, table_name):
    """Read a table from a data directory without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def list_data_files(directory):
    return sorted(directory.rglob("part-*.parquet"))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def pairwise_auc(scores, labels):
    """Compute ROC AUC by brute force as the fraction of correctly ranked (fraud, legitimate) pairs."""
    fraud_scores, legit_scores = (
        np.array([score for score, label in zip(scores, labels) if label == target])
        for target in (1, 0)
    )
    return float((np.sign(fraud_scores[:, None] - legit_scores).mean() + 1) / 2)


def brute_force_best_threshold(scores, labels):
    """Return the threshold with the highest F2 score, along with its true and false positive counts."""

    def evaluate_threshold(threshold):
        flagged_labels = [
            label for score, label in zip(scores, labels) if score >= threshold
        ]
        precision = sum(flagged_labels) / len(flagged_labels)
        recall = sum(flagged_labels) / sum(labels)
        return (
            5 * precision * recall / (4 * precision + recall + 1e-12),
            -threshold,
            sum(flagged_labels),
            flagged_labels.count(0),
        )

    _, negated_threshold, tp, fp = max(map(evaluate_threshold, set(scores)))
    return -negated_threshold, tp, fp


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, (float, list, datetime))
    ]
    timestamps = [
        value.timestamp() for value in row.values() if isinstance(value, datetime)
    ]
    return (
        exact_values,
        timestamps,
        [f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)],
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, allowing for floating-point error caused by summation order."""
    actual, expected = (
        sorted(records(data), key=_sort_key) for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
