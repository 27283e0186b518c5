"""Tests for streaming deduplication: passes per micro-batch, edge-case events and crash recovery."""

import math
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import PAYMENT, at, collect_column, get_query_plan, records, table
from tillwatch.schemas import TABLES
from tillwatch.sources.feed import SegmentLog
from tillwatch.streaming.resends import EventDeduplicator
from tillwatch.streaming.runner import AVAILABLE_NOW


def build_arrival_row(arrival_id, minute, transaction_id, **overrides):
    return {
        "arrival_id": arrival_id,
        "arrived_at": at(60 * minute),
        "transaction_id": transaction_id,
        **PAYMENT,
        **overrides,
    }


def stringify_rows(df):
    """Return sorted row reprs so that NaN compares equal to NaN and -0.0 differs from 0.0."""
    return sorted(map(repr, records(df)))


@pytest.fixture
def resends(spark, tmp_path):
    return EventDeduplicator(spark, str(tmp_path / "output"))


@pytest.fixture
def run(spark, resends, tmp_path):
    """Return a function that optionally appends a micro-batch, then runs the deduplicator to completion."""
    feed = SegmentLog(spark, str(tmp_path / "feed"), TABLES["txn_events"])

    def run_batch(rows=None):
        if rows is not None:
            feed.append(table(spark, "txn_events", rows))
        resends.start(
            feed.read_stream(), str(tmp_path / "checkpoint"), AVAILABLE_NOW
        ).awaitTermination()

    return run_batch


def test_latest_arrival_is_computed_without_extra_scan(resends, run, monkeypatch):
    plans = []
    monkeypatch.setattr(
        resends.remembered,
        "publish",
        lambda df, batch: plans.append(get_query_plan(df)),
    )
    run([build_arrival_row(0, 0, "a")])
    (plan,) = plans
    assert "subquery" not in plan.lower()


def test_dedup_key_columns_are_shuffled_only_as_grouping_keys(
    resends, run, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        resends.remembered,
        "publish",
        lambda df, batch: plans.append(get_query_plan(df)),
    )
    run([build_arrival_row(0, 0, "a")])
    partial_agg = re.search(r"partial_min_by\(.*", plans[0])[0]
    assert not re.search("transaction_id|event_time|name_orig|name_dest", partial_agg)


def test_deduplication_preserves_edge_case_values(spark, resends, run):
    expected_rows = [
        build_arrival_row(0, 0, "zero", amount=-0.0, is_fraud_label=1),
        build_arrival_row(1, 0, "unknown", amount=math.nan),
        build_arrival_row(2, 0, "unknown", amount=None),
        build_arrival_row(3, 0, "", type=None, name_orig=None, name_dest=""),
        *[build_arrival_row(4, 0, None)] * 2,
    ]
    duplicate_rows = [
        *expected_rows[:4],
        build_arrival_row(5, 1, "zero", amount=0.0, is_fraud_label=0),
        build_arrival_row(6, 11, "zero", amount=0.0),
        build_arrival_row(7, 10, "unknown", amount=math.nan),
    ]
    run([*duplicate_rows, *expected_rows])
    assert stringify_rows(resends.passed()) == stringify_rows(
        table(spark, "txn_events", expected_rows)
    )


def test_empty_or_null_id_batches_leave_state_unchanged(resends, run):
    state_ids_per_batch = []
    for rows in ([], [build_arrival_row(0, 0, "a")], [build_arrival_row(1, 60, None)]):
        run(rows)
        state_ids_per_batch.append(
            collect_column(resends.remembered.latest(), "transaction_id")
        )
    assert state_ids_per_batch == [[], ["a"], ["a"]]
    assert sorted(collect_column(resends.passed(), "arrival_id")) == [0, 1]


def test_retry_after_post_write_crash_is_idempotent_and_evicts_expired_state(
    resends, run, monkeypatch
):
    def fail_publish(df, batch):
        raise ConnectionError("The snapshots are cut off")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(resends.remembered, "publish", fail_publish)
        run(
            [
                build_arrival_row(0, 0, "a"),
                build_arrival_row(1, 10, "b"),
                build_arrival_row(2, 11, "b"),
            ]
        )
    run()
    assert sorted(collect_column(resends.passed(), "arrival_id")) == [0, 1]
    assert collect_column(resends.remembered.latest(), "arrived_at") == [at(60 * 11)]
