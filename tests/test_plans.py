"""Tests that physical plans are scalable and intermediate results are written to shared storage."""

import re
from types import SimpleNamespace

import pytest

from tests.support import get_query_plan
from tillwatch import scratch
from tillwatch.operators.alerts import route_alerts
from tillwatch.plans.catalog import QUERIES
from tillwatch.sources import tables
from tillwatch.sources.tables import read_table, table_path
from tillwatch.streaming.scoring import score_accepted


def get_plan_operators(df):
    """Return the physical plan's operator names, ordered from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_scoring_runs_in_single_pass_without_shuffle(spark, small, model):
    alerts_df = route_alerts(
        score_accepted(read_table(spark, small, "topic_messages"), model),
        model.threshold,
    )
    assert "Exchange" not in get_plan_operators(alerts_df)
    assert [name for name in get_plan_operators(alerts_df) if "Python" in name] == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    "name", ["decode_events", "engineer_features", "rule_alerts", "ledger_view"]
)
def test_row_level_queries_use_no_python_udfs_or_shuffles(spark, small, name):
    assert not [
        op
        for op in get_plan_operators(QUERIES[name](spark, small))
        if "Python" in op or "Exchange" in op
    ]


def test_partial_deduplication_runs_before_shuffle(spark, small):
    operators = get_plan_operators(QUERIES["route_alerts"](spark, small))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert operators.count("Exchange") == 1


def test_alert_budget_uses_daily_top_k_without_global_sort(spark, small):
    plan = get_query_plan(QUERIES["alert_budget"](spark, small))
    assert (
        "row_number(), 51, Partial" in plan
        and "rangepartitioning" not in plan
        and "ExistingRDD" not in plan
    )


def test_deduplication_prunes_unused_columns(spark, small):
    schema = re.search(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(QUERIES["transaction_velocity"](spark, small)),
    )[1]
    assert set(re.findall(r"(\w+):", schema)) == {
        "write_id",
        "txn_date",
        "name_orig",
        "event_time",
        "transaction_id",
    }


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("consumer_lag", "EqualTo(metric,consumergroup_lag)"),
        ("ingest_rate", "EqualTo(topic,transactions)"),
        ("latest_transactions", "GreaterThanOrEqual(event_time,"),
        ("fit_scaler", "EqualTo(is_fraud,0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small, name, pushed):
    assert pushed in get_query_plan(QUERIES[name](spark, small))


def test_read_table_repartitions_only_with_too_few_splits(
    spark, large, tmp_path, monkeypatch
):
    def is_repartitioned(data_dir):
        return "Exchange" in get_plan_operators(
            read_table(spark, data_dir, "topic_messages", spread=True)
        )

    parallelism = spark.sparkContext.defaultParallelism
    read_table(spark, large, "topic_messages").repartition(parallelism).write.parquet(
        table_path(tmp_path, "topic_messages")
    )
    assert is_repartitioned(large) == (parallelism > 1)
    assert not is_repartitioned(str(tmp_path))
    monkeypatch.setattr(tables, "BYTES_PER_SPLIT", 1024)
    assert not is_repartitioned(large)


def create_stub_session(master, checkpoint_dir):
    """Create a minimal SparkSession stub for resolving the scratch directory."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir():
    session = create_stub_session("yarn", "hdfs:///shared/")
    first, second = (scratch.scratch_folder(session, "test") for _ in range(2))
    assert first.startswith("hdfs:///shared/tillwatch-") and first != second


def test_shared_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(ValueError, match="every executor can reach"):
        scratch.get_checkpoint_dir(create_stub_session("yarn", None))
    assert scratch.get_checkpoint_dir(create_stub_session("local[2]", None))
