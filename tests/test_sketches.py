"""Sketch estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, desc, lit, rand, timestamp_seconds

from tests.support import collect_column, records, run_sql, read_stored_rows
from tillwatch.operators.accounts import estimate_active_accounts
from tillwatch.operators.quantiles import estimate_contamination_thresholds
from tillwatch.plans import investigation, operations, quality
from tillwatch.plans.inputs_sql import CURRENT_TRANSACTIONS
from tillwatch.plans.operations_sql import LATENCIES


@pytest.fixture(params=["odd", "large"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_sorted_values(rows, key_col, value_col):
    groups = defaultdict(list)
    for row in rows:
        if (
            row[key_col] is not None
            and row[value_col] is not None
            and math.isfinite(row[value_col])
        ):
            groups[row[key_col]].append(row[value_col])
    return {group: sorted(values) for group, values in groups.items()}


def assert_near_quantile(estimate, values, quantile, error):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    n = len(values)
    assert min_rank <= max_rank
    assert min_rank - error * n - 1 <= quantile * n <= max_rank + error * n + 1


def test_contamination_thresholds(spark, data_dir):
    scores = group_sorted_values(
        records(run_sql(f"FROM {CURRENT_TRANSACTIONS}", data_dir)),
        "model_version",
        "anomaly_score",
    )
    result = quality.approx_contamination_threshold(spark, data_dir).collect()
    assert {row.model_version: row.n_scores for row in result} == {
        version: len(values) for version, values in scores.items()
    }
    for row in result:
        assert_near_quantile(
            row.threshold, scores[row.model_version], 0.9987, error=0.0001
        )


def test_threshold_is_accurate_when_scores_exceed_sketch_capacity(spark):
    scored_df = spark.range(400_000).select(
        lit("a").alias("model_version"), rand(1).alias("anomaly_score")
    )
    threshold = estimate_contamination_thresholds(scored_df, 0.0013).first().threshold
    assert_near_quantile(
        threshold,
        sorted(collect_column(scored_df, "anomaly_score")),
        0.9987,
        error=0.0001,
    )


def test_latency_quantiles(spark, data_dir):
    latencies_by_date = group_sorted_values(
        records(run_sql(f"FROM {LATENCIES}", data_dir)), "txn_date", "latency_ms"
    )
    result = operations.approx_latency_quantiles(spark, data_dir).collect()
    assert sorted(row.txn_date for row in result) == sorted(latencies_by_date)
    for row in result:
        latencies = latencies_by_date[row.txn_date]
        assert (row.txn_count, row.max_ms) == (len(latencies), latencies[-1])
        for percentile in (50, 95, 99):
            assert_near_quantile(
                row[f"p{percentile}_ms"], latencies, percentile / 100, error=0.001
            )


def test_active_accounts(spark, data_dir):
    senders_by_date = defaultdict(list)
    seen_senders = set()
    for row in read_stored_rows(data_dir, "txn_events"):
        if row["event_time"] and row["name_orig"] is not None:
            senders_by_date[row["event_time"].date()].append(row["name_orig"])

    result = sorted(investigation.approx_active_accounts(spark, data_dir).collect())
    assert [row.event_date for row in result] == sorted(senders_by_date)
    for row in result:
        senders = senders_by_date[row.event_date]
        seen_senders.update(senders)
        assert row.event_count == len(senders)
        assert row.daily_accounts == pytest.approx(len(set(senders)), rel=0.05)
        assert row.accounts_to_date == pytest.approx(len(seen_senders), rel=0.05)


def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    events_df = spark.range(50_000, numPartitions=1).select(
        timestamp_seconds(lit(0)).alias("event_time"),
        col("id").cast("string").alias("name_orig"),
    )
    duplicated_df = (
        events_df.union(events_df.sample(0.5, seed=1))
        .repartition(3)
        .sortWithinPartitions(desc("name_orig"))
    )
    baseline, with_duplicates = (
        estimate_active_accounts(df).drop("event_count").first()
        for df in (events_df, duplicated_df)
    )
    assert baseline == with_duplicates
    assert baseline.daily_accounts == pytest.approx(50_000, rel=0.05)
