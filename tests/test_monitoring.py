"""Tests for counter rates, load-test periods and rolling means across block boundaries."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_millis

from tests.odd_data import write_data_dir
from tests.support import assert_same_rows, at, collect_column, run_sql, table
from tillwatch.operators.latency import rolling_latency, compute_throughput_ceiling
from tillwatch.operators.monitoring import broker_panels, consumer_lag, ingest_rate
from tillwatch.plans.operations_sql import BROKER_DASHBOARD_JOB, INGEST_RATE
from tillwatch.sources.tables import read_table

SERIES = {
    "metric": "current_offset",
    "job_name": "broker",
    "target_name": "a",
    "topic": "transactions",
}


def samples(spark, values_by_time, **labels):
    rows = [
        {**SERIES, **labels, "ts": at(time), "sample_value": value}
        for time, value in values_by_time.items()
    ]
    return table(spark, "metric_samples", rows)


def test_counter_decrease_is_treated_as_reset(spark):
    counter_df = samples(
        spark, {-20: 1000, -10: 1100, 0: 20, 5: math.nan, 40: 200, 50: 300, 200: 900}
    )
    rates = ingest_rate(counter_df).orderBy("slot_start").toArrow()
    assert collect_column(rates, "slot_start") == [at(-10), at(0), at(40), at(50)]
    assert collect_column(rates, "events_per_second") == [
        100 / 10,
        120 / 20,
        300 / 60,
        300 / 60,
    ]


def test_dense_series_yields_one_rate_per_slot(spark):
    label_cols = {
        name: lit(SERIES.get(name))
        for name in (*SERIES, "partition_no", "consumer_group")
    }
    sample_cols = {"ts": timestamp_millis("id"), "sample_value": col("id") * 2.0}
    dense_df = spark.range(200_000).withColumns({**label_cols, **sample_cols})
    assert collect_column(ingest_rate(dense_df), "events_per_second") == pytest.approx(
        [2000] * 20
    )


def test_downsampling_preserves_rates_across_counter_resets(spark, small, tmp_path):
    rng = np.random.default_rng(2)
    counter = 0
    rows = []
    for tick in sorted(rng.choice(1200, 700, replace=False)):
        counter = rng.integers(3) * 50 + (counter if rng.random() > 0.04 else 0)
        rows.append({**SERIES, "ts": at(tick / 4 - 150), "sample_value": counter})
    data_dir = write_data_dir(tmp_path, small, {"metric_samples": rows + rows[::3]})
    for transform, sql in (
        (ingest_rate, INGEST_RATE),
        (broker_panels, BROKER_DASHBOARD_JOB),
    ):
        assert_same_rows(
            transform(read_table(spark, data_dir, "metric_samples")),
            run_sql(sql, data_dir),
        )


def test_gauge_is_forward_filled_until_stale_or_five_minutes_old(spark):
    health_df = samples(
        spark, {0: 1, 25: math.nan, 100: 0, 1000: math.nan}, metric="up"
    )
    panel = broker_panels(health_df).orderBy("eval_ts").toArrow()
    assert collect_column(panel, "eval_ts") == [
        at(time) for time in (0, 10, 20, *range(100, 400, 10))
    ]
    assert collect_column(panel, "panel_value") == [1] * 3 + [0] * 30


def test_batch_is_counted_once_per_target_rate_when_runs_overlap(spark, like_a_cluster):
    run_starts = [*((10.0, i / 100) for i in range(300)), (10.0, 595), (20.0, 12)]
    sends = [
        {"run_id": run_id, "target_rate": rate, "sent_at": at(time)}
        for run_id, (rate, time) in enumerate(run_starts)
    ]
    latency_by_time = {
        -0.000001: 5000,
        0: 100,
        12.99: 200,
        13: 1000,
        300: 5000,
        605: 300,
    }
    batches = [
        {"processed_at": at(time), "avg_latency_ms": ms}
        for time, ms in latency_by_time.items()
    ]
    lag_df = consumer_lag(samples(spark, {25: 7}, metric="consumergroup_lag"))

    rates_df = compute_throughput_ceiling(
        table(spark, "load_sends", sends), table(spark, "batch_writes", batches), lag_df
    )
    assert sorted(rates_df.collect()) == [
        (10, 301, 3, 300, None, True, True),
        (20, 1, 2, 1000, 7, False, False),
    ]


@pytest.mark.parametrize("n", [1, 7, 200])
def test_latency_spike_affects_only_windows_containing_it(spark, like_a_cluster, n):
    latencies = np.random.default_rng(1).random(4500)
    latencies[300] = 1e18
    sends = [
        {"send_id": i, "sent_at": at(i // 1500), "latency_ms": ms}
        for i, ms in enumerate(latencies)
    ]
    result = (
        rolling_latency(table(spark, "load_sends", sends), n)
        .orderBy("send_id")
        .toArrow()
    )
    windows = [latencies[max(stop - n, 0) : stop] for stop in range(1, 4501)]
    assert collect_column(result, "window_size") == list(map(len, windows))
    assert collect_column(result, "rolling_mean_ms") == pytest.approx(
        [window.mean() for window in windows], rel=1e-12
    )
