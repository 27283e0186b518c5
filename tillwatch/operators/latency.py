"""Performance metrics: event-to-store latency and load test results."""

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    unix_micros,
    when,
)

from tillwatch.functions.clock import (
    MICROS_PER_MILLISECOND,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
)
from tillwatch.functions.columns import finite_or_null, floor_div, is_finite
from tillwatch.operators.current import get_current_transactions, get_latest_by_key
from tillwatch.operators.joins import hot_keys, lookup_join, salted_join
from tillwatch.operators.ordering import with_row_number
from tillwatch.operators.quantiles import exact_percentile, rank_values
from tillwatch.schemas import TRANSACTION_KEY
from tillwatch.scratch import checkpoint

BATCH_BUDGET_MS = 1000.0

# With this many sends or fewer, the 95th percentile would be at or above the maximum latency.
SMALL_SAMPLE_SENDS = 20

# Accuracy for percentile_approx. The rank error is the number of latencies divided by this value.
LATENCY_ACCURACY = 2_000

# Batches and lag are still attributed to a load test for this long after its last send.
RUN_GRACE_PERIOD = 10 * MICROS_PER_SECOND

_PERIOD_BUCKET = 10 * MICROS_PER_MINUTE
_WINDOWS_PER_BLOCK = 20


def _get_batch_finish_times(batch_writes: DataFrame) -> DataFrame:
    """Return the finish time of each batch's latest attempt."""
    latest_attempts = get_latest_by_key(batch_writes, ["batch_id"], "write_id")
    return latest_attempts.select("batch_id", "processed_at").dropna()


def compute_end_to_end_latency(
    txn_writes: DataFrame, batch_writes: DataFrame
) -> DataFrame:
    """Compute the mean and maximum event-to-store latency per batch.

    Each batch has a single finish time, so its transactions are aggregated before the join.
    """
    batches = (
        get_current_transactions(txn_writes)
        .groupBy("batch_id")
        .agg(
            count("*").alias("n"),
            F.sum(unix_micros("event_time").cast("decimal(19,0)")).alias(
                "event_micros"
            ),
            F.min("event_time").alias("earliest"),
        )
    )
    total_micros = unix_micros("processed_at").cast("decimal(19,0)") * col("n") - col(
        "event_micros"
    )
    return batches.join(_get_batch_finish_times(batch_writes), "batch_id").select(
        "batch_id",
        "processed_at",
        (total_micros.cast("double") / col("n") / MICROS_PER_MILLISECOND).alias(
            "mean_latency_ms"
        ),
        (micros_between("earliest", "processed_at") / MICROS_PER_MILLISECOND).alias(
            "max_latency_ms"
        ),
    )


def estimate_daily_latency_quantiles(
    txn_writes: DataFrame, batch_writes: DataFrame
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of event-to-store latency per day."""
    hot_key_salts = hot_keys(txn_writes, "batch_id")
    txns = get_current_transactions(txn_writes)
    latency = micros_between("event_time", "processed_at") / MICROS_PER_MILLISECOND
    percents = (50, 95, 99)
    quantiles = percentile_approx(
        latency, [percent / 100 for percent in percents], LATENCY_ACCURACY
    )
    return (
        salted_join(
            txns,
            _get_batch_finish_times(batch_writes),
            "batch_id",
            hot_key_salts,
            spread_by=TRANSACTION_KEY,
        )
        .groupBy("txn_date")
        .agg(
            count("*").alias("txn_count"),
            *(
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percents)
            ),
            F.max(latency).alias("max_ms"),
        )
    )


def summarize_load_tests(sends: DataFrame) -> DataFrame:
    """Compute the event count, achieved rate and exact p50 and p95 latency of each load test."""
    duration = finite_or_null(F.max("duration_s"))
    runs = sends.groupBy("run_id").agg(
        F.max("target_rate").alias("target_rate"),
        F.max("duration_s").alias("duration_s"),
        count("*").alias("events_sent"),
        when(duration > 0, count("*") / duration).alias("achieved_rate"),
    )
    p95 = when(F.max("n_values") <= SMALL_SAMPLE_SENDS, F.max("value")).otherwise(
        exact_percentile(95)
    )
    percentiles = (
        rank_values(sends, "latency_ms", by=["run_id"])
        .groupBy("run_id")
        .agg(exact_percentile(50).alias("p50_ms"), p95.alias("p95_ms"))
    )
    return runs.join(percentiles, "run_id", "left")


def rolling_latency(sends: DataFrame, n: int = 200) -> DataFrame:
    """Compute the rolling mean of the last `n` finite latencies at each send, across all runs.

    Rows are partitioned into blocks, each with a copy of the preceding `n - 1` rows. Spark recomputes a
    sliding frame for every row, so the sum is built from about sqrt(n) partial sums of sqrt(n) rows.
    Subtracting cumulative sums would be cheaper, but a single latency spike would cause precision loss.
    """
    valid_sends = sends.filter(is_finite("latency_ms")).select(
        "send_id", "sent_at", "latency_ms"
    )
    block_size = n * _WINDOWS_PER_BLOCK
    source_block = floor_div(col("row_no"), block_size)
    last_block = floor_div(col("row_no") + (n - 1), block_size)

    block_window = Window.partitionBy("block").orderBy("row_no")
    stride = math.isqrt(n)
    remainder_terms = [
        F.lag("latency_ms", offset, 0.0).over(block_window)
        for offset in range(n % stride)
    ]
    stride_sums = [
        F.lag("stride_sum", offset, 0.0).over(block_window)
        for offset in range(n % stride, n, stride)
    ]
    size = least("row_no", lit(n)).cast("int")
    return (
        with_row_number(valid_sends, "row_no", ["sent_at", "send_id"])
        .withColumn("block", explode(sequence(source_block, last_block)))
        .withColumn(
            "stride_sum",
            F.sum("latency_ms").over(block_window.rowsBetween(1 - stride, 0)),
        )
        .withColumns(
            {
                "window_size": size,
                "rolling_mean_ms": reduce(add, remainder_terms + stride_sums) / size,
            }
        )
        .filter(col("block") == source_block)
        .select(*valid_sends.columns, "window_size", "rolling_mean_ms")
    )


def _bucket_test_periods(runs: DataFrame) -> DataFrame:
    """Collect the periods during which each rate was tested, grouped by time bucket.

    Overlapping runs at the same rate are merged into one period. Every period lasts at least
    RUN_GRACE_PERIOD, so a bucket holds at most a few dozen per rate, regardless of the number of runs.
    """
    buckets = sequence(
        *(floor_div(col(bound), _PERIOD_BUCKET) for bound in ("start", "end"))
    )
    run_window = Window.partitionBy("bucket", "target_rate").orderBy("start", "run_id")
    max_previous_end = F.max("end").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("bucket", explode(buckets))
        .withColumn("follows_pause", col("start") > max_previous_end)
        .withColumn("period_no", count_if("follows_pause").over(run_window))
        .groupBy("bucket", "target_rate", "period_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("bucket")
        .agg(collect_list(struct("target_rate", "start", "end")).alias("periods"))
    )


def _join_metrics_to_test_periods(
    runs: DataFrame, batches: DataFrame, lag: DataFrame
) -> DataFrame:
    """Return each batch latency and lag reading once for every target_rate under test at that time."""
    time = col("time")
    observations = (
        batches.filter(is_finite("avg_latency_ms"))
        .select(unix_micros("processed_at").alias("time"), "batch_id", "avg_latency_ms")
        .unionByName(
            lag.select(unix_micros("slot_start").alias("time"), "total_lag"),
            allowMissingColumns=True,
        )
        .withColumn("bucket", floor_div(time, _PERIOD_BUCKET))
    )
    joined = lookup_join(
        observations,
        checkpoint(_bucket_test_periods(runs)),
        "bucket",
        spread_by=["time", "batch_id"],
    )
    active_periods = F.filter(
        "periods", lambda period: time.between(period["start"], period["end"])
    )
    return joined.select(
        explode(active_periods["target_rate"]).alias("target_rate"),
        "avg_latency_ms",
        "total_lag",
    )


def compute_throughput_ceiling(
    sends: DataFrame, batches: DataFrame, lag: DataFrame
) -> DataFrame:
    """Report each tested rate's maximum batch latency, peak lag and whether it met the latency budget.

    `lag` is the `consumer_lag` output for a single consumer group. The ceiling is the highest
    sustained rate below the lowest failed rate.
    """
    sent_micros = unix_micros("sent_at")
    runs = checkpoint(
        sends.groupBy("run_id").agg(
            F.max("target_rate").alias("target_rate"),
            F.min(sent_micros).alias("start"),
            (F.max(sent_micros) + RUN_GRACE_PERIOD).alias("end"),
        )
    )
    rates = checkpoint(
        _join_metrics_to_test_periods(runs, batches, lag)
        .unionByName(runs, allowMissingColumns=True)
        .groupBy("target_rate")
        .agg(
            count("run_id").alias("run_count"),
            count("avg_latency_ms").alias("batch_count"),
            F.max("avg_latency_ms").alias("max_batch_ms"),
            F.max("total_lag").alias("peak_lag"),
            (F.max("avg_latency_ms") < BATCH_BUDGET_MS).alias("sustained"),
        )
    )
    rate = col("target_rate")
    min_failed_rate = rates.filter("not sustained").agg(F.min(rate)).scalar()
    candidate_rates = rates.filter(
        col("sustained") & coalesce(rate < min_failed_rate, lit(True))
    )
    return rates.withColumn(
        "is_ceiling", rate.eqNullSafe(candidate_rates.agg(F.max(rate)).scalar())
    )
