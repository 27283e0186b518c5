"""Operational monitoring queries: broker health, latency and load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.jobs.dashboards import refresh_broker_dashboard
from tillwatch.operators import latency, monitoring
from tillwatch.operators.monitoring import TOPIC
from tillwatch.plans.inputs import stored_batches
from tillwatch.scratch import scratch_folder
from tillwatch.sources.tables import read_table

SCORER_GROUP = "scorer"


def ingest_rate(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Compute the topic's ingest rate over time, in messages per second."""
    return monitoring.ingest_rate(read_table(spark, data_dir, "metric_samples"), topic)


def consumer_lag(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Compute each consumer group's lag on the topic over time."""
    return monitoring.consumer_lag(read_table(spark, data_dir, "metric_samples"), topic)


def partitions_online(
    spark: SparkSession, data_dir: str, topic: str = TOPIC
) -> DataFrame:
    """Count the metric series reporting on the topic and sum their partition counts over time."""
    return monitoring.partitions_online(
        read_table(spark, data_dir, "metric_samples"), topic
    )


def under_replicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count under-replicated partitions over time."""
    return monitoring.under_replicated(read_table(spark, data_dir, "metric_samples"))


def target_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape target's latest status and the last time it was up."""
    return monitoring.target_health(read_table(spark, data_dir, "metric_samples"))


def broker_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last hour of data for the five broker dashboard panels."""
    return refresh_broker_dashboard(
        read_table(spark, data_dir, "metric_samples"),
        scratch_folder(spark, "dashboard"),
    )


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum event-to-storage latency per micro-batch."""
    txn_writes, batch_writes = (
        read_table(spark, data_dir, name) for name in ("txn_writes", "batch_writes")
    )
    return latency.compute_end_to_end_latency(txn_writes, batch_writes)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail event-to-storage latency per day."""
    txn_writes, batch_writes = (
        read_table(spark, data_dir, name) for name in ("txn_writes", "batch_writes")
    )
    return latency.estimate_daily_latency_quantiles(txn_writes, batch_writes)


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each load test's event count, achieved rate and send latency."""
    return latency.summarize_load_tests(read_table(spark, data_dir, "load_sends"))


def rolling_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean send latency over a trailing window of 200 sends."""
    return latency.rolling_latency(read_table(spark, data_dir, "load_sends"))


def throughput_ceiling(
    spark: SparkSession, data_dir: str, group: str = SCORER_GROUP
) -> DataFrame:
    """Summarise each tested rate and mark the highest at which micro-batch latency stayed under one second."""
    lag = consumer_lag(spark, data_dir).filter(col("consumer_group") == group)
    return latency.compute_throughput_ceiling(
        read_table(spark, data_dir, "load_sends"), stored_batches(spark, data_dir), lag
    )
