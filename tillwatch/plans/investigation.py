"""Fraud investigation queries: account anomalies and transaction network analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import accounts, networks
from tillwatch.plans.inputs import stored_alerts, stored_transactions
from tillwatch.sources.tables import read_table


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct sender counts."""
    return accounts.estimate_active_accounts(read_table(spark, data_dir, "txn_events"))


def account_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each account's daily transaction count from its historical baseline."""
    return accounts.compute_daily_baseline_deviation(
        stored_transactions(spark, data_dir)
    )


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's payment count and total amount over a one-hour window ending at each payment."""
    return accounts.compute_trailing_activity(stored_transactions(spark, data_dir))


def drain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that empty an account and are cashed out by the recipient within an hour."""
    return networks.find_drain_pairs(stored_transactions(spark, data_dir))


def alert_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by alerts into rings (connected components), each reviewable as one case."""
    return networks.alert_rings(stored_alerts(spark, data_dir))


def alerted_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account that funds from alerted transfers could have reached, with the earliest arrival time."""
    return networks.trace_funds(
        stored_alerts(spark, data_dir), stored_transactions(spark, data_dir)
    )
