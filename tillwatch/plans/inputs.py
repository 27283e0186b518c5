"""Shared query inputs read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.current import (
    get_current_alerts,
    get_current_batches,
    get_current_transactions,
)
from tillwatch.sources.tables import read_table

# Default model versions: the deployed model that scores the live stream, and its candidate replacement.
DEPLOYED_VERSION = "forest-v4"
CANDIDATE_VERSION = "forest-v5"


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rows of the transactions store."""
    return get_current_transactions(read_table(spark, data_dir, "txn_writes"))


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rows of the alerts store."""
    return get_current_alerts(read_table(spark, data_dir, "alert_writes"))


def stored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rows of the batch metrics store."""
    return get_current_batches(read_table(spark, data_dir, "batch_writes"))
