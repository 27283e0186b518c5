"""Derive the current state of a keyed store from its write log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillwatch.schemas import ALERT_KEY, BATCH_METRIC_KEY, TIMESTAMP, TRANSACTION_KEY


def get_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], *version: Column | str
) -> DataFrame:
    """Return the row with the highest `version` for each key, preserving null values.

    Spark plans a top-1 window as a group limit before the shuffle, so each task emits only one row
    per key, even for hot keys. Key filters and column pruning are still pushed down
    to the scan.
    """
    # Put timestamps first: sorting is fastest when the leading column has high cardinality.
    partition_cols = sorted(
        key_cols, key=lambda name: df.schema[name].dataType != TIMESTAMP
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*map(desc, version))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_current_transactions(txn_writes: DataFrame) -> DataFrame:
    """Return the latest write for each stored transaction."""
    return get_latest_by_key(txn_writes, TRANSACTION_KEY, "write_id")


def get_current_alerts(alert_writes: DataFrame) -> DataFrame:
    """Return the latest write for each stored alert."""
    return get_latest_by_key(alert_writes, ALERT_KEY, "write_id")


def get_current_batches(batch_writes: DataFrame) -> DataFrame:
    """Return the latest metrics write for each batch."""
    return get_latest_by_key(batch_writes, BATCH_METRIC_KEY, "write_id")
