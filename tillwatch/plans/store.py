"""Load jobs, lookup queries and audits for the store."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.dashboards import refresh_store_dashboard
from tillwatch.jobs.maintenance import (
    archive_old_days,
    load_write_log,
    rebuild_fraud_counts,
    rebuild_txn_counts,
    rescore,
    count_rows_per_day,
)
from tillwatch.model.bundle import load_model
from tillwatch.operators import alerts, audits, reports
from tillwatch.plans.inputs import (
    DEPLOYED_VERSION,
    stored_alerts,
    stored_batches,
    stored_transactions,
)
from tillwatch.schemas import ALERT_COLUMNS
from tillwatch.scratch import scratch_folder
from tillwatch.session import run_concurrently
from tillwatch.sources.store import (
    ALERTS,
    BATCH_METRICS,
    TRANSACTIONS,
    ParquetTable,
    TableNames,
    TableSpec,
)
from tillwatch.sources.tables import read_table

LOOKUP_ACCOUNT = "C700100200"
LOOKUP_DAY = date(2024, 3, 31)
ARCHIVE_CUTOFF = date(2024, 3, 18)


def _build_table_from_log(
    spark: SparkSession, data_dir: str, log: str, spec: TableSpec, loads: int
) -> ParquetTable:
    table = ParquetTable(spark, scratch_folder(spark, "store"), spec)
    load_write_log(table, read_table(spark, data_dir, log), loads)
    return table


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full write log into the transactions table in several loads and return the result."""
    return _build_table_from_log(
        spark, data_dir, "txn_writes", TRANSACTIONS, loads=3
    ).read_merged()


def upsert_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full write log into the alerts table in several loads and return the result."""
    return _build_table_from_log(
        spark, data_dir, "alert_writes", ALERTS, loads=3
    ).read_merged()


def batch_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's metrics in batch order, keeping only the latest attempt of each batch."""
    return reports.build_batch_metric_series(
        _build_table_from_log(
            spark, data_dir, "batch_writes", BATCH_METRICS, loads=1
        ).read_merged()
    )


def rescore_backfill(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Rescore all stored transactions with the given model version and report flag changes."""
    transactions_table = _build_table_from_log(
        spark, data_dir, "txn_writes", TRANSACTIONS, loads=1
    )
    alerts_table = ParquetTable(spark, scratch_folder(spark, "store"), ALERTS)
    return rescore(
        transactions_table, alerts_table, load_model(spark, data_dir, version)
    )


def store_archive_job(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive rows dated before `cutoff` unless pending review, and return daily live and archived row counts."""
    store_dir, archive_dir = (
        scratch_folder(spark, label) for label in ("store", "archive")
    )
    table_names = TableNames(metrics="pipeline_metrics")
    logs = (
        read_table(spark, data_dir, log)
        for log in ("txn_writes", "alert_writes", "batch_writes")
    )
    run_concurrently(
        spark,
        [
            partial(load_write_log, *pair, loads=1)
            for pair in zip(table_names.open(spark, store_dir), logs)
        ],
    )
    archive_old_days(spark, store_dir, archive_dir, cutoff, table_names)
    return count_rows_per_day(spark, store_dir, archive_dir, table_names)


def route_alerts(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return the alerts that the stored scores would trigger at `threshold`."""
    return alerts.route_alerts(stored_transactions(spark, data_dir), threshold).select(
        *ALERT_COLUMNS
    )


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the transactions and alerts tables and return the mismatches."""
    return audits.sink_reconciliation(
        stored_transactions(spark, data_dir), stored_alerts(spark, data_dir)
    )


def account_txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of stored transaction counts per sender."""
    return rebuild_txn_counts(
        stored_transactions(spark, data_dir), scratch_folder(spark, "counters")
    )


def account_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of flagged transaction counts per sender."""
    return rebuild_fraud_counts(
        stored_transactions(spark, data_dir), scratch_folder(spark, "counters")
    )


def account_activity(
    spark: SparkSession,
    data_dir: str,
    account: str = LOOKUP_ACCOUNT,
    day: date = LOOKUP_DAY,
) -> DataFrame:
    """Return the transactions for `account` on `day`, newest first."""
    return reports.get_account_activity(
        stored_transactions(spark, data_dir), day, account
    )


def alerts_for_day(
    spark: SparkSession, data_dir: str, day: date = LOOKUP_DAY
) -> DataFrame:
    """Return the alerts for `day`, newest first."""
    return reports.get_alerts_for_day(stored_alerts(spark, data_dir), day)


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60 most recent stored transactions."""
    return reports.latest_transactions(read_table(spark, data_dir, "txn_writes"))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recent stored alerts."""
    return reports.get_latest_alerts(read_table(spark, data_dir, "alert_writes"))


def alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts by day and severity."""
    return alerts.alert_volume(stored_alerts(spark, data_dir))


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored alerts pending review by day and severity."""
    return alerts.summarize_review_backlog(stored_alerts(spark, data_dir))


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored transactions per minute of event time."""
    return reports.transaction_velocity(stored_transactions(spark, data_dir))


def store_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store's dashboard panels and return the daily overview."""
    return refresh_store_dashboard(
        stored_transactions(spark, data_dir),
        stored_alerts(spark, data_dir),
        stored_batches(spark, data_dir),
        scratch_folder(spark, "dashboard"),
    )
