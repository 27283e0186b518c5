"""Maintenance jobs that load, repair and rescore the store."""

from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)

from tillwatch.model.bundle import Model, score_forest
from tillwatch.operators.accounts import (
    count_by_account,
    select_fraud_counts,
    account_txn_counts,
)
from tillwatch.operators.alerts import route_alerts
from tillwatch.operators.audits import find_missing_events
from tillwatch.operators.current import get_latest_by_key
from tillwatch.operators.events import decode_events, filter_rejected_messages
from tillwatch.schemas import TABLES, TRANSACTION_KEY
from tillwatch.scratch import materialize
from tillwatch.session import run_concurrently
from tillwatch.sources.files import SharedPath
from tillwatch.sources.store import (
    FRAUD_COUNTS,
    TXN_COUNTS,
    Days,
    ParquetTable,
    TableNames,
)
from tillwatch.sources.tables import replace_table, table_path
from tillwatch.sources.topic import Topic


def load_write_log(table: ParquetTable, log: DataFrame, loads: int = 3) -> None:
    """Upsert a write log into a table, one write_id range at a time.

    The row with the highest write_id is kept for each key, so an interrupted load is safe to rerun.
    """
    id_ranges = (
        log.groupBy(col(table.spec.day).cast("string"))
        .agg(F.min("write_id"), F.max("write_id"))
        .collect()
    )
    if not id_ranges:
        return
    min_id = min(row[1] for row in id_ranges)
    max_id = max(row[2] for row in id_ranges)
    boundaries = sorted(
        {min_id + (max_id + 1 - min_id) * i // loads for i in range(loads + 1)}
    )
    for start, stop in pairwise(boundaries):
        if days := [
            day
            for day, day_min_id, day_max_id in id_ranges
            if day_min_id < stop and day_max_id >= start
        ]:
            table.merge(
                log.filter(col("write_id").between(start, stop - 1)), ["write_id"], days
            )


def export_store(
    spark: SparkSession,
    store_dir: str,
    data_dir: str,
    table_names: TableNames = TableNames(),
) -> None:
    """Export a Parquet store's current rows to `data_dir` as write logs, for use by the built-in queries."""
    transactions, alerts, metrics = table_names.open(spark, store_dir)
    logs = {
        "txn_writes": transactions.read_with_batch_id(),
        "alert_writes": alerts.read(),
        "batch_writes": metrics.read(),
    }
    if existing_tables := [
        name for name in logs if SharedPath(spark, table_path(data_dir, name)).exists()
    ]:
        raise FileExistsError(f"{data_dir} already holds {', '.join(existing_tables)}")
    for name, df in logs.items():
        # There is only one write per key, so write ids need to be unique but not ordered.
        log = df.withColumn("write_id", monotonically_increasing_id()).to(TABLES[name])
        log.write.parquet(table_path(data_dir, name))


def archive_old_days(
    spark: SparkSession,
    store_dir: str,
    archive_dir: str,
    cutoff: date,
    table_names: TableNames = TableNames(),
) -> None:
    """Move a Parquet store's rows dated before `cutoff` to an archive with the same layout. Stop the scorer first.

    Unreviewed alerts and their transactions are retained. Rows are deleted from the store only after they
    are archived, and archiving is idempotent, so an interrupted run is safe to repeat.
    """
    if (
        SharedPath(spark, store_dir).qualified()
        == SharedPath(spark, archive_dir).qualified()
    ):
        raise ValueError("A store cannot be its own archive")
    live_tables = table_names.open(spark, store_dir)
    transactions, alerts, metrics = (
        table.winners(table.writes().filter(col(table.spec.day) < cutoff))
        for table in live_tables
    )
    is_reviewed = col("reviewed").eqNullSafe(True)
    join_keys = ["txn_date", "event_time", "transaction_id"]
    unreviewed_keys = (
        alerts.filter(~is_reviewed)
        .withColumnRenamed("alert_date", "txn_date")
        .select(*join_keys)
    )
    unreviewed_keys = materialize(unreviewed_keys, "open-alerts")
    expired_and_retained = [
        (
            transactions.join(unreviewed_keys, join_keys, "left_anti"),
            transactions.join(unreviewed_keys, join_keys, "left_semi"),
        ),
        (alerts.filter(is_reviewed), alerts.filter(~is_reviewed)),
        (metrics, metrics.limit(0)),
    ]

    def archive_rows(
        source: ParquetTable,
        target: ParquetTable,
        expired_df: DataFrame,
        retained_df: DataFrame,
    ) -> None:
        if days := source.days_of(expired_df):
            target.merge(expired_df, days=days)
            source.retain(retained_df, days)

    tables = zip(
        live_tables, table_names.open(spark, archive_dir), expired_and_retained
    )
    run_concurrently(
        spark,
        [partial(archive_rows, source, target, *dfs) for source, target, dfs in tables],
    )


def count_rows_per_day(
    spark: SparkSession,
    store_dir: str,
    archive_dir: str,
    table_names: TableNames = TableNames(),
) -> DataFrame:
    """Count the current rows per table and day, in both the store and its archive."""
    dfs = [
        table.read().select(
            lit(table.spec.name), table.spec.day, lit(directory == store_dir)
        )
        for directory in (store_dir, archive_dir)
        for table in table_names.open(spark, directory)
    ]
    return (
        reduce(DataFrame.union, dfs)
        .toDF("table_name", "row_date", "is_live")
        .groupBy("table_name", "row_date")
        .agg(
            count_if("is_live").alias("live_rows"),
            count_if(~col("is_live")).alias("archived_rows"),
        )
    )


def quarantine_messages(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write archived messages that cannot be stored to the quarantine table, and return it."""
    return replace_table(
        filter_rejected_messages(decode_events(messages)), output_dir, "quarantine"
    )


def rebuild_txn_counts(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Recount current transactions per sender, overwrite the counts table and return it."""
    return replace_table(
        account_txn_counts(count_by_account(transactions)), output_dir, TXN_COUNTS.name
    )


def rebuild_fraud_counts(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Recount flagged current transactions per sender, overwrite the counts table and return it."""
    counts = select_fraud_counts(count_by_account(transactions.filter("is_flagged")))
    return replace_table(counts, output_dir, FRAUD_COUNTS.name)


def republish_missing(events: DataFrame, transactions: DataFrame, topic: Topic) -> None:
    """Republish archived events that are missing from the store, preserving their ids."""
    topic.publish(find_missing_events(events, transactions))


def _prepare_upsert_rows(df: DataFrame, table: ParquetTable, days: Days) -> DataFrame:
    """Return the latest row per key, with its version raised to at least the stored version.

    The incoming and stored versions may come from different logs.
    """
    key_cols = list(table.spec.key)
    stored_versions = (
        table.writes(days).groupBy(key_cols).agg(F.max("_version").alias("_stored"))
    )
    latest_df = get_latest_by_key(df, key_cols, "_version").join(
        stored_versions, key_cols, "left"
    )
    return latest_df.withColumn("_version", greatest("_version", "_stored"))


def rescore(
    transactions: ParquetTable, alerts: ParquetTable, model: Model, days: Days = ()
) -> DataFrame:
    """Rescore the stored transactions, upsert alerts, and return how each flag changed.

    Row versions are preserved, so a later delivery of the same key still overwrites them. Alerts
    whose flag is cleared are not deleted, and `sink_reconciliation` reports them as stale.
    """
    column_renames = {
        "anomaly_score": "old_score",
        "model_version": "old_model_version",
        "is_flagged": "was_flagged",
    }
    stored_df = transactions.winners(transactions.writes(days))
    rescored_df = materialize(
        score_forest(stored_df.withColumnsRenamed(column_renames), model), "rescored"
    )
    alert_updates = _prepare_upsert_rows(
        route_alerts(rescored_df, model.threshold), alerts, days
    )
    run_concurrently(
        rescored_df.sparkSession,
        [lambda: transactions.merge(rescored_df), lambda: alerts.merge(alert_updates)],
    )

    was_flagged = coalesce("was_flagged", lit(False))
    is_flagged = col("is_flagged")
    flag_change = (
        when(was_flagged & is_flagged, "kept")
        .when(is_flagged, "raised")
        .when(was_flagged, "cleared")
        .otherwise("none")
    )
    return (
        transactions.read_merged(days)
        .join(
            rescored_df.select(*TRANSACTION_KEY, *column_renames.values()),
            list(TRANSACTION_KEY),
        )
        .select(
            *TRANSACTION_KEY,
            "old_score",
            "old_model_version",
            "anomaly_score",
            "is_flagged",
            "model_version",
            flag_change.alias("flag_change"),
        )
    )
