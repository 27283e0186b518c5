"""Jobs that refresh the dashboard tables. Each refresh overwrites its previous output."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from tillwatch.functions.columns import finite_or_null
from tillwatch.functions.severity import SEVERITIES
from tillwatch.operators.alerts import alert_volume
from tillwatch.operators.monitoring import TOPIC, broker_panels
from tillwatch.operators.reports import transaction_velocity
from tillwatch.schemas import BATCH_METRIC_COLUMNS
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import replace_table


def refresh_broker_dashboard(
    samples: DataFrame, output_dir: str, topic: str = TOPIC
) -> DataFrame:
    """Overwrite the broker_panels table with the last hour of the five broker panels, and return it."""
    return replace_table(broker_panels(samples, topic), output_dir, "broker_panels")


def refresh_store_dashboard(
    transactions: DataFrame, alerts: DataFrame, batches: DataFrame, output_dir: str
) -> DataFrame:
    """Write the three panel tables from the store's current rows, and return a daily summary."""
    panels = {
        "transactions_per_minute": transaction_velocity(transactions, by=["txn_date"]),
        "alert_volume": alert_volume(alerts),
        "batch_latency": batches.select(*BATCH_METRIC_COLUMNS),
    }
    velocity_df, volume_df, latency_df = run_concurrently(
        transactions.sparkSession,
        [partial(replace_table, df, output_dir, name) for name, df in panels.items()],
    )
    severity_aggs = {
        f"{severity.lower()}_alerts": F.sum(
            when(col("severity") == severity, col("alert_count"))
        )
        for severity in SEVERITIES
    }
    count_aggs = {
        "txn_count": F.sum("txn_count"),
        "peak_minute_txns": F.max("txn_count"),
        "alert_count": F.sum("alert_count"),
        **severity_aggs,
        "batch_count": F.count("batch_id"),
    }
    return (
        velocity_df.unionByName(volume_df, allowMissingColumns=True)
        .unionByName(latency_df, allowMissingColumns=True)
        .groupBy(coalesce("txn_date", "alert_date", "metric_date").alias("report_date"))
        .agg(
            *(
                coalesce(count, lit(0)).alias(name)
                for name, count in count_aggs.items()
            ),
            avg(finite_or_null("avg_latency_ms")).alias("mean_latency_ms"),
            F.max(finite_or_null("avg_latency_ms")).alias("max_latency_ms"),
        )
    )
