"""Rule-based scoring and reporting queries over the archived event feed."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import alerts, reports
from tillwatch.sources.tables import read_table


def _load_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.score_by_rules(read_table(spark, data_dir, "txn_events"))


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule score and severity of each event."""
    return _load_scored_events(spark, data_dir).select(
        "arrival_id", "rule_score", "severity"
    )


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each event with a rule severity of HIGH or CRITICAL."""
    detail_columns = (
        "transaction_id",
        "event_time",
        "name_orig",
        "name_dest",
        "type",
        "amount",
    )
    alerts_df = alerts.rule_alerts(_load_scored_events(spark, data_dir))
    return alerts_df.select(
        "arrival_id", "alert_date", *detail_columns, "rule_score", "severity"
    )


def rule_alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule alerts by day and severity."""
    return alerts.alert_volume(rule_alerts(spark, data_dir).dropna(subset="event_time"))


def ledger_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event as a ledger row for display."""
    events = read_table(spark, data_dir, "txn_events", spread=True)
    return reports.ledger_view(alerts.score_by_rules(events), "arrival_id")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored event count, rule alert count and alert rate."""
    return reports.summarize_kpis(_load_scored_events(spark, data_dir))


def type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count per payment type and its percentage of the largest count."""
    return reports.compute_type_mix(read_table(spark, data_dir, "txn_events"))


def severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count per rule severity and its share of the total."""
    return reports.compute_severity_mix(_load_scored_events(spark, data_dir))


def recent_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in each of the last 30 closed two-second buckets."""
    return reports.compute_recent_velocity(read_table(spark, data_dir, "txn_events"))
