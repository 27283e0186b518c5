"""Alert generation and severity assignment for model and rule scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillwatch.functions.clock import utc_date
from tillwatch.functions.columns import finite_or_null, is_finite
from tillwatch.functions.severity import (
    is_rule_alert,
    model_severity,
    rule_score,
    rule_severity,
)


def flag_anomalies(scored: DataFrame, threshold: float, version: str) -> DataFrame:
    """Add is_flagged (true for scores at or above the threshold) and model_version."""
    return scored.withColumns(
        {"is_flagged": col("anomaly_score") >= threshold, "model_version": lit(version)}
    )


def route_alerts(scored: DataFrame, threshold: float) -> DataFrame:
    """Return transactions scoring at or above the threshold, with alert_date, severity and reviewed added."""
    score = col("anomaly_score")
    return scored.filter(is_finite(score) & (score >= threshold)).withColumns(
        {
            "alert_date": col("txn_date"),
            "severity": model_severity(score, threshold),
            "reviewed": lit(False),
        }
    )


def score_by_rules(payments: DataFrame) -> DataFrame:
    """Add rule_score and its severity."""
    scored = payments.withColumn("rule_score", rule_score())
    return scored.withColumn("severity", rule_severity(col("rule_score")))


def rule_alerts(scored: DataFrame) -> DataFrame:
    """Return the rule-scored events that trigger an alert, with alert_date set to the UTC event date."""
    return scored.filter(is_rule_alert()).withColumns(
        {"alert_date": utc_date("event_time"), "amount": finite_or_null("amount")}
    )


def alert_volume(alerts: DataFrame) -> DataFrame:
    """Count alerts by date and severity."""
    return alerts.groupBy("alert_date", "severity").agg(count("*").alias("alert_count"))


def summarize_review_backlog(alerts: DataFrame) -> DataFrame:
    """Return the count, total amount and oldest event time of unreviewed alerts by date and severity."""
    is_open = ~col("reviewed").eqNullSafe(True)
    return alerts.groupBy("alert_date", "severity").agg(
        count("*").alias("alert_count"),
        count_if(is_open).alias("open_count"),
        coalesce(F.sum(when(is_open, finite_or_null("amount"))), lit(0.0)).alias(
            "open_amount"
        ),
        F.min(when(is_open, col("event_time"))).alias("oldest_open_at"),
    )
