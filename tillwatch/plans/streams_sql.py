"""SQL equivalents of the queries in `streams` whose results are independent of micro-batch boundaries."""

from tillwatch.plans.inputs_sql import (
    ACCEPTED_MESSAGES,
    F2_FROM_COUNTS,
    SCORED_MESSAGES,
    TRANSACTION_COLUMNS,
    bucket_start,
    confusion_counts,
    model_severity,
    with_forest_score,
)
from tillwatch.plans.rules_sql import RECENT_VELOCITY, RULE_ALERTS, SCORED_EVENTS

_CHANGEOVER = "TIMESTAMPTZ '2024-04-02 00:00:00+00'"


def _is_last_arrival(key: str) -> str:
    return f"row_number() OVER (PARTITION BY {key} ORDER BY arrived_at DESC, msg_offset DESC, partition_no DESC) = 1"


_STORE_CTES = f"""
WITH scored AS MATERIALIZED {SCORED_MESSAGES},
stored AS (FROM scored QUALIFY {_is_last_arrival("name_orig, event_time, transaction_id")}),
raised AS (
    SELECT event_time, transaction_id, {model_severity("anomaly_threshold")} AS alert_severity
    FROM scored WHERE is_flagged QUALIFY {_is_last_arrival("event_time, transaction_id")}
)"""

SCORE_STREAM_JOB = f"""{_STORE_CTES}
SELECT {TRANSACTION_COLUMNS}, alert_severity FROM stored LEFT JOIN raised USING (event_time, transaction_id)
"""

SCORE_STREAM_RESTART = f"""{_STORE_CTES}
SELECT (SELECT count(*) FROM stored) AS stored_transactions,
    (SELECT count(*) FROM stored WHERE is_flagged) AS flagged_transactions,
    (SELECT count(*) FROM raised) AS stored_alerts,
    (SELECT count(*) FROM topic_messages) - count(*) AS quarantined_messages,
    count(*) AS metric_records, count(*) FILTER (is_flagged) AS metric_alerts
FROM scored
"""


def _scored_messages_sql(version: str, predicate: str) -> str:
    return with_forest_score(
        f"(FROM {ACCEPTED_MESSAGES} WHERE {predicate})",
        "partition_no, msg_offset",
        version,
    )


STREAM_MODEL_ROLLOVER = f"""
WITH scored AS (
    FROM {_scored_messages_sql("forest-v4", f"arrived_at < {_CHANGEOVER}")}
    UNION ALL
    FROM {_scored_messages_sql("forest-v5", f"arrived_at >= {_CHANGEOVER}")}
)
SELECT txn_date, model_version, count(*) AS txn_count, count(*) FILTER (is_flagged) AS flagged_count,
    avg(anomaly_score) AS mean_score
FROM (FROM scored QUALIFY {_is_last_arrival("name_orig, event_time, transaction_id")}) GROUP BY ALL
"""

READ_STREAM_FROM_LATEST = f"""
SELECT partition_no, count(*) AS delivered, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_messages WHERE arrived_at >= {_CHANGEOVER} GROUP BY ALL
"""

RUNNING_ACCOUNT_COUNTS = f"""
SELECT name_orig, count(*) AS txn_count, count(*) FILTER (is_flagged) AS fraud_count FROM {SCORED_MESSAGES} GROUP BY ALL
"""

STREAM_DETECTION_QUALITY = f"""
SELECT {bucket_start("event_time", 3600)} AS hour_start,
    count(*) FILTER ((is_fraud_label IN (0, 1)) IS NOT TRUE) AS unlabelled,
    {confusion_counts("is_fraud_label", "is_flagged")}, {F2_FROM_COUNTS} AS f2_score
FROM {SCORED_MESSAGES} GROUP BY hour_start
"""

RUNNING_KPIS = f"""
SELECT count(*) AS total_scored, count(*) FILTER (rule_score >= 0.55) AS total_alerts,
    total_alerts / greatest(total_scored, 1) * 100 AS alert_rate_pct,
    count(*) FILTER (type = 'CASH_IN') AS cash_in_count,
    count(*) FILTER (type = 'CASH_OUT') AS cash_out_count,
    count(*) FILTER (type = 'DEBIT') AS debit_count,
    count(*) FILTER (type = 'PAYMENT') AS payment_count,
    count(*) FILTER (type = 'TRANSFER') AS transfer_count,
    count(*) FILTER (severity = 'MEDIUM') AS medium_count,
    count(*) FILTER (severity = 'HIGH') AS high_count,
    count(*) FILTER (severity = 'CRITICAL') AS critical_count
FROM {SCORED_EVENTS}
"""

_LATEST_IDS = """coalesce(
    list(arrival_id ORDER BY event_time DESC NULLS LAST, transaction_id NULLS LAST, arrival_id), [])"""

LIVE_DASHBOARD_JOB = f"""
SELECT *,
    (SELECT {_LATEST_IDS}[:60] FROM txn_events) AS ledger_ids,
    (SELECT {_LATEST_IDS}[:25] FROM ({RULE_ALERTS})) AS alert_ids,
    (SELECT coalesce(list(txn_count ORDER BY bucket_no), []) FROM ({RECENT_VELOCITY})) AS velocity
FROM ({RUNNING_KPIS})
"""

STREAM_VELOCITY = f"""
SELECT {bucket_start("event_time", 2)} AS bucket_start, bucket_start + INTERVAL 2 SECOND AS bucket_end,
    count(*) AS txn_count
FROM txn_events WHERE event_time IS NOT NULL GROUP BY bucket_start
"""

STREAM_ACCOUNT_BASELINES = """
SELECT arrival_id, name_orig, amount, count(*) OVER earlier AS prior_count, avg(amount) OVER earlier AS baseline_mean,
    if(min(amount) OVER earlier < max(amount) OVER earlier,
        (amount - baseline_mean) / stddev_pop(amount) OVER earlier, NULL) AS z_score
FROM txn_events WHERE name_orig IS NOT NULL AND isfinite(amount)
WINDOW earlier AS (
    PARTITION BY name_orig ORDER BY arrived_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

STREAM_RESEND_FILTER = """
FROM txn_events
WINDOW same_event AS (
    PARTITION BY transaction_id, event_time, step, type, amount, name_orig, oldbalance_org, newbalance_orig,
        name_dest, oldbalance_dest, newbalance_dest
    ORDER BY arrived_at, arrival_id
)
QUALIFY transaction_id IS NULL
    OR (epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER same_event <= 600000000) IS NOT TRUE
"""
