"""SQL equivalents of the queries in `store`."""

from tillwatch.plans.inputs_sql import (
    ALERT_COLUMNS,
    CURRENT_ALERTS,
    CURRENT_BATCHES,
    CURRENT_TRANSACTIONS,
    TRANSACTION_COLUMNS,
    bucket_start,
    model_severity,
    with_forest_score,
)

UPSERT_TRANSACTIONS = f"SELECT {TRANSACTION_COLUMNS} FROM {CURRENT_TRANSACTIONS}"

UPSERT_ALERTS = f"SELECT {ALERT_COLUMNS} FROM {CURRENT_ALERTS}"

BATCH_METRIC_SERIES = f"""
SELECT metric_date, batch_id, row_number() OVER (PARTITION BY metric_date ORDER BY batch_id) AS point_no,
    processed_at, records_in_batch, avg_latency_ms, alerts_in_batch
FROM {CURRENT_BATCHES}
"""

_BEFORE_RESCORING = f"""(
    SELECT * RENAME (anomaly_score AS old_score, is_flagged AS was_flagged, model_version AS old_model_version)
    FROM {CURRENT_TRANSACTIONS}
)"""

RESCORE_BACKFILL = f"""
SELECT txn_date, name_orig, event_time, transaction_id, old_score, old_model_version,
    anomaly_score, is_flagged, model_version,
    if(was_flagged, if(is_flagged, 'kept', 'cleared'), if(is_flagged, 'raised', 'none')) AS flag_change
FROM {with_forest_score(_BEFORE_RESCORING, "write_id", "forest-v4")}
"""

ROUTE_ALERTS = f"""
SELECT {ALERT_COLUMNS} FROM (
    SELECT *, txn_date AS alert_date, {model_severity("0.5")} AS severity, false AS reviewed
    FROM {CURRENT_TRANSACTIONS} WHERE isfinite(anomaly_score) AND anomaly_score >= 0.5
)
"""

SINK_RECONCILIATION = f"""
WITH stored AS (SELECT txn_date AS event_date, event_time, transaction_id, is_flagged FROM {CURRENT_TRANSACTIONS}),
raised AS (SELECT alert_date AS event_date, event_time, transaction_id, severity FROM {CURRENT_ALERTS}),
flagged AS (FROM stored WHERE is_flagged)
SELECT event_date, event_time, transaction_id, 'missing_alert' AS finding, NULL::VARCHAR AS severity
FROM flagged ANTI JOIN raised USING (event_date, event_time, transaction_id)
UNION
SELECT event_date, event_time, transaction_id, 'stale_alert', severity
FROM raised SEMI JOIN stored USING (event_date, event_time, transaction_id)
    ANTI JOIN flagged USING (event_date, event_time, transaction_id)
UNION
SELECT event_date, event_time, transaction_id, 'orphan_alert', severity
FROM raised ANTI JOIN stored USING (event_date, event_time, transaction_id)
"""

ACCOUNT_TXN_COUNTS = (
    f"SELECT name_orig, count(*) AS txn_count FROM {CURRENT_TRANSACTIONS} GROUP BY ALL"
)

ACCOUNT_FRAUD_COUNTS = f"""
SELECT name_orig, count(*) AS fraud_count FROM {CURRENT_TRANSACTIONS} WHERE is_flagged GROUP BY ALL
"""

ACCOUNT_ACTIVITY = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, transaction_id) AS row_no, {TRANSACTION_COLUMNS}
FROM {CURRENT_TRANSACTIONS} WHERE txn_date = DATE '2024-03-31' AND name_orig = 'C700100200'
"""

ALERTS_FOR_DAY = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, transaction_id) AS row_no, {ALERT_COLUMNS}
FROM {CURRENT_ALERTS} WHERE alert_date = DATE '2024-03-31'
"""

LATEST_TRANSACTIONS = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, transaction_id, name_orig, txn_date)::INT AS row_no,
    {TRANSACTION_COLUMNS}
FROM {CURRENT_TRANSACTIONS} QUALIFY row_no <= 60
"""

LATEST_ALERTS = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, transaction_id, alert_date)::INT AS row_no, {ALERT_COLUMNS}
FROM {CURRENT_ALERTS} QUALIFY row_no <= 25
"""

ALERT_VOLUME = f"SELECT alert_date, severity, count(*) AS alert_count FROM {CURRENT_ALERTS} GROUP BY ALL"

REVIEW_BACKLOG = f"""
SELECT alert_date, severity, count(*) AS alert_count, count(*) FILTER (reviewed IS NOT TRUE) AS open_count,
    coalesce(sum(amount) FILTER (reviewed IS NOT TRUE AND isfinite(amount)), 0) AS open_amount,
    min(event_time) FILTER (reviewed IS NOT TRUE) AS oldest_open_at
FROM {CURRENT_ALERTS} GROUP BY alert_date, severity
"""

TRANSACTION_VELOCITY = f"""
SELECT {bucket_start("event_time", 60)} AS bucket_start, count(*) AS txn_count FROM {CURRENT_TRANSACTIONS} GROUP BY ALL
"""

STORE_DASHBOARD_JOB = f"""
WITH minutes AS (
    SELECT txn_date AS report_date, {bucket_start("event_time", 60)}, count(*) AS n
    FROM {CURRENT_TRANSACTIONS} GROUP BY ALL
),
stored AS (SELECT report_date, sum(n)::BIGINT AS txn_count, max(n) AS peak_minute_txns FROM minutes GROUP BY ALL),
raised AS (
    SELECT alert_date AS report_date, count(*) AS alert_count,
        count(*) FILTER (severity = 'MEDIUM') AS medium_alerts,
        count(*) FILTER (severity = 'HIGH') AS high_alerts,
        count(*) FILTER (severity = 'CRITICAL') AS critical_alerts
    FROM {CURRENT_ALERTS} GROUP BY ALL
),
batches AS (
    SELECT metric_date AS report_date, count(*) AS batch_count,
        avg(avg_latency_ms) FILTER (isfinite(avg_latency_ms)) AS mean_latency_ms,
        max(avg_latency_ms) FILTER (isfinite(avg_latency_ms)) AS max_latency_ms
    FROM {CURRENT_BATCHES} GROUP BY ALL
)
SELECT report_date, coalesce(COLUMNS('_count$|_txns$|_alerts$'), 0), mean_latency_ms, max_latency_ms
FROM stored FULL JOIN raised USING (report_date) FULL JOIN batches USING (report_date)
"""

STORE_ARCHIVE_JOB = f"""
WITH alerts AS (SELECT *, alert_date AS txn_date, reviewed IS NOT TRUE AS is_held FROM {CURRENT_ALERTS}),
stored AS (
    SELECT 'transactions' AS table_name, txn_date AS row_date, is_held IS TRUE AS is_held
    FROM {CURRENT_TRANSACTIONS} LEFT JOIN alerts USING (txn_date, event_time, transaction_id)
    UNION ALL SELECT 'fraud_alerts', alert_date, is_held FROM alerts
    UNION ALL SELECT 'pipeline_metrics', metric_date, false FROM {CURRENT_BATCHES}
)
SELECT table_name, row_date, count(*) FILTER (is_held OR row_date >= DATE '2024-03-18') AS live_rows,
    count(*) - live_rows AS archived_rows
FROM stored GROUP BY table_name, row_date
"""
