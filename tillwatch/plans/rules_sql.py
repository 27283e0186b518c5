"""SQL equivalents of the queries in `rules`."""

from tillwatch.plans.inputs_sql import (
    PAYMENT_TYPES,
    bucket_start,
    utc_date,
    with_rule_score,
)

SCORED_EVENTS = with_rule_score("txn_events")

RULE_SCORE = f"SELECT arrival_id, rule_score, severity FROM {SCORED_EVENTS}"

RULE_ALERTS = f"""
SELECT arrival_id, {utc_date("event_time")} AS alert_date, transaction_id, event_time, name_orig, name_dest, type,
    if(isfinite(amount), amount, NULL) AS amount, rule_score, severity
FROM {SCORED_EVENTS} WHERE rule_score >= 0.55
"""

RULE_ALERT_VOLUME = f"""
SELECT alert_date, severity, count(*) AS alert_count FROM ({RULE_ALERTS}) WHERE alert_date IS NOT NULL GROUP BY ALL
"""


def _two_decimals(expr: str) -> str:
    return f"format('{{:,.2f}}', round(try_cast({expr}::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE)"


LEDGER_VIEW = f"""
SELECT arrival_id, strftime(make_timestamp(epoch_us(event_time)), '%H:%M:%S.%f')[:11] AS time_text, type,
    name_orig || ' → ' || name_dest AS accounts_text,
    '$' || {_two_decimals("amount")} AS amount_text, {_two_decimals("rule_score")} AS score_text,
    CASE WHEN rule_score >= 0.75 THEN 'FLAGGED' WHEN rule_score >= 0.40 THEN 'WATCH' END AS stamp
FROM {SCORED_EVENTS}
"""

KPI_SUMMARY = f"""
SELECT count(*) AS total_scored, count(*) FILTER (rule_score >= 0.55) AS total_alerts,
    total_alerts / greatest(total_scored, 1) * 100 AS alert_rate_pct
FROM {SCORED_EVENTS}
"""

TYPE_MIX = f"""
SELECT type, count(arrival_id) AS txn_count, txn_count / greatest(max(txn_count) OVER (), 1) * 100 AS pct_of_largest
FROM (SELECT unnest({PAYMENT_TYPES}) AS type) LEFT JOIN txn_events USING (type) GROUP BY type
"""

SEVERITY_MIX = f"""
SELECT severity, count(arrival_id) AS event_count, event_count / greatest(sum(event_count) OVER (), 1) AS severity_share
FROM (SELECT unnest(['MEDIUM', 'HIGH', 'CRITICAL']) AS severity) LEFT JOIN {SCORED_EVENTS} USING (severity)
GROUP BY severity
"""

RECENT_VELOCITY = f"""
WITH events AS (SELECT arrival_id, {bucket_start("event_time", 2)} AS bucket_start FROM txn_events),
places AS (SELECT unnest(range(1, 31))::INT AS bucket_no, (SELECT max(bucket_start) FROM events) AS open_start),
grid AS (SELECT bucket_no, open_start - to_seconds(2 * (31 - bucket_no)) AS bucket_start FROM places)
SELECT bucket_no, bucket_start, count(arrival_id) AS txn_count
FROM grid LEFT JOIN events USING (bucket_start) WHERE bucket_start IS NOT NULL GROUP BY ALL
"""
