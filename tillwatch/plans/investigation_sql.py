"""Reference SQL for the `investigation` queries."""

from tillwatch.plans.inputs_sql import CURRENT_ALERTS, CURRENT_TRANSACTIONS

ACCOUNT_BASELINE_DEVIATION = f"""
SELECT *, count(*) OVER earlier AS prior_days, avg(txn_count) OVER earlier AS baseline_mean,
    if(count(DISTINCT txn_count) OVER earlier > 1,
        (txn_count - baseline_mean) / stddev_pop(txn_count) OVER earlier, NULL) AS z_score
FROM (
    SELECT name_orig, txn_date, count(*) AS txn_count, count(*) FILTER (is_flagged) AS flagged_count
    FROM {CURRENT_TRANSACTIONS} GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY name_orig ORDER BY txn_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ACCOUNT_VELOCITY = f"""
SELECT DISTINCT name_orig, event_time, count(*) OVER (PARTITION BY name_orig, event_time) AS txn_count,
    count(*) OVER last_hour AS recent_txns,
    fsum(if(isfinite(amount), amount, 0)) OVER last_hour AS recent_amount,
    count(*) FILTER (isfinite(amount) IS NOT TRUE) OVER last_hour AS recent_uncounted
FROM {CURRENT_TRANSACTIONS}
WINDOW last_hour AS (PARTITION BY name_orig ORDER BY epoch_us(event_time) RANGE 3599999999 PRECEDING)
"""

DRAIN_PAIRS = f"""
SELECT drain.write_id AS transfer_write_id, cash.write_id AS cash_out_write_id,
    drain.name_orig AS victim, drain.name_dest AS mule,
    drain.amount AS transfer_amount, cash.amount AS cash_out_amount,
    (epoch_us(cash.event_time) - epoch_us(drain.event_time)) / 1e6 AS delay_s,
    (drain.is_flagged OR cash.is_flagged) IS TRUE AS any_flagged
FROM {CURRENT_TRANSACTIONS} AS drain JOIN {CURRENT_TRANSACTIONS} AS cash ON cash.name_orig = drain.name_dest
WHERE drain.type = 'TRANSFER' AND isfinite(drain.oldbalance_org) AND drain.oldbalance_org > 0
    AND drain.newbalance_orig = 0 AND cash.type = 'CASH_OUT' AND delay_s > 0 AND delay_s <= 3600
QUALIFY row_number() OVER (PARTITION BY drain.write_id ORDER BY cash.event_time, cash.write_id) = 1
"""

ALERT_RINGS = f"""
WITH RECURSIVE
links AS (
    SELECT name_orig AS a, name_dest AS b FROM {CURRENT_ALERTS}
    WHERE a <> '' AND b <> '' AND a <> b AND NOT starts_with(b, 'M')
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
    SELECT a AS account, a AS other FROM both_ways
    UNION
    SELECT account, b FROM reach JOIN both_ways ON a = other
),
members AS (SELECT account, min(other) AS ring_id, count(DISTINCT other) AS ring_accounts FROM reach GROUP BY ALL),
alerts AS (SELECT ring_id, count(*) AS ring_alerts FROM links JOIN members ON account = a GROUP BY ALL)
FROM members JOIN alerts USING (ring_id)
"""

ALERTED_FUNDS_TRACE = f"""
WITH RECURSIVE paths AS (
    SELECT name_dest AS account, event_time AS reached_at, 1 AS hops
    FROM {CURRENT_ALERTS} WHERE type = 'TRANSFER' AND name_dest <> ''
    UNION
    SELECT name_dest, event_time, hops + 1
    FROM paths JOIN {CURRENT_TRANSACTIONS} ON name_orig = account AND event_time > reached_at
    WHERE type = 'TRANSFER' AND name_dest <> ''
)
SELECT account, min(reached_at) AS first_reached_at, min(hops) AS min_hops FROM paths GROUP BY ALL
"""
