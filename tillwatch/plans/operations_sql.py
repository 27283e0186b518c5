"""Reference SQL for the `operations` queries."""

from tillwatch.plans.inputs_sql import (
    CURRENT_BATCHES,
    CURRENT_TRANSACTIONS,
    bucket_start,
)

_SAMPLES = f"""(
    SELECT DISTINCT *, {bucket_start("ts", 10)} AS slot_start,
        dense_rank() OVER (ORDER BY metric, job_name, target_name, topic, partition_no, consumer_group) AS series
    FROM metric_samples
)"""

_LATEST_IN_SLOT = f"""(
    FROM {_SAMPLES} WHERE isfinite(sample_value) QUALIFY ts = max(ts) OVER (PARTITION BY series, slot_start)
)"""

_IS_OFFSET = (
    "metric = 'current_offset' AND topic = 'transactions' AND isfinite(sample_value)"
)

_COUNTER_RATE = """list_sum(list_transform(
    counter[2:], lambda x, i: if(x >= counter[i], x - counter[i], x))) / seconds"""

_COUNTER = "list(s.sample_value ORDER BY s.ts) AS counter, (epoch_us(max(s.ts)) - epoch_us(min(s.ts))) / 1e6 AS seconds"

INGEST_RATE = f"""
SELECT slot_start, count(*) AS series_count, sum({_COUNTER_RATE}) AS events_per_second FROM (
    SELECT latest.slot_start, {_COUNTER}
    FROM (FROM {_LATEST_IN_SLOT} WHERE {_IS_OFFSET}) AS latest JOIN (FROM {_SAMPLES} WHERE {_IS_OFFSET}) AS s
        ON s.series = latest.series AND s.ts BETWEEN latest.ts - INTERVAL 60 SECOND AND latest.ts
    GROUP BY latest.slot_start, s.series HAVING count(*) > 1
)
GROUP BY slot_start
"""

CONSUMER_LAG = f"""
SELECT slot_start, consumer_group, count(*) AS series_count, sum(sample_value) AS total_lag
FROM {_LATEST_IN_SLOT} WHERE metric = 'consumergroup_lag' AND topic = 'transactions' GROUP BY ALL
"""

PARTITIONS_ONLINE = f"""
SELECT slot_start, count(*) AS series_count, sum(sample_value) AS partition_total
FROM {_LATEST_IN_SLOT} WHERE metric = 'partitions' AND topic = 'transactions' GROUP BY ALL
"""

UNDER_REPLICATED = f"""
SELECT slot_start, count(*) AS series_count, sum(sample_value) AS under_replicated
FROM {_LATEST_IN_SLOT} WHERE metric = 'under_replicated' GROUP BY ALL
"""

TARGET_HEALTH = """
SELECT job_name, target_name, max(ts) AS last_scrape, first(sample_value ORDER BY ts DESC, sample_value) AS up_value,
    max(ts) FILTER (sample_value = 1) AS last_up
FROM metric_samples WHERE metric = 'up' AND isfinite(sample_value) GROUP BY ALL
"""

BROKER_DASHBOARD_JOB = f"""
WITH samples AS {_SAMPLES},
instants AS (SELECT (SELECT max(slot_start) FROM samples) - to_seconds(10 * unnest(range(360))) AS eval_ts),
latest AS (
    FROM instants JOIN samples ON ts <= eval_ts AND ts > eval_ts - INTERVAL 5 MINUTE
    QUALIFY ts = max(ts) OVER (PARTITION BY eval_ts, series) AND isfinite(sample_value)
),
counters AS (
    SELECT eval_ts, {_COUNTER}
    FROM instants JOIN samples AS s ON ts <= eval_ts AND ts > eval_ts - INTERVAL 60 SECOND
    WHERE {_IS_OFFSET} GROUP BY eval_ts, series HAVING count(*) > 1
)
SELECT eval_ts, 'consumer_lag' AS panel, coalesce(consumer_group, '') AS legend, sum(sample_value) AS panel_value
FROM latest WHERE metric = 'consumergroup_lag' AND topic = 'transactions' GROUP BY ALL
UNION ALL SELECT eval_ts, 'partitions_online', '', count(*)
FROM latest WHERE metric = 'partitions' AND topic = 'transactions' GROUP BY ALL
UNION ALL SELECT eval_ts, 'under_replicated', '', sum(sample_value)
FROM latest WHERE metric = 'under_replicated' GROUP BY ALL
UNION ALL SELECT eval_ts, 'target_health', target_name, min(sample_value) FROM latest WHERE metric = 'up' GROUP BY ALL
UNION ALL SELECT eval_ts, 'ingest_rate', '', sum({_COUNTER_RATE}) FROM counters GROUP BY eval_ts
"""

LATENCIES = f"""(
    SELECT *, (epoch_us(processed_at) - epoch_us(event_time)) / 1000 AS latency_ms
    FROM {CURRENT_TRANSACTIONS} JOIN (
        SELECT batch_id, last(processed_at ORDER BY write_id) AS processed_at FROM batch_writes GROUP BY ALL
    ) USING (batch_id)
    WHERE processed_at IS NOT NULL
)"""

END_TO_END_LATENCY = f"""
SELECT batch_id, processed_at, avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM {LATENCIES} GROUP BY ALL
"""

LOAD_TEST_REPORT = """
WITH runs AS (
    SELECT run_id, max(target_rate) AS target_rate, max(duration_s) AS duration_s, count(*) AS events_sent,
        list(latency_ms ORDER BY latency_ms) FILTER (isfinite(latency_ms)) AS ms
    FROM load_sends GROUP BY run_id
),
placed AS (SELECT *, 0.95 * (len(ms) + 1) AS place, floor(place)::INT AS below FROM runs)
SELECT run_id, target_rate, duration_s, events_sent,
    if(duration_s > 0 AND isfinite(duration_s), events_sent / duration_s, NULL) AS achieved_rate,
    list_median(ms) AS p50_ms,
    if(len(ms) <= 20, ms[-1], ms[below] + (ms[below + 1] - ms[below]) * (place - below)) AS p95_ms
FROM placed
"""

ROLLING_LATENCY = """
SELECT send_id, sent_at, latency_ms, (count(*) OVER recent)::INT AS window_size,
    avg(latency_ms) OVER recent AS rolling_mean_ms
FROM load_sends WHERE isfinite(latency_ms)
WINDOW recent AS (ORDER BY sent_at, send_id ROWS 199 PRECEDING)
"""

THROUGHPUT_CEILING = f"""
WITH runs AS (
    SELECT max(target_rate) AS target_rate, min(sent_at) AS since, max(sent_at) + INTERVAL 10 SECOND AS until
    FROM load_sends GROUP BY run_id
),
batches AS (
    SELECT target_rate, count(DISTINCT write_id) AS batches, max(avg_latency_ms) AS max_batch_ms
    FROM runs JOIN {CURRENT_BATCHES} ON processed_at BETWEEN since AND until
    WHERE isfinite(avg_latency_ms) GROUP BY ALL
),
lags AS (
    SELECT target_rate, max(total_lag) AS peak_lag
    FROM runs JOIN ({CONSUMER_LAG}) ON slot_start BETWEEN since AND until
    WHERE consumer_group = 'scorer' GROUP BY ALL
),
rates AS (
    SELECT target_rate, count(*) AS run_count, coalesce(batches, 0) AS batch_count, max_batch_ms, peak_lag,
        max_batch_ms < 1000 AS sustained
    FROM runs LEFT JOIN batches USING (target_rate) LEFT JOIN lags USING (target_rate) GROUP BY ALL
)
SELECT *, target_rate IS NOT DISTINCT FROM (
    SELECT max(target_rate) FROM rates
    WHERE sustained AND target_rate < ALL (SELECT target_rate FROM rates WHERE NOT sustained)
) AS is_ceiling
FROM rates
"""
