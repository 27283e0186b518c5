"""Reference SQL for the `models` queries whose results do not depend on random sampling."""

from tillwatch.plans.inputs_sql import (
    F2_FROM_COUNTS,
    FEATURE_NAMES,
    PAYMENT_TYPES,
    SCORED_MESSAGES,
    bucket_start,
    confusion_counts,
    model_severity,
    score_vectors,
    utc_date,
    with_features,
    with_forest_score,
    with_rule_score,
    with_vectors,
)

_HISTORY_VALUES = f"""(
    SELECT is_fraud, unnest(range(15))::INT AS feature_no, unnest({FEATURE_NAMES}) AS feature_name,
        unnest(features) AS x
    FROM {with_features("txn_history")}
)"""

ENGINEER_FEATURES = f"""
SELECT row_id, f[1] AS amount, f[2] AS oldbalance_org, f[3] AS newbalance_orig, f[4] AS oldbalance_dest,
    f[5] AS newbalance_dest, f[6] AS error_balance_orig, f[7] AS error_balance_dest,
    f[8] AS amount_to_oldbalance_ratio, f[9]::INT AS is_merchant_dest, f[10]::INT AS orig_balance_wiped,
    f[11]::INT AS type_CASH_IN, f[12]::INT AS type_CASH_OUT, f[13]::INT AS type_DEBIT,
    f[14]::INT AS type_PAYMENT, f[15]::INT AS type_TRANSFER
FROM (SELECT row_id, features AS f FROM {with_features("txn_history")})
"""

FEATURE_LABEL_PROFILE = f"""
SELECT feature_name, avg(x) FILTER (is_fraud = 0) AS legit_mean, avg(x) FILTER (is_fraud = 1) AS fraud_mean,
    if(count(DISTINCT x) > 1 AND count(DISTINCT is_fraud) > 1, corr(x, is_fraud), NULL) AS label_correlation
FROM (SELECT unnest({FEATURE_NAMES}) AS feature_name)
    LEFT JOIN (FROM {_HISTORY_VALUES} WHERE is_fraud IN (0, 1)) USING (feature_name)
GROUP BY feature_name
"""

SCALED_FEATURE_VECTORS = f"""
SELECT arrival_id, feature_vector, scaled_vector FROM {with_vectors("txn_events", "forest-v5")}
"""

FEATURE_DRIFT = f"""
SELECT event_date, feature_name, count(*) AS event_count, avg(x) AS live_mean,
    (avg(x) - mean) / scale AS mean_shift, if(count(DISTINCT x) > 1, stddev_pop(x) / scale, 0) AS spread_ratio
FROM (
    SELECT {utc_date("event_time")} AS event_date, unnest(feature_columns) AS feature_name,
        unnest(feature_vector) AS x, unnest(scaler_mean) AS mean, unnest(scaler_scale) AS scale
    FROM {with_vectors("txn_events", "forest-v4")} WHERE event_time IS NOT NULL
)
GROUP BY event_date, feature_name, mean, scale
"""

TRAINING_SUMMARY = """
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (is_fraud = 0) AS legit, (n + 4) // 5 AS n_test,
        coalesce((2 * n_test * legit + n) // nullif(2 * n, 0), 0) AS test_legit
    FROM txn_history WHERE is_fraud IN (0, 1)
)
SELECT legit - test_legit AS n_train_normal, n_test, (n_test - test_legit) / nullif(n_test, 0) AS fraud_rate_test
FROM sizes
"""

FIT_SCALER = f"""
SELECT feature_no, feature_name, count(*) AS n_rows, avg(x) AS mean_value,
    if(count(DISTINCT x) > 1, stddev_pop(x), 1) AS scale_value
FROM {_HISTORY_VALUES} WHERE is_fraud = 0 GROUP BY feature_no, feature_name
"""

SCORE_FOREST = f"""
SELECT row_id, anomaly_score, is_flagged, model_version FROM {with_forest_score("txn_history", "row_id", "forest-v4")}
"""

MODEL_ALERT_VOLUME = f"""
SELECT txn_date AS alert_date, {model_severity("anomaly_threshold")} AS severity, count(*) AS alert_count
FROM {SCORED_MESSAGES} WHERE is_flagged GROUP BY ALL
"""

BATCH_METRICS = f"""
SELECT row_number() OVER (ORDER BY processed_at) - 1 AS batch_id, * FROM (
    SELECT min(txn_date) AS metric_date, {bucket_start("arrived_at", 5)} + INTERVAL 5 SECOND AS processed_at,
        count(*)::INT AS records_in_batch, (count(*) FILTER (is_flagged))::INT AS alerts_in_batch
    FROM {SCORED_MESSAGES} GROUP BY processed_at
)
"""

DETECTOR_COMPARISON = f"""
WITH verdicts AS (
    SELECT is_fraud, if(is_fraud = 1 AND isfinite(amount), amount, 0) AS fraud_amount,
        unnest(['forest', 'rules', 'legacy']) AS detector,
        unnest([is_flagged, severity IN ('HIGH', 'CRITICAL'), is_flagged_fraud = 1]) AS alarm
    FROM {with_rule_score("txn_history")} JOIN ({SCORE_FOREST}) USING (row_id)
)
SELECT detector, {confusion_counts("is_fraud", "alarm")}, {F2_FROM_COUNTS} AS f2_score,
    coalesce(sum(fraud_amount) FILTER (alarm), 0) AS caught_amount,
    coalesce(sum(fraud_amount) FILTER (alarm IS NOT TRUE), 0) AS missed_amount
FROM (SELECT unnest(['forest', 'rules', 'legacy']) AS detector) LEFT JOIN verdicts USING (detector)
GROUP BY detector
"""

MODEL_SHADOW_COMPARISON = f"""
SELECT if(deployed.type IN {PAYMENT_TYPES}, deployed.type, 'OTHER') AS type_group, count(*) AS event_count,
    count(*) FILTER (deployed.is_flagged AND candidate.is_flagged) AS both_flagged,
    count(*) FILTER (deployed.is_flagged > candidate.is_flagged) AS only_deployed,
    count(*) FILTER (deployed.is_flagged < candidate.is_flagged) AS only_candidate,
    avg(abs(deployed.anomaly_score - candidate.anomaly_score)) AS mean_abs_difference
FROM {with_forest_score("txn_events", "arrival_id", "forest-v4")} AS deployed
    JOIN {with_forest_score("txn_events", "arrival_id", "forest-v5")} AS candidate USING (arrival_id)
GROUP BY type_group
"""

_ABLATED_ALERTS = f"""(
    SELECT row_id, is_fraud, max_samples, anomaly_threshold, anomaly_score AS full_score, feature_name,
        list_transform(scaled_vector, lambda x, i: if(feature_columns[i] = feature_name, 0, x)) AS scaled_vector
    FROM (
        SELECT *, unnest(feature_columns) AS feature_name
        FROM {with_forest_score("txn_history", "row_id", "forest-v4")} WHERE is_flagged
    )
)"""

FEATURE_RELIANCE = f"""
SELECT feature_name, count(*) AS alerts, count(*) FILTER (NOT is_flagged) AS alerts_lost,
    count(*) FILTER (is_fraud = 1) AS true_alerts,
    count(*) FILTER (is_fraud = 1 AND NOT is_flagged) AS true_alerts_lost,
    avg(full_score - anomaly_score) AS mean_score_drop
FROM {score_vectors(_ABLATED_ALERTS, "row_id, feature_name", "forest-v4")} GROUP BY feature_name
"""

ALERT_EXPLANATIONS = f"""
SELECT arrival_id, row_number() OVER (PARTITION BY arrival_id ORDER BY abs(scaled_value) DESC, place)::INT AS reason_no,
    feature_name, feature_value, scaled_value, anomaly_score
FROM (
    SELECT arrival_id, anomaly_score, unnest(range(len(feature_columns))) AS place,
        unnest(feature_columns) AS feature_name, unnest(feature_vector) AS feature_value,
        unnest(scaled_vector) AS scaled_value
    FROM {with_forest_score("txn_events", "arrival_id", "forest-v4")} WHERE is_flagged
)
QUALIFY reason_no <= 3
"""

_LABELLED_WITH_STEP = "(FROM txn_history WHERE is_fraud IN (0, 1) AND step IS NOT NULL)"

MODEL_PROMOTION_JOB = f"""
WITH scored AS MATERIALIZED (
    FROM {with_forest_score(_LABELLED_WITH_STEP, "row_id", "forest-v4")}
    UNION ALL
    FROM {with_forest_score(_LABELLED_WITH_STEP, "row_id", "forest-v5")}
),
curves AS (
    SELECT model_version, anomaly_score AS new_threshold, count(*) OVER model AS n_tune,
        avg(is_fraud) OVER from_top AS p, sum(is_fraud) OVER from_top / greatest(sum(is_fraud) OVER model, 1) AS r
    FROM scored WHERE step <= 595
    WINDOW model AS (PARTITION BY model_version), from_top AS (PARTITION BY model_version ORDER BY anomaly_score DESC)
),
tuned AS (
    SELECT DISTINCT ON (model_version) model_version, n_tune, new_threshold
    FROM curves ORDER BY 5 * p * r / (4 * p + r + 1e-12) DESC, new_threshold
),
tests AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scored WHERE step > 595 WINDOW by_score AS (PARTITION BY model_version ORDER BY anomaly_score)
),
results AS (
    SELECT model_version, n_tune, count(is_fraud) AS n_test, new_threshold,
        (sum(mid_rank * is_fraud) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
            / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS roc_auc,
        {confusion_counts("is_fraud", "(anomaly_score >= new_threshold)")},
        coalesce(5 * sum(is_fraud * is_flagged::INT) / nullif(sum(4 * is_fraud + is_flagged::INT), 0), 0) AS old_f2,
        {F2_FROM_COUNTS} AS new_f2
    FROM tuned LEFT JOIN tests USING (model_version) GROUP BY model_version, n_tune, new_threshold
)
SELECT *, row_number() OVER (ORDER BY new_f2 DESC, model_version) = 1
    AND new_f2 > (SELECT old_f2 FROM results WHERE model_version = 'forest-v4') AS is_promoted
FROM results
"""
