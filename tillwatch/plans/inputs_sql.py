"""Subqueries shared by the SQL statements, in DuckDB's dialect.

The SQL is written for clarity on small data and shares no code with the Spark implementation, so
the tests can use it as an independent reference.
"""

TRANSACTION_COLUMNS = """txn_date, name_orig, event_time, transaction_id, step, type, amount, oldbalance_org,
    newbalance_orig, name_dest, oldbalance_dest, newbalance_dest, anomaly_score, is_flagged, model_version"""

ALERT_COLUMNS = """alert_date, transaction_id, event_time, name_orig, name_dest, type, amount, anomaly_score,
    severity, model_version, reviewed"""

PAYMENT_TYPES = "['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER']"

FEATURE_NAMES = """['amount', 'oldbalance_org', 'newbalance_orig', 'oldbalance_dest', 'newbalance_dest',
    'error_balance_orig', 'error_balance_dest', 'amount_to_oldbalance_ratio', 'is_merchant_dest',
    'orig_balance_wiped', 'type_CASH_IN', 'type_CASH_OUT', 'type_DEBIT', 'type_PAYMENT', 'type_TRANSFER']"""

CURRENT_TRANSACTIONS = """(
    FROM txn_writes
    QUALIFY write_id = max(write_id) OVER (PARTITION BY txn_date, name_orig, event_time, transaction_id)
)"""

CURRENT_ALERTS = """(
    FROM alert_writes
    QUALIFY write_id = max(write_id) OVER (PARTITION BY alert_date, event_time, transaction_id)
)"""

CURRENT_BATCHES = """(
    FROM batch_writes QUALIFY write_id = max(write_id) OVER (PARTITION BY metric_date, batch_id)
)"""

F2_FROM_COUNTS = "coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0)"


def utc_date(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def bucket_start(timestamp_expr: str, bucket_seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned bucket."""
    return f"to_timestamp(floor(epoch_us({timestamp_expr}) / {bucket_seconds}e6) * {bucket_seconds})"


def confusion_counts(label_expr: str, prediction_expr: str) -> str:
    """Return SQL aggregates for the confusion matrix counts tn, fp, fn and tp."""
    return f"""
        count(*) FILTER ({label_expr} = 0 AND {prediction_expr} IS NOT TRUE) AS tn,
        count(*) FILTER ({label_expr} = 0 AND {prediction_expr}) AS fp,
        count(*) FILTER ({label_expr} = 1 AND {prediction_expr} IS NOT TRUE) AS fn,
        count(*) FILTER ({label_expr} = 1 AND {prediction_expr}) AS tp"""


def model_severity(threshold_expr: str) -> str:
    """Return SQL that maps a flagged row's anomaly_score to a severity level."""
    return f"""CASE WHEN anomaly_score >= {threshold_expr} * 1.5 THEN 'CRITICAL'
        WHEN anomaly_score >= {threshold_expr} * 1.2 THEN 'HIGH' ELSE 'MEDIUM' END"""


def with_features(payments: str) -> str:
    """Return a subquery that adds `features`, a list of all 15 feature values, to each payment."""
    return f"""(
    SELECT *, list_transform(
        [amount, oldbalance_org, newbalance_orig, oldbalance_dest, newbalance_dest,
         newbalance_orig + amount - oldbalance_org,
         oldbalance_dest + amount - newbalance_dest,
         amount / nullif(oldbalance_org + 1, 0),
         starts_with(name_dest, 'M')::DOUBLE,
         (isfinite(oldbalance_org) AND oldbalance_org > 0 AND newbalance_orig = 0)::DOUBLE]
        || list_transform({PAYMENT_TYPES}, lambda known: (type = known)::DOUBLE),
        lambda x: if(isfinite(x), x, 0)) AS features
    FROM {payments}
)"""


def with_vectors(payments: str, version: str) -> str:
    """Return a subquery that joins payments to a model bundle and adds feature_vector and scaled_vector."""
    return f"""(
    SELECT *,
        list_transform(feature_columns, lambda name: coalesce(features[list_position({FEATURE_NAMES}, name)], 0))
            AS feature_vector,
        list_transform(feature_vector, lambda x, i: (x - scaler_mean[i]) / scaler_scale[i]) AS scaled_vector
    FROM {with_features(payments)} JOIN model_bundles ON model_version = '{version}'
)"""


def _average_path_length(n: str) -> str:
    return f"CASE WHEN {n} <= 2 THEN {n} - 1 ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n} END"


def with_forest_score(payments: str, identity: str, version: str) -> str:
    """Return the `with_vectors` subquery extended with anomaly_score and is_flagged."""
    return score_vectors(with_vectors(payments, version), identity, version)


def score_vectors(vectors: str, identity: str, version: str) -> str:
    """Return a subquery that traverses every tree to add anomaly_score and is_flagged to `with_vectors` rows.

    Path lengths are summed in tree order so that rows reaching the same leaves get identical scores.
    """
    return f"""(
    WITH RECURSIVE
    vectors AS MATERIALIZED {vectors},
    nodes AS (FROM model_nodes WHERE model_version = '{version}'),
    walk AS (
        SELECT {identity}, tree_id, node_id FROM vectors JOIN nodes ON node_depth = 0
        UNION ALL
        SELECT {identity}, tree_id, if(scaled_vector[feature_no + 1] <= cut, left_id, right_id)
        FROM walk JOIN nodes USING (tree_id, node_id) JOIN vectors USING ({identity})
        WHERE feature_no >= 0
    ),
    paths AS (
        SELECT {identity}, avg(node_depth + {_average_path_length("n_rows")} ORDER BY tree_id) AS path
        FROM walk JOIN nodes USING (tree_id, node_id) WHERE feature_no = -1 GROUP BY ALL
    )
    SELECT *, pow(2, -path / {_average_path_length("max_samples")}) AS anomaly_score,
        anomaly_score >= anomaly_threshold AS is_flagged
    FROM vectors JOIN paths USING ({identity})
)"""


def with_rule_score(payments: str) -> str:
    """Return a subquery that adds rule_score and severity to each payment."""
    return f"""(
    SELECT * EXCLUDE (features),
        greatest(0, least(1,
            least(abs(features[6]) / 5000, 1) * 0.20
            + least(abs(features[7]) / 5000, 1) * 0.15
            + least(features[8], 1.5) / 1.5 * 0.25
            + features[10] * 0.20
            + (1 - features[9]) * CASE type WHEN 'CASH_IN' THEN 0.02 WHEN 'CASH_OUT' THEN 0.55
                WHEN 'DEBIT' THEN 0.05 WHEN 'PAYMENT' THEN 0.08 WHEN 'TRANSFER' THEN 0.50 ELSE 0 END * 0.20
        )) AS rule_score,
        CASE WHEN rule_score >= 0.75 THEN 'CRITICAL' WHEN rule_score >= 0.55 THEN 'HIGH'
            WHEN rule_score >= 0.40 THEN 'MEDIUM' END AS severity
    FROM {with_features(payments)}
)"""


def _json_integer(key: str) -> str:
    return f"if(json_type(body, '{key}') IN ('BIGINT', 'UBIGINT'), try_cast(body ->> '{key}' AS INT), NULL) AS {key}"


def _json_money(key: str) -> str:
    is_number = f"json_type(body, '{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast(body ->> '{key}' AS DOUBLE), NULL) AS {key}"


_ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

DECODED_MESSAGES = rf"""(
    SELECT *,
        body ->> 'transaction_id' AS transaction_id,
        try_cast(CASE WHEN regexp_full_match(time_text, '{_ISO_TIME}') THEN time_text || 'Z'
            WHEN regexp_full_match(time_text, '{_ISO_TIME}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)') THEN time_text
            END AS TIMESTAMPTZ) AS event_time,
        {utc_date("event_time")} AS txn_date,
        {_json_integer("step")},
        body ->> 'type' AS type,
        {_json_money("amount")},
        body ->> 'name_orig' AS name_orig,
        {_json_money("oldbalance_org")},
        {_json_money("newbalance_orig")},
        body ->> 'name_dest' AS name_dest,
        {_json_money("oldbalance_dest")},
        {_json_money("newbalance_dest")},
        {_json_integer("is_fraud_label")},
        {_json_integer("is_flagged_fraud_label")}
    FROM (
        SELECT *,
            if(json_type(try_cast(msg_value AS JSON)) = 'OBJECT', try_cast(msg_value AS JSON), NULL) AS body,
            body ->> 'event_time' AS time_text
        FROM topic_messages
    )
)"""

ACCEPTED_MESSAGES = f"""(
    FROM {DECODED_MESSAGES} WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL AND name_orig IS NOT NULL
)"""

SCORED_MESSAGES = with_forest_score(
    ACCEPTED_MESSAGES, "partition_no, msg_offset", "forest-v4"
)
