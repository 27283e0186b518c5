"""SQL equivalents of the `ingest` queries."""

from tillwatch.plans.inputs_sql import DECODED_MESSAGES

_SOURCE_NAMES = """['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig', 'nameDest',
    'oldbalanceDest', 'newbalanceDest', 'isFraud', 'isFlaggedFraud']"""

_CLASSIFIED_LINES = rf"""(
    WITH lines AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda field: if(starts_with(field, '"'),
                replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)) AS fields
        FROM history_csv
    ),
    headers AS (SELECT file_id, fields AS names FROM lines WHERE line_no = 1),
    named AS (
        SELECT *,
            list_filter({_SOURCE_NAMES}, lambda name: list_position(names, name) IS NULL) AS missing_columns,
            list_transform({_SOURCE_NAMES}, lambda name: nullif(fields[list_position(names, name)], '')) AS v
        FROM lines LEFT JOIN headers USING (file_id)
    )
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN line_text = '' THEN 'blank'
        WHEN len(missing_columns) > 0 THEN 'bad_header'
        WHEN len(fields) <> len(names) THEN 'bad_shape'
        WHEN len(list_filter([v[1], v[10], v[11]],
                lambda x: NOT regexp_full_match(x, '[+-]?\d+') OR (x <> '' AND try_cast(x AS INT) IS NULL)))
            + len(list_filter([v[3], v[5], v[6], v[8], v[9]],
                lambda x: NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    OR (x <> '' AND isfinite(try_cast(x AS DOUBLE)) IS NOT TRUE))) > 0 THEN 'bad_number'
        ELSE 'accepted' END AS status
    FROM named
)"""

SCAN_HISTORY = f"""
SELECT file_id, line_no, v[1]::INT AS step, v[2] AS type, v[3]::DOUBLE AS amount, v[4] AS name_orig,
    v[5]::DOUBLE AS oldbalance_org, v[6]::DOUBLE AS newbalance_orig, v[7] AS name_dest,
    v[8]::DOUBLE AS oldbalance_dest, v[9]::DOUBLE AS newbalance_dest,
    v[10]::INT AS is_fraud, v[11]::INT AS is_flagged_fraud
FROM {_CLASSIFIED_LINES} WHERE status = 'accepted'
"""

HISTORY_FILE_AUDIT = f"""
SELECT file_id,
    count(*) FILTER (status <> 'header') AS data_lines,
    count(*) FILTER (status = 'blank') AS blank_lines,
    count(*) FILTER (status = 'bad_header') AS bad_header_lines,
    count(*) FILTER (status = 'bad_shape') AS bad_shape_lines,
    count(*) FILTER (status = 'bad_number') AS bad_number_lines,
    count(*) FILTER (status = 'accepted') AS accepted_lines,
    count(*) FILTER (status = 'accepted' AND try_cast(v[10] AS INT) = 1) AS fraud_lines,
    count(*) FILTER (status = 'accepted' AND (try_cast(v[10] AS INT) IN (0, 1)) IS NOT TRUE) AS unlabelled_lines,
    missing_columns
FROM {_CLASSIFIED_LINES} GROUP BY file_id, missing_columns
"""

DECODE_EVENTS = f"""
SELECT partition_no, msg_offset,
    * EXCLUDE (partition_no, msg_offset, arrived_at, msg_key, msg_value, body, time_text)
FROM {DECODED_MESSAGES}
"""

MESSAGE_QUARANTINE = f"""
SELECT partition_no, msg_offset, arrived_at, msg_key, msg_value,
    CASE WHEN body IS NULL THEN 'not_json_object'
        WHEN transaction_id IS NULL THEN 'missing_transaction_id'
        WHEN event_time IS NULL THEN 'bad_event_time'
        WHEN name_orig IS NULL THEN 'missing_name_orig' END AS reason
FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL
"""

APPLY_EVENT_DEFAULTS = f"""
SELECT partition_no, msg_offset,
    if(json_exists(body, 'amount'), amount, 0) AS amount,
    if(json_exists(body, 'oldbalance_org'), oldbalance_org, 0) AS oldbalance_org,
    if(json_exists(body, 'newbalance_orig'), newbalance_orig, 0) AS newbalance_orig,
    if(json_exists(body, 'name_dest'), name_dest, '') AS name_dest,
    if(json_exists(body, 'oldbalance_dest'), oldbalance_dest, 0) AS oldbalance_dest,
    if(json_exists(body, 'newbalance_dest'), newbalance_dest, 0) AS newbalance_dest,
    if(json_exists(body, 'type'), type, '') AS type
FROM {DECODED_MESSAGES} WHERE body IS NOT NULL
"""

TOPIC_OFFSET_GAPS = """
SELECT partition_no, lag(msg_offset) OVER offsets + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_count,
    lag(arrived_at) OVER offsets AS before_arrived_at, arrived_at AS after_arrived_at
FROM topic_messages
WINDOW offsets AS (PARTITION BY partition_no ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

PARTITION_BALANCE = """
WITH split AS (SELECT msg_key FROM topic_messages GROUP BY ALL HAVING count(DISTINCT partition_no) > 1),
busiest AS (
    SELECT partition_no, msg_key AS top_key, count(*) AS n FROM topic_messages WHERE msg_key IS NOT NULL
    GROUP BY partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY n DESC, msg_key) = 1
)
SELECT partition_no, count(*) AS message_count, count(*) / (SELECT count(*) FROM topic_messages) AS message_share,
    count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
    count(DISTINCT msg_key) FILTER (msg_key IN (FROM split)) AS split_keys,
    top_key, coalesce(n, 0) AS top_key_count
FROM topic_messages LEFT JOIN busiest USING (partition_no) GROUP BY partition_no, top_key, n
"""

TRANSACTION_ID_COLLISIONS = """
SELECT transaction_id, count(*) AS deliveries,
    count(DISTINCT (event_time, step, type, amount, name_orig, oldbalance_org, newbalance_orig,
        name_dest, oldbalance_dest, newbalance_dest)) AS distinct_payments,
    count(DISTINCT (name_orig, event_time)) AS store_keys,
    distinct_payments - store_keys AS overwritten_payments,
    if(distinct_payments = 1, 'resend', 'collision') AS verdict
FROM txn_events WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL AND name_orig IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""
