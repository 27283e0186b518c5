"""Reference SQL for the `quality` queries."""

from tillwatch.plans.inputs_sql import (
    CURRENT_TRANSACTIONS,
    confusion_counts,
    with_rule_score,
)

_LABELLED_TRANSACTIONS = f"""(
    FROM {CURRENT_TRANSACTIONS} JOIN (
        SELECT transaction_id, max(is_fraud_label) AS is_fraud FROM txn_events WHERE is_fraud_label IN (0, 1)
        GROUP BY ALL
    ) USING (transaction_id)
)"""

_STORED_EXAMPLES = f"(FROM {_LABELLED_TRANSACTIONS} WHERE isfinite(anomaly_score) AND model_version IS NOT NULL)"

_RULE_EXAMPLES = f"""(
    SELECT 'rules' AS model_version, rule_score AS anomaly_score, is_fraud
    FROM {with_rule_score("txn_history")} WHERE is_fraud IN (0, 1)
)"""


def _rank_sum_auc(examples: str) -> str:
    return f"""
    SELECT model_version, count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_legit,
        (sum(mid_rank * is_fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {examples} WINDOW by_score AS (PARTITION BY model_version ORDER BY anomaly_score)
    )
    GROUP BY model_version"""


def _pr_curve(examples: str) -> str:
    return f"""
    SELECT DISTINCT model_version, anomaly_score AS threshold,
        (sum(is_fraud) OVER from_top)::BIGINT AS tp, (sum(1 - is_fraud) OVER from_top)::BIGINT AS fp,
        tp / (tp + fp) AS precision_value,
        coalesce(tp / nullif(sum(is_fraud) OVER (PARTITION BY model_version), 0), 0) AS recall_value
    FROM {examples} WINDOW from_top AS (PARTITION BY model_version ORDER BY anomaly_score DESC)"""


def _best_f2_point(examples: str) -> str:
    return f"""
    SELECT *, 5 * precision_value * recall_value / (4 * precision_value + recall_value + 1e-12) AS f2_score
    FROM ({_pr_curve(examples)})
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f2_score DESC, threshold) = 1"""


ROC_AUC = _rank_sum_auc(_STORED_EXAMPLES)

PR_CURVE = _pr_curve(_STORED_EXAMPLES)

BEST_THRESHOLD = f"""
SELECT model_version, threshold, f2_score, precision_value, recall_value FROM ({_best_f2_point(_STORED_EXAMPLES)})
"""

# A band starts at a score if every interval ending just before it has a lower fraud rate than all those starting at it.
SCORE_CALIBRATION = f"""
WITH scores AS (
    SELECT model_version, anomaly_score, count(*) AS n, sum(is_fraud) AS k,
        count(*) FILTER (k > 0) OVER (PARTITION BY model_version ORDER BY anomaly_score) AS block
    FROM {_STORED_EXAMPLES} GROUP BY model_version, anomaly_score
),
blocks AS (
    SELECT model_version, block, min(anomaly_score) AS low, max(anomaly_score) AS high, sum(n) AS n, sum(k) AS k
    FROM scores GROUP BY ALL
),
stretches AS (
    SELECT model_version, a.block AS first, b.block AS last, sum(b.k) OVER so_far / sum(b.n) OVER so_far AS rate
    FROM blocks a JOIN blocks b USING (model_version) WHERE a.block <= b.block
    WINDOW so_far AS (PARTITION BY model_version, a.block ORDER BY b.block)
),
ending AS (SELECT model_version, last + 1 AS block, max(rate) AS below FROM stretches GROUP BY ALL),
starting AS (SELECT model_version, first AS block, min(rate) AS above FROM stretches GROUP BY ALL),
banded AS (
    SELECT *, count(*) FILTER (coalesce(below, -1) < above) OVER (PARTITION BY model_version ORDER BY block) AS band_no
    FROM blocks JOIN starting USING (model_version, block) LEFT JOIN ending USING (model_version, block)
)
SELECT model_version, band_no::INT AS band_no, min(low) AS min_score, max(high) AS max_score,
    sum(n)::BIGINT AS n_examples, sum(k)::BIGINT AS n_fraud, n_fraud / n_examples AS fraud_probability
FROM banded GROUP BY model_version, band_no
"""

ALERT_BUDGET = f"""
SELECT txn_date, min(anomaly_score) FILTER (alerted) AS threshold, count(*) FILTER (is_fraud = 1) AS n_fraud,
    count(*) FILTER (alerted AND is_fraud = 1) AS tp, count(*) FILTER (alerted AND is_fraud = 0) AS fp,
    tp / greatest(tp + fp, 1) AS precision_value, tp / greatest(n_fraud, 1) AS recall_value
FROM (
    SELECT *, count(*) OVER (PARTITION BY txn_date ORDER BY anomaly_score DESC) <= 50 AS alerted
    FROM {_LABELLED_TRANSACTIONS} WHERE isfinite(anomaly_score)
)
GROUP BY txn_date
"""

CONFUSION_MATRIX = f"SELECT txn_date, {confusion_counts('is_fraud', 'is_flagged')} FROM {_LABELLED_TRANSACTIONS} GROUP BY ALL"

CLASS_REPORT = f"""
WITH outcomes AS (SELECT is_fraud, coalesce(is_flagged, false)::INT AS predicted FROM {_LABELLED_TRANSACTIONS}),
counts AS (
    SELECT report_row,
        (SELECT count(*) FROM outcomes WHERE is_fraud = label) AS support,
        (SELECT count(*) FROM outcomes WHERE predicted = label) AS calls,
        (SELECT count(*) FROM outcomes WHERE is_fraud = label AND predicted = label) AS hits
    FROM (VALUES ('legit', 0), ('fraud', 1)) AS classes(report_row, label)
),
classes AS (
    SELECT *, hits / greatest(calls, 1) AS p, hits / greatest(support, 1) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support / greatest(sum(support) OVER (), 1) AS weight
    FROM counts
),
overall AS (SELECT sum(hits) / greatest(sum(support), 1) AS accuracy, sum(support)::BIGINT AS n FROM counts)
SELECT report_row, p AS precision_value, r AS recall_value, f AS f1_score, support FROM classes
UNION ALL SELECT 'accuracy', accuracy, accuracy, accuracy, n FROM overall
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT FROM classes
"""

RULE_EVALUATION_REPORT = f"""
SELECT n_fraud + n_legit AS n_test, n_fraud / n_test AS fraud_rate_test, roc_auc, threshold AS anomaly_threshold,
    f2_score AS f2_at_threshold, [[n_legit - fp, fp], [n_fraud - tp, tp]] AS confusion_matrix
FROM ({_rank_sum_auc(_RULE_EXAMPLES)}) JOIN ({_best_f2_point(_RULE_EXAMPLES)}) USING (model_version)
"""
