"""Verify sender velocity, alert budget, review backlog and feature reliance against hand-computed values."""

import math
from dataclasses import replace
from datetime import date

import pandas as pd
import pytest

from tests.support import PAYMENT, at, records, table
from tillwatch.model.diagnostics import compute_feature_reliance
from tillwatch.model.forest import Forest
from tillwatch.model.scaler import Scaler
from tillwatch.operators.accounts import compute_trailing_activity
from tillwatch.operators.alerts import summarize_review_backlog
from tillwatch.operators.evaluation import evaluate_within_budget
from tillwatch.schemas import NODE_COLUMNS


def velocity(spark, payments):
    rows = [
        {"name_orig": "C1", "event_time": at(seconds), "amount": amount}
        for seconds, amount in payments
    ]
    activity_df = compute_trailing_activity(table(spark, "txn_writes", rows)).orderBy(
        "event_time"
    )
    return activity_df.select(
        "recent_txns", "recent_amount", "recent_uncounted"
    ).collect()


def test_payment_expires_from_window_at_one_hour_without_precision_loss(
    spark, like_a_cluster
):
    payments = [
        (0, 2e16),
        (0, 8.0),
        (3599.999999, 4.0),
        (3600, 0.004),
        (7199.999999, 0.001),
    ]
    assert velocity(spark, payments) == [
        (2, 2e16 + 8, 0),
        (3, 2e16 + 12, 0),
        (2, 4.004, 0),
        (2, 0.005, 0),
    ]


def test_null_and_unrepresentable_amounts_are_reported_as_uncounted(spark):
    payments = [
        (0, amount) for amount in (5.0, 0.0, None, math.nan, -math.inf, 1e300, 1e-20)
    ]
    assert velocity(spark, [*payments, (3600, 1.0)]) == [(7, 5.0, 5), (1, 1.0, 0)]


def test_tied_scores_exceeding_budget_are_not_alerted(spark, like_a_cluster):
    examples_by_day = {
        "tie at the limit": [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 1), (0.1, 1)],
        "all tied": [(0.5, 1)] * 9,
        "quiet": [(0.2, 0), (0.2, 0), (0.2, 0)],
    }
    rows = [
        (day, *example)
        for day, examples in examples_by_day.items()
        for example in examples
    ]
    scored_df = spark.createDataFrame(
        rows, "day string, anomaly_score double, is_fraud int"
    )
    assert sorted(evaluate_within_budget(scored_df, 3, ["day"]).collect()) == [
        ("all tied", None, 9, 0, 0, 0.0, 0.0),
        ("quiet", 0.2, 0, 0, 3, 0.0, 0.0),
        ("tie at the limit", 0.8, 4, 1, 1, 0.5, 0.25),
    ]


def test_alert_is_open_when_reviewed_is_false_or_null(spark):
    alerts = [(0, True, 100.0), (5, None, 7.0), (9, False, math.nan), (7, False, 1.5)]
    group_key = {"alert_date": date(2024, 4, 1), "severity": "HIGH"}
    rows = [
        {**group_key, "event_time": at(seconds), "reviewed": reviewed, "amount": amount}
        for seconds, reviewed, amount in alerts
    ]
    expected = {
        **group_key,
        "alert_count": 4,
        "open_count": 3,
        "open_amount": 8.5,
        "oldest_open_at": at(5),
    }
    assert records(summarize_review_backlog(table(spark, "alert_writes", rows))) == [
        expected
    ]


def test_model_splitting_only_on_amount_has_no_reliance_on_other_features(spark, model):
    # Amounts above 100 are isolated at depth 1 and score 0.5. The rest reach a leaf of two samples and score 0.25.
    stump = [
        (0, 0, 0, 100.0, 1, 2, 0, 3),
        (0, 1, -1, 0.0, 1, 1, 1, 2),
        (0, 2, -1, 0.0, 2, 2, 1, 1),
    ]
    scaler = Scaler(("amount", "oldbalance_org"), (0.0, 0.0), (1.0, 1.0), 3)
    forest = Forest(
        spark, scaler, pd.DataFrame(stump, columns=list(NODE_COLUMNS)), max_samples=2
    )
    rows = [
        {**PAYMENT, "amount": amount, "is_fraud": label}
        for amount, label in ((500.0, 1), (101.0, 0), (9.0, 1))
    ]
    reliance_df = compute_feature_reliance(
        table(spark, "txn_history", rows), replace(model, forest=forest, threshold=0.4)
    )
    assert sorted(reliance_df.collect()) == [
        ("amount", 2, 2, 1, 1, pytest.approx(0.25)),
        ("oldbalance_org", 2, 0, 1, 0, 0.0),
    ]
