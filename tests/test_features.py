"""Tests for features, rule scores, severities and display formats against hand-calculated values."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.support import PAYMENT, at, collect_column, only, records, table
from tillwatch.functions.features import FEATURES, TYPE_FEATURES, feature_vector
from tillwatch.functions.text import format_time_of_day, format_currency
from tillwatch.operators.alerts import route_alerts, rule_alerts, score_by_rules
from tillwatch.operators.features import engineer_features, one_hot_type

CASH_OUT = {
    "type": "CASH_OUT",
    "amount": 500.0,
    "oldbalance_org": 1000.0,
    "newbalance_orig": 500.0,
    "name_dest": "C3",
    "oldbalance_dest": 200.0,
    "newbalance_dest": 700.0,
}
BOUNDARY_PAYMENT = {
    "amount": 6e3,
    "oldbalance_org": 0.0,
    "newbalance_orig": 0.0,
    "name_dest": "C3",
    "newbalance_dest": 6e3,
}
MAX_RISK_PAYMENT = {
    **BOUNDARY_PAYMENT,
    "type": "CASH_OUT",
    "amount": 2e4,
    "oldbalance_org": 1e4,
    "newbalance_dest": 0.0,
}
ZEROED_FEATURES = {
    "amount": 0,
    "error_balance_orig": 0,
    "error_balance_dest": 0,
    "amount_to_oldbalance_ratio": 0,
}


def payment(spark, overrides):
    return table(spark, "txn_events", [{**PAYMENT, **overrides}])


def test_feature_columns_match_model_order(spark):
    features = only(engineer_features(payment(spark, {})))
    assert tuple(features) == FEATURES
    assert list(features.values()) == [
        1000,
        5000,
        4000,
        0,
        1000,
        0,
        0,
        1000 / 5001,
        1,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"name_dest": "C3"}, {"is_merchant_dest": 0}),
        ({"name_dest": "m3"}, {"is_merchant_dest": 0}),
        ({"name_dest": None}, {"is_merchant_dest": 0}),
        (
            {"newbalance_orig": 0.0},
            {"orig_balance_wiped": 1, "error_balance_orig": -4000},
        ),
        (
            {"newbalance_orig": 0.0, "oldbalance_org": math.nan},
            {"orig_balance_wiped": 0, "error_balance_orig": 0},
        ),
        ({"amount": 0.0}, {"error_balance_orig": -1000, "error_balance_dest": -1000}),
        ({"amount": None}, ZEROED_FEATURES),
        ({"amount": math.inf}, ZEROED_FEATURES),
        ({"oldbalance_org": -1.0}, {"amount_to_oldbalance_ratio": 0}),
        (
            {"amount": 1.7e308, "newbalance_orig": 1.7e308},
            {"amount": 1.7e308, "error_balance_orig": 0},
        ),
    ],
)
def test_feature_edge_cases(spark, changes, expected):
    features = only(engineer_features(payment(spark, changes)))
    assert {name: features[name] for name in expected} == expected


@pytest.mark.parametrize("payment_type", [None, "", "transfer", "REFUND"])
def test_unknown_type_one_hot_encodes_to_all_zeros(spark, payment_type):
    encoded_df = one_hot_type(payment(spark, {"type": payment_type})).select(
        *TYPE_FEATURES
    )
    assert list(only(encoded_df).values()) == [0] * 5


def test_feature_vector_preserves_order_and_zero_fills_unknown_features(spark):
    vector = feature_vector(["type_TRANSFER", "new_device", "amount", "Amount", "step"])
    assert payment(spark, {}).select(vector).first()[0] == [1, 0, 1000, 0, 0]


@pytest.mark.parametrize(
    ("changes", "score", "severity"),
    [
        ({}, 0.033326668, None),
        ({"name_dest": "C3"}, 0.133326668, None),
        ({"newbalance_orig": 0.0}, 0.393326668, None),
        ({"newbalance_orig": 0.0, "name_dest": "C3"}, 0.493326668, "MEDIUM"),
        ({"amount": 0.0}, 0.07, None),
        ({"amount": -1e9}, 0.0, None),
        (dict.fromkeys(PAYMENT), 0.0, None),
        (CASH_OUT, 0.193250083, None),
        (BOUNDARY_PAYMENT, 0.55, "HIGH"),
        (MAX_RISK_PAYMENT, 0.91, "CRITICAL"),
    ],
)
def test_rule_score(spark, changes, score, severity):
    scored_df = score_by_rules(payment(spark, changes))
    assert scored_df.select("rule_score", "severity").first() == (
        pytest.approx(score, abs=1e-9),
        severity,
    )
    assert len(records(rule_alerts(scored_df))) == (severity in ("HIGH", "CRITICAL"))


def test_model_severity_is_relative_to_the_threshold(spark):
    scores = [0.49, 0.5, 0.6, 0.75, None, math.nan, math.inf]
    alerts_df = route_alerts(
        table(spark, "txn_writes", [{"anomaly_score": score} for score in scores]), 0.5
    )
    assert collect_column(alerts_df, "severity") == ["MEDIUM", "HIGH", "CRITICAL"]
    assert collect_column(alerts_df, "reviewed") == [False] * 3


def test_format_currency_rounds_half_away_from_zero(spark):
    expected_by_amount = {
        -1234.5: "$-1,234.50",
        0.125: "$0.13",
        2.675: "$2.68",
        -0.004: "$0.00",
        math.inf: None,
        None: None,
    }
    amounts_df = table(
        spark, "txn_events", [{"amount": amount} for amount in expected_by_amount]
    )
    assert collect_column(
        amounts_df.select(format_currency("amount").alias("text")), "text"
    ) == list(expected_by_amount.values())


def test_format_time_of_day_truncates_to_centiseconds_in_utc(spark, like_a_cluster):
    assert (
        spark.range(1).select(format_time_of_day(lit(at(307.309999)))).first()[0]
        == "12:05:07.30"
    )
