"""Rule-based risk scoring and severity levels for rule and model scores."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillwatch.functions.columns import built_once
from tillwatch.functions.features import feature

MEDIUM, HIGH, CRITICAL = SEVERITIES = ("MEDIUM", "HIGH", "CRITICAL")

# Rule score parameters: risk per payment type, signal caps, signal weights,
# and the minimum score for each severity.
TYPE_RISK = {
    "CASH_IN": 0.02,
    "CASH_OUT": 0.55,
    "DEBIT": 0.05,
    "PAYMENT": 0.08,
    "TRANSFER": 0.50,
}
BALANCE_ERROR_CAP = 5000.0
BALANCE_RATIO_CAP = 1.5
SIGNAL_WEIGHTS = {
    "sender_error": 0.20,
    "recipient_error": 0.15,
    "balance_share": 0.25,
    "wiped": 0.20,
    "risky_type": 0.20,
}
RULE_BANDS = {CRITICAL: 0.75, HIGH: 0.55, MEDIUM: 0.40}

# Minimum score for each severity, as a multiple of the model's threshold.
MODEL_BANDS = {CRITICAL: 1.5, HIGH: 1.2, MEDIUM: 1.0}


@built_once
def rule_score() -> Column:
    """Return a rule-based risk score between 0 and 1. Missing values contribute no risk."""

    def scale_balance_error(name: str) -> Column:
        return least(F.abs(feature(name)) / BALANCE_ERROR_CAP, lit(1.0))

    capped_ratio = least(feature("amount_to_oldbalance_ratio"), lit(BALANCE_RATIO_CAP))
    type_risks = [when(col("type") == name, risk) for name, risk in TYPE_RISK.items()]
    signals = {
        "sender_error": scale_balance_error("error_balance_orig"),
        "recipient_error": scale_balance_error("error_balance_dest"),
        "balance_share": capped_ratio / BALANCE_RATIO_CAP,
        "wiped": feature("orig_balance_wiped"),
        "risky_type": (1 - feature("is_merchant_dest"))
        * coalesce(*type_risks, lit(0.0)),
    }
    # Common payments score exactly on a severity boundary, so floating-point addition order matters.
    total = reduce(
        add, (signals[name] * weight for name, weight in SIGNAL_WEIGHTS.items())
    )
    return greatest(least(total, lit(1.0)), lit(0.0))


def _severity_band(score: Column, min_scores: dict[str, float]) -> Column:
    return coalesce(
        *(
            when(score >= min_score, severity)
            for severity, min_score in min_scores.items()
        )
    )


def rule_severity(score: Column) -> Column:
    """Map a rule score to a severity, or null if it is below the lowest band."""
    return _severity_band(score, RULE_BANDS)


def is_rule_alert() -> Column:
    """Return whether rule_score triggers an alert (HIGH or CRITICAL). MEDIUM is only counted."""
    return col("rule_score") >= RULE_BANDS[HIGH]


def model_severity(score: Column, threshold: float) -> Column:
    """Map an anomaly score to a severity relative to the model's threshold, or null if it is below it."""
    return _severity_band(
        score,
        {
            severity: threshold * multiplier
            for severity, multiplier in MODEL_BANDS.items()
        },
    )
