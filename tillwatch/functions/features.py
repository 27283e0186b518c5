"""Feature expressions shared by training, model scoring and rule-based scoring.

Features describe payment behaviour, mainly whether the balances reconcile and whether the
sender's account is emptied. Labels and account identity are never used as features.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, try_divide, when

from tillwatch.functions.columns import built_once, finite_or_null, is_finite
from tillwatch.schemas import MONEY_COLUMNS, PAYMENT_TYPES

MERCHANT_PREFIX = "M"


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def error_balance_orig() -> Column:
    """Return the discrepancy between the amount and the sender's balance change."""
    return col("newbalance_orig") + col("amount") - col("oldbalance_org")


def error_balance_dest() -> Column:
    """Return the discrepancy between the amount and the recipient's balance change."""
    return col("oldbalance_dest") + col("amount") - col("newbalance_dest")


def amount_to_oldbalance_ratio() -> Column:
    """Return the ratio of the amount to the sender's opening balance, smoothed to handle zero balances."""
    return try_divide(col("amount"), finite_or_null("oldbalance_org") + 1.0)


def is_merchant_dest() -> Column:
    """Return 1 if the recipient is a merchant, otherwise 0."""
    return _indicator(col("name_dest").startswith(MERCHANT_PREFIX))


def orig_balance_wiped() -> Column:
    """Return 1 if the sender's balance went from positive to exactly zero, otherwise 0."""
    return _indicator(
        (finite_or_null("oldbalance_org") > 0) & (col("newbalance_orig") == 0)
    )


def has_type(payment_type: str) -> Column:
    """Return 1 if the payment's type exactly matches `payment_type`, otherwise 0."""
    return _indicator(col("type") == payment_type)


_NUMERIC_FEATURES = {
    **{name: partial(col, name) for name in MONEY_COLUMNS},
    "error_balance_orig": error_balance_orig,
    "error_balance_dest": error_balance_dest,
    "amount_to_oldbalance_ratio": amount_to_oldbalance_ratio,
}
_TYPE_INDICATORS = {f"type_{name}": partial(has_type, name) for name in PAYMENT_TYPES}
_INDICATORS = {
    "is_merchant_dest": is_merchant_dest,
    "orig_balance_wiped": orig_balance_wiped,
    **_TYPE_INDICATORS,
}

TYPE_FEATURES = tuple(_TYPE_INDICATORS)
FEATURES = (*_NUMERIC_FEATURES, *_INDICATORS)


@built_once
def feature(name: str) -> Column:
    """Compute the named feature from the raw payment columns.

    Null and non-finite results are imputed with 0 only after the feature is derived, so a
    missing balance does not look like a balance discrepancy. Unknown feature names also yield
    0, so a model trained on more features than the stream provides can still score it.
    """
    if name in _INDICATORS:
        return _INDICATORS[name]()
    if name in _NUMERIC_FEATURES:
        value = _NUMERIC_FEATURES[name]()
        return when(is_finite(value), value).otherwise(0.0)
    return lit(0.0)


def feature_vector(names: Sequence[str] = FEATURES) -> Column:
    """Assemble the named features into an array of doubles."""
    return array(*map(feature, names)).cast("array<double>")
