"""Classification metrics for evaluating predictions against labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillwatch.functions.columns import as_column, ratio

LEGIT, FRAUD = 0, 1

# Avoids division by zero in the F-score when precision and recall are both 0.
F_SCORE_EPSILON = 1e-12


def is_labelled(label: Column | str) -> Column:
    """Return whether a label is LEGIT or FRAUD, or null for a null label."""
    return as_column(label).isin(LEGIT, FRAUD)


def confusion_counts(label: Column | str, prediction: Column | str) -> list[Column]:
    """Return the confusion matrix aggregates tn, fp, fn and tp. Null predictions count as legitimate."""
    label = as_column(label)
    is_flagged = coalesce(prediction, lit(False))
    is_legit = label == LEGIT
    is_fraud = label == FRAUD
    conditions = {
        "tn": is_legit & ~is_flagged,
        "fp": is_legit & is_flagged,
        "fn": is_fraud & ~is_flagged,
        "tp": is_fraud & is_flagged,
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def f_beta(precision: Column, recall: Column, beta: float = 2.0) -> Column:
    """Compute the F-beta score, which weights recall `beta` times as much as precision."""
    beta_squared = beta * beta
    return (
        (1 + beta_squared)
        * precision
        * recall
        / (beta_squared * precision + recall + F_SCORE_EPSILON)
    )


def f2_from_counts() -> Column:
    """Compute the F2 score from the tp, fp and fn columns."""
    tp = col("tp")
    return ratio(5 * tp, 5 * tp + 4 * col("fn") + col("fp"))
