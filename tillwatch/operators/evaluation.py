"""Exact ranking and classification metrics that scale to any number of distinct scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.columns import ratio
from tillwatch.functions.quality import (
    FRAUD,
    LEGIT,
    confusion_counts,
    f_beta,
    is_labelled,
)
from tillwatch.operators.current import get_current_transactions
from tillwatch.operators.joins import hot_keys, salted_join
from tillwatch.operators.ordering import (
    RANGE_COLUMNS,
    with_cumulative_aggregates,
    sort_into_ranges,
    total,
)
from tillwatch.operators.sampling import allocate_quotas
from tillwatch.schemas import DOUBLE, LONG, TRANSACTION_KEY, build_schema
from tillwatch.sources.tables import create_single_row_df

CLASS_NAMES = ("legit", "fraud")


def get_labelled_transactions(txn_writes: DataFrame, events: DataFrame) -> DataFrame:
    """Return the current stored transactions that have a label, adding it as is_fraud.

    Labels are not stored, so they are joined from the event feed. If duplicate events for a
    transaction_id have conflicting labels, the fraud label takes precedence.
    """
    labels = (
        events.filter(is_labelled("is_fraud_label"))
        .groupBy("transaction_id")
        .agg(F.max("is_fraud_label").alias("is_fraud"))
    )
    hot_key_salts = hot_keys(txn_writes, "transaction_id")
    # transaction_id is part of the primary key, so without skew, deduplication and the join can share one shuffle.
    transactions = get_current_transactions(
        txn_writes if hot_key_salts else txn_writes.repartition("transaction_id")
    )
    return salted_join(
        transactions, labels, "transaction_id", hot_key_salts, spread_by=TRANSACTION_KEY
    )


def pr_curve(
    examples: DataFrame,
    by: Sequence[str] = (),
    score_col: str = "anomaly_score",
    label_col: str = "is_fraud",
) -> DataFrame:
    """Compute the precision-recall curve per `by` group, using each distinct score as a threshold.

    fraud_here and legit_here count the examples with exactly that score, tp and fp count those at or
    above it, and n_fraud and n_legit are the group totals. Also adds precision_value and recall_value.
    """
    histogram = examples.groupBy(*by, col(score_col).alias("threshold")).agg(
        count_if(col(label_col) == FRAUD).alias("fraud_here"),
        count_if(col(label_col) == LEGIT).alias("legit_here"),
    )
    fraud_sum = total("fraud_here")
    legit_sum = total("legit_here")
    counts = with_cumulative_aggregates(
        sort_into_ranges(histogram, [desc("threshold")], within=by),
        running={"tp": fraud_sum, "fp": legit_sum},
        whole={"n_fraud": fraud_sum, "n_legit": legit_sum},
    )
    return _with_precision_and_recall(counts.drop(*RANGE_COLUMNS))


def _with_precision_and_recall(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "precision_value": ratio("tp", col("tp") + col("fp")),
            "recall_value": ratio("tp", "n_fraud"),
        }
    )


def _auc_aggregates() -> list[Column]:
    # Count the (fraud, legit) pairs in which fraud scores higher. A tie counts as half a pair.
    concordant_pairs = col("legit_here") * (col("tp") - col("fraud_here") / 2)
    n_fraud = F.sum("fraud_here")
    n_legit = F.sum("legit_here")
    auc = try_divide(F.sum(concordant_pairs), n_fraud.cast("double") * n_legit)
    return [n_fraud.alias("n_fraud"), n_legit.alias("n_legit"), auc.alias("roc_auc")]


def roc_auc(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n_fraud, n_legit and the exact roc_auc from a `pr_curve`. The AUC is null if a class is missing."""
    return curve.groupBy(*by).agg(*_auc_aggregates())


def find_best_threshold(
    curve: DataFrame, by: Sequence[str] = (), beta: float = 2.0
) -> DataFrame:
    """Return the `pr_curve` point with the highest f_score, breaking ties by lowest threshold.

    The result includes the point's confusion counts and the `roc_auc` columns.
    """
    f_score = f_beta(col("precision_value"), col("recall_value"), beta)
    point = struct(
        "threshold",
        f_score.alias("f_score"),
        "precision_value",
        "recall_value",
        "tp",
        "fp",
    )
    best_point = max_by(point, struct(f_score, -col("threshold")))
    return (
        curve.groupBy(*by)
        .agg(*_auc_aggregates(), best_point.alias("best"))
        .select(*by, "n_fraud", "n_legit", "roc_auc", "best.*")
        .withColumns(
            {"tn": col("n_legit") - col("fp"), "fn": col("n_fraud") - col("tp")}
        )
    )


def evaluate_at_threshold(
    curve: DataFrame, threshold: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute tp, fp and fn from a `pr_curve` at the given threshold, along with the `roc_auc` columns."""
    is_alert = col("threshold") >= threshold
    counts = [
        F.max(when(is_alert, col(name)).otherwise(0)).alias(name)
        for name in ("tp", "fp")
    ]
    return (
        curve.groupBy(*by)
        .agg(*_auc_aggregates(), *counts)
        .withColumn("fn", col("n_fraud") - col("tp"))
    )


def evaluate_within_budget(
    examples: DataFrame, budget: int, by: Sequence[str]
) -> DataFrame:
    """Evaluate each `by` group at the lowest anomaly_score threshold that raises at most `budget` alerts.

    Tied scores are either all alerted or all excluded. The threshold is null if no score fits the budget.
    Each task shuffles only its top `budget` + 1 scores and one count per group.
    """
    score = col("anomaly_score")
    label = col("is_fraud")
    score_window = Window.partitionBy(*by).orderBy(score.desc())
    alert_metrics = (
        examples.withColumn("place", row_number().over(score_window))
        .filter(col("place") <= budget + 1)
        .withColumn("as_high", count("*").over(score_window))
        .filter(col("as_high") <= budget)
        .groupBy(*by)
        .agg(F.min(score).alias("threshold"), *confusion_counts(label, lit(True)))
    )
    fraud_counts = examples.groupBy(*by).agg(count_if(label == FRAUD).alias("n_fraud"))
    operating_points = fraud_counts.join(alert_metrics, list(by), "left").fillna(
        0, ["tp", "fp"]
    )
    return _with_precision_and_recall(
        operating_points.select(*by, "threshold", "n_fraud", "tp", "fp")
    )


def confusion_matrix(
    df: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "is_fraud",
    prediction_col: str = "is_flagged",
) -> DataFrame:
    """Count tn, fp, fn and tp per `by` group."""
    return df.groupBy(*by).agg(*confusion_counts(label_col, prediction_col))


def _class_metrics() -> dict[str, list[Column]]:
    """Derive precision, recall, F1 and support for each classification report row from confusion counts."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    n_legit, n_fraud = tn + fp, tp + fn
    n = n_legit + n_fraud
    legit_metrics = [
        ratio(tn, tn + fn),
        ratio(tn, n_legit),
        ratio(2 * tn, n_legit + tn + fn),
    ]
    fraud_metrics = [
        ratio(tp, tp + fp),
        ratio(tp, n_fraud),
        ratio(2 * tp, n_fraud + tp + fp),
    ]
    metric_pairs = list(zip(legit_metrics, fraud_metrics))
    return {
        "legit": [*legit_metrics, n_legit],
        "fraud": [*fraud_metrics, n_fraud],
        "accuracy": [*[ratio(tn + tp, n)] * 3, n],
        "macro avg": [*((a + b) / 2 for a, b in metric_pairs), n],
        "weighted avg": [
            *(ratio(a * n_legit + b * n_fraud, n) for a, b in metric_pairs),
            n,
        ],
    }


def _named_struct(names: Sequence[str], values: Sequence[Column]) -> Column:
    return struct(
        *(value.alias(name) for name, value in zip(names, values, strict=True))
    )


def build_class_report(matrix: DataFrame) -> DataFrame:
    """Expand one row of confusion counts into five report rows: both classes, accuracy and two averages."""
    names = ("report_row", "precision_value", "recall_value", "f1_score", "support")
    rows = [
        _named_struct(names, [lit(row_name), *values])
        for row_name, values in _class_metrics().items()
    ]
    return matrix.select(inline(array(*rows)))


def build_evaluation_report(best_point: DataFrame) -> DataFrame:
    """Build the nested evaluation report from a `find_best_threshold` row."""
    metric_names = ("precision", "recall", "f1-score", "support")
    report_fields = [
        (
            values[0] if row_name == "accuracy" else _named_struct(metric_names, values)
        ).alias(row_name)
        for row_name, values in _class_metrics().items()
    ]
    matrix = array(array("tn", "fp"), array("fn", "tp"))
    n_test = col("n_fraud") + col("n_legit")
    return best_point.select(
        "roc_auc",
        col("threshold").alias("anomaly_threshold"),
        col("f_score").alias("f2_at_threshold"),
        _named_struct(("labels", "matrix"), (lit(list(CLASS_NAMES)), matrix)).alias(
            "confusion_matrix"
        ),
        struct(*report_fields).alias("classification_report"),
        n_test.alias("n_test"),
        ratio("n_fraud", n_test).alias("fraud_rate_test"),
    )


def summarize_training_split(
    history: DataFrame, test_size: float = 0.2, label_col: str = "is_fraud"
) -> DataFrame:
    """Return the legitimate training row count, test row count and test fraud rate of a stratified split.

    These are derived from the two class counts, so no rows are sampled.
    """
    class_counts = dict(
        history.filter(is_labelled(label_col)).groupBy(label_col).count().collect()
    )
    test_counts = allocate_quotas(class_counts, test_size)
    n_test = sum(test_counts.values())
    return create_single_row_df(
        history.sparkSession,
        build_schema(n_train_normal=LONG, n_test=LONG, fraud_rate_test=DOUBLE),
        n_train_normal=class_counts.get(LEGIT, 0) - test_counts.get(LEGIT, 0),
        n_test=n_test,
        fraud_rate_test=test_counts.get(FRAUD, 0) / n_test if n_test else None,
    )
