"""Queries that evaluate stored scores, stored flags and the rule score against the fraud labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillwatch.functions.columns import is_finite
from tillwatch.functions.quality import is_labelled
from tillwatch.functions.severity import rule_score
from tillwatch.model.bundle import CONTAMINATION
from tillwatch.model.training import tune_threshold
from tillwatch.operators import evaluation
from tillwatch.operators.calibration import fit_isotonic_bands
from tillwatch.operators.quantiles import estimate_contamination_thresholds
from tillwatch.plans.inputs import stored_transactions
from tillwatch.scratch import scratch_folder
from tillwatch.sources.tables import read_table, write_evaluation

_PER_MODEL = ["model_version"]


def _load_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txn_writes, events = (
        read_table(spark, data_dir, name) for name in ("txn_writes", "txn_events")
    )
    return evaluation.get_labelled_transactions(txn_writes, events)


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_labelled_transactions(spark, data_dir).filter(
        is_finite("anomaly_score") & isnotnull("model_version")
    )


def _compute_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve(_examples(spark, data_dir), _PER_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each model version's stored scores."""
    return evaluation.roc_auc(_compute_pr_curves(spark, data_dir), _PER_MODEL)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold of each model version's stored scores."""
    return _compute_pr_curves(spark, data_dir).select(
        "model_version", "threshold", "tp", "fp", "precision_value", "recall_value"
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest F2 score for each model version."""
    return evaluation.find_best_threshold(
        _compute_pr_curves(spark, data_dir), _PER_MODEL
    ).select(
        "model_version",
        "threshold",
        col("f_score").alias("f2_score"),
        "precision_value",
        "recall_value",
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fraud probability per model version and score band, so alerts are comparable across versions."""
    return fit_isotonic_bands(_examples(spark, data_dir), "model_version")


def alert_budget(spark: SparkSession, data_dir: str, budget: int = 50) -> DataFrame:
    """Compute daily precision and recall when analysts can review only the top `budget` scores per day."""
    examples = _load_labelled_transactions(spark, data_dir).filter(
        is_finite("anomaly_score")
    )
    return evaluation.evaluate_within_budget(examples, budget, ["txn_date"])


def approx_contamination_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score threshold at which each model version's flag rate matches the expected fraud rate."""
    return estimate_contamination_thresholds(
        stored_transactions(spark, data_dir), CONTAMINATION
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily confusion matrix for the stored flags."""
    return evaluation.confusion_matrix(
        _load_labelled_transactions(spark, data_dir), ["txn_date"]
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report (precision, recall, F1 and support) for the stored flags."""
    return evaluation.build_class_report(
        evaluation.confusion_matrix(_load_labelled_transactions(spark, data_dir))
    )


def rule_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the evaluation report for the rule score on the labelled history, as a baseline for models."""
    history = read_table(spark, data_dir, "txn_history").filter(is_labelled("is_fraud"))
    report = evaluation.build_evaluation_report(
        tune_threshold(history.withColumn("anomaly_score", rule_score()))
    )
    return write_evaluation(report, scratch_folder(spark, "registry"), "rules").select(
        "n_test",
        "fraud_rate_test",
        "roc_auc",
        "anomaly_threshold",
        "f2_at_threshold",
        col("confusion_matrix.matrix").alias("confusion_matrix"),
    )
