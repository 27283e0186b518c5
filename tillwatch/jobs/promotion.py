"""Model selection: retune each saved model's threshold, evaluate on later payments, and promote the best."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, isnotnull, lit, struct

from tillwatch.functions.quality import f2_from_counts, is_labelled
from tillwatch.model.bundle import Model, save_model
from tillwatch.operators.evaluation import (
    find_best_threshold,
    build_evaluation_report,
    pr_curve,
    evaluate_at_threshold,
)
from tillwatch.scratch import checkpoint
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import write_evaluation

# 80% of the hourly steps in a month.
LAST_TUNING_STEP = 595
PROMOTED_SUFFIX = "-retuned"


def promote_best_model(
    history: DataFrame,
    models: Sequence[Model],
    deployed_version: str,
    registry_dir: str,
    reports_dir: str,
    last_tuning_step: int = LAST_TUNING_STEP,
) -> DataFrame:
    """Compare the models, write each evaluation to `reports_dir`, and return one row per model.

    Thresholds are tuned on labelled payments up to `last_tuning_step` and evaluated on later ones. The model
    with the highest F2 score is selected, with ties broken by version name. If it outperforms `deployed_version`
    at that model's current threshold, it is saved to `registry_dir` as a new version with its tuned threshold.
    """
    models_by_version = {model.version: model for model in models}
    if deployed_version not in models_by_version:
        raise ValueError(
            f"The deployed version {deployed_version!r} is not among {sorted(models_by_version)}"
        )
    results = checkpoint(_retuned(history, models, last_tuning_step))
    metrics = {row.model_version: row for row in results.collect()}
    if not metrics:
        raise ValueError(
            f"Retuning takes labelled payments with a step of at most {last_tuning_step}"
        )

    best = min(metrics.values(), key=lambda row: (-row.f_score, row.model_version))
    is_promoted = best.f_score > metrics[deployed_version].old_f2
    version_col = col("model_version")
    write_tasks = [
        partial(
            write_evaluation,
            build_evaluation_report(results.filter(version_col == name)),
            reports_dir,
            name,
        )
        for name in metrics
    ]
    if is_promoted:
        name = best.model_version
        while name in models_by_version:
            name += PROMOTED_SUFFIX
        promoted_model = replace(
            models_by_version[best.model_version],
            version=name,
            threshold=best.threshold,
        )
        write_tasks.append(partial(save_model, promoted_model, registry_dir))
    run_concurrently(history.sparkSession, write_tasks)

    return results.select(
        version_col,
        "n_tune",
        (col("n_fraud") + col("n_legit")).alias("n_test"),
        col("threshold").alias("new_threshold"),
        *("roc_auc", "tn", "fp", "fn", "tp", "old_f2"),
        col("f_score").alias("new_f2"),
        ((version_col == best.model_version) & is_promoted).alias("is_promoted"),
    )


def _retuned(
    history: DataFrame, models: Sequence[Model], last_tuning_step: int
) -> DataFrame:
    """Return each model's best threshold on the tuning set, with test metrics at the new and old thresholds."""
    score_structs = [
        struct(
            lit(model.version).alias("model_version"),
            lit(model.threshold).alias("old_threshold"),
            col(f"score_{i}").alias("anomaly_score"),
        )
        for i, model in enumerate(models)
    ]
    scored_df = (
        history.filter(is_labelled("is_fraud") & isnotnull("step"))
        .withColumns(
            {
                f"score_{i}": model.forest.anomaly_score()
                for i, model in enumerate(models)
            }
        )
        .select(
            "is_fraud",
            (col("step") <= last_tuning_step).alias("tunes"),
            inline(array(*score_structs)),
        )
    )
    keys = ["model_version"]
    curves = pr_curve(scored_df, [*keys, "old_threshold", "tunes"])
    n_rows = col("n_fraud") + col("n_legit")
    thresholds = find_best_threshold(curves.filter("tunes"), keys).select(
        *keys, n_rows.alias("n_tune"), "threshold"
    )
    thresholds = checkpoint(thresholds)

    # Broadcast the tuned thresholds, which have only one row per model.
    test_curves = curves.filter("NOT tunes").join(
        broadcast(thresholds.withColumnRenamed("threshold", "new_threshold")), keys
    )
    old_metrics = evaluate_at_threshold(test_curves, col("old_threshold"), keys).select(
        *keys, f2_from_counts().alias("old_f2")
    )
    return (
        thresholds.join(
            evaluate_at_threshold(test_curves, col("new_threshold"), keys).join(
                old_metrics, keys
            ),
            keys,
            "left",
        )
        .fillna(0, ["n_fraud", "n_legit", "tp", "fp", "fn", "old_f2"])
        .withColumns({"tn": col("n_legit") - col("fp"), "f_score": f2_from_counts()})
    )
