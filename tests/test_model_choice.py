"""Tests for promoting a retuned model and benchmarking the forest against a supervised classifier."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    ACCOUNT_DRAIN_PAYMENT,
    PAYMENT,
    collect_column,
    pairwise_auc,
    records,
    table,
)
from tillwatch.jobs.promotion import promote_best_model
from tillwatch.model.bundle import load_models
from tillwatch.model.forest import Forest, ForestSettings
from tillwatch.model.novelty import fit_classifier, novel_fraud_benchmark
from tillwatch.operators.sampling import stratified_split
from tillwatch.plans import models
from tillwatch.sources.tables import read_table


def history(spark, steps):
    rows = [
        {**payment, "step": step, "is_fraud": label}
        for step in steps
        for label, payment in enumerate([PAYMENT, ACCOUNT_DRAIN_PAYMENT])
    ]
    return table(spark, "txn_history", rows)


def test_promotion_breaks_ties_by_order_and_saves_new_version(spark, model, tmp_path):
    candidates = [
        replace(model, version=name, threshold=1.0) for name in ("a-retuned", "a")
    ]
    registry_dir = str(tmp_path / "registry")
    reports_dir = tmp_path / "reports"
    results_df = promote_best_model(
        history(spark, [595, 596]),
        candidates,
        "a-retuned",
        registry_dir,
        str(reports_dir),
    )
    promoted, runner_up = records(results_df.orderBy("model_version"))
    assert [promoted[name] for name in ("old_f2", "new_f2", "is_promoted")] == [
        0,
        1,
        True,
    ] and not runner_up["is_promoted"]

    (saved_model,) = load_models(spark, registry_dir)
    assert (saved_model.version, saved_model.threshold) == (
        "a-retuned-retuned",
        promoted["new_threshold"],
    )
    reports = [
        json.loads(file.read_text()) for file in reports_dir.rglob("part-*.json")
    ]
    assert [report["confusion_matrix"]["matrix"] for report in reports] == [
        [[1, 0], [0, 1]]
    ] * 2


def test_promotion_is_skipped_when_test_set_is_empty(spark, model, tmp_path):
    registry_dir = tmp_path / "registry"
    results_df = promote_best_model(
        history(spark, [1]), [model], model.version, str(registry_dir), str(tmp_path)
    )
    assert results_df.select(
        "n_tune", "n_test", "roc_auc", "new_f2", "is_promoted"
    ).collect() == [(2, 0, None, 0, False)]
    assert not registry_dir.exists()


def test_held_out_fraud_type_is_used_only_for_testing(spark, odd):
    history_df = read_table(spark, odd, "txn_history").filter(
        "is_fraud = 0 OR type IN ('TRANSFER', 'CASH_OUT')"
    )
    settings = ForestSettings(n_trees=10)
    holdout_metrics, _ = records(
        novel_fraud_benchmark(history_df, ("row_id",), ["TRANSFER"], settings)
    )

    split_df = stratified_split(history_df, ("row_id",))
    train_df = split_df.filter(
        "split_name = 'train' AND (is_fraud = 0 OR type = 'CASH_OUT')"
    )
    test_df = split_df.filter(
        "split_name = 'test' AND (is_fraud = 0 OR type = 'TRANSFER')"
    )
    forest = Forest.fit(train_df.filter("is_fraud = 0"), ("row_id",), settings)
    scored = test_df.withColumns(
        {
            "forest_auc": forest.anomaly_score(),
            "classifier_auc": fit_classifier(train_df),
        }
    ).toArrow()
    assert (
        holdout_metrics["n_train_fraud"] == train_df.agg(F.sum("is_fraud")).first()[0]
    )
    for name in ("forest_auc", "classifier_auc"):
        assert holdout_metrics[name] == pytest.approx(
            pairwise_auc(
                collect_column(scored, name), collect_column(scored, "is_fraud")
            )
        )


def test_both_models_detect_fraud_when_no_type_is_held_out(spark, large):
    *_, baseline = records(models.novel_fraud_benchmark(spark, large))
    assert (
        baseline["n_test_fraud"] >= 50
        and baseline["forest_auc"] > 0.8
        and baseline["classifier_auc"] > 0.85
    )
