"""Tests for training and experiments: brute-force comparisons on edge-case data, and held-out accuracy."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    brute_force_best_threshold,
    collect_column,
    only,
    pairwise_auc,
    records,
    read_stored_rows,
)
from tillwatch.jobs.history import History
from tillwatch.model import training
from tillwatch.model.bundle import load_model
from tillwatch.model.forest import Forest, ForestSettings
from tillwatch.model.training import TrainingSettings
from tillwatch.operators.history import LINE_ID_COLUMNS
from tillwatch.operators.sampling import filter_legitimate, stratified_split
from tillwatch.plans import models
from tillwatch.sources.tables import read_table

ROW_ID = ("row_id",)
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=12)


def collect_scores_and_labels(df, forest):
    scored = df.select(forest.anomaly_score().alias("score"), "is_fraud").toArrow()
    return collect_column(scored, "score"), collect_column(scored, "is_fraud")


def test_report_matches_reloaded_model_on_test_split(
    spark, like_a_cluster, odd, tmp_path
):
    history = History(read_table(spark, odd, "history_csv"))
    report = only(
        history.train(
            str(tmp_path),
            "first",
            TrainingSettings(SMALL_FOREST_SETTINGS, contamination=0.01),
        )
    )

    model = load_model(spark, str(tmp_path), "first")
    split_df = stratified_split(history.scan(str(tmp_path)), LINE_ID_COLUMNS)
    scores, labels = collect_scores_and_labels(
        split_df.filter("split_name = 'test'"), model.forest
    )
    threshold, tp, fp = brute_force_best_threshold(scores, labels)

    assert model.threshold == report["anomaly_threshold"] == threshold
    assert report["roc_auc"] == pytest.approx(pairwise_auc(scores, labels))
    assert report["confusion_matrix"]["matrix"] == [
        [labels.count(0) - fp, fp],
        [labels.count(1) - tp, tp],
    ]
    assert (
        report["n_train_normal"]
        == filter_legitimate(split_df.filter("split_name = 'train'")).count()
    )
    assert (model.forest.n_trees, model.contamination) == (12, 0.01)
    reasons = collect_column(
        spark.read.parquet(str(tmp_path / "training_rejects.parquet")), "reason"
    )
    assert set(reasons) == {"bad_header", "bad_shape", "bad_number", "unlabelled"}


def test_training_on_a_sample_is_deterministic(spark, odd):
    history_df = read_table(spark, odd, "txn_history")
    settings = TrainingSettings(SMALL_FOREST_SETTINGS, sample_fraction=0.5)
    report, repartitioned_report = (
        only(training.train_model(df, ROW_ID, "v", settings)[1])
        for df in (history_df, history_df.repartition(3))
    )
    assert report == repartitioned_report
    assert report["n_test"] == math.ceil(
        round(history_df.filter("is_fraud in (0, 1)").count() / 2) / 5
    )


def test_trained_model_separates_held_out_fraud(spark, large):
    report = only(models.train_model_job(spark, large))
    assert report["tp"] + report["fn"] >= 50
    assert report["roc_auc"] > 0.8
    assert 0 < report["anomaly_threshold"] <= 1
    assert report["tn"] + report["fp"] + report["fn"] + report["tp"] == report["n_test"]
    assert report["tp"] + report["fp"] < report["n_test"] / 4


def test_end_to_end_stored_scores_match_trained_model(spark, odd, tmp_path):
    history = History(read_table(spark, odd, "history_csv"))
    stored_df = history.train_publish_score(
        str(tmp_path), "v", TrainingSettings(SMALL_FOREST_SETTINGS)
    )
    predictions = stored_df.orderBy("event_time").toArrow()

    model = load_model(spark, str(tmp_path), "v")
    valid_df = history.scan(str(tmp_path)).dropna(
        subset=["step", "name_orig", "is_fraud", "is_flagged_fraud"]
    )
    scores, labels = collect_scores_and_labels(
        valid_df.orderBy(*LINE_ID_COLUMNS), model.forest
    )
    assert collect_column(predictions, "anomaly_score") == scores
    assert collect_column(predictions, "is_fraud_label") == labels
    assert collect_column(predictions, "is_flagged") == [
        score >= model.threshold for score in scores
    ]
    assert [
        severity is not None for severity in collect_column(predictions, "severity")
    ] == collect_column(predictions, "is_flagged")


def test_end_to_end_ranks_fraud_above_legitimate_payments(spark, medium):
    predictions = models.train_publish_score_job(spark, medium).toArrow()
    assert (
        pairwise_auc(
            collect_column(predictions, "anomaly_score"),
            collect_column(predictions, "is_fraud_label"),
        )
        > 0.8
    )


def test_forest_size_search_evaluates_each_size_independently(
    spark, like_a_cluster, odd
):
    history_df = read_table(spark, odd, "txn_history")
    results = records(
        training.forest_size_search(history_df, ROW_ID, sizes=(12, 1, 5)).orderBy(
            "n_trees"
        )
    )

    split_df = stratified_split(history_df, ROW_ID)
    full_forest = Forest.fit(
        filter_legitimate(split_df.filter("split_name = 'train'")),
        ROW_ID,
        SMALL_FOREST_SETTINGS,
    )
    assert [result["n_trees"] for result in results] == [1, 5, 12]
    for result in results:
        scores, labels = collect_scores_and_labels(
            split_df.filter("split_name = 'test'"),
            full_forest.trees(0, result["n_trees"]),
        )
        actual = (
            result["anomaly_threshold"],
            result["tp"],
            result["fp"],
            result["roc_auc"],
        )
        assert actual == pytest.approx(
            (*brute_force_best_threshold(scores, labels), pairwise_auc(scores, labels))
        )
    assert [result for result in results if result["is_best"]] == [
        max(results, key=lambda result: result["f2_score"])
    ]


def test_backtest_trains_only_on_prior_weeks(spark, like_a_cluster, odd):
    history_df = read_table(spark, odd, "txn_history")
    weeks = records(
        training.weekly_retrain_backtest(
            history_df, ROW_ID, SMALL_FOREST_SETTINGS
        ).orderBy("week_no")
    )
    assert [week["week_no"] for week in weeks] == [2, 3, 4, 5]

    labelled_df = history_df.filter("is_fraud in (0, 1)")
    train_df = labelled_df.filter("step between 1 and 336")
    test_df = labelled_df.filter("step between 337 and 504")
    forest = Forest.fit(filter_legitimate(train_df), ROW_ID, SMALL_FOREST_SETTINGS)
    threshold, *_ = brute_force_best_threshold(
        *collect_scores_and_labels(train_df, forest)
    )
    scores, labels = collect_scores_and_labels(test_df, forest)
    flagged_labels = [
        label for score, label in zip(scores, labels) if score >= threshold
    ]
    assert weeks[1] == {
        "week_no": 3,
        "n_train_normal": forest.scaler.n_rows,
        "n_test": len(labels),
        "n_test_fraud": sum(labels),
        "anomaly_threshold": threshold,
        "tp": flagged_labels.count(1),
        "fp": flagged_labels.count(0),
        "roc_auc": pytest.approx(pairwise_auc(scores, labels)),
    }


@pytest.mark.parametrize(
    "query", [models.forest_size_search, models.weekly_retrain_backtest]
)
def test_all_experiment_models_separate_held_out_fraud(spark, large, query):
    assert min(collect_column(query(spark, large), "roc_auc")) > 0.8


def test_outlier_detection_flags_expected_fraction_and_ignores_labels(
    spark, like_a_cluster, odd
):
    events_df = read_table(spark, odd, "txn_events")
    unlabelled_df = events_df.withColumn(
        "is_fraud_label", lit(None).cast("int")
    ).repartition(3)
    result, unlabelled_result = (
        training.unlabelled_outliers(
            df, ("arrival_id",), 0.03, SMALL_FOREST_SETTINGS
        ).toArrow()
        for df in (events_df, unlabelled_df)
    )
    assert_same_rows(unlabelled_result, result)

    scores = collect_column(result, "anomaly_score")
    threshold = sorted(scores)[-math.ceil(0.03 * events_df.count())]
    assert set(collect_column(result, "anomaly_threshold")) == {threshold}
    assert collect_column(result, "is_flagged") == [
        score >= threshold for score in scores
    ]


def test_unsupervised_outlier_scores_separate_fraud(spark, large):
    labels = {
        row["arrival_id"]: row["is_fraud_label"]
        for row in read_stored_rows(large, "txn_events")
    }
    scored = models.unlabelled_outliers(spark, large).toArrow()
    assert (
        pairwise_auc(
            collect_column(scored, "anomaly_score"),
            [labels[arrival_id] for arrival_id in collect_column(scored, "arrival_id")],
        )
        > 0.8
    )
