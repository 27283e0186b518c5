"""Verify evaluation metrics and percentiles against hand-computed values."""

import json
import math

import pytest

from tests.support import collect_column, only, table
from tillwatch.model.training import tune_threshold
from tillwatch.operators import calibration, evaluation
from tillwatch.operators.latency import summarize_load_tests
from tillwatch.sources.tables import write_evaluation

EXAMPLES = [
    (0.9, 1),
    (0.8, 0),
    (0.7, 1),
    (0.7, 0),
    (0.6, 0),
    (0.5, 1),
    (0.4, 0),
    (0.3, 0),
]


def examples(spark, rows):
    return spark.createDataFrame(rows, "anomaly_score double, is_fraud int")


def test_pr_curve_has_one_point_per_distinct_score(spark, like_a_cluster):
    curve = (
        evaluation.pr_curve(examples(spark, EXAMPLES)).orderBy("threshold").toArrow()
    )
    assert collect_column(curve, "threshold") == [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert collect_column(curve, "tp") == [3, 3, 3, 2, 2, 1, 1]
    assert collect_column(curve, "fp") == [5, 4, 3, 3, 2, 1, 0]


def test_report_is_written_as_single_json_document(spark, tmp_path):
    report = evaluation.build_evaluation_report(
        tune_threshold(examples(spark, EXAMPLES))
    )
    for _ in range(2):
        write_evaluation(report, str(tmp_path), "first")

    (report_path,) = tmp_path.rglob("part-*.json")
    document = json.loads(report_path.read_text())
    assert document["anomaly_threshold"] == 0.5
    assert (document["roc_auc"], document["f2_at_threshold"]) == pytest.approx(
        (0.7, 5 / 6)
    )
    assert document["confusion_matrix"] == {
        "labels": ["legit", "fraud"],
        "matrix": [[2, 3], [0, 3]],
    }
    class_metrics = document["classification_report"]
    assert class_metrics["fraud"] == pytest.approx(
        {"precision": 0.5, "recall": 1, "f1-score": 2 / 3, "support": 3}
    )
    assert class_metrics["macro avg"]["recall"] == pytest.approx(0.7)
    assert class_metrics["accuracy"] == 5 / 8


def test_f_score_tie_selects_lowest_threshold(spark):
    best = only(
        evaluation.find_best_threshold(
            evaluation.pr_curve(examples(spark, [(0.2, 0), (0.1, 0), (0.3, 0)]))
        )
    )
    assert (best["threshold"], best["f_score"], best["roc_auc"]) == (0.1, 0, None)


@pytest.mark.parametrize("rows", [[], [(0.5, 0)], [(0.5, 1), (0.6, 1)]])
def test_threshold_tuning_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both fraud and legitimate"):
        tune_threshold(examples(spark, rows))


def test_isotonic_bands_are_pooled_across_ranges_and_merge_levels(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(calibration, "RANGES_PER_MERGE", 3)
    labels_by_group = {
        "zigzag": [0, 1, 0, 1],
        "falling": [1] * 50 + [0] * 150,
        "level": [1, 0] * 40,
        None: [1] * 3,
    }
    rows = [
        (name, float(score), label)
        for name, labels in labels_by_group.items()
        for score, label in enumerate(labels)
    ]
    scored_df = spark.createDataFrame(
        rows, "name string, anomaly_score double, is_fraud int"
    )
    assert set(calibration.fit_isotonic_bands(scored_df, "name").collect()) == {
        ("zigzag", 1, 0, 0, 1, 0, 0),
        ("zigzag", 2, 1, 2, 2, 1, 0.5),
        ("zigzag", 3, 3, 3, 1, 1, 1),
        ("falling", 1, 0, 199, 200, 50, 0.25),
        ("level", 1, 0, 79, 80, 40, 0.5),
        (None, 1, 0, 2, 3, 3, 1),
    }


def test_load_test_latency_percentiles(spark, like_a_cluster):
    sends = [
        {"run_id": n, "duration_s": 2.0, "latency_ms": latency}
        for n in (0, 20, 21, 100)
        for latency in [*range(1, n + 1), None, math.nan]
    ]
    runs = (
        summarize_load_tests(table(spark, "load_sends", sends))
        .orderBy("run_id")
        .toArrow()
    )
    assert collect_column(runs, "achieved_rate") == [1, 11, 11.5, 51]
    assert collect_column(runs, "p50_ms") == [None, 10.5, 11, 50.5]
    assert collect_column(runs, "p95_ms") == pytest.approx([None, 20, 20.9, 95.95])
