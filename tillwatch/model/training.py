"""Model training, hyperparameter search and backtesting on labelled history."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from tillwatch.functions.quality import FRAUD, LEGIT, f2_from_counts, is_labelled
from tillwatch.model.bundle import CONTAMINATION, Model
from tillwatch.model.forest import Forest, ForestSettings
from tillwatch.operators.evaluation import (
    find_best_threshold,
    build_evaluation_report,
    pr_curve,
    evaluate_at_threshold,
)
from tillwatch.operators.quantiles import rank_values, value_at
from tillwatch.operators.sampling import (
    TEST,
    TRAIN,
    filter_legitimate,
    sample_fraction,
    stratified_split,
)
from tillwatch.scratch import checkpoint
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import create_small_df, create_empty_df

HOURS_PER_WEEK = 168
HOURS_PER_MONTH = 744

IdColumns = tuple[str, ...]


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling, train/test split and model settings for a training run."""

    forest: ForestSettings = ForestSettings()
    sample_fraction: float = 1.0
    test_size: float = 0.2
    contamination: float = CONTAMINATION


def tune_threshold(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Eagerly run `find_best_threshold` for a small number of groups. Each must contain both classes."""
    best = find_best_threshold(pr_curve(scored, by), by)
    points = best.collect()
    if not points or any(point.roc_auc is None for point in points):
        raise ValueError("Evaluating a score takes both fraud and legitimate examples")
    return create_small_df(
        scored.sparkSession, best.schema, [point.asDict() for point in points]
    )


def _fit_on_split(
    history: DataFrame, identity: IdColumns, settings: TrainingSettings
) -> tuple[Forest, DataFrame]:
    """Fit a forest on the legitimate training rows and return it with the test set."""
    seed = settings.forest.seed
    sample = sample_fraction(
        history.filter(is_labelled("is_fraud")),
        identity,
        settings.sample_fraction,
        seed,
    )
    split = stratified_split(sample, identity, test_size=settings.test_size, seed=seed)
    train, test = (split.filter(col("split_name") == name) for name in (TRAIN, TEST))
    return Forest.fit(filter_legitimate(train), identity, settings.forest), test


def train_model(
    history: DataFrame,
    identity: IdColumns,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
) -> tuple[Model, DataFrame]:
    """Train a model and return it with its one-row evaluation report.

    The forest is fitted on legitimate rows only. Labels are then used to select the threshold that
    maximises F2, since false negatives cost more than false positives. The threshold is tuned and
    evaluated on the same rows, so the reported F2 score is slightly optimistic.
    """
    forest, test = _fit_on_split(history, identity, settings)
    best = tune_threshold(test.withColumn("anomaly_score", forest.anomaly_score()))
    report = build_evaluation_report(best).withColumn(
        "n_train_normal", lit(forest.scaler.n_rows).cast("long")
    )
    return (
        Model(version, forest, best.first().threshold, settings.contamination),
        report,
    )


def forest_size_search(
    history: DataFrame,
    identity: IdColumns,
    sizes: Sequence[int] = (25, 50, 100, 200, 400),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Evaluate several forest sizes on one split, marking the smallest with the highest F2 as is_best.

    Each forest is a prefix of the largest, so every tree is fitted and evaluated only once.
    """
    sizes = sorted(set(sizes))
    settings = replace(settings, forest=replace(settings.forest, n_trees=sizes[-1]))
    forest, test = _fit_on_split(history, identity, settings)

    partial_lengths = {
        f"up_to_{stop}": forest.trees(start, stop).path_length()
        for start, stop in pairwise([0, *sizes])
    }
    scores = [
        struct(
            lit(size).alias("n_trees"),
            forest.score_of(path_length / size).alias("anomaly_score"),
        )
        for size, path_length in zip(sizes, accumulate(map(col, partial_lengths)))
    ]
    scored = test.withColumns(partial_lengths).select(
        "is_fraud", inline(array(*scores))
    )
    results = tune_threshold(scored, ["n_trees"]).select(
        "n_trees",
        lit(forest.scaler.n_rows).cast("long").alias("n_train_normal"),
        (col("n_fraud") + col("n_legit")).alias("n_test"),
        col("n_fraud").alias("n_test_fraud"),
        "roc_auc",
        col("threshold").alias("anomaly_threshold"),
        "tp",
        "fp",
        f2_from_counts().alias("f2_score"),
    )
    best_size = results.orderBy(desc("f2_score"), "n_trees").first().n_trees
    return results.withColumn("is_best", col("n_trees") == best_size)


def _get_backtest_weeks(weekly_counts: Sequence[Row]) -> list[int]:
    """Return the weeks with enough prior data to fit a forest and tune its threshold."""
    weeks, n_legit, n_fraud = [], 0, 0
    for week in sorted(weekly_counts):
        if n_legit >= 2 and n_fraud:
            weeks.append(week.week_no)
        n_legit = n_legit + week.legit
        n_fraud = n_fraud + week.fraud
    return weeks


def weekly_retrain_backtest(
    history: DataFrame, identity: IdColumns, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Run a walk-forward backtest, evaluating each week of the month after fitting and tuning on prior weeks."""
    week_no = col("week_no")
    label = col("is_fraud")
    labelled = history.filter(
        is_labelled(label) & col("step").between(1, HOURS_PER_MONTH)
    ).withColumn("week_no", ceil(col("step") / HOURS_PER_WEEK).cast("int"))
    weekly_counts = labelled.groupBy("week_no").agg(
        count_if(label == LEGIT).alias("legit"), count_if(label == FRAUD).alias("fraud")
    )

    def fit_and_score(week: int) -> DataFrame:
        forest = Forest.fit(
            filter_legitimate(labelled.filter(week_no < week)), identity, settings
        )
        return labelled.filter(week_no <= week).select(
            lit(week), week_no < week, label, forest.anomaly_score()
        )

    spark = history.sparkSession
    weekly_scores = run_concurrently(
        spark,
        [
            partial(fit_and_score, week)
            for week in _get_backtest_weeks(weekly_counts.collect())
        ],
    )
    empty_df = create_empty_df(
        spark, "week_no int, is_past boolean, is_fraud int, anomaly_score double"
    )
    curves = pr_curve(
        reduce(DataFrame.union, weekly_scores, empty_df), by=["week_no", "is_past"]
    )

    thresholds = find_best_threshold(curves.filter("is_past"), ["week_no"]).select(
        "week_no",
        col("n_legit").alias("n_train_normal"),
        col("threshold").alias("anomaly_threshold"),
    )
    # Safe to broadcast: there is only one threshold row per week of the month.
    test_curves = curves.filter("not is_past").join(broadcast(thresholds), "week_no")
    return evaluate_at_threshold(
        test_curves, col("anomaly_threshold"), by=thresholds.columns
    ).select(
        "week_no",
        "n_train_normal",
        (col("n_fraud") + col("n_legit")).alias("n_test"),
        col("n_fraud").alias("n_test_fraud"),
        "anomaly_threshold",
        "tp",
        "fp",
        "roc_auc",
    )


def unlabelled_outliers(
    payments: DataFrame,
    identity: IdColumns,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit on all payments without labels and flag the top `contamination` fraction by anomaly score."""
    if not 0 < contamination <= 1:
        raise ValueError(
            f"The contamination must be above 0 and at most 1: {contamination}"
        )
    forest = Forest.fit(payments, identity, settings)
    scores = checkpoint(
        payments.select(*identity, forest.anomaly_score().alias("anomaly_score"))
    )
    n_rows = forest.scaler.n_rows
    n_outliers = math.ceil(Fraction(str(contamination)) * n_rows)
    threshold = (
        rank_values(scores, "anomaly_score")
        .agg(value_at(lit(n_rows - n_outliers + 1)))
        .first()[0]
    )
    return scores.withColumns(
        {
            "anomaly_threshold": lit(threshold),
            "is_flagged": col("anomaly_score") >= threshold,
        }
    )
