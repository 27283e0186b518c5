"""Benchmark the isolation forest against a supervised classifier on unseen fraud types."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    log1p,
    signum,
    stack,
    struct,
)

from tillwatch.functions.features import FEATURES, feature
from tillwatch.functions.quality import FRAUD, LEGIT
from tillwatch.model.forest import Forest, ForestSettings
from tillwatch.operators.evaluation import pr_curve, roc_auc
from tillwatch.operators.sampling import (
    TEST,
    TRAIN,
    filter_legitimate,
    stratified_split,
)
from tillwatch.schemas import DOUBLE, LONG, STRING, build_schema
from tillwatch.sources.tables import create_small_df

NO_WITHHELD_TYPE = "none"

_COUNT_COLUMNS = ("n_train_normal", "n_train_fraud", "n_test_normal", "n_test_fraud")
_RESULT_SCHEMA = build_schema(
    withheld_type=STRING,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    forest_auc=DOUBLE,
    classifier_auc=DOUBLE
)


def fit_classifier(examples: DataFrame) -> Column:
    """Fit a logistic regression of is_fraud on log-scaled features and return its score expression."""
    log_features = [
        signum(feature(name)) * log1p(F.abs(feature(name))) for name in FEATURES
    ]
    vectors = examples.select(
        array_to_vector(array(*log_features)).alias("features"),
        col("is_fraud").alias("label"),
    )
    weights = LogisticRegression(regParam=1e-3, maxIter=30).fit(vectors).coefficients
    # Round the weights because their last digits depend on the order in which task gradients are summed.
    return sum(
        round(float(weight), 6) * value for weight, value in zip(weights, log_features)
    )


def novel_fraud_benchmark(
    history: DataFrame,
    identity: tuple[str, ...],
    withheld_types: Sequence[str] = ("CASH_OUT", "TRANSFER"),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare both models' ROC AUC on each payment type's fraud, withholding it from classifier training.

    A final baseline row withholds nothing and tests on all fraud. All rows share one split and one forest.
    """
    split = stratified_split(history, identity, seed=settings.seed)
    is_train, is_test = (col("split_name") == name for name in (TRAIN, TEST))
    is_normal, is_fraud = (col("is_fraud") == label for label in (LEGIT, FRAUD))
    # Map each withheld type to its (train, test) filters for fraud rows.
    cases = {
        fraud_type: (
            ~col("type").eqNullSafe(fraud_type),
            col("type").eqNullSafe(fraud_type),
        )
        for fraud_type in withheld_types
    }
    cases[NO_WITHHELD_TYPE] = (lit(True), lit(True))

    def count_examples(train_filter: Column, test_filter: Column) -> Column:
        conditions = (
            is_train & is_normal,
            is_train & is_fraud & train_filter,
            is_test & is_normal,
            is_test & is_fraud & test_filter,
        )
        return struct(
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            )
        )

    counts = dict(
        zip(
            cases,
            split.agg(*(count_examples(*case) for case in cases.values())).first(),
        )
    )
    forest = Forest.fit(filter_legitimate(split.filter(is_train)), identity, settings)
    entries = []
    for fraud_type, (train_filter, test_filter) in cases.items():
        scores = {"forest_auc": col("forest_score")}
        if counts[fraud_type].n_train_fraud:
            scores["classifier_auc"] = fit_classifier(
                split.filter(is_train & (is_normal | train_filter))
            )
        entries += [
            (lit(fraud_type), lit(name), score, is_normal | test_filter)
            for name, score in scores.items()
        ]

    stacked = stack(lit(len(entries)), *(value for entry in entries for value in entry))
    scored = split.filter(is_test).withColumn("forest_score", forest.anomaly_score())
    examples = scored.select(
        "is_fraud", stacked.alias("kind", "measure", "anomaly_score", "tested")
    ).filter("tested")
    results = {
        fraud_type: {"withheld_type": fraud_type, **counts[fraud_type].asDict()}
        for fraud_type in cases
    }
    for auc_row in roc_auc(
        pr_curve(examples, ["kind", "measure"]), ["kind", "measure"]
    ).collect():
        results[auc_row.kind][auc_row.measure] = auc_row.roc_auc
    return create_small_df(history.sparkSession, _RESULT_SCHEMA, list(results.values()))
