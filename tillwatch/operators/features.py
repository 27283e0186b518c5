"""Feature tables and feature statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    lit,
    posexplode,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from tillwatch.functions.features import (
    FEATURES,
    TYPE_FEATURES,
    feature,
    feature_vector,
)
from tillwatch.functions.quality import FRAUD, LEGIT, is_labelled


def engineer_features(payments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns followed by the 15 features in a single projection."""
    return payments.select(*keep, *(feature(name).alias(name) for name in FEATURES))


def one_hot_type(payments: DataFrame) -> DataFrame:
    """One-hot encode the payment type. Unknown types are encoded as all zeros."""
    return payments.withColumns({name: feature(name) for name in TYPE_FEATURES})


def lookup_by_feature_no(values: Sequence) -> Column:
    """Return the element of `values` indexed by the row's feature_no."""
    return lit(list(values))[col("feature_no")]


def _explode_features(
    payments: DataFrame, feature_names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    return payments.select(
        *keep, posexplode(feature_vector(feature_names)).alias("feature_no", "value")
    )


def _is_non_constant(col_name: str) -> Column:
    # Merging partial variances can give a constant column a tiny positive variance, so compare min and max.
    return F.min(col_name) < F.max(col_name)


def compute_feature_statistics(
    payments: DataFrame, feature_names: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's row count, mean and population standard deviation per `by` group."""
    return (
        _explode_features(payments, feature_names, by)
        .groupBy(*by, "feature_no")
        .agg(
            lookup_by_feature_no(feature_names).alias("feature_name"),
            count("*").alias("n_rows"),
            avg("value").alias("mean_value"),
            when(_is_non_constant("value"), stddev_pop("value"))
            .otherwise(0.0)
            .alias("deviation"),
        )
    )


def profile_features_by_label(
    history: DataFrame, label_col: str = "is_fraud"
) -> DataFrame:
    """Compute each feature's mean per class and its correlation with the label."""
    value, target = col("value"), col(label_col)
    correlation = try_divide(
        covar_pop(value, target), stddev_pop(value) * stddev_pop(target)
    )
    clamped = signum(correlation) * least(F.abs(correlation), lit(1.0))
    profile = (
        _explode_features(history.filter(is_labelled(label_col)), FEATURES, [label_col])
        .groupBy("feature_no")
        .agg(
            avg(when(target == LEGIT, value)).alias("legit_mean"),
            avg(when(target == FRAUD, value)).alias("fraud_mean"),
            when(
                _is_non_constant("value") & _is_non_constant(label_col), clamped
            ).alias("label_correlation"),
        )
    )
    all_features = history.sparkSession.range(1).select(
        posexplode(lit(list(FEATURES))).alias("feature_no", "feature_name")
    )
    return all_features.join(profile, "feature_no", "left").drop("feature_no")
