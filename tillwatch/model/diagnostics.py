"""Diagnostics for a saved model on new data: detector comparisons, feature drift and alert explanations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tillwatch.functions.clock import utc_date
from tillwatch.functions.columns import finite_or_null
from tillwatch.functions.quality import (
    FRAUD,
    confusion_counts,
    f2_from_counts,
    is_labelled,
)
from tillwatch.functions.severity import is_rule_alert
from tillwatch.model.bundle import Model, score_forest
from tillwatch.model.scaler import Scaler, apply_scaler
from tillwatch.operators.alerts import score_by_rules
from tillwatch.operators.features import (
    compute_feature_statistics,
    lookup_by_feature_no,
)
from tillwatch.schemas import PAYMENT_TYPES


def compare_detectors(history: DataFrame, model: Model) -> DataFrame:
    """Compare the forest, rules and legacy flag by confusion counts, F2 score and fraud amount caught and missed."""
    alert_conditions = {
        "forest": col("is_flagged"),
        "rules": is_rule_alert(),
        "legacy": col("is_flagged_fraud") == 1,
    }
    fraud_amount = when(col("is_fraud") == FRAUD, finite_or_null("amount"))
    summaries = []
    for detector, alert_condition in alert_conditions.items():
        is_alert = coalesce(alert_condition, lit(False))
        amount_aggs = [
            coalesce(F.sum(when(condition, fraud_amount)), lit(0.0)).alias(name)
            for name, condition in (
                ("caught_amount", is_alert),
                ("missed_amount", ~is_alert),
            )
        ]
        summaries.append(
            struct(
                lit(detector).alias("detector"),
                *confusion_counts("is_fraud", is_alert),
                *amount_aggs
            )
        )
    return (
        score_by_rules(score_forest(history.filter(is_labelled("is_fraud")), model))
        .agg(array(*summaries).alias("detectors"))
        .select(inline("detectors"))
        .withColumn("f2_score", f2_from_counts())
        .select(
            "detector",
            "tn",
            "fp",
            "fn",
            "tp",
            "f2_score",
            "caught_amount",
            "missed_amount",
        )
    )


def compare_shadow_model(
    payments: DataFrame, deployed: Model, candidate: Model
) -> DataFrame:
    """Compare the flags and scores of two models on the same rows, grouped by payment type."""
    scores_df = payments.select(
        when(col("type").isin(*PAYMENT_TYPES), col("type"))
        .otherwise("OTHER")
        .alias("type_group"),
        deployed.forest.anomaly_score().alias("deployed"),
        candidate.forest.anomaly_score().alias("candidate"),
    )
    flagged_by_deployed = col("deployed") >= deployed.threshold
    flagged_by_candidate = col("candidate") >= candidate.threshold
    return scores_df.groupBy("type_group").agg(
        count("*").alias("event_count"),
        count_if(flagged_by_deployed & flagged_by_candidate).alias("both_flagged"),
        count_if(flagged_by_deployed & ~flagged_by_candidate).alias("only_deployed"),
        count_if(~flagged_by_deployed & flagged_by_candidate).alias("only_candidate"),
        avg(F.abs(col("deployed") - col("candidate"))).alias("mean_abs_difference"),
    )


def compute_feature_drift(events: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each feature's daily mean and standard deviation relative to the training statistics."""
    dated_df = events.dropna(subset="event_time").withColumn(
        "event_date", utc_date("event_time")
    )
    train_mean = lookup_by_feature_no(scaler.means)
    train_scale = lookup_by_feature_no(scaler.scales)
    return compute_feature_statistics(
        dated_df, scaler.features, by=["event_date"]
    ).select(
        "event_date",
        "feature_name",
        col("n_rows").alias("event_count"),
        col("mean_value").alias("live_mean"),
        ((col("mean_value") - train_mean) / train_scale).alias("mean_shift"),
        (col("deviation") / train_scale).alias("spread_ratio"),
    )


def compute_feature_reliance(history: DataFrame, model: Model) -> DataFrame:
    """Count the alerts and true positives a model loses when each feature is ablated.

    Each flagged payment is rescored once per feature, with that feature set to its training mean.
    This shows which inputs are critical and which mostly cause false positives.
    """
    forest = model.forest
    ablated_features = [
        when(col("feature_no") == i, 0.0).otherwise(x)
        for i, x in enumerate(forest.scaler.columns())
    ]
    is_alert_lost = col("blinded_score") < model.threshold
    is_fraud = col("is_fraud") == FRAUD
    return (
        score_forest(history, model)
        .filter("is_flagged")
        .select(
            "*",
            posexplode(lit(list(forest.scaler.features))).alias(
                "feature_no", "feature_name"
            ),
        )
        .withColumn("blinded_score", forest.anomaly_score(ablated_features))
        .groupBy("feature_name")
        .agg(
            count("*").alias("alerts"),
            count_if(is_alert_lost).alias("alerts_lost"),
            count_if(is_fraud).alias("true_alerts"),
            count_if(is_alert_lost & is_fraud).alias("true_alerts_lost"),
            avg(col("anomaly_score") - col("blinded_score")).alias("mean_score_drop"),
        )
    )


def explain_alerts(
    payments: DataFrame, model: Model, identity: str, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` features by absolute z-score for each flagged payment, using the training statistics."""
    scaler = model.forest.scaler
    flagged_df = apply_scaler(
        score_forest(payments, model).filter("is_flagged"), scaler
    )
    features_by_deviation = sort_array(
        transform(
            "scaled_vector",
            lambda value, i: struct((-F.abs(value)).alias("size"), i.alias("no")),
        )
    )
    ranked_df = flagged_df.select(
        "*",
        posexplode(F.slice(features_by_deviation["no"], 1, top_n)).alias(
            "rank", "feature_no"
        ),
    )
    return ranked_df.select(
        identity,
        (col("rank") + 1).alias("reason_no"),
        lookup_by_feature_no(scaler.features).alias("feature_name"),
        get("feature_vector", "feature_no").alias("feature_value"),
        get("scaled_vector", "feature_no").alias("scaled_value"),
        "anomaly_score",
    )
