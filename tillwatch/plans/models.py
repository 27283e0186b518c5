"""Feature engineering, model training, scoring and experiment queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import flatten

from tillwatch.functions.quality import f2_from_counts
from tillwatch.jobs.history import History
from tillwatch.jobs.promotion import LAST_TUNING_STEP, promote_best_model
from tillwatch.model import bundle, diagnostics, forest, novelty, scaler, training
from tillwatch.model.bundle import load_model, load_models, load_scaler
from tillwatch.operators import alerts, evaluation, features, sampling
from tillwatch.plans.inputs import CANDIDATE_VERSION, DEPLOYED_VERSION
from tillwatch.scratch import scratch_folder
from tillwatch.sources.tables import read_table
from tillwatch.streaming import scoring

_ROW_ID = ("row_id",)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 features for each historical payment."""
    return features.engineer_features(
        read_table(spark, data_dir, "txn_history"), keep=_ROW_ID
    )


def feature_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how well each feature separates fraudulent from legitimate payments."""
    return features.profile_features_by_label(
        read_table(spark, data_dir, "txn_history")
    )


def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, version: str = CANDIDATE_VERSION
) -> DataFrame:
    """Build each event's raw and standardised feature vectors for the candidate model."""
    fitted_scaler = load_scaler(spark, data_dir, version)
    vectors = scaler.apply_scaler(
        read_table(spark, data_dir, "txn_events"), fitted_scaler
    )
    return vectors.select("arrival_id", "feature_vector", "scaled_vector")


def feature_drift(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Compute daily feature drift relative to the deployed model's training data."""
    fitted_scaler = load_scaler(spark, data_dir, version)
    return diagnostics.compute_feature_drift(
        read_table(spark, data_dir, "txn_events"), fitted_scaler
    )


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Sample an exact fraction of the history with a fixed seed, for quick training runs."""
    return sampling.sample_fraction(
        read_table(spark, data_dir, "txn_history"), _ROW_ID, fraction
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled history into training and test sets, stratified by fraud label."""
    split_df = sampling.stratified_split(
        read_table(spark, data_dir, "txn_history"), _ROW_ID
    )
    return split_df.select("row_id", "is_fraud", "split_name")


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training and test set sizes without training a model."""
    return evaluation.summarize_training_split(
        read_table(spark, data_dir, "txn_history")
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and scale over legitimate historical payments."""
    return scaler.fit_scaler(
        sampling.filter_legitimate(read_table(spark, data_dir, "txn_history"))
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on legitimate historical payments and return its nodes."""
    legit_payments = sampling.filter_legitimate(
        read_table(spark, data_dir, "txn_history")
    )
    return forest.fit_forest(legit_payments, _ROW_ID, scaler.Scaler.fit(legit_payments))


def score_forest(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Return the deployed model's anomaly score and flag for each historical payment."""
    history = read_table(spark, data_dir, "txn_history", spread=True)
    scored_df = bundle.score_forest(history, load_model(spark, data_dir, version))
    return scored_df.select("row_id", "anomaly_score", "is_flagged", "model_version")


def model_alert_volume(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Score topic messages with the deployed model and count alerts by day and severity."""
    model = load_model(spark, data_dir, version)
    scored_df = scoring.score_accepted(
        read_table(spark, data_dir, "topic_messages", spread=True), model
    )
    return alerts.alert_volume(alerts.route_alerts(scored_df, model.threshold))


def batch_metrics(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Count records and alerts per micro-batch of topic messages, assuming a five-second trigger."""
    messages = read_table(spark, data_dir, "topic_messages", spread=True)
    return scoring.batch_metrics(
        scoring.score_accepted(messages, load_model(spark, data_dir, version))
    )


def detector_comparison(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Compare the forest, the rules and the legacy flag by detected fraud count and amount."""
    history = read_table(spark, data_dir, "txn_history", spread=True)
    return diagnostics.compare_detectors(history, load_model(spark, data_dir, version))


def model_shadow_comparison(
    spark: SparkSession,
    data_dir: str,
    deployed: str = DEPLOYED_VERSION,
    candidate: str = CANDIDATE_VERSION,
) -> DataFrame:
    """Report how alerts would change if the candidate model replaced the deployed one."""
    events = read_table(spark, data_dir, "txn_events", spread=True)
    models = [load_model(spark, data_dir, version) for version in (deployed, candidate)]
    return diagnostics.compare_shadow_model(events, *models)


def feature_reliance(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Measure by ablation how much the deployed model's alerts on historical payments depend on each feature."""
    history = read_table(spark, data_dir, "txn_history", spread=True)
    return diagnostics.compute_feature_reliance(
        history, load_model(spark, data_dir, version)
    )


def alert_explanations(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Return the top three features by absolute z-score for each event the deployed model flags."""
    events = read_table(spark, data_dir, "txn_events", spread=True)
    return diagnostics.explain_alerts(
        events, load_model(spark, data_dir, version), "arrival_id"
    )


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from the history files, and return its evaluation metrics."""
    report = History(read_table(spark, data_dir, "history_csv", spread=True)).train(
        scratch_folder(spark, "registry")
    )
    flat_matrix = flatten("confusion_matrix.matrix")
    count_columns = {
        name: flat_matrix[index] for index, name in enumerate(("tn", "fp", "fn", "tp"))
    }
    return report.withColumns(count_columns).select(
        "n_train_normal",
        "n_test",
        "fraud_rate_test",
        "roc_auc",
        "anomaly_threshold",
        f2_from_counts().alias("f2_at_threshold"),
        *count_columns,
    )


def train_publish_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from history files to stored alerts, and return each transaction's prediction."""
    history = History(read_table(spark, data_dir, "history_csv", spread=True))
    return history.train_publish_score(scratch_folder(spark, "system"))


def unlabelled_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most anomalous events using a forest fitted on those same events, without labels."""
    return training.unlabelled_outliers(
        read_table(spark, data_dir, "txn_events", spread=True), ("arrival_id",)
    )


def forest_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate forests of 25 to 400 trees on a single train/test split of the history."""
    return training.forest_size_search(
        read_table(spark, data_dir, "txn_history", spread=True), _ROW_ID
    )


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining by evaluating each model on the following week."""
    return training.weekly_retrain_backtest(
        read_table(spark, data_dir, "txn_history", spread=True), _ROW_ID
    )


def model_promotion_job(
    spark: SparkSession,
    data_dir: str,
    deployed: str = DEPLOYED_VERSION,
    last_tuning_step: int = LAST_TUNING_STEP,
) -> DataFrame:
    """Retune every saved model, evaluate on later payments, and promote the best if it beats the deployed one."""
    history = read_table(spark, data_dir, "txn_history", spread=True)
    models = load_models(spark, data_dir)
    registry_dir, reports_dir = (
        scratch_folder(spark, name) for name in ("registry", "reports")
    )
    return promote_best_model(
        history, models, deployed, registry_dir, reports_dir, last_tuning_step
    )


def novel_fraud_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the forest against a supervised classifier on a fraud type absent from the training labels."""
    return novelty.novel_fraud_benchmark(
        read_table(spark, data_dir, "txn_history", spread=True), _ROW_ID
    )
