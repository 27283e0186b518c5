"""Deployable model bundles and a versioned, file-based model registry.

A registry holds two Parquet tables, model_bundles and model_nodes. Unlike a pickle, they can be
queried, and loading them runs no code.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tillwatch.model.forest import Forest, collect_nodes
from tillwatch.model.scaler import Scaler
from tillwatch.operators.alerts import flag_anomalies
from tillwatch.schemas import TABLES
from tillwatch.sources.tables import create_single_row_df, read_table, table_path

# Expected fraction of fraudulent payments.
CONTAMINATION = 0.0013


@dataclass(frozen=True)
class Model:
    """An isolation forest and its alert threshold. `contamination` is metadata and does not affect scores."""

    version: str
    forest: Forest
    threshold: float
    contamination: float = CONTAMINATION


def score_forest(payments: DataFrame, model: Model) -> DataFrame:
    """Add anomaly_score, is_flagged and model_version to a batch or streaming DataFrame of payments."""
    scored_df = payments.withColumn("anomaly_score", model.forest.anomaly_score())
    return flag_anomalies(scored_df, model.threshold, model.version)


def save_model(model: Model, registry: str) -> None:
    """Save a model to a registry, overwriting any model with the same version.

    The bundle row is written last, so a new version cannot be loaded before its trees are fully written.
    """
    forest, scaler = model.forest, model.forest.scaler
    nodes_df = forest.spark.createDataFrame(
        pa.table(forest.nodes.assign(model_version=model.version))
    )
    bundle_df = create_single_row_df(
        forest.spark,
        TABLES["model_bundles"],
        model_version=model.version,
        anomaly_threshold=model.threshold,
        trained_on_rows=scaler.n_rows,
        contamination=model.contamination,
        max_samples=forest.max_samples,
        feature_columns=scaler.features,
        scaler_mean=scaler.means,
        scaler_scale=scaler.scales,
    )
    for table, df in (
        ("model_nodes", nodes_df.coalesce(1)),
        ("model_bundles", bundle_df),
    ):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("model_version").parquet(table_path(registry, table))


def _read_version_rows(
    spark: SparkSession, registry: str, table: str, version: str
) -> DataFrame:
    return read_table(spark, registry, table).filter(col("model_version") == version)


def _load_bundle(spark: SparkSession, registry: str, version: str) -> Row:
    bundle = _read_version_rows(spark, registry, "model_bundles", version).first()
    if bundle is None:
        raise ValueError(f"No model has the version {version!r} in {registry}")
    return bundle


def _scaler_from_bundle(bundle: Row) -> Scaler:
    statistics = (bundle.feature_columns, bundle.scaler_mean, bundle.scaler_scale)
    return Scaler(*map(tuple, statistics), bundle.trained_on_rows)


def load_scaler(spark: SparkSession, registry: str, version: str) -> Scaler:
    """Load only the feature order and training statistics of a model version."""
    return _scaler_from_bundle(_load_bundle(spark, registry, version))


def load_model(spark: SparkSession, registry: str, version: str) -> Model:
    """Load a model version from a registry."""
    bundle = _load_bundle(spark, registry, version)
    nodes = collect_nodes(_read_version_rows(spark, registry, "model_nodes", version))
    forest = Forest(spark, _scaler_from_bundle(bundle), nodes, bundle.max_samples)
    return Model(version, forest, bundle.anomaly_threshold, bundle.contamination)


def load_models(spark: SparkSession, registry: str) -> list[Model]:
    """Load all models in a registry, sorted by version name."""
    versions = (
        read_table(spark, registry, "model_bundles").select("model_version").collect()
    )
    return [load_model(spark, registry, version) for (version,) in sorted(versions)]
