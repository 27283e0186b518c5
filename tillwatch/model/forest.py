"""Distributed isolation forest training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.model.scaler import Scaler
from tillwatch.model.trees import (
    average_path_length,
    grow_tree,
    build_leaf_index,
    total_path_length,
)
from tillwatch.operators.sampling import take_random_sample
from tillwatch.schemas import NODE_COLUMNS, build_schema

# Forest size is bounded by the settings, regardless of the amount of training data. This limit,
# ten times the largest default forest, caps the scoring broadcast at about 150 MB.
MAX_NODES = 1_000_000

_NODES = build_schema(**NODE_COLUMNS)


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters: tree count, samples per tree and random seed."""

    n_trees: int = 200
    max_samples: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.max_samples < 2:
            raise ValueError("A forest needs at least one tree and two rows per tree")
        if self.n_trees * (2 * self.max_samples - 1) > MAX_NODES:
            raise ValueError(
                f"A forest with these settings could exceed {MAX_NODES} nodes"
            )


def fit_forest(
    payments: DataFrame,
    identity: tuple[str, ...],
    scaler: Scaler,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest on the rows that `scaler` was fitted on and return its node table.

    Each tree independently samples row indices without replacement. The distinct indices are then
    mapped to the first rows of a seeded random ordering, so at most n_trees * max_samples rows are
    passed downstream of the scan, regardless of input size. Each tree is fitted in its own group.
    """
    spark, seed = payments.sparkSession, settings.seed
    samples_per_tree = min(settings.max_samples, scaler.n_rows)
    rng = np.random.default_rng(seed)
    sampled_indices = [
        rng.choice(scaler.n_rows, samples_per_tree, replace=False)
        for _ in range(settings.n_trees)
    ]
    distinct_indices, draw_nos = np.unique(
        np.concatenate(sampled_indices), return_inverse=True
    )
    tree_ids = np.repeat(np.arange(settings.n_trees), samples_per_tree)
    # One row per tree and sampled row. ForestSettings keeps this small enough to broadcast.
    tree_assignments = spark.createDataFrame(
        pa.table({"tree_id": tree_ids, "draw_no": draw_nos + 1})
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree_id"][0].as_py()
        features = (
            pc.list_flatten(sample.sort_by("draw_no")["scaled"])
            .to_numpy()
            .reshape(len(sample), -1)
        )
        nodes = grow_tree(features, np.random.default_rng([seed, tree_id + 1]))
        return pa.table(
            list(zip(*((tree_id, *node) for node in nodes))),
            schema=to_arrow_schema(_NODES),
        )

    scaled = payments.select(*identity, array(*scaler.columns()).alias("scaled"))
    n_partitions = min(settings.n_trees, spark.sparkContext.defaultParallelism)
    return (
        take_random_sample(scaled, identity, len(distinct_indices), scaler.n_rows, seed)
        .join(broadcast(tree_assignments), "draw_no")
        .select("tree_id", "draw_no", "scaled")
        .repartition(n_partitions, "tree_id")
        .groupBy("tree_id")
        .applyInArrow(fit_tree, _NODES)
    )


def collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect a forest's node table to the driver, raising ValueError if it is too large to broadcast."""
    node_table = nodes.select(*NODE_COLUMNS).limit(MAX_NODES + 1).toArrow()
    if node_table.num_rows > MAX_NODES:
        raise ValueError(f"The forest has more than {MAX_NODES} nodes")
    return node_table.to_pandas().sort_values(["tree_id", "node_id"], ignore_index=True)


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted isolation forest and its scaler. Split thresholds are in scaled units."""

    spark: SparkSession
    scaler: Scaler
    nodes: pd.DataFrame
    max_samples: int

    @classmethod
    def fit(
        cls,
        payments: DataFrame,
        identity: tuple[str, ...],
        settings: ForestSettings = ForestSettings(),
    ) -> "Forest":
        """Fit a scaler and trees on `payments`. The `identity` columns must form a unique key."""
        scaler = Scaler.fit(payments)
        nodes = collect_nodes(fit_forest(payments, identity, scaler, settings))
        return cls(
            payments.sparkSession,
            scaler,
            nodes,
            min(settings.max_samples, scaler.n_rows),
        )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return self.nodes["tree_id"].nunique()

    def trees(self, start: int, stop: int) -> "Forest":
        """Return the sub-forest with tree IDs in [start, stop)."""
        return replace(
            self, nodes=self.nodes[self.nodes["tree_id"].between(start, stop - 1)]
        )

    @cached_property
    def _path_length_udf(self):
        leaf_index = self.spark.sparkContext.broadcast(
            build_leaf_index(self.nodes, len(self.scaler.features))
        )

        @arrow_udf("double")
        def path_length(*features: pa.Array) -> pa.Array:
            return pa.array(
                total_path_length(
                    leaf_index.value, [values.to_numpy() for values in features]
                )
            )

        # The UDF is deterministic, but this flag stops Catalyst from evaluating it twice under a filter.
        return path_length.asNondeterministic()

    def path_length(self, scaled_features: Sequence[Column] = ()) -> Column:
        """Sum a payment's path lengths over all trees. If given, `scaled_features` override its features."""
        return self._path_length_udf(*(scaled_features or self.scaler.columns()))

    def score_of(self, mean_path_length: Column) -> Column:
        """Convert a mean path length to an anomaly score in (0, 1]. Shorter paths score higher."""
        return F.pow(
            2.0, -mean_path_length / float(average_path_length(self.max_samples))
        )

    def anomaly_score(self, scaled_features: Sequence[Column] = ()) -> Column:
        """Compute the anomaly score from the raw payment columns without a shuffle."""
        return self.score_of(self.path_length(scaled_features) / self.n_trees)
