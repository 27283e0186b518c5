"""Calibrate anomaly scores to fraud probabilities using exact isotonic regression.

Adjacent scores with non-increasing fraud rates are pooled into one band, regardless of pooling order.
Each task can therefore pool its own score range, and the few remaining bands are merged by tree reduction.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    row_number,
    spark_partition_id,
)

from tillwatch.functions.quality import FRAUD
from tillwatch.session import get_shuffle_partitions

RANGES_PER_MERGE = 64


def fit_isotonic_bands(examples: DataFrame, by: str) -> DataFrame:
    """Fit anomaly_score bands with increasing fraud_probability to is_fraud, for each `by` group.

    Each band's rate is a distinct fraction, so n examples produce at most about n ** (2/3) bands.
    """
    score = col("anomaly_score")
    histogram = (
        examples.groupBy(col(by).alias("group"), score.alias("min_score"))
        .agg(
            count("*").alias("n_examples"),
            count_if(col("is_fraud") == FRAUD).alias("n_fraud"),
        )
        .repartitionByRange("group", "min_score")
        .sortWithinPartitions("group", "min_score")
        .withColumns({"max_score": col("min_score"), "range": spark_partition_id()})
    )
    bands = histogram.mapInArrow(_pool_batches, histogram.schema)
    n_ranges = get_shuffle_partitions(examples.sparkSession)
    while n_ranges:
        regrouped = bands.withColumn(
            "range", floor(col("range") / RANGES_PER_MERGE).cast("int")
        )
        bands = regrouped.groupBy("group", "range").applyInArrow(
            _pool_ranges, histogram.schema
        )
        n_ranges //= RANGES_PER_MERGE

    band_no = row_number().over(Window.partitionBy("group").orderBy("min_score"))
    return bands.select(
        col("group").alias(by),
        band_no.alias("band_no"),
        "min_score",
        "max_score",
        "n_examples",
        "n_fraud",
    ).withColumn("fraud_probability", col("n_fraud") / col("n_examples"))


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Run the pool adjacent violators algorithm (PAVA) on sorted blocks."""
    groups = (
        blocks["group"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    n_examples, n_fraud = (
        blocks[name].to_numpy() for name in ("n_examples", "n_fraud")
    )
    # A block without fraud always merges into the previous one in its group, leaving few blocks to loop over.
    starts = np.flatnonzero((n_fraud > 0) | (np.diff(groups, prepend=-1) != 0))
    bands = []
    for start, n, k in zip(
        starts,
        np.add.reduceat(n_examples, starts).tolist(),
        np.add.reduceat(n_fraud, starts).tolist(),
    ):
        while (
            bands
            and groups[bands[-1][0]] == groups[start]
            and bands[-1][2] * n >= k * bands[-1][1]
        ):
            start, prev_n, prev_k = bands.pop()
            n, k = n + prev_n, k + prev_k
        bands.append((start, n, k))

    starts, n_examples, n_fraud = np.array(bands).T
    max_scores = blocks["max_score"].take(np.append(starts[1:], len(blocks)) - 1)
    first_values = {name: blocks[name].take(starts) for name in blocks.column_names}
    return pa.table(
        first_values
        | {"max_score": max_scores, "n_examples": n_examples, "n_fraud": n_fraud}
    )


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _pool_adjacent_violators(pa.table(batch)).to_batches()


def _pool_ranges(bands: pa.Table) -> pa.Table:
    return _pool_adjacent_violators(bands.sort_by("min_score"))


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
