"""Helpers for passing values, tables and files between pipeline steps while tolerating executor loss."""

import pickle
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, shiftright, xxhash64

from tillwatch.operators.joins import lookup_join
from tillwatch.scratch import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_SLICE_BITS = 16


class CachedBroadcast[T]:
    """A broadcast variable that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        """Return this worker's cached value, deserializing it on first access."""
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call only when no job still needs it."""
        self._broadcast.destroy()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new compressed Parquet table, clean up its shuffle files, and read it back."""
    spark = rows.sparkSession
    with releasing_shuffles(spark):
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to the cluster's checkpoint directory."""
    return write_table(rows, scratch_folder(rows.sparkSession, label), partition_by)


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their per-group aggregates on a key that may be heavily skewed.

    Spark would run the aggregation and the join in one stage, whose partitions it cannot split. Instead, the
    summary is materialized first and broadcast if its measured size allows, falling back to a salted join.
    """
    return lookup_join(
        rows, stage(summary, f"per-{join_key}"), join_key, [spread_by], how
    )


def collect_most_frequent(rows: DataFrame, count_col: str, max_rows: int) -> pa.Table:
    """Collect the rows whose `count_col` exceeds the lowest cutoff that leaves at most `max_rows` rows.

    Unlike a top-k, this avoids shuffling each task's top rows. The cutoff comes from a histogram of the
    counts, which stays small: counts that sum to N have fewer than sqrt(2N) distinct values.
    """
    histogram = (
        rows.groupBy(count_col)
        .agg(count("*").alias("rows"))
        .toArrow()
        .sort_by([(count_col, "descending")])
    )
    excluded_counts = histogram[count_col].to_numpy()[
        histogram["rows"].to_numpy().cumsum() > max_rows
    ]
    return rows.filter(col(count_col) > int(excluded_counts.max(initial=0))).toArrow()


def sample_by_hash(rows: DataFrame, key_col: str, n: int) -> DataFrame:
    """Return the `n` rows with the lowest hashes of the unique key `key_col`, or all rows if there are fewer.

    A plain top-k would send `n` rows from every partition to a single task. Instead, rows are counted in a
    fixed number of hash ranges, and only the ranges containing the first `n` rows are sorted.
    """
    key_hash = xxhash64(key_col)
    hash_slice = shiftright(key_hash, 64 - _HASH_SLICE_BITS)
    counts = rows.groupBy(hash_slice.alias("slice")).count().toArrow().sort_by("slice")
    cutoff_slices = counts["slice"].to_numpy()[counts["count"].to_numpy().cumsum() >= n]
    candidates = (
        rows.filter(hash_slice <= int(cutoff_slices[0])) if len(cutoff_slices) else rows
    )
    return candidates.orderBy(key_hash, key_col).limit(n)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for reading, in a task or outside Spark."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file from a task and rename it on success, overwriting any earlier attempt's output."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")
