"""Helpers for materializing intermediate results on shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# All scratch data from this process goes under one directory so it can be cleaned up together.
_RUN_NAME = f"tillwatch-{uuid.uuid4().hex}"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="tillwatch-")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{_RUN_NAME}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage and preserving partitions."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so later scans benefit from column pruning."""
    spark = rows.sparkSession
    path = scratch_folder(spark, prefix)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def external_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, which bucketing requires. Drop the table on exit, keeping its files."""
    table_name = f"tillwatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_bucketed(
    rows: DataFrame, prefix: str, bucket_by: Sequence[str], order: str
) -> DataFrame:
    """Materialize `rows` bucketed on `bucket_by`, so later joins on those columns avoid reshuffling them.

    Each bucket is sorted by `order`, so filters on that column can skip row groups.
    """
    spark = rows.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    path = SharedPath(spark, scratch_folder(spark, prefix)).qualified()
    with external_table_name(spark) as table_name:
        writer = (
            rows.repartition(num_buckets, *bucket_by)
            .write.bucketBy(num_buckets, *bucket_by)
            .sortBy(order)
        )
        writer.saveAsTable(table_name, "parquet", path=path)
        return spark.table(table_name)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
