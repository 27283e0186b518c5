"""Read tables from a data directory and write results that are overwritten on rerun."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schemas import TABLES
from tillwatch.sources.files import SharedPath

# Compressed input size that justifies a separate task when every row is parsed or scored.
BYTES_PER_BUSY_TASK = 256 * 1024
# Above this input size per core, a scan has enough splits without repartitioning.
BYTES_PER_SPLIT = 128 * 1024 * 1024
# Spark's minimum file split size.
BYTES_PER_SMALLEST_SPLIT = 4 * 1024 * 1024

# Default micro-batch row limit, regardless of cluster size: about 1/20 of the maximum its 32-bit metrics can hold.
# The file source has no row limit option, so convert to bytes. A compressed message is at least 64 bytes.
ROWS_PER_BATCH = 100_000_000
BOUNDED_BATCHES = {"maxBytesPerTrigger": str(64 * ROWS_PER_BATCH)}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in `folder`, which may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def _require_table_path(spark: SparkSession, folder: str, name: str) -> SharedPath:
    path = SharedPath(spark, table_path(folder, name))
    if not path.exists():
        raise FileNotFoundError(f"There is no table {name} in {folder}")
    return path


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set `spread` before expensive per-row work to repartition a table that has too few row groups
    to use the available cores. Large tables are never repartitioned.
    """
    df = spark.read.schema(TABLES[name]).parquet(
        str(_require_table_path(spark, folder, name))
    )
    return _repartition_if_needed(df, folder, name) if spread else df


def stream_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Like `read_table`, but stream the files in place, rate-limited by `BOUNDED_BATCHES`.

    Row order is not guaranteed. Use a `Replay` for jobs that depend on ordering.
    """
    reader = spark.readStream.schema(TABLES[name]).options(**BOUNDED_BATCHES)
    path = _require_table_path(spark, folder, name)
    # The file source accepts only directories and globs, so match a single file with a glob.
    df = reader.parquet(
        table_path(folder, f"{{{name}}}") if path.is_file() else str(path)
    )
    return _repartition_if_needed(df, folder, name) if spread else df


def _repartition_if_needed(rows: DataFrame, folder: str, name: str) -> DataFrame:
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = SharedPath(spark, table_path(folder, name)).size()
    if size_bytes >= num_cores * BYTES_PER_SPLIT:
        return rows
    scan_df = read_table(spark, folder, name)
    nonempty_splits = len(scan_df.inputFiles())
    if size_bytes > 2 * nonempty_splits * BYTES_PER_SMALLEST_SPLIT:
        # Splits without a row group produce idle tasks. Counting the others reads only Parquet footers.
        nonempty_splits = scan_df.select(spark_partition_id()).distinct().count()
    target_partitions = min(num_cores, size_bytes // BYTES_PER_BUSY_TASK)
    return (
        rows.repartition(target_partitions)
        if 0 < 2 * nonempty_splits <= target_partitions
        else rows
    )


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a small DataFrame via Arrow so that evaluating it does not start a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_single_row_df(
    spark: SparkSession, schema: StructType, **values
) -> DataFrame:
    """Create a single-row DataFrame, ignoring values that are not in the schema."""
    return create_small_df(spark, schema, [values])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table `name` in `folder` and read it back."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_evaluation(report: DataFrame, folder: str, version: str) -> DataFrame:
    """Write a model version's single-row evaluation report as JSON and read it back."""
    path = f"{folder}/evaluations.json/model_version={version}"
    report.coalesce(1).write.mode("overwrite").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)
