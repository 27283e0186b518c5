"""Read historical CSV files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.ordering import with_row_number
from tillwatch.scratch import checkpoint
from tillwatch.sources.files import SharedPath


def read_history_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory or glob into file_id, file_path, line_no and line_text columns.

    File IDs start at 1 in path order. Large files are read as parallel splits. Each line number is
    the position within its split plus the line count of preceding splits, so lines are never shuffled.
    """
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"There are no history files at {path}")
    split_keys = ["file_path", "split_start"]
    lines = checkpoint(
        spark.read.text(str(path)).select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    split_stats = checkpoint(
        lines.groupBy(*split_keys).agg(
            count("*").alias("size"), F.max("place").alias("last")
        )
    )
    file_ids = with_row_number(
        split_stats.select("file_path").distinct(), "file_id", ["file_path"]
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = split_stats.join(file_ids, "file_path").select(
        *split_keys, "file_id", (cumulative_lines - col("last")).alias("shift")
    )
    return lines.join(broadcast_if_small(checkpoint(offsets)), split_keys).select(
        "file_id",
        "file_path",
        (col("place") + col("shift")).alias("line_no"),
        "line_text",
    )
