"""Read corpus tables and deduplicate rows by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, max_by, struct, to_json

from tillwatch.llm.texts import text_or_empty
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.scratch import checkpoint
from tillwatch.sources.files import SharedPath
from tillwatch.sources.tables import BYTES_PER_BUSY_TASK, BYTES_PER_SPLIT, table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it for parallelism if it is a single small file."""
    path = SharedPath(spark, table_path(data_dir, table_name))
    df = spark.read.parquet(str(path))
    if not path.is_file() or path.size() > BYTES_PER_SPLIT:
        return df
    n_partitions = min(
        spark.sparkContext.defaultParallelism, path.size() // BYTES_PER_BUSY_TASK
    )
    return df.repartition(n_partitions) if n_partitions > 1 else df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def find_duplicate_ids(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return the values of `id_col` that occur in more than one row. No other column is read."""
    return df.select(id_col).groupBy(id_col).count().filter("count > 1").select(id_col)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose results refer to rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest `content_col` is kept,
    with ties broken by the other columns. For rows with unique ids, only the id column is shuffled.
    """
    non_null_df = df.filter(isnotnull(id_col))
    if find_duplicate_ids(non_null_df, id_col).isEmpty():
        return non_null_df
    duplicate_ids = broadcast_if_small(
        checkpoint(find_duplicate_ids(non_null_df, id_col))
    )
    deduplicated_df = (
        non_null_df.join(duplicate_ids, id_col, "left_semi")
        .select(struct("*").alias("row"))
        .groupBy(col("row")[id_col])
        .agg(
            max_by("row", struct(col("row")[content_col], to_json("row"))).alias("row")
        )
        .select("row.*")
    )
    # Joining on a column name moves the join key to the front, so restore the original column order.
    ordered_cols = ("`{}`".format(name.replace("`", "``")) for name in df.columns)
    return (
        non_null_df.join(duplicate_ids, id_col, "left_anti")
        .union(deduplicated_df)
        .select(*ordered_cols)
    )
