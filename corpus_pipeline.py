"""Pipeline that turns raw documents into training shards.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir` supplies
the labelled documents and the benchmark. All stages except the last preserve the input columns,
and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import queries
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.decontamination import decontaminate
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.near_dedup import drop_near_duplicates
from tillwatch.llm.similarity import SimilaritySettings
from tillwatch.llm.tasks import stage
from tillwatch.llm.training_order import write_training_shards
from tillwatch.scratch import scratch_folder
from tillwatch.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Each row is scored on its text only; null is treated as empty."""
    return queries.train_quality_classifier(spark, sf_dir).keep(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest doc_id in each group.

    Texts with no words are always kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that leak a benchmark item. Each row is checked on its text only; null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null is treated as its own source. Rows with no words or a null id are dropped, and the rest are deduplicated by id.
    """
    return mix_sources(docs, queries.MIX)


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row as token ids in training order, and return one row per sequence.

    Null text is treated as empty, and duplicate rows are all written. If `output_dir` is not set, shards are
    written to a new directory under the cluster's checkpoint directory.
    """
    return write_training_shards(
        docs,
        queries.load_production_tokenizer(),
        output_dir or scratch_folder(spark, "shards"),
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("training_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *transform_stages, (_, write) = STAGES
    for name, transform in transform_stages:
        docs = stage(transform(spark, docs, sf_dir), name)
    return write(spark, docs, sf_dir, output_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    args = parser.parse_args()
    index_df = run(build_session("corpus-pipeline"), args.tables_dir, args.output_dir)
    print(f"Wrote {index_df.count()} sequences to {args.output_dir}")


if __name__ == "__main__":
    main()
