"""Predefined (spark, data_dir) queries that run each operator on its full table with production settings."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from tillwatch.llm.corpus import deduplicate_by_id, read_corpus_table
from tillwatch.llm.decontamination import find_leaks
from tillwatch.llm.exact_dedup import exact_duplicate_groups, normalised_sha256
from tillwatch.llm.lm_scoring import LanguageModel
from tillwatch.llm.mixing import MixSettings, plan_mix, round_robin_weights
from tillwatch.llm.near_dedup import near_duplicate_groups
from tillwatch.llm.page_archive import archive_pages, list_pages
from tillwatch.llm.pretokens import ByteLevelBpe
from tillwatch.llm.quality import MIN_QUALITY_SCORE, QualityClassifier
from tillwatch.llm.similarity import SimilaritySettings
from tillwatch.llm.substring_dedup import remove_repeated_passages
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.training_order import write_training_shards
from tillwatch.llm.warc import read_warc, write_warc
from tillwatch.scratch import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
MIX = MixSettings(round_robin_weights(5, 2, 1), share=1.5, max_epochs=2)
# Placeholder: WARC requires a date, but the pages table has none.
_UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def load_production_tokenizer(tokenizer_dir: str | None = None) -> ByteLevelBpe:
    """Load the tokenizer for these queries from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return ByteLevelBpe(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of doc_id (as a string) modulo `n_folds` equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in `data_dir`, holding out one of five folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return QualityClassifier.fit(read_corpus_table(spark, data_dir), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents. Return removal stats and the remainder's digest."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out of training."""
    score = train_quality_classifier(spark, data_dir).score()
    scored = read_corpus_table(spark, data_dir).select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document with the benchmark item it leaks and the amount of overlap."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), load_production_tokenizer()
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one of seven folds held out."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, rebuild WARC files from the archive, and list their contents."""
    folder = scratch_folder(spark, "pages")
    archive = archive_pages(
        read_corpus_table(spark, data_dir, "pages"),
        f"{folder}/archive",
        _UNKNOWN_CAPTURE_TIME,
    )
    write_warc(archive.records(), f"{folder}/warc")
    return list_pages(read_warc(spark, f"{folder}/warc")).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on word bigrams."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        SimilaritySettings(shingle_words=2, threshold=0.8),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its normalised text."""
    docs = deduplicate_by_id(read_corpus_table(spark, data_dir))
    return exact_duplicate_groups(docs).join(
        docs.select("doc_id", normalised_sha256().alias("text_sha256")), "doc_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    return plan_mix(read_corpus_table(spark, data_dir), MIX).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of token ids in training order, and list their sequences."""
    docs = read_corpus_table(spark, data_dir)
    return write_training_shards(
        docs, load_production_tokenizer(), scratch_folder(spark, "shards")
    )
