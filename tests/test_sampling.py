"""Samples and splits are exactly sized, uniform, and independent of partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, collect_column, records, read_stored_rows
from tillwatch.operators import sampling
from tillwatch.plans import models
from tillwatch.sources.tables import read_table


def ids(df):
    return sorted(collect_column(df, "id"))


@pytest.mark.parametrize(
    ("n", "fraction", "size"),
    [(25, 0.1, 2), (35, 0.1, 4), (4, 0.1, 0), (7, 0, 0), (7, 1.5, 7)],
)
def test_sample_size_is_rounded_half_to_even(spark, n, fraction, size):
    assert sampling.sample_fraction(spark.range(n), ["id"], fraction).count() == size


def test_sample_selects_lowest_hashes_regardless_of_pass_count(spark, monkeypatch):
    df = spark.range(30_000)
    expected_ids = ids(df.orderBy(sampling.ticket(["id"], 42, "sample")).limit(3000))
    assert ids(sampling.sample_fraction(df, ["id"], 0.1)) == expected_ids
    monkeypatch.setattr(sampling, "MAX_CANDIDATES", 1)
    assert ids(sampling.sample_fraction(df.repartition(3), ["id"], 0.1)) == expected_ids


def test_sample_is_uniform_and_varies_with_seed(spark):
    first_ids, second_ids = (
        ids(sampling.sample_fraction(spark.range(30_000), ["id"], 0.1, seed))
        for seed in (1, 2)
    )
    bucket_counts = [
        *Counter(i // 3000 for i in first_ids).values(),
        *Counter(i % 10 for i in first_ids).values(),
    ]
    assert all(
        abs(count - 300) <= 2 * math.sqrt(3000)
        for count in [*bucket_counts, len(set(first_ids) & set(second_ids))]
    )


def test_sampling_history_preserves_row_values(spark, odd):
    sample_df = models.sample_fraction(spark, odd)
    history_df = read_table(spark, odd, "txn_history")
    assert sample_df.count() == 30
    assert_same_rows(
        sample_df,
        history_df.filter(col("row_id").isin(collect_column(sample_df, "row_id"))),
    )


def test_sampling_rejects_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_CANDIDATES", 5)
    with pytest.raises(ValueError, match="do not identify"):
        sampling.sample_fraction(spark.range(20).withColumn("id", lit(1)), ["id"], 0.5)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 990, 1: 10}, {0: 198, 1: 2}),
        ({0: 8, 1: 3}, {0: 2, 1: 1}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({1: 6}, {1: 2}),
    ],
)
def test_quotas_are_allocated_by_largest_remainder(sizes, quotas):
    assert sampling.allocate_quotas(sizes, 0.2) == quotas


def test_stratified_split_assigns_each_labelled_row_once_and_preserves_class_proportions(
    spark, odd
):
    labels = {
        row["row_id"]: row["is_fraud"]
        for row in read_stored_rows(odd, "txn_history")
        if row["is_fraud"] in (0, 1)
    }
    split_df = models.stratified_split(spark, odd)
    assert sorted(
        (row["row_id"], row["is_fraud"]) for row in records(split_df)
    ) == sorted(labels.items())

    test_counts = Counter(
        collect_column(split_df.filter("split_name = 'test'"), "is_fraud")
    )
    assert test_counts.total() == math.ceil(len(labels) / 5)
    for label, n in Counter(labels.values()).items():
        assert abs(test_counts[label] - test_counts.total() * n / len(labels)) < 1

    repartitioned_split_df = sampling.stratified_split(
        read_table(spark, odd, "txn_history").repartition(7), ["row_id"]
    )
    assert_same_rows(repartitioned_split_df.select(*split_df.columns), split_df)


@pytest.mark.parametrize(("k", "n"), [(500, 40_000), (30, 30)])
def test_random_sample_matches_top_k_of_full_sort(spark, like_a_cluster, k, n):
    df = spark.range(n)
    sample = (
        sampling.take_random_sample(df, ["id"], k, n, seed=7)
        .orderBy("draw_no")
        .toArrow()
    )
    assert collect_column(sample, "id") == collect_column(
        df.orderBy(sampling.ticket(["id"], 7, "shuffle")).limit(k), "id"
    )
    assert collect_column(sample, "draw_no") == list(range(1, k + 1))
