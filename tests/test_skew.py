"""Tests for the skew-handling operators that spread hot keys across tasks, checked against plain Python."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from tests.support import get_query_plan
from tillwatch.operators import joins
from tillwatch.operators.ordering import (
    with_cumulative_aggregates,
    max_aggregate,
    min_aggregate,
    sort_into_ranges,
    total,
    with_row_number,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def entries():
    """Return skewed (owner, place, value) rows: about half share one owner and a quarter have a null owner."""
    choice = random.Random(3).choice
    return [
        (choice(["hot", "hot", None, f"o{i % 90}"]), i, choice([None, -5, 1, i]))
        for i in range(2000)
    ]


def group_by_owner(entries):
    sorted_entries = sorted(entries, key=lambda entry: (str(entry[0]), -entry[1]))
    return [
        list(group) for _, group in groupby(sorted_entries, key=lambda entry: entry[0])
    ]


def create_entries_df(spark, entries):
    return spark.createDataFrame(entries, "owner string, place int, value long")


def max_partition_fraction(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_cumulative_aggregates_span_range_partitions_of_hot_key(spark, entries):
    ranges = sort_into_ranges(
        create_entries_df(spark, entries), [desc("place")], within=["owner"]
    )
    result_df = with_cumulative_aggregates(
        ranges,
        running={"a": total("value")},
        prior={"b": min_aggregate("value")},
        whole={"c": max_aggregate("value")},
    )

    expected = {}
    for group in group_by_owner(entries):
        seen_values = []
        group_max = max(
            (value for *_, value in group if value is not None), default=None
        )
        for _, place, value in group:
            prior_min = min(seen_values, default=None)
            seen_values += [] if value is None else [value]
            expected[place] = (
                sum(seen_values) if seen_values else None,
                prior_min,
                group_max,
            )
    assert {row.place: (row.a, row.b, row.c) for row in result_df.collect()} == expected
    assert max_partition_fraction(result_df) < 0.25


def test_row_numbers_restart_in_each_group(spark, entries):
    numbered_df = with_row_number(
        create_entries_df(spark, entries), "no", [desc("place")], within=["owner"]
    )
    expected = {
        place: row_number
        for group in group_by_owner(entries)
        for row_number, (_, place, _) in enumerate(group, 1)
    }
    assert {row.place: row.no for row in numbered_df.collect()} == expected


def test_global_row_numbering_is_distributed_across_partitions(spark, entries):
    numbered_df = with_row_number(
        create_entries_df(spark, entries).repartition(5), "no", ["place"]
    )
    assert sorted((row.no, row.place) for row in numbered_df.collect()) == list(
        enumerate(range(2000), 1)
    )
    assert max_partition_fraction(numbered_df) < 0.25


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half of the rows have join key -1 and a tenth have a null key."""
    id_col = col("id")
    return spark.range(50_000).withColumn(
        "key", when(id_col % 2 == 0, -1).when(id_col % 10 != 1, id_col)
    )


@pytest.fixture
def lookup(spark):
    return spark.range(-1, 40_000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )


def test_hot_keys_returns_only_skewed_keys(facts):
    assert list(joins.hot_keys(facts, "key")) == [-1]
    assert joins.hot_keys(facts, "id") == {}
    assert joins.hot_keys(facts.limit(0), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_is_salted(facts, lookup, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joined_df = joins.lookup_join(facts, lookup, "key", spread_by=["id"], how=how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert Counter(joined_df.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_small_lookup_is_broadcast(facts, lookup):
    assert "BroadcastHashJoin" in get_query_plan(
        joins.lookup_join(facts, lookup, "key", spread_by=["id"])
    )


def test_size_estimate_accounts_for_long_strings(spark):
    assert (
        joins.estimate_size_bytes(
            spark.range(3).select(repeat(lit("é"), 1000).alias("text"))
        )
        >= 6000
    )
