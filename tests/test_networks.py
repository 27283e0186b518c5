"""Tests for fraud rings, fund tracing and account drains on worst-case inputs: long chains, hubs and ties."""

import random

import pytest

from tests.support import ACCOUNT_DRAIN_PAYMENT, at, get_query_plan, table
from tillwatch.operators import joins, networks

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def transfers(spark, edges):
    rows = [
        {"type": "TRANSFER", "name_orig": src, "name_dest": dst, "event_time": at(time)}
        for src, dst, time in edges
    ]
    return table(spark, "txn_writes", rows)


def test_connected_components_on_long_chain_hub_and_pairs(spark):
    chain = [f"c{i}" for i in random.Random(1).sample(range(3000), 3000)]
    spokes = [f"s{i}" for i in range(2000)]
    pairs = [(f"a{i}", f"b{i}") for i in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        *pairs,
        *((b, a) for a, b in pairs),
    ]

    nodes_by_component = {}
    edges_df = spark.createDataFrame(edges, "a string, b string")
    for node, component in networks.connected_components(
        edges_df, links_per_task=200
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, ["hub", *spokes], *pairs])
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_trace_funds_tracks_earliest_arrival_and_min_hops_independently(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    edges = [
        ("a", "c", 9),
        ("a", "b", 2),
        ("b", "c", 3),
        ("c", "d", 5),
        ("d", "a", 6),
        ("a", "same time", 1),
    ]
    reached_df = networks.trace_funds(
        transfers(spark, [("victim", "a", 1)]), transfers(spark, edges)
    )
    actual = {
        row.account: (row.first_reached_at.second, row.min_hops)
        for row in reached_df.collect()
    }
    assert actual == {"a": (1, 1), "b": (2, 2), "c": (3, 2), "d": (5, 4)}


def test_trace_funds_avoids_shuffling_transfers_and_writes_incrementally(
    spark, monkeypatch, tmp_path
):
    chain = [(f"c{i}", f"c{i + 1}", i + 1) for i in range(12)]
    spokes = [("c5", f"s{i}", i % 10) for i in range(6000)]
    plans = []
    original_checkpoint = networks.checkpoint
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(networks, "scratch_folder", lambda spark, label: str(tmp_path))
    monkeypatch.setattr(
        networks,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )

    reached_df = networks.trace_funds(
        transfers(spark, [("victim", "c0", 0)]), transfers(spark, chain + spokes)
    )
    expected = {f"c{i}": i + 1 for i in range(13)} | {
        spoke: 7 for _, spoke, time in spokes if time > 5
    }
    assert {row.account: row.min_hops for row in reached_df.collect()} == expected
    assert spark.read.parquet(str(tmp_path)).count() == len(expected)
    # Expect two shuffles: one for the frontier and one for the arrivals.
    assert plans[-1].count(") Exchange") == 2
    assert "Bucketed: true" in plans[-1] and "GreaterThan(event_time" in plans[-1]


def test_cash_out_must_follow_drain_within_one_hour(spark):
    drains = [
        {**ACCOUNT_DRAIN_PAYMENT, "event_time": at(time)}
        for time in (-0.000001, 0, 3600, 7200)
    ]
    cash_outs = [
        {"type": "CASH_OUT", "name_orig": "C9", "event_time": at(time)}
        for time in (3600, 3600, 3601)
    ]
    writes_df = table(
        spark,
        "txn_writes",
        [{**row, "write_id": i} for i, row in enumerate(drains + cash_outs)],
    )
    pairs_df = networks.find_drain_pairs(writes_df).select(
        "transfer_write_id", "cash_out_write_id", "delay_s", "any_flagged"
    )
    assert sorted(pairs_df.collect()) == [(1, 4, 3600, False), (2, 6, 1, False)]
