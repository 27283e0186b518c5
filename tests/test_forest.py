"""Tests for isolation forest training, scoring and persistence."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.support import (
    ACCOUNT_DRAIN_PAYMENT,
    PAYMENT,
    assert_same_rows,
    collect_column,
    pairwise_auc,
    table,
)
from tillwatch.model import forest, trees
from tillwatch.model.bundle import load_model, save_model, score_forest
from tillwatch.model.forest import Forest, ForestSettings
from tillwatch.model.scaler import Scaler
from tillwatch.operators.sampling import filter_legitimate
from tillwatch.plans import models
from tillwatch.schemas import NODE_COLUMNS
from tillwatch.sources.tables import read_table

ROW_ID = ("row_id",)


def history(spark, payments):
    return table(
        spark,
        "txn_history",
        [{**payment, "row_id": row_id} for row_id, payment in enumerate(payments)],
    )


def create_nodes_pdf(nodes):
    return pd.DataFrame(nodes, columns=list(NODE_COLUMNS))


def compute_path_length(tree, row):
    """Compute a row's path length by traversing the tree from the root."""
    _, feature_idx, split_value, left_id, right_id, depth, n_rows = tree[0]
    while feature_idx != trees.LEAF:
        _, feature_idx, split_value, left_id, right_id, depth, n_rows = tree[
            left_id if row[feature_idx] <= split_value else right_id
        ]
    return depth + float(trees.average_path_length(n_rows))


def test_average_path_lengths():
    lengths = trees.average_path_length([1, 2, 3, 4, 256])
    assert list(lengths) == pytest.approx(
        [0, 1, 1.207392358, 1.851655907, 10.244770920]
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 3, 40]),
    st.sampled_from([2, 9, 600]),
    st.sampled_from([1, 3, 1000]),
)
def test_bitmask_path_lengths_match_tree_traversal(seed, n_trees, n_rows, n_values):
    rng = np.random.default_rng(seed)
    fitted_trees = [
        trees.grow_tree(rng.integers(n_values, size=(n_rows, 4)) * 1.0, rng)
        for _ in range(n_trees)
    ]
    nodes_pdf = create_nodes_pdf(
        [(tree_id, *node) for tree_id, tree in enumerate(fitted_trees) for node in tree]
    ).sample(frac=1, random_state=0)
    rows = rng.choice(
        [*nodes_pdf["cut"][:50], 0.0, 1.0, -math.inf, math.inf], size=(20, 4)
    )

    lengths = trees.total_path_length(
        trees.build_leaf_index(nodes_pdf, 4), list(rows.T)
    )
    assert list(lengths) == pytest.approx(
        [sum(compute_path_length(tree, row) for tree in fitted_trees) for row in rows]
    )


def test_splitting_stops_only_at_single_row_identical_rows_or_max_depth():
    rng = np.random.default_rng(0)
    sample = np.column_stack(
        [
            rng.integers(6, size=100),
            np.ones(100),
            rng.choice([1, np.nextafter(1, 2)], 100),
        ]
    )
    rows_by_node = {0: sample}
    for (
        node_id,
        feature_idx,
        split_value,
        left_id,
        right_id,
        depth,
        n_rows,
    ) in trees.grow_tree(sample, rng):
        rows = rows_by_node[node_id]
        assert len(rows) == n_rows > 0
        assert (feature_idx == trees.LEAF) == (depth == 7 or (rows == rows[0]).all())
        if feature_idx != trees.LEAF:
            rows_by_node[left_id], rows_by_node[right_id] = (
                rows[rows[:, feature_idx] <= split_value],
                rows[rows[:, feature_idx] > split_value],
            )


def test_anomaly_scores_for_fixed_tree(spark):
    nodes_pdf = create_nodes_pdf(
        [
            (0, 7, 0, 10.0, 3, 90, 0, 4),
            (0, 3, -1, 0.0, 3, 3, 1, 3),
            (0, 90, -1, 0.0, 90, 90, 1, 1),
        ]
    )
    stump = Forest(
        spark, Scaler(("amount",), (100.0,), (2.0,), 4), nodes_pdf, max_samples=4
    )
    payments_df = history(
        spark, [{"amount": amount} for amount in (120.0, 122.0, None, math.nan)]
    )
    scores = collect_column(
        payments_df.select(stump.anomaly_score().alias("score")), "score"
    )
    assert scores == pytest.approx([0.437660, 0.687744, 0.437660, 0.437660], abs=1e-6)


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_fitted_trees_are_well_formed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    samples_per_tree = min(
        256, filter_legitimate(read_table(spark, data_dir, "txn_history")).count()
    )
    nodes = {
        (node.tree_id, node.node_id): node
        for node in models.fit_forest(spark, data_dir).collect()
    }

    assert [node.n_rows for node in nodes.values() if node.node_depth == 0] == [
        samples_per_tree
    ] * 200
    assert max(node.node_depth for node in nodes.values()) == math.ceil(
        math.log2(samples_per_tree)
    )
    for node in nodes.values():
        left = nodes[node.tree_id, node.left_id]
        right = nodes[node.tree_id, node.right_id]
        if node.feature_no == trees.LEAF:
            assert (left, right, node.cut) == (node, node, 0)
        else:
            assert left.n_rows + right.n_rows == node.n_rows
            assert left.node_depth == right.node_depth == node.node_depth + 1


def test_fit_is_independent_of_partitioning_and_detects_fraud(spark, large):
    history_df = read_table(spark, large, "txn_history")
    fitted, refitted = (
        Forest.fit(filter_legitimate(df), ROW_ID)
        for df in (history_df, history_df.repartition(5))
    )
    assert fitted.scaler == refitted.scaler
    pd.testing.assert_frame_equal(fitted.nodes, refitted.nodes, check_exact=True)

    scored = history_df.select(
        fitted.anomaly_score().alias("score"), "is_fraud"
    ).toArrow()
    assert (
        pairwise_auc(
            collect_column(scored, "score"), collect_column(scored, "is_fraud")
        )
        > 0.8
    )


def test_injected_outlier_has_highest_score(spark):
    inliers = [
        {**PAYMENT, "amount": 990.0 + i % 20, "oldbalance_org": 5000.0 + i**2 % 97}
        for i in range(200)
    ]
    payments_df = history(spark, [*inliers, ACCOUNT_DRAIN_PAYMENT])
    fitted = Forest.fit(payments_df, ROW_ID, ForestSettings(n_trees=30))
    assert (
        payments_df.withColumn("score", fitted.anomaly_score())
        .orderBy(desc("score"))
        .first()
        .row_id
        == 200
    )


def test_identical_rows_yield_unit_scale_and_neutral_score(spark):
    payments_df = history(spark, [{**PAYMENT, "amount": 0.1}] * 30).repartition(4)
    fitted = Forest.fit(payments_df, ROW_ID, ForestSettings(n_trees=3))
    assert fitted.scaler.scales == (1.0,) * 15
    assert history(spark, [ACCOUNT_DRAIN_PAYMENT]).select(
        fitted.anomaly_score()
    ).first()[0] == pytest.approx(0.5)


def test_fit_requires_at_least_two_rows(spark):
    with pytest.raises(ValueError, match="at least two rows"):
        Forest.fit(history(spark, [PAYMENT]), ROW_ID)


def test_rejects_forest_too_large_to_broadcast(spark, small, monkeypatch):
    with pytest.raises(ValueError, match="could exceed"):
        ForestSettings(n_trees=5000)
    monkeypatch.setattr(forest, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="more than 100 nodes"):
        load_model(spark, small, "forest-v4")


def test_registry_round_trips_each_model_version(spark, model, odd, tmp_path):
    for variant in (
        replace(model, threshold=0.1),
        replace(model, version="007", threshold=0.9),
        model,
    ):
        save_model(variant, str(tmp_path))

    payments_df = read_table(spark, odd, "txn_history")
    loaded = load_model(spark, str(tmp_path), model.version)
    assert loaded.forest.scaler == model.forest.scaler
    assert_same_rows(
        score_forest(payments_df, loaded), score_forest(payments_df, model)
    )
    assert load_model(spark, str(tmp_path), "007").threshold == 0.9


def test_load_model_raises_on_unknown_version_or_missing_registry(
    spark, small, tmp_path
):
    with pytest.raises(ValueError, match="No model has the version 'forest-v0'"):
        load_model(spark, small, "forest-v0")
    with pytest.raises(FileNotFoundError, match="model_bundles"):
        load_model(spark, str(tmp_path), "forest-v4")
