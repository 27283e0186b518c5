"""Test source mixing: target allocation, min-cost max-flow against brute force, and sampling accuracy."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    create_df,
    words_of,
)
from tests.support import collect_column, records, read_stored_rows
from tillwatch.llm import queries
from tillwatch.llm.mixing import MixSettings, mix_sources, plan_mix, round_robin_weights
from tillwatch.llm.quotas import (
    COST_STEPS_PER_EPOCH,
    allocate_capped_targets,
    min_cost_max_flow,
)

PATTERNS = [("a",), ("a", "b"), ("b", "c")]


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 60, None: 100, "empty": 0, "unwanted": 50}
    weights = {"a": 5, "b": 2, None: 1, "empty": 5}
    assert allocate_capped_targets(sizes, weights, 230, 2) == {
        "a": 20,
        "b": 120,
        None: 90,
        "empty": 0,
        "unwanted": 0,
    }
    assert sum(allocate_capped_targets(sizes, weights, 10_000, 2).values()) == 340


def test_assigns_weights_in_code_point_order_with_nulls_last():
    weights = round_robin_weights(5, 2, 1)([None, "é", "src2", "src10", "Z", ""])
    assert weights == {"": 5, "Z": 2, "src10": 1, "src2": 5, "é": 2, None: 1}


@settings(deadline=None, max_examples=60)
@given(st.tuples(*[st.integers(1, 3)] * 3), st.tuples(*[st.integers(0, 4)] * 3))
def test_min_cost_max_flow_matches_brute_force(sizes, targets):
    capacities = dict(zip(PATTERNS, sizes))
    quotas = dict(zip("abc", targets))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def score_flow(amounts):
        pattern_totals = Counter()
        source_totals = Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            pattern_totals[pattern] += amount
            source_totals[source] += amount
        feasible = source_totals <= Counter(quotas) and all(
            pattern_totals[pattern] <= 2 * capacities[pattern]
            for pattern in pattern_totals
        )
        unit_costs = [
            -(-unit * COST_STEPS_PER_EPOCH // capacities[p])
            for p in pattern_totals
            for unit in range(1, pattern_totals[p] + 1)
        ]
        return feasible, len(unit_costs), -sum(unit_costs)

    flows = min_cost_max_flow(capacities, quotas, 2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([flows.get(source, {}).get(pattern, 0) for pattern, source in arcs])
        == best_score
    )


def test_assigns_multi_source_documents_to_avoid_upsampling(spark):
    rows = [
        (doc_id, "w " * 10, [["web"], ["web", "code", "web"]][doc_id % 2])
        for doc_id in range(200)
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, tags array<string>",
        [*rows, (200, "w", None), (201, "w", [])],
    )
    plan = plan_mix(docs, MixSettings({"web": 1, "code": 1}, share=2000 / 2002), "tags")
    assert sorted(
        plan.filter("copies > 0").select("doc_id", "source", "copies").collect()
    ) == [(doc_id, ["web", "code"][doc_id % 2], 1) for doc_id in range(200)]
    assert plan.count() == 302


def test_sampling_depends_on_seed_but_not_partitioning(spark, like_a_cluster):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randrange(50), rng.choice(["hot", "hot", "b", None]))
        for doc_id in range(2000)
    ]

    def build_plan(seed, partitions):
        return index_by_id(
            plan_mix(
                create_corpus_df(spark, rows, partitions),
                MixSettings(round_robin_weights(3, 2, 1), 0.9, seed=seed),
            )
        )

    baseline = build_plan(1, 2)
    assert baseline == build_plan(1, 7) != build_plan(2, 2)
    for source in ("hot", "b", None):
        source_rows = [row for row in baseline.values() if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= 25
        )
        assert len({row["copies"] for row in source_rows if row["size"]}) == 2


def test_mix_upsamples_whole_rows_and_handles_edge_cases(spark):
    docs = create_corpus_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "x")]
    )
    mixed_df = mix_sources(docs, MixSettings({None: 1}, share=2))
    assert mixed_df.columns == docs.columns
    assert sorted(collect_column(mixed_df, "doc_id")) == sorted(
        2 * [doc_id for doc_id, text in enumerate(EDGE_CASE_TEXTS) if words_of(text)]
    )
    assert mix_sources(create_corpus_df(spark, []), MixSettings({})).isEmpty()
    with pytest.raises(ValueError, match="max_patterns"):
        plan_mix(
            create_corpus_df(spark, [(1, "x", "a"), (2, "x", "b")]),
            MixSettings({}),
            max_patterns=1,
        )


def test_query_meets_each_target_within_half_a_document(spark, medium):
    docs = {row["doc_id"]: row for row in read_stored_rows(medium, "documents")}
    rows = records(queries.source_mix(spark, medium))
    total_target = 0
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(words_of(doc["text"])) for doc_id, doc in docs.items()
    }
    for source in {doc["source"] for doc in docs.values()}:
        source_rows = [row for row in rows if docs[row["doc_id"]]["source"] == source]
        sizes, target = [row["size"] for row in source_rows], source_rows[0]["target"]
        assert all(
            row["source_size"] == sum(sizes) and row["taken"] <= 2 * row["size"]
            for row in source_rows
        )
        assert (
            target <= 2 * sum(sizes)
            and abs(sum(row["taken"] for row in source_rows) - target)
            <= max(sizes) / 2 + 1
        )
        total_target += target
    assert total_target == pytest.approx(1.5 * sum(row["size"] for row in rows))
