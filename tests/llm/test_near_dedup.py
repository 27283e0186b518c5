"""Test SetSketch properties, and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, generate_text, words_of
from tests.support import collect_column
from tillwatch.llm import near_dedup, setsketch
from tillwatch.llm.arrays import mix, lengths_to_offsets
from tillwatch.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tillwatch.llm.shingles import RaggedSets
from tillwatch.llm.similarity import SimilaritySettings


def sketch_ranges(*ranges, registers=1024):
    elements = mix(np.concatenate([np.array(numbers, np.int64) for numbers in ranges]))
    return setsketch.sketch(
        RaggedSets(elements, lengths_to_offsets(list(map(len, ranges)))), registers
    )


def brute_force_duplicate_groups(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def edited(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketch_ranges(
        range(3000), range(2000, 9000), range(9000), range(0)
    )
    np.testing.assert_array_equal(
        setsketch.merge(setsketch.merge(left, empty), right), union
    )
    assert setsketch.estimate_cardinality(union) == pytest.approx(9000, rel=0.1)


def test_jaccard_estimates_and_band_collisions_match_independent_registers():
    similarity = SimilaritySettings()
    pairs = [
        (range(start, start + 85), range(start + 5, start + 100))
        for start in range(0, 400_000, 100)
    ]
    left, right = (
        sketch_ranges(*side, registers=similarity.registers) for side in zip(*pairs)
    )
    estimates = setsketch.estimate_jaccard(left, right, 85, 95)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert (
        estimates.std()
        < (left == right).mean(axis=1).std()
        < 1.05 * (0.8 * 0.2 / similarity.registers) ** 0.5
    )
    shared_bands = (
        (left == right)
        .reshape(len(pairs), similarity.bands, -1)
        .all(axis=2)
        .sum(axis=1)
    )
    assert (
        shared_bands.mean() == pytest.approx(similarity.bands * 0.8**7, rel=0.03)
        and shared_bands.min() > 0
    )


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force_for_chains_duplicates_and_edge_cases(spark, width):
    words = [f"w{i}" for i in range(600)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    nested_sets = ((450, 10), (450, 8), (500, 49), (500, 39))
    threshold_texts = [
        " ".join(words[start : start + size + width - 1]) for start, size in nested_sets
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *threshold_texts,
        "a b",
        "A  b",
        "b a",
        edited(EDGE_CASE_TEXTS[-1], 300, 0),
    ]
    rows = list(zip(random.Random(width).sample(range(-999, 999), len(texts)), texts))
    groups_df = near_duplicate_groups(
        create_corpus_df(spark, rows), SimilaritySettings(shingle_words=width)
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(rows, width)


def test_small_tiles_match_brute_force_for_large_group_and_shared_template(
    spark, monkeypatch
):
    variants = [edited(generate_text("family", 120), i % 14, i) for i in range(450)]
    templated = [
        f"{generate_text('template', 100)} {generate_text(i, 35)}" for i in range(250)
    ]
    rows = list(enumerate([*variants, *templated, edited(templated[0], 1, 0)]))
    tiling_calls = []
    original_random_tiles = near_dedup._random_tiles
    monkeypatch.setattr(
        near_dedup,
        "_random_tiles",
        lambda *args: tiling_calls.append(1) or original_random_tiles(*args),
    )
    groups_df = near_duplicate_groups(
        create_corpus_df(spark, rows),
        SimilaritySettings(shingle_words=2),
        block_bytes=60_000,
    )
    assert (
        sorted(groups_df.collect()) == brute_force_duplicate_groups(rows, 2)
        and tiling_calls
    )


def test_dedup_preserves_columns_and_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    docs = create_corpus_df(
        spark,
        [
            (5, text),
            (3, edited(text, 1, 0)),
            (None, text),
            (7, None),
            (8, ""),
            (9, "x"),
            (9, "x"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        collect_column(deduped_df, "doc_id")
    ) == [3, 7, 8, 9]
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()
