"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic documents."""

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_df,
    generate_text,
)
from tests.support import collect_column, get_query_plan, records, read_stored_rows
from tillwatch.llm import decontamination, queries
from tillwatch.llm.bm25 import Bm25Index
from tillwatch.llm.decontamination import decontaminate, find_leaks

BENCHMARK_ITEMS = [
    generate_text(f"item {i}", n_words) for i, n_words in enumerate([15, 40, 64, 400])
]


def benchmark(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    ("threshold", "block_entries"), [(0.21, 8), (0.47, 8), (0.47, 1), (0.79, 64)]
)
def test_search_finds_all_entries_above_threshold(threshold, block_entries):
    rng = np.random.default_rng(1)
    entry_ids = np.repeat(np.arange(150), rng.integers(1, 30, 150))
    query_ids = np.repeat(np.arange(400), 60)
    terms = np.unique(rng.zipf(1.3, len(entry_ids)) % 300, return_inverse=True)[1]
    query_terms = rng.choice(terms, len(query_ids))

    term_freqs = np.zeros((150, terms.max() + 1))
    has_term = np.zeros((400, terms.max() + 1))
    np.add.at(term_freqs, (entry_ids, terms), 1)
    has_term[query_ids, query_terms] = 1
    doc_freqs = (term_freqs > 0).sum(axis=0)
    lengths = term_freqs.sum(axis=1, keepdims=True)
    weights = np.log(1 + (150 - doc_freqs + 0.5) / (doc_freqs + 0.5)) * term_freqs * 2.2
    weights /= term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    scores = has_term @ (weights / weights.sum(axis=1, keepdims=True)).T

    hits = list(
        Bm25Index(entry_ids, terms, block_entries=block_entries).search(
            query_ids, query_terms, threshold
        )
    )
    hit_pairs = {(query, entry) for query, entry, _ in hits}
    assert len(hit_pairs) == len(hits) > 100 and hit_pairs >= set(
        zip(*np.nonzero(scores >= threshold))
    )
    assert all(
        score >= threshold and abs(score - scores[query, entry]) < 1e-4
        for query, entry, score in hits
    )


def test_detects_verbatim_copy_at_any_offset(spark):
    injected_leaks = {
        4 * offset + item_id: (offset, item_id)
        for offset in [*range(0, 200, 7), 30_000]
        for item_id in range(4)
    }
    leaked_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)} {BENCHMARK_ITEMS[item_id]} {generate_text(-doc_id - 1, doc_id % 150)}",
        )
        for doc_id, (offset, item_id) in injected_leaks.items()
    ]
    clean_rows = [
        (-i - 1, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(f"clean {i}", 500) for i in range(50))]
        )
    ]
    leaks = find_leaks(
        create_corpus_df(spark, leaked_rows + clean_rows),
        benchmark(spark, enumerate(BENCHMARK_ITEMS)),
    )
    actual = sorted(leaks.select("doc_id", "item_id", "overlap").collect())
    assert actual == [
        (doc_id, item_id, 1.0)
        for doc_id, (_, item_id) in sorted(injected_leaks.items())
    ]


def test_detects_modified_copies_but_ignores_incidental_overlap(spark):
    words = BENCHMARK_ITEMS[1].split()
    # Deliberately corrupted copies of a synthetic benchmark item.
    texts = {
        "recased": "\n".join(words).upper(),
        "quoted": "“" + "”, “".join(words) + "”",
        "edited": " ".join(
            "changed" if i % 10 == 9 else word for i, word in enumerate(words)
        ),
        "cut short": " ".join(words[:25]),
        "reversed": " ".join(reversed(words)),
        "one phrase": " ".join(words[:8]),
    }
    leaks = find_leaks(
        create_corpus_df(spark, enumerate(texts.values())),
        benchmark(spark, enumerate(BENCHMARK_ITEMS)),
    )
    assert {list(texts)[doc_id] for doc_id in collect_column(leaks, "doc_id")} == {
        "recased",
        "quoted",
        "edited",
        "cut short",
    }


def test_question_and_answer_are_verified_separately(spark):
    question = generate_text("question", 30)
    answer = generate_text("answer", 10)
    items = create_df(
        spark, "item_id long, text string, answer string", [(7, question, answer)]
    )
    leaks = find_leaks(
        create_corpus_df(
            spark, enumerate([f"{question} Answer: {answer}", question, answer])
        ),
        items,
    )
    assert sorted(
        leaks.select("doc_id", "question_overlap", "answer_overlap").collect()
    ) == [(0, 1, 1), (1, 1, 0)]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    items = benchmark(
        spark,
        [
            (1, None),
            (2, "?!"),
            (None, BENCHMARK_ITEMS[0]),
            (3, BENCHMARK_ITEMS[1]),
            (3, BENCHMARK_ITEMS[1]),
            (4, "Zy zy xyzzy"),
        ],
    )
    docs = create_corpus_df(
        spark,
        [
            (None, BENCHMARK_ITEMS[0]),
            (1, BENCHMARK_ITEMS[1]),
            (1, "clean"),
            (1, "clean"),
            (2, "a zy zy XYZZY"),
            (3, None),
        ],
    )
    actual = find_leaks(docs, items).select("doc_id", "item_id").collect()
    assert sorted(actual, key=str) == [(1, 3), (2, 4), (None, None)]
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns and sorted(
        collect_column(clean_df, "doc_id")
    ) == [1, 1, 3]


def test_empty_tables(spark):
    assert find_leaks(
        create_corpus_df(spark, []), benchmark(spark, enumerate(BENCHMARK_ITEMS))
    ).isEmpty()
    assert decontaminate(
        create_corpus_df(spark, enumerate(BENCHMARK_ITEMS)), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_large_benchmark_is_split_across_indexes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_BYTES_PER_INDEX", 1200)
    docs = create_corpus_df(spark, enumerate([*BENCHMARK_ITEMS, "clean"]))
    items = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    assert sorted(find_leaks(docs, items).select("doc_id", "item_id").collect()) == [
        (i, i) for i in range(4)
    ]
    assert collect_column(decontaminate(docs, items), "text") == ["clean"]


def test_query_finds_all_verbatim_leaks_in_single_pass(spark, small):
    items = read_stored_rows(small, "benchmark")
    docs = read_stored_rows(small, "documents")
    verbatim_pairs = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    leaks = queries.benchmark_leaks(spark, small)
    assert (
        verbatim_pairs
        and {(row["doc_id"], row["item_id"]) for row in records(leaks)}
        == verbatim_pairs
    )
    assert (
        "Exchange" not in get_query_plan(leaks)
        and get_query_plan(leaks).count(") ArrowEvalPython") == 1
    )
