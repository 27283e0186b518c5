"""Test suffix sorting against `sorted`, and substring deduplication against a brute-force scan of all windows."""

import hashlib
import random
from bisect import bisect_left
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    generate_text,
)
from tests.support import read_stored_rows
from tillwatch.llm import queries
from tillwatch.llm.substring_dedup import remove_repeated_passages
from tillwatch.llm.suffix_sort import suffix_ranks
from tillwatch.llm.texts import Texts
from tillwatch.llm.windows import Runs, split_runs_by_anchor


def brute_force_substring_dedup(rows, length):
    """Return the retained bytes and the number of removed spans for each document."""
    seen_windows, expected = set(), {}
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        windows, keep_mask = [
            content[offset : offset + length]
            for offset in range(len(content) - length + 1)
        ], [True] * len(content)
        for offset, window in enumerate(windows):
            if window in seen_windows:
                keep_mask[offset : offset + length] = [False] * length
        seen_windows.update(windows)
        expected[doc_id] = bytes(compress(content, keep_mask)), sum(
            not is_kept for is_kept, _ in groupby(keep_mask)
        )
    return expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 17, b"a", b"b", b"\0", b"\xff"]), max_size=60),
    st.integers(16, 50),
)
def test_suffix_ranks_match_sorted_order(parts, depth):
    content = b"".join(parts) + b"a" * depth
    starts = np.arange(len(content) - depth + 1)
    keys = [(start % 2, content[start : start + depth]) for start in starts]
    ranks = suffix_ranks(
        Texts.from_arrow(pa.array([content])), starts, starts % 2, depth
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_runs_cover_each_window_once_and_equal_windows_share_anchor():
    values = [
        generate_text(1, 15_000).encode(),
        b"ab" * 700,
        b"short",
        generate_text(1, 15_000).encode()[777:],
    ]
    texts = Texts.from_arrow(pa.array(values))
    anchor_by_window = {}
    seen_positions = []
    runs, anchors = split_runs_by_anchor(texts, Runs.all_windows(texts, 50), 50)
    for text_index, start, count, anchor in zip(*runs, anchors):
        for offset in range(start, start + count):
            seen_positions.append((text_index, offset))
            assert (
                anchor_by_window.setdefault(
                    values[text_index][offset : offset + 50], anchor
                )
                == anchor
            )
    assert seen_positions == [
        (i, offset)
        for i, value in enumerate(values)
        for offset in range(len(value) - 49)
    ]


@pytest.mark.parametrize(("length", "frequent_from"), [(50, 1024), (50, 3), (16, 20)])
def test_removes_exactly_the_spans_seen_in_earlier_documents(
    spark, length, frequent_from
):
    rng = random.Random(length)
    passage = generate_text("shared", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(i, 20)} {passage[i % 7 :]} {generate_text(-i, 9)}"
            for i in range(100, 160)
        ),
        *("".join(rng.choices("aé", [12, 1], k=300)) for _ in range(40)),
        *(
            f"<{size}{generate_text('edge', 30)[:size]}{size}>"
            for size in (60, length - 1, length, length + 1)
        ),
        generate_text("twice", 30) * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = index_by_id(
        remove_repeated_passages(create_corpus_df(spark, rows), length, frequent_from)
    )
    assert {
        doc_id: (row["kept"], len(row["removed"])) for doc_id, row in actual.items()
    } == brute_force_substring_dedup(rows, length)


def test_ignores_matches_spanning_documents_or_within_same_document(spark):
    text = "".join(f"{i:04d}" for i in range(15))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text + text),
        (3, text + text),
        (None, text),
        (4, f"é{text}è"),
    ]
    actual = index_by_id(
        remove_repeated_passages(
            create_corpus_df(spark, [*rows, (5, ""), (6, f"{text}ê")], partitions=1)
        )
    )
    assert [actual[doc_id]["text"] for doc_id in sorted(actual)] == [
        text[:30],
        text[30:],
        text + text,
        "éè",
        "",
        "�",
    ]
    assert actual[4]["removed"] == [{"start": 2, "end": 62}]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(small, "documents")
    ]
    actual = index_by_id(queries.repeated_passages(spark, small))
    assert len(actual) == len(rows)
    for doc_id, (retained_bytes, n_spans) in brute_force_substring_dedup(
        rows, 50
    ).items():
        assert (actual[doc_id]["kept_sha256"], actual[doc_id]["n_spans"]) == (
            hashlib.sha256(retained_bytes).hexdigest(),
            n_spans,
        )
        assert actual[doc_id]["n_bytes"] - actual[doc_id]["n_removed"] == len(
            retained_bytes
        )
