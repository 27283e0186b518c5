"""Test the array helpers against pure Python references, and the handling of null and duplicate ids."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, create_corpus_df, words_of
from tillwatch.llm.corpus import deduplicate_by_id
from tillwatch.llm.key_index import MAX_STRING_KEY_BYTES, KeyIndex, string_keys
from tillwatch.llm.texts import Texts, word_count


def create_texts(values):
    return Texts.from_arrow(pa.array(values, pa.binary()))


@settings(deadline=None)
@given(st.lists(st.text("aZé \n\x0b\x1c ", max_size=12), max_size=6))
def test_words_do_not_cross_text_boundaries(texts):
    words, offsets = create_texts(texts).lowered().words()
    word_list = words.to_arrow().to_pylist()
    assert [word_list[start:end] for start, end in zip(offsets, offsets[1:])] == list(
        map(words_of, texts)
    )


@settings(deadline=None)
@given(st.lists(st.text("a\0", max_size=40), max_size=30))
def test_hashes_match_exactly_when_bytes_match(values):
    texts = create_texts(values)
    hashes = texts.hashes(texts.offsets[:-1], texts.lengths).tolist()
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@settings(deadline=None)
@given(st.lists(st.text("a\0", max_size=34), max_size=60, unique=True))
def test_key_index_finds_exactly_the_indexed_strings(values):
    indexed_values = [
        value for value in values[::2] if len(value) <= MAX_STRING_KEY_BYTES
    ]
    positions = KeyIndex.of(string_keys(create_texts(indexed_values))).find(
        string_keys(create_texts(values))
    )
    np.testing.assert_array_equal(
        positions,
        [
            indexed_values.index(value) if value in indexed_values else -1
            for value in values
        ],
    )


def test_word_count_handles_edge_case_texts(spark):
    word_counts = index_by_id(
        create_corpus_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
            "doc_id", word_count().alias("n")
        )
    )
    assert [word_counts[doc_id]["n"] for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        len(words_of(text)) for text in EDGE_CASE_TEXTS
    ]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = create_corpus_df(
        spark,
        [
            (None, "x"),
            (1, "a", "z"),
            (1, "b", "x"),
            (1, "b", "y"),
            (2, None),
            (2, None),
            (3, "c"),
        ],
    )
    deduped_df = deduplicate_by_id(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:3] for row in deduped_df.collect()) == [
        (1, "b", "y"),
        (2, None, None),
        (3, "c", None),
    ]
