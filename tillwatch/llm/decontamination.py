"""Benchmark decontamination: detect documents that leak benchmark items.

The items are indexed for BM25 and the index is broadcast, so the documents are never shuffled. Every passage
of every document is used as a query. Each retrieved item is then verified by measuring the n-gram overlap of
its question and answer with the passages.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.
"""

import string
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.arrays import lengths_to_segment_ids, ragged_range
from tillwatch.llm.bm25 import Bm25Index
from tillwatch.llm.key_index import KeyIndex
from tillwatch.llm.tasks import CachedBroadcast, stage
from tillwatch.llm.texts import Texts, build_byte_lookup, map_text_blocks, sanitize_utf8
from tillwatch.operators.joins import estimate_size_bytes

# Larger benchmarks are sharded, with one pass per shard. An index is about ten times the size of its text.
_BYTES_PER_INDEX = 16 << 20
# Items are split into index entries of at most this many words. Passages overlap by half of that, so at least
# three quarters of a copied entry fall within a single passage.
_ENTRY_WORDS = 64
_PASSAGE_WORDS, _PASSAGE_STEP = 128, 96

_WORD_BYTES = build_byte_lookup(
    [*string.ascii_letters.encode(), *string.digits.encode(), *range(128, 256)]
)
# UTF-8 prefixes and byte widths of the punctuation and spaces in U+0080-00BF, U+2000-203F and U+3000-303F.
_WIDE_PUNCTUATION = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}

_MEASURES = ("bm25_score", "overlap", "question_overlap", "answer_overlap")
_LEAKS = pa.list_(
    pa.struct([("item_id", pa.int64()), *((name, pa.float64()) for name in _MEASURES)])
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A passage retrieves an item if it reaches at least `min_score` times the BM25 score of a full copy. A word
    of the item is matched if it is part of an n-gram of `phrase_words` words that also occurs in such a passage;
    shorter items must match in full. The item is leaked if the matched fraction reaches `min_overlap` for the
    question and answer combined, or `min_question_overlap` for the question alone.
    """

    min_score: float = 0.4
    phrase_words: int = 5
    min_overlap: float = 0.5
    min_question_overlap: float = 0.75


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and benchmark item that it leaks.

    The columns are doc_id, item_id, the best passage's bm25_score, and the matched fractions of the item's words:
    overlap, question_overlap and answer_overlap. Null and empty texts never match. Each row of `docs` is
    evaluated independently, even if its id is null or duplicated. If either input is empty, so is the result.

    `items` has item_id, text (the question) and an optional answer column. If an item has no answer, the last
    third of its text is used instead, as in a completion task. Items are deduplicated, items without words
    never match, and a null item_id is reported as null.
    """
    leaks = reduce(
        DataFrame.union,
        (
            docs.select("doc_id", leaks_col.alias("leaks"))
            for leaks_col in _build_leak_search_columns(items, rule)
        ),
    )
    # A non-outer `inline` would make Spark search each text twice, once just to filter out empty arrays.
    return leaks.select("doc_id", inline_outer("leaks")).filter(isnotnull("overlap"))


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`, preserving all columns."""
    *earlier_cols, last_col = _build_leak_search_columns(items, rule)
    for leaks_col in earlier_cols:
        docs = stage(docs.filter(size(leaks_col) == 0), "decontaminated")
    return docs.filter(size(last_col) == 0)


def _build_leak_search_columns(items: DataFrame, rule: LeakRule) -> list[Column]:
    """Build one column per benchmark shard, listing the shard's items leaked by each row's text."""
    items = items.select(
        col("item_id").cast("long"),
        sanitize_utf8().alias("question"),
        sanitize_utf8("answer" if "answer" in items.columns else lit("")).alias(
            "answer"
        ),
    ).distinct()
    n_shards = 1 + estimate_size_bytes(items) // _BYTES_PER_INDEX

    def build_search_column(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64(*items.columns), lit(n_shards)) == shard
        )
        matcher = CachedBroadcast(
            items.sparkSession, _LeakMatcher(shard_items.toArrow(), rule)
        )
        return map_text_blocks(
            lambda texts: matcher.get().leaks(texts),
            sanitize_utf8(),
            from_arrow_type(_LEAKS).simpleString(),
        )

    return [build_search_column(shard) for shard in range(n_shards)]


def _hash_words(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the word hashes with per-text offsets."""
    texts = Texts.from_arrow(pc.utf8_lower(strings))
    word_mask = texts.mask(_WORD_BYTES).copy()
    for prefix, width in _WIDE_PUNCTUATION.items():
        starts = np.flatnonzero(texts.data == prefix[0])
        starts = starts[texts.data[starts + len(prefix) - 1] == prefix[-1]]
        word_mask[starts[:, None] + np.arange(width)] = False
    words = texts.runs(word_mask)
    return texts.hashes(words.starts, words.lengths), words.offsets


class _LeakMatcher:
    """Matches texts on a worker against the BM25 index and the tokenized benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        hashes, self._offsets = _hash_words(
            pc.binary_join_element_wise(items["question"], items["answer"], " ")
        )
        lengths = np.diff(self._offsets)
        question_lengths = np.diff(_hash_words(items["question"])[1])
        self._question_words = np.where(
            question_lengths < lengths, question_lengths, lengths - lengths // 3
        )

        vocabulary, self._terms = np.unique(hashes, return_inverse=True)
        self._vocabulary = KeyIndex.of(vocabulary[:, None])
        entry_counts = -(-lengths // _ENTRY_WORDS)
        word_to_item = lengths_to_segment_ids(lengths)
        self._entry_items = lengths_to_segment_ids(entry_counts)
        entries = (entry_counts.cumsum() - entry_counts)[word_to_item] + ragged_range(
            0, lengths
        ) * entry_counts[word_to_item] // lengths[word_to_item]
        self._index = Bm25Index(entries, self._terms) if len(entries) else None

    def leaks(self, texts: Texts) -> pa.Array:
        hashes, offsets = _hash_words(texts.to_arrow().view(pa.string()))
        terms = self._vocabulary.find(hashes[:, None])
        passage_counts = 1 + np.maximum(
            -((_PASSAGE_WORDS - np.diff(offsets)) // _PASSAGE_STEP), 0
        )
        passage_to_text = lengths_to_segment_ids(passage_counts)
        begins = offsets[passage_to_text] + _PASSAGE_STEP * ragged_range(
            0, passage_counts
        )
        ends = np.minimum(begins + _PASSAGE_WORDS, offsets[passage_to_text + 1])

        candidates = defaultdict(list)
        if self._index:
            indexed_positions = np.flatnonzero(terms >= 0)
            query_begins, query_ends = np.searchsorted(
                indexed_positions, [begins, ends]
            )
            query_terms = terms[indexed_positions][
                ragged_range(query_begins, query_ends - query_begins)
            ]
            hits = self._index.search(
                lengths_to_segment_ids(query_ends - query_begins),
                query_terms,
                self._rule.min_score,
            )
            for passage, entry, score in hits:
                # Widen the window, since the copied text may extend beyond the passage that retrieved it.
                text_idx = passage_to_text[passage]
                begin = max(begins[passage] - _ENTRY_WORDS, offsets[text_idx])
                end = min(ends[passage] + _ENTRY_WORDS, offsets[text_idx + 1])
                candidates[text_idx, self._entry_items[entry]].append(
                    (score, terms[begin:end])
                )

        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in sorted(candidates.items()):
            scores, passages = zip(*hits)
            overlap, question_overlap, answer_overlap = self._overlaps(
                item_idx, passages
            )
            if (
                overlap >= self._rule.min_overlap
                or question_overlap >= self._rule.min_question_overlap
            ):
                leaks[text_idx].append(
                    (
                        self._item_ids[item_idx],
                        max(scores),
                        overlap,
                        question_overlap,
                        answer_overlap,
                    )
                )
        return pa.array(leaks, _LEAKS)

    def _overlaps(self, item_idx: int, passages: tuple[np.ndarray, ...]) -> list[float]:
        """Return the fraction of matched words in the whole item, its question and its answer."""
        words = self._terms[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        ngram_size = min(self._rule.phrase_words, len(words))
        matched = [False] * len(words)
        passage_ngrams = {
            ngram
            for passage in passages
            for ngram in _ngrams(passage.tolist(), ngram_size)
        }
        for start, ngram in enumerate(_ngrams(words.tolist(), ngram_size)):
            if ngram in passage_ngrams:
                matched[start : start + ngram_size] = [True] * ngram_size
        question_length = self._question_words[item_idx]
        return [
            sum(part) / max(len(part), 1)
            for part in (matched, matched[:question_length], matched[question_length:])
        ]


def _ngrams(words: list[int], ngram_size: int) -> zip:
    return zip(*(words[offset:] for offset in range(ngram_size)))
