"""Exact word counts for a corpus, and the mapping from words to language model symbols.

A text is tokenised into words, with A-Z lowercased, followed by one end token represented as the empty word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tillwatch.llm.arrays import to_binary_array, mix
from tillwatch.llm.key_index import MAX_STRING_KEY_BYTES, KeyIndex, string_keys
from tillwatch.llm.maxent import BRANCHES, SYMBOLS
from tillwatch.llm.tasks import CachedBroadcast, collect_most_frequent, stage
from tillwatch.llm.texts import Texts, iter_text_blocks, text_or_empty

# The most frequent words get dedicated symbols. The rest are hashed by spelling into the remaining symbols.
_DEDICATED_SYMBOLS = 3 * SYMBOLS // 4
# Number of word counts a task buffers before aggregating and emitting them.
_WORDS_PER_FLUSH = 1 << 20


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: token i is words[numbers[i]], and `offsets` marks the text boundaries."""

    words: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        """Split texts into tokens."""
        words, text_offsets = texts.lowered().words()
        token_offsets = np.insert(
            words.offsets, text_offsets[1:], words.offsets[text_offsets[1:]]
        )
        encoded = to_binary_array(words.data, token_offsets).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.intp),
            text_offsets + np.arange(len(text_offsets)),
        )


class CommonWords:
    """Worker-side lookup table of counts and symbols for frequent words.

    Dedicated symbols are assigned in alphabetical order, so each class covers a contiguous range of words.
    """

    def __init__(self, words: pa.Table) -> None:
        words = words.sort_by("word")
        self._index = KeyIndex.of(string_keys(Texts.from_arrow(words["word"])))
        self.counts = words["count"].to_numpy()
        self.symbols = words["symbol"].to_numpy().astype(np.uint16)
        top_indices = np.sort(
            np.argsort(-self.counts, kind="stable")[:_DEDICATED_SYMBOLS]
        )
        self.moved_masses = -np.bincount(
            self.symbols[top_indices], self.counts[top_indices] + 1, SYMBOLS
        )
        self.moved_masses[: len(top_indices)] = self.counts[top_indices] + 1
        self.symbols[top_indices] = np.arange(len(top_indices))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in the table."""
        word_texts = Texts.from_arrow(words)
        indices = self._index.find(string_keys(word_texts))
        hits = np.flatnonzero(indices >= 0)
        symbols = _assign_shared_symbols(word_texts)
        counts = np.zeros(len(words), np.int64)
        symbols[hits], counts[hits] = (
            self.symbols[indices[hits]],
            self.counts[indices[hits]],
        )
        return symbols, counts


@dataclass(frozen=True)
class Vocabulary:
    """A DataFrame of counts for every distinct token in a corpus, plus a broadcast of the frequent ones.

    `masses` holds the sum of count + 1 over each symbol's words. Shared symbols get an extra 1 to
    account for out-of-vocabulary words.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: CachedBroadcast[CommonWords]
    masses: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame, max_common_words: int) -> Self:
        """Count the tokens in all rows and broadcast up to `max_common_words` of the most frequent."""
        counts_df = stage(
            docs.select(text_or_empty().alias("text"))
            .mapInArrow(_count_words, "word binary, symbol short, count long")
            .groupBy("word", "symbol")
            .agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        symbol_totals = (
            counts_df.groupBy("symbol")
            .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
            .toArrow()
        )
        symbols, token_counts, word_counts = (
            column.to_numpy() for column in symbol_totals.columns
        )
        short_words_df = counts_df.filter(length("word") <= MAX_STRING_KEY_BYTES)
        common_words = CommonWords(
            collect_most_frequent(short_words_df, "count", max_common_words)
        )
        oov_mass = np.arange(SYMBOLS) >= _DEDICATED_SYMBOLS
        masses = (
            np.bincount(symbols, token_counts + word_counts, SYMBOLS)
            + common_words.moved_masses
            + oov_mass
        )
        broadcast = CachedBroadcast(docs.sparkSession, common_words)
        return cls(
            counts_df.select("word", "count"),
            int(token_counts.sum()),
            int(word_counts.sum()),
            broadcast,
            masses,
        )


def _assign_shared_symbols(words: Texts) -> np.ndarray:
    """Hash words to shared symbols: the first two bytes select the subclass, and the last byte the index in it."""
    prefixes = (
        words.at_every_byte("<u2")[words.offsets[:-1]]
        & np.array([0, 0xFF, 0xFFFF])[np.minimum(words.lengths, 2)]
    )
    last_bytes = np.where(
        words.lengths, words.at_every_byte("u1")[words.offsets[1:] - 1], 0
    )
    subclasses = mix(prefixes) % ((SYMBOLS - _DEDICATED_SYMBOLS) // BRANCHES)
    return (
        _DEDICATED_SYMBOLS + BRANCHES * subclasses + mix(last_bytes) % BRANCHES
    ).astype(np.uint16)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for _, texts in iter_text_blocks(batches):
        tokens = Tokens.of(texts)
        partial_counts.append(
            pa.table({"word": tokens.words, "count": np.bincount(tokens.numbers)})
        )
        if sum(map(len, partial_counts)) >= _WORDS_PER_FLUSH:
            yield from _merge_word_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from _merge_word_counts(partial_counts)


def _merge_word_counts(partial_counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    for batch in totals.to_batches(1 << 16):
        symbols = _assign_shared_symbols(Texts.from_arrow(batch["word"])).view(np.int16)
        yield pa.record_batch(
            {"word": batch["word"], "symbol": symbols, "count": batch["count_sum"]}
        )
