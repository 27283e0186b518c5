"""Shuffle-free token counting and encoding, using pre-token lookups to avoid repeating BPE merges.

The first tier is a broadcast table of the most frequent pre-tokens in a sample. The second is a cache
in each Python worker. Only pre-tokens that miss both reach the BPE model, and none is ever shuffled.
Lookups compare full strings, so the output matches the tokenizer exactly, regardless of the sample.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from tillwatch.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    ragged_range,
    reduce_segments,
)
from tillwatch.llm.key_index import (
    MAX_STRING_KEY_BYTES,
    STRING_KEY_WORDS,
    KeyIndex,
    string_keys,
)
from tillwatch.llm.pretokens import ByteLevelBpe
from tillwatch.llm.tasks import CachedBroadcast
from tillwatch.llm.texts import (
    Texts,
    map_text_blocks,
    iter_text_blocks,
    text_or_empty,
    sanitize_utf8,
)


class _PretokenTable:
    """Lookup table of token counts, and optionally token ids, for up to `capacity` short pre-tokens."""

    def __init__(self, capacity: int, id_type: np.dtype) -> None:
        self.index = KeyIndex(capacity, STRING_KEY_WORDS)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._ids = np.empty(0, id_type)

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray | None) -> None:
        size = self.index.size
        start = self._offsets[self.index.size]
        self.index.add(keys)
        self._offsets[size : self.index.size + 1] = start + lengths_to_offsets(counts)
        if ids is not None:
            if start + len(ids) > len(self._ids):
                self._ids = np.concatenate(
                    [self._ids, np.zeros(start + len(ids), self._ids.dtype)]
                )
            self._ids[start : start + len(ids)] = ids

    def counts(self, indices: np.ndarray) -> np.ndarray:
        return self._offsets[indices + 1] - self._offsets[indices]

    def ids(self, indices: np.ndarray) -> np.ndarray:
        return self._ids[ragged_range(self._offsets[indices], self.counts(indices))]


class _TwoTierCache:
    """Per-worker lookup state: the broadcast table of frequent pre-tokens and a local cache for the rest."""

    def __init__(
        self,
        bpe: ByteLevelBpe,
        frequent_pretokens: pa.Table,
        cache_size: int,
        with_ids: bool,
    ) -> None:
        self._bpe = bpe
        self._cache_size = cache_size
        self._with_ids = with_ids
        ids, offsets = from_binary_array(frequent_pretokens["ids"], bpe.id_type)
        keys = string_keys(Texts.from_arrow(frequent_pretokens["pretoken"]))
        self._frequent = _PretokenTable(len(keys), bpe.id_type)
        self._frequent.add(keys, np.diff(offsets), ids if with_ids else None)

    @cached_property
    def _cache(self) -> _PretokenTable:
        return _PretokenTable(self._cache_size, self._bpe.id_type)

    def _split(self, texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens and each text's offset into them."""
        boundaries = self._bpe.split(texts)
        return to_binary_array(
            texts.data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, texts.offsets)

    def _look_up(
        self, pretokens: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """Yield (indices, counts, ids) for the distinct pre-tokens resolved by each tier, then by the BPE model."""
        keys = string_keys(Texts.from_arrow(pretokens))
        missing = np.arange(len(pretokens))
        for table in (self._frequent, self._cache):
            indices = table.index.find(keys.take(missing, axis=0))
            hits = indices[indices >= 0]
            yield missing[indices >= 0], table.counts(hits), (
                table.ids(hits) if self._with_ids else None
            )
            missing = missing[indices < 0]

        uncached = Texts.from_arrow(pretokens.take(missing))
        ids, counts = self._bpe.encode(uncached)
        cacheable = uncached.lengths <= MAX_STRING_KEY_BYTES
        cacheable[self._cache_size :] = False
        if self._cache.index.size + cacheable.sum() > self._cache_size:
            del self._cache
        self._cache.add(
            keys[missing[cacheable]],
            counts[cacheable],
            ids[np.repeat(cacheable, counts)] if self._with_ids else None,
        )
        yield missing, counts, ids

    def count(self, texts: Texts) -> np.ndarray:
        pretokens, per_text_offsets = self._split(texts)
        counts = np.empty(len(pretokens.dictionary), np.int64)
        for indices, tier_counts, _ in self._look_up(pretokens.dictionary):
            counts[indices] = tier_counts
        return reduce_segments(
            np.add, counts.take(pretokens.indices.to_numpy()), per_text_offsets
        )

    def encode(self, texts: Texts) -> pa.Array:
        pretokens, per_text_offsets = self._split(texts)
        indices, counts, ids = map(
            np.concatenate, zip(*self._look_up(pretokens.dictionary))
        )
        result_positions = np.empty_like(indices)
        result_positions[indices] = np.arange(len(indices))
        result_positions = result_positions.take(pretokens.indices.to_numpy())
        starts = lengths_to_offsets(counts)[result_positions]
        counts = counts[result_positions]
        return to_binary_array(
            ids[ragged_range(starts, counts)],
            lengths_to_offsets(counts)[per_text_offsets],
        )


class _BroadcastTokenizer:
    """Base class for tokenizers backed by a broadcast lookup table."""

    _WITH_IDS: bool

    def __init__(self, tiers: CachedBroadcast[_TwoTierCache]) -> None:
        self._tiers = tiers

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        bpe: ByteLevelBpe,
        sample_docs: int = 8192,
        table_size: int = 1 << 18,
        cache_size: int = 1 << 20,
    ) -> Self:
        """Broadcast the `table_size` most frequent pre-tokens in about `sample_docs` texts (at most a 10% sample).

        Each worker caches up to `cache_size` more and clears its cache when full. An entry takes
        about 50 bytes. The three sizes affect performance only, not results.
        """
        sample_fraction = min(0.1, sample_docs / max(docs.count(), 1))
        frequent_df = (
            docs.sample(sample_fraction, seed=0)
            .select(sanitize_utf8().alias("text"))
            .repartition(1)
            .mapInArrow(
                partial(_find_frequent_pretokens, bpe, table_size),
                "pretoken binary, ids binary",
            )
        )
        return cls(
            CachedBroadcast(
                docs.sparkSession,
                _TwoTierCache(bpe, frequent_df.toArrow(), cache_size, cls._WITH_IDS),
            )
        )


class TokenCounter(_BroadcastTokenizer):
    """Counts the tokens in a text column. Its lookup tables store token counts only."""

    _WITH_IDS = False

    def count(self, texts: Texts) -> np.ndarray:
        """Return the token count of each text within a task. Texts must be valid UTF-8."""
        return self._tiers.get().count(texts)

    def __call__(self, text: Column | str = "text") -> Column:
        return map_text_blocks(self.count, sanitize_utf8(text), "long")


class TokenEncoder(_BroadcastTokenizer):
    """Encodes a text column as token ids, stored as raw bytes of the tokenizer's `id_type`."""

    _WITH_IDS = True

    def encode(self, texts: Texts) -> pa.Array:
        """Return the token ids of each text within a task. Texts must be valid UTF-8."""
        return self._tiers.get().encode(texts)

    def __call__(self, text: Column | str = "text") -> Column:
        return map_text_blocks(self.encode, sanitize_utf8(text), "binary")


def count_tokens(docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for every row, without truncating or adding special tokens.

    Null or empty texts have zero bytes and zero tokens. Invalid UTF-8 bytes are tokenised as U+FFFD.
    Rows with null or duplicate ids are counted normally, and empty input returns no rows.
    """
    counter = TokenCounter.fit(docs, bpe)
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), counter("text").alias("n_tokens")
    )


def _find_frequent_pretokens(
    bpe: ByteLevelBpe, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_top_counts(partial_counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return totals.rename_columns({"counts_sum": "counts"}).sort_by(
            [("counts", "descending")]
        )[:most]

    partial_counts = []
    for _, texts in iter_text_blocks(batches):
        boundaries = bpe.split(texts)
        short_pretokens = to_binary_array(texts.data, boundaries).filter(
            np.diff(boundaries) <= MAX_STRING_KEY_BYTES
        )
        partial_counts.append(
            pa.Table.from_struct_array(short_pretokens.value_counts())
        )
        if sum(map(len, partial_counts)) > 4 * most:
            partial_counts = [merge_top_counts(partial_counts)]
    if partial_counts:
        pretokens = merge_top_counts(partial_counts)["values"].combine_chunks()
        ids, counts = bpe.encode(Texts.from_arrow(pretokens))
        yield pa.record_batch(
            {
                "pretoken": pretokens,
                "ids": to_binary_array(ids, lengths_to_offsets(counts)),
            }
        )
