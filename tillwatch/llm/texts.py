"""Vectorized operations on batches of texts stored as one array of UTF-8 bytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    from_binary_array,
    mix,
    lengths_to_offsets,
    ragged_range,
    slices_by_size,
)

# Tasks process about this much text at a time, so that their arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 20

# Zero padding after the last text, so that a fixed-width read can start at any position.
_PADDING = 32
# Mask n keeps the first n bytes of a little-endian 64-bit word.
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_lookup(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for `Texts.mask` that matches the given byte values."""
    return np.isin(np.arange(256), list(byte_values)).tobytes()


WHITESPACE = b" \t\n\v\f\r"
_NOT_WHITESPACE = build_byte_lookup(set(range(256)) - set(WHITESPACE))


class Spans(NamedTuple):
    """Ordered byte ranges within a `Texts`. The spans of text i are at indices offsets[i]:offsets[i + 1]."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class Texts:
    """Byte strings stored in one contiguous buffer: text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._padded = np.concatenate([data, np.zeros(_PADDING, np.uint8)])
        self.data = self._padded[: len(data)]
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> Self:
        """Create from an Arrow string or binary array, which must not contain nulls."""
        return cls(*from_binary_array(array, np.uint8))

    def __len__(self) -> int:
        return len(self.lengths)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        return to_binary_array(self.data, self.offsets)

    def lowered(self) -> "Texts":
        """Return a copy with A-Z lowercased and all other bytes unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def mask(self, lookup: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a table from `build_byte_lookup`."""
        return np.frombuffer(self.data.tobytes().translate(lookup), bool)

    def runs(self, byte_mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `byte_mask`. Runs never cross text boundaries."""
        continues_run = np.zeros(len(byte_mask) + 1, bool)
        np.logical_and(byte_mask[:-1], byte_mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(byte_mask > continues_run[:-1])
        inclusive_ends = np.flatnonzero(byte_mask > continues_run[1:])
        return Spans(
            starts, inclusive_ends - starts + 1, np.searchsorted(starts, self.offsets)
        )

    def word_spans(self) -> Spans:
        """Return the span of each word, splitting on ASCII whitespace."""
        return self.runs(self.mask(_NOT_WHITESPACE))

    def words(self) -> tuple["Texts", np.ndarray]:
        """Return a `Texts` with one entry per word, and the per-text word offsets."""
        word_mask = self.mask(_NOT_WHITESPACE)
        spans = self.runs(word_mask)
        return (
            Texts(self.data[word_mask], lengths_to_offsets(spans.lengths)),
            spans.offsets,
        )

    def extract(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Copy the given spans, which may overlap, into a new `Texts`."""
        spans = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(self.data))
        return Texts(spans.flatten().to_numpy(), lengths_to_offsets(lengths))

    def at_every_byte(self, dtype: str) -> np.ndarray:
        """Return a strided view whose element i is the fixed-width `dtype` value starting at byte i."""
        return np.ndarray(len(self.data) + 1, dtype, self._padded, strides=1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        uint64_view = self.at_every_byte("<u8")

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] & _PREFIX_MASKS[np.minimum(remaining, 8)]
            return mix(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_chunk_counts)
        chunk_offsets = 8 * ragged_range(1, tail_chunk_counts)
        tail_hashes = hash_chunks(
            starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
        )
        return hashes


def block_slices(array: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that divide an array of texts into blocks of about `block_bytes`, without splitting a text."""
    return slices_by_size(np.diff(from_binary_array(array, np.uint8)[1]), block_bytes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a task's rows in blocks, each paired with its `text` column as a `Texts`."""
    for batch in batches:
        for block_slice in block_slices(batch["text"], block_bytes):
            yield batch[block_slice], Texts.from_arrow(batch["text"][block_slice])


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def map_text_blocks(
    func: Callable[[Texts], np.ndarray | pa.Array],
    text: Column | str,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to a text column block by block in an Arrow UDF, returning a column of `return_type`."""

    @arrow_udf(return_type)
    def apply_to_blocks(array: pa.Array) -> pa.Array:
        blocks = (
            Texts.from_arrow(array[block_slice])
            for block_slice in block_slices(array, block_bytes)
        )
        return pa.concat_arrays([pa.array(func(texts)) for texts in blocks])

    return apply_to_blocks(text_or_empty(text))


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return map_text_blocks(
        lambda texts: np.diff(texts.word_spans().offsets), text, "long"
    )
