"""Word shingle sets for comparing texts.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct word
n-grams of length `shingle_size`. A shorter text has one shingle of all its words, or none if it has no words.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import (
    to_binary_array,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    run_offsets,
)
from tillwatch.llm.texts import Texts


class RaggedSets(NamedTuple):
    """Sorted sets stored in one flat array: set i is elements[offsets[i]:offsets[i + 1]]."""

    elements: np.ndarray
    offsets: np.ndarray


def hash_shingles(texts: Texts, shingle_size: int) -> RaggedSets:
    """Return each text's shingle set as 64-bit hashes that are consistent across tasks."""
    texts = texts.lowered()
    words = texts.word_spans()
    columns, offsets = _word_columns(
        texts.hashes(words.starts, words.lengths), words.offsets, shingle_size
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = mix(hashes + column)
    return _to_ragged_sets(hashes, offsets)


def factorize_shingles(texts: Texts, shingle_size: int) -> RaggedSets:
    """Return each text's shingle set as dense, collision-free integer IDs, valid only within `texts`."""
    words, word_offsets = texts.lowered().words()
    columns, offsets = _word_columns(
        words.to_arrow().dictionary_encode().indices.to_numpy() + 1,
        word_offsets,
        shingle_size,
    )
    shingles = to_binary_array(
        np.column_stack(columns).ravel(), shingle_size * np.arange(offsets[-1] + 1)
    )
    return _to_ragged_sets(
        shingles.dictionary_encode().indices.to_numpy().astype(np.intp), offsets
    )


def _word_columns(
    words: np.ndarray, word_offsets: np.ndarray, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one column per word position in a shingle, zero-padded for short texts, and per-text shingle offsets."""
    word_counts = np.diff(word_offsets)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_size + 1, 1)
    )
    starts = ragged_range(word_offsets[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    columns = [
        words.take(starts + position, mode="clip") for position in range(shingle_size)
    ]
    for position, column in enumerate(columns):
        column[offsets[:-1][(word_counts > 0) & (word_counts <= position)]] = 0
    return columns, offsets


def _to_ragged_sets(values: np.ndarray, offsets: np.ndarray) -> RaggedSets:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    unique_indices = run_offsets(values, lengths_to_segment_ids(np.diff(offsets)))[:-1]
    return RaggedSets(values[unique_indices], np.searchsorted(unique_indices, offsets))
