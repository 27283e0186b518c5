"""Document-level features for text quality filtering, for any language with space-separated words."""

import string

import numpy as np

from tillwatch.llm.arrays import (
    mix,
    lengths_to_segment_ids,
    reduce_segments,
    run_offsets,
)
from tillwatch.llm.texts import WHITESPACE, Texts, build_byte_lookup

_PUNCTUATION = b".,;:'\"()-?"
# Each class yields one feature: the fraction of the text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITESPACE,
    "punctuation": _PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION),
    "non_ascii": bytes(range(128, 256)),
}
_NOT_LINE_BREAK = build_byte_lookup(set(range(256)) - set(b"\r\n"))
_SHORT_WORD_BYTES = 3
_NGRAM_SIZE = 4

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "longest_word",
    "words_per_line",
    "short_words",
    "capitalised_words",
    "sentence_ends",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
)


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one row of `FEATURES` per text. Ratios with a zero denominator are 0, so empty text gives all zeros."""
    features = _extract_byte_features(texts) | _extract_word_features(texts)
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _extract_byte_features(texts: Texts) -> dict[str, np.ndarray]:
    counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.data, texts.offsets[1:-1])
        ]
    )
    freqs = counts / np.maximum(texts.lengths, 1)[:, None]
    entropy = -(freqs * np.log2(freqs, out=np.zeros_like(freqs), where=freqs > 0)).sum(
        axis=1
    )
    return {
        name: freqs[:, list(byte_class)].sum(axis=1)
        for name, byte_class in _BYTE_CLASSES.items()
    } | {"byte_entropy": entropy}


def _extract_word_features(texts: Texts) -> dict[str, np.ndarray]:
    starts, lengths, offsets = texts.word_spans()
    word_hashes = texts.hashes(starts, lengths)
    word_counts = np.diff(offsets)
    lines = texts.runs(texts.mask(_NOT_LINE_BREAK))

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, offsets) / np.maximum(word_counts, 1)

    text_indices = lengths_to_segment_ids(word_counts)
    ngram_hashes = word_hashes
    for position in range(1, _NGRAM_SIZE):
        ngram_hashes = mix(ngram_hashes[:-1]) + word_hashes[position:]
    valid_ngrams = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[_NGRAM_SIZE - 1 :]
    )
    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        word_hashes, text_indices, len(texts)
    )
    line_hashes = texts.hashes(lines.starts, lines.lengths)
    line_counts = np.diff(lines.offsets)
    return {
        "log_words": np.log1p(word_counts),
        "word_length": mean_per_text(lengths),
        "longest_word": reduce_segments(np.maximum, lengths, offsets),
        "words_per_line": word_counts / np.maximum(line_counts, 1),
        "short_words": mean_per_text(lengths <= _SHORT_WORD_BYTES),
        "capitalised_words": mean_per_text(
            np.isin(texts.data[starts], list(_BYTE_CLASSES["upper_case"]))
        ),
        "sentence_ends": mean_per_text(
            np.isin(texts.data[starts + lengths - 1], list(b".?!"))
        ),
        "repeated_words": repeated_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_phrases": _repetition_ratios(
            mix(ngram_hashes[valid_ngrams]), text_indices[valid_ngrams], len(texts)
        )[0],
        "repeated_lines": _repetition_ratios(
            line_hashes, lengths_to_segment_ids(line_counts), len(texts)
        )[0],
    }


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that repeat an earlier one and the most common item's fraction."""
    keys = np.sort((text_indices << 40) + (hashes >> 24).view(np.int64))
    key_offsets = run_offsets(keys)
    text_offsets = np.searchsorted(keys[key_offsets[:-1]] >> 40, np.arange(n_texts + 1))
    counts = np.diff(key_offsets)
    totals = np.maximum(reduce_segments(np.add, counts, text_offsets), 1)
    return (
        reduce_segments(np.add, counts - 1, text_offsets) / totals,
        reduce_segments(np.maximum, counts, text_offsets) / totals,
    )
