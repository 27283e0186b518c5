r"""Pre-tokenization and pre-token encoding for byte-level BPE tokenizers.

BPE never merges across pre-tokens, so a text's tokens are the concatenation of its pre-tokens' tokens.
The split is a vectorised implementation of the regex that byte-level tokenizers use:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import json
import re
import sys
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tillwatch.llm.arrays import slices_by_size
from tillwatch.llm.texts import Texts

_LETTER, _NUMBER, _OTHER, _SPACE, _UNSEEN = range(5)
# One sample character each for _LETTER, _NUMBER and _OTHER.
_CHAR_CLASS_SAMPLES = "a1!"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, np.arange(256), 0xFF + np.cumsum(~_PRINTABLE)
).astype("<u2")
# This byte never occurs in UTF-8, so it is never merged and can delimit pre-tokens batched into one call.
_SEPARATOR = 0xFF
_BYTES_PER_CALL = 256


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    As in that library, special token strings are encoded as special tokens wherever they occur in a text.
    The file is read once on the driver, and its contents are serialised with this object.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        if not _is_plain_byte_level(definition):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        max_token_id = max(
            [*definition["model"]["vocab"].values(), *self.special_ids.values()]
        )
        self.id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return character classes, probing the tokenizer once per code point because Unicode versions differ."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                char_class
                for char_class, sample in enumerate(_CHAR_CLASS_SAMPLES)
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points]

    def _special_spans(self, texts: Texts) -> Iterator[tuple[int, int]]:
        content = texts.data.tobytes()
        special_tokens = [token.encode() for token in self.special_ids]
        if any(token in content for token in special_tokens):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            )
            for start, end in pairwise(texts.offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(content, start, end)
                )

    def split(self, texts: Texts) -> np.ndarray:
        """Return the pre-token byte offsets of valid UTF-8 texts. The pre-tokens cover the texts without gaps."""
        char_offsets = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
        lead_bytes = texts.data[char_offsets[:-1]]
        ascii_classes = self._kinds_of(np.arange(128)).tobytes().ljust(256, b"\0")
        char_classes = np.frombuffer(
            bytearray(lead_bytes).translate(ascii_classes), np.uint8
        )
        multibyte_indices = np.flatnonzero(lead_bytes >= 0x80)
        char_classes[multibyte_indices] = self._kinds_of(
            _decode_code_points(texts, char_offsets[multibyte_indices])
        )

        special_spans = np.searchsorted(
            char_offsets,
            np.array(list(self._special_spans(texts)), np.int64).reshape(-1, 2),
        )
        is_segment_edge = np.zeros(len(char_offsets), bool)
        is_segment_edge[np.searchsorted(char_offsets, texts.offsets)] = is_segment_edge[
            special_spans
        ] = True
        is_boundary = _find_pretoken_boundaries(
            lead_bytes, char_classes, is_segment_edge
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return char_offsets[np.flatnonzero(is_boundary)]

    def encode(self, pretokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token."""
        model = self._tokenizer.model
        separator = chr(_BYTE_TO_UNICODE[_SEPARATOR])
        mapped_text = (
            _BYTE_TO_UNICODE[
                np.insert(pretokens.data, pretokens.offsets[1:], _SEPARATOR)
            ]
            .tobytes()
            .decode("utf-16-le")
        )
        offsets = (pretokens.offsets + np.arange(len(pretokens) + 1)).tolist()
        batches = slices_by_size(pretokens.lengths, _BYTES_PER_CALL)
        chunks = (
            mapped_text[offsets[batch.start] : offsets[batch.stop]] for batch in batches
        )
        ids = np.array(
            [token.id for chunk in chunks for token in model.tokenize(chunk)],
            self.id_type,
        )

        is_token = ids != model.token_to_id(separator)
        ends = np.flatnonzero(~is_token)
        counts = np.diff(ends, prepend=-1) - 1
        for start, end in self._special_spans(pretokens):
            pretoken_index = np.searchsorted(pretokens.offsets, start)
            token_start = ends[pretoken_index] - counts[pretoken_index]
            ids[token_start] = self.special_ids[
                pretokens.data[start:end].tobytes().decode()
            ]
            is_token[token_start + 1 : ends[pretoken_index]] = False
            counts[pretoken_index] = 1
        return ids[is_token], counts


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    separator = chr(_BYTE_TO_UNICODE[_SEPARATOR])
    return (
        (
            pre_tokenizer.get("type"),
            model.get("type", "BPE"),
            definition.get("normalizer"),
        )
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
        and [token for token in model["vocab"] if separator in token] == [separator]
    )


def _decode_code_points(texts: Texts, char_offsets: np.ndarray) -> np.ndarray:
    """Decode the multibyte (2-4 byte) UTF-8 characters that start at the given byte offsets."""
    lead_byte, *continuation_bytes = (
        texts.at_every_byte("<u4")[char_offsets]
        .view(np.uint8)
        .reshape(-1, 4)
        .T.astype(np.int32)
    )
    n_bytes = 2 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
    bits = lead_byte & (0x7F >> n_bytes)
    for byte in continuation_bytes:
        bits = bits << 6 | byte & 0x3F
    return bits >> 6 * (4 - n_bytes)


def _find_pretoken_boundaries(
    lead_bytes: np.ndarray, char_classes: np.ndarray, is_segment_edge: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts from lead bytes, character classes and text or special token edges."""
    is_boundary = is_segment_edge.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. If it is a plain space, attach it to the next pre-token.
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_segment_edge[1:-1]
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] &= ~(is_last_space & (lead_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction, 1):
            starts = starts[~is_segment_edge[starts + offset]]
            starts = starts[lead_bytes[starts + offset] == letter]
        is_boundary[starts + 1], is_boundary[starts + 1 + len(contraction)] = (
            False,
            True,
        )
    return is_boundary
