"""A compact hash table that maps fixed-width keys to sequential ids, with vectorized lookups."""

from typing import Self

import numpy as np

from tillwatch.llm.arrays import mix
from tillwatch.llm.texts import Texts

STRING_KEY_WORDS = 4
MAX_STRING_KEY_BYTES = 8 * STRING_KEY_WORDS - 1

# Row n is a mask that keeps the first n bytes of a key.
_KEY_MASKS = (255 * np.tri(MAX_STRING_KEY_BYTES + 1, k=-1, dtype=np.uint8)).view(
    np.uint64
)
_TOO_LONG_SENTINEL = 255


def string_keys(strings: Texts) -> np.ndarray:
    """Pack each string's bytes and length into a fixed-width key, so that equal keys imply equal strings.

    Strings longer than `MAX_STRING_KEY_BYTES` bytes get a key that cannot match a shorter string's. They must
    not be added to an index, so that looking them up always misses.
    """
    width = MAX_STRING_KEY_BYTES + 1
    keys = (
        strings.at_every_byte(f"V{width}")[strings.offsets[:-1]]
        .view(np.uint64)
        .reshape(-1, STRING_KEY_WORDS)
    )
    keys &= _KEY_MASKS.take(strings.lengths, axis=0, mode="clip")
    keys.view(np.uint8)[:, -1] = np.where(
        strings.lengths < width, strings.lengths, _TOO_LONG_SENTINEL
    )
    return keys


class KeyIndex:
    """Assigns zero-based ids to keys in insertion order, using open addressing with linear probing.

    A key is a row of 1, 2, 4 or 8 unsigned 64-bit words.
    """

    def __init__(self, capacity: int, words_per_key: int) -> None:
        self.capacity, self.size = capacity, 0
        self._keys = np.empty((capacity, words_per_key), np.uint64)
        self._slots = np.full(1 << (3 * capacity).bit_length(), -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build an index containing exactly the given keys, which must be distinct."""
        index = cls(*keys.shape)
        index.add(keys)
        return index

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys @ (mix(np.arange(keys.shape[1])) | 1)
        return mix(hashes).view(np.int64) & (len(self._slots) - 1)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct, not yet indexed and within the remaining capacity."""
        key_ids = np.arange(self.size, self.size + len(keys))
        slots = self._home_slots(keys)
        self._keys[key_ids] = keys
        self.size += len(keys)
        while len(key_ids):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = key_ids[free]
            collided = self._slots[slots] != key_ids
            key_ids = key_ids[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is not in the index."""
        result = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            key_ids = self._slots[slots]
            occupied = np.flatnonzero(key_ids >= 0)
            pending = pending[occupied]
            slots = slots[occupied]
            key_ids = key_ids[occupied]
            word_mismatches = self._keys.take(key_ids, axis=0) != keys.take(
                pending, axis=0
            )
            # A row of booleans viewed as a single integer is 0 only if all are false.
            collisions = np.flatnonzero(word_mismatches.view(f"u{keys.shape[1]}"))
            key_ids[collisions] = -1
            result[pending] = key_ids
            pending = pending[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return result
