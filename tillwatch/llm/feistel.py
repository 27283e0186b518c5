"""A keyed permutation of an arbitrary integer range, without a lookup table (Black and Rogaway, CT-RSA 2002)."""

from collections.abc import Iterable

import numpy as np

from tillwatch.llm.arrays import mix

_ROUNDS = 8


class FeistelPermutation:
    """Permutes 0 .. size - 1.

    The Feistel network's domain is the smallest power of four that covers the range. Out-of-range outputs are
    permuted again until they fall in range (cycle walking), which takes under four passes on average.
    """

    def __init__(self, size: int, key: int) -> None:
        self._size = size
        self._half_bits = ((size - 1).bit_length() + 1) // 2
        self._round_keys = mix(
            mix(np.array([key % 2**64], np.uint64))
            + np.arange(_ROUNDS, dtype=np.uint64)
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._round_keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: Iterable[np.uint64]) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only numbers from 0 up to {self._size} are permuted")
        pending = np.arange(len(values))
        mask = (1 << self._half_bits) - 1
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix(right ^ key) & mask)
            # Swap the halves at the end so that running the same rounds in reverse order inverts the network.
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.view(np.int64)
