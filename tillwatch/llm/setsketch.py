"""SetSketch (Ertl, VLDB 2021): a compact sketch that supports HyperLogLog-style merging and MinHash-style LSH.

Each register draws an exponentially distributed value per element and stores the negative logarithm of the
minimum, rounded down and clipped to 16 bits. The sketch of a union is the element-wise maximum of the sketches.
"""

import numpy as np

from tillwatch.llm.arrays import mix
from tillwatch.llm.shingles import RaggedSets

# The paper's base and rate for 16-bit registers. With a base this close to 1, the register collision probability
# of two sketches is almost exactly the Jaccard similarity of their sets.
BASE, RATE = 1.001, 20.0
REGISTER_DTYPE = np.dtype("<u2")


def sketch(sets: RaggedSets, n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Empty sets produce all-zero rows."""
    is_non_empty = np.diff(sets.offsets) > 0
    elements = (sets.elements >> 32).astype(np.uint32) | 1
    starts = sets.offsets[:-1][is_non_empty]
    minima = np.empty((n_registers, len(starts)), np.uint32)
    hash_buffer = np.empty_like(elements)
    for row, multiplier in zip(
        minima, mix(np.arange(n_registers)).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=hash_buffer), starts, out=row
        )

    # The uniform-to-exponential transform is monotonic, so it only needs to be applied to the minima.
    exponential = -np.log1p(minima.T / -(2.0**32)) / RATE
    sketches = np.zeros((len(is_non_empty), n_registers), REGISTER_DTYPE)
    sketches[is_non_empty] = np.floor(1 - np.log(exponential) / np.log(BASE)).clip(
        0, np.iinfo(REGISTER_DTYPE).max
    )
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_cardinality(sketches: np.ndarray) -> np.ndarray:
    """Estimate each set's cardinality from its sketch. Also works on merged sketches."""
    return (1 - 1 / BASE) / (
        RATE * np.log(BASE) * np.mean(BASE ** -sketches.astype(float), axis=-1)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of non-empty sets from their sketches and sizes.

    The counts of greater, smaller and equal registers follow a multinomial distribution parameterised by the
    similarity and the set sizes. This is the closed-form maximum-likelihood estimate as the base approaches 1.
    """
    frac_greater = np.mean(left > right, axis=-1)
    frac_smaller = np.mean(left < right, axis=-1)
    u = left_sizes / (left_sizes + right_sizes)
    v = 1 - u
    left_term = u**2 * (1 - frac_greater)
    right_term = v**2 * (1 - frac_smaller)
    root = np.sqrt(
        (left_term - right_term) ** 2 + 4 * frac_greater * frac_smaller * (u * v) ** 2
    )
    return (left_term + right_term - root) / (2 * u * v)
