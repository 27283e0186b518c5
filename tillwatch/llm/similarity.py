"""Similarity settings and near-duplicate detection within a bounded batch of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillwatch.llm import setsketch
from tillwatch.llm.arrays import mix, lengths_to_offsets, ragged_range
from tillwatch.llm.shingles import factorize_shingles
from tillwatch.llm.texts import Texts

# Skip exact verification when a pair's estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5


@dataclass(frozen=True)
class SimilaritySettings:
    """LSH settings for matching texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    A pair is a candidate if its sketches match in all `band_registers` registers of any band. The number of
    bands is chosen so that a pair exactly at the threshold is missed with probability `miss_rate`. The false
    negative rate drops quickly above the threshold: with the defaults, to 1e-8 at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_registers: int = 7
    miss_rate: float = 2e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie between 0 and 1, and a shingle needs a word"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-(self.threshold**self.band_registers))
        )

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()


def merge_components(
    texts: Texts,
    sketches: np.ndarray,
    components: np.ndarray,
    settings: SimilaritySettings,
) -> np.ndarray:
    """Merge connected components linked by a near-duplicate pair, keeping the smallest label.

    A pair must be in different components, share an LSH band, have a high enough Jaccard estimate, and meet
    the threshold on its full shingle sets. Pairs that are already connected are skipped, so the time spent
    on a cluster of near duplicates is linear in its size.
    """
    elements, offsets = factorize_shingles(texts, settings.shingle_words)
    sizes, components, (numerator, denominator) = (
        np.diff(offsets),
        components.copy(),
        settings.ratio,
    )
    # A shingle that occurs in only one set cannot contribute to any intersection.
    shared_indices = np.flatnonzero(np.bincount(elements)[elements] > 1)
    in_current_set = np.zeros(len(elements), bool)
    elements = np.unique(elements[shared_indices], return_inverse=True)[1]
    offsets = np.searchsorted(shared_indices, offsets)
    shared_sizes = np.diff(offsets)

    band_hashes = sketches.reshape(len(texts), settings.bands, -1) @ mix(
        np.arange(settings.band_registers)
    )
    standard_error = math.sqrt(
        settings.threshold * (1 - settings.threshold) / settings.registers
    )

    def meets_threshold(
        intersection_sizes: np.ndarray, i: int, candidates: np.ndarray
    ) -> np.ndarray:
        return denominator * intersection_sizes >= numerator * (
            sizes[i] + sizes[candidates] - intersection_sizes
        )

    for i in range(len(texts) - 1):
        candidates = i + np.flatnonzero(components[i:] != components[i])
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_sizes[i], shared_sizes[candidates]), i, candidates
            )
        ]
        candidates = candidates[(band_hashes[candidates] == band_hashes[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimates = setsketch.estimate_jaccard(
            sketches[i], sketches[candidates], sizes[i], sizes[candidates]
        )
        candidates = candidates[
            estimates >= settings.threshold - _STANDARD_ERRORS * standard_error
        ]

        current_set = elements[offsets[i] : offsets[i + 1]]
        in_current_set[current_set] = True
        matches = in_current_set[
            elements[ragged_range(offsets[candidates], shared_sizes[candidates])]
        ]
        in_current_set[current_set] = False
        intersection_sizes = np.add.reduceat(
            matches, lengths_to_offsets(shared_sizes[candidates])[:-1]
        )
        labels_to_merge = np.append(
            components[candidates[meets_threshold(intersection_sizes, i, candidates)]],
            components[i],
        )
        components[np.isin(components, labels_to_merge)] = labels_to_merge.min()
    return components
