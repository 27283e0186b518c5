"""A hashed maximum-entropy model of symbol sequences, with a class-factored softmax.

A symbol is predicted in three 16-way decisions: class, subclass and symbol (Goodman, ICASSP 2001).
This needs 48 logits per token instead of 4096. Each context feature, combined with the branches chosen
so far, is hashed to a row of 16 weights (Mikolov et al., ASRU 2011), so the model size is fixed.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import GOLDEN_GAMMA, mix, ragged_range, reduce_segments

BRANCHES, LEVELS = 16, 3
SYMBOLS = BRANCHES**LEVELS

# Each feature lists its context symbols as (distance back, number of class hierarchy levels used).
FEATURES = {
    "bigram": ((1, 3),),
    "trigram": ((1, 3), (2, 3)),
    "skip one": ((2, 2),),
    "skip two": ((3, 2),),
}

_CONTEXT_LENGTH = max(
    distance for feature in FEATURES.values() for distance, _ in feature
)
_TOKENS_PER_BATCH = 1 << 12
_MASKED_LOGIT = -1e4
_MAX_WEIGHT = 8


class MaxentModel:
    """Learns context-dependent adjustments to the unigram distribution given by `masses` (one per symbol)."""

    def __init__(self, masses: np.ndarray, hash_bits: int) -> None:
        self._hash_bits = hash_bits
        self.weights = np.zeros((1 << hash_bits, BRANCHES), np.float32)
        self._unigram_weights = []
        for level in range(LEVELS):
            branch_masses = masses.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
            probs = branch_masses / np.maximum(
                branch_masses.sum(axis=1, keepdims=True), 1
            )
            log_probs = np.log(
                probs, out=np.full(probs.shape, _MASKED_LOGIT), where=probs > 0
            )
            self._unigram_weights.append(log_probs.astype(np.float32))

    def _odds(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (token slice, feature weight rows, unnormalized probabilities, target branches) per batch and level."""
        positions = ragged_range(0, np.diff(offsets))
        padded = np.append(np.zeros(_CONTEXT_LENGTH, symbols.dtype), symbols)
        for begin in range(0, len(symbols), _TOKENS_PER_BATCH):
            batch = slice(begin, min(begin + _TOKENS_PER_BATCH, len(symbols)))
            features = _feature_hashes(
                padded[begin : batch.stop + _CONTEXT_LENGTH], positions[batch]
            )
            for level, unigram_weights in enumerate(self._unigram_weights):
                parent_classes, targets = np.divmod(
                    symbols[batch] // BRANCHES ** (LEVELS - 1 - level), BRANCHES
                )
                hashes = (features + (parent_classes + BRANCHES**level)) * GOLDEN_GAMMA
                rows = (hashes >> (64 - self._hash_bits)).view(np.int64)
                logits = unigram_weights.take(parent_classes, axis=0)
                for feature_rows in rows:
                    logits += self.weights.take(feature_rows, axis=0)
                yield batch, rows, np.exp(logits, out=logits), targets

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each sequence. Context never crosses sequence boundaries."""
        log_probs = np.zeros(len(symbols))
        for batch, _, exp_logits, targets in self._odds(symbols, offsets):
            log_probs[batch] += np.log(
                exp_logits.take(BRANCHES * np.arange(len(targets)) + targets)
                / np.einsum("ij->i", exp_logits)
            )
        return reduce_segments(np.add, log_probs, offsets) / np.log(10)

    def add_counts(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate each weight's observed and expected feature counts over the sequences, in place.

        Their difference is the gradient of the log-likelihood.
        """
        # Viewing each pair of floats as one complex number halves the number of scatter-adds.
        columns = expected.view(np.complex64).T
        for _, rows, exp_logits, targets in self._odds(symbols, offsets):
            np.add.at(
                observed.ravel(), (rows * BRANCHES + targets).ravel(), np.float32(1)
            )
            probs = (
                np.einsum("ij,i->ij", exp_logits, 1 / np.einsum("ij->i", exp_logits))
                .view(np.complex64)
                .T.copy()
            )
            for feature_rows in rows:
                for column, increments in zip(columns, probs):
                    np.add.at(column, feature_rows, increments)


class RowCounts(NamedTuple):
    """The counts accumulated by `MaxentModel.add_counts` for a set of distinct weight rows."""

    rows: np.ndarray
    observed: np.ndarray
    expected: np.ndarray


class GradientAscent:
    """Mini-batch gradient ascent that scales each weight's update by its accumulated curvature.

    `prior` is added to the curvature, which keeps the weights of rare features small. The accumulated
    curvature is multiplied by `decay` at each step.
    """

    def __init__(
        self,
        model: MaxentModel,
        rate: float = 0.6,
        prior: float = 6.0,
        decay: float = 0.8,
    ) -> None:
        self._model = model
        self._rate = rate
        self._prior = prior
        self._memory = decay
        self._curvature = np.zeros_like(model.weights)

    def step(self, row_counts: Iterable[RowCounts]) -> None:
        """Update the model with one batch's counts, given as chunks with disjoint rows."""
        self._curvature *= self._memory
        weights = self._model.weights
        for rows, observed, expected in row_counts:
            self._curvature[rows] += np.maximum(observed, expected)
            updated = weights[rows] + self._rate * (observed - expected) / (
                self._curvature[rows] + self._prior
            )
            weights[rows] = updated.clip(-_MAX_WEIGHT, _MAX_WEIGHT)


def _feature_hashes(padded_symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return one row of hashes per feature. `padded_symbols` starts with the `_CONTEXT_LENGTH` preceding symbols."""
    keys = np.zeros((len(FEATURES), len(positions)), np.uint64)
    for feature_idx, (key, feature) in enumerate(zip(keys, FEATURES.values())):
        for distance, levels in feature:
            context_symbols = np.where(
                positions < distance,
                SYMBOLS,
                padded_symbols[_CONTEXT_LENGTH - distance : -distance],
            )
            key *= SYMBOLS + 1
            key += context_symbols // BRANCHES ** (LEVELS - levels)
        key += feature_idx << 56
    return mix(keys)
