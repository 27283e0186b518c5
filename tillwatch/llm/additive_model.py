"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

A row's log-odds are a sum of lookup table entries: one table per feature, and one per selected feature pair.
Cyclic boosting adds a shallow tree to each table in turn. A tree over binned features is itself a lookup
table, so trees are summed during training, and scoring needs only bin lookups and addition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. `ridge` is an L2 penalty added to each leaf's Hessian, which shrinks small leaves."""

    bins: int = 64
    cycles: int = 100
    leaves: int = 3
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 30
    learning_rate: float = 0.05
    ridge: float = 0.5


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contributions of one feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An interpretable binary classifier made of additive lookup tables."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> Self:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        With no training rows the model predicts 0.5. With a single class it predicts the smoothed class prior.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(intercept, ())
        log_odds = np.full(len(rows), intercept)
        features = range(rows.shape[1])

        main_effects = _init_terms(
            rows, [(feature,) for feature in features], settings.bins
        )
        _boost(main_effects, rows, labels, log_odds, settings.cycles, settings)

        def score_interaction(term: Term) -> float:
            return _interaction_gain(
                _histogram(term, term.cells(rows), labels, log_odds), settings.ridge
            )

        interactions = _init_terms(
            rows, list(combinations(features, 2)), settings.pair_bins
        )
        interactions = sorted(interactions, key=score_interaction, reverse=True)[
            : settings.pairs
        ]
        _boost(interactions, rows, labels, log_odds, settings.pair_cycles, settings)
        return cls(intercept, (*main_effects, *interactions))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_terms(
    rows: np.ndarray, feature_sets: Sequence[tuple[int, ...]], max_bins: int
) -> list[Term]:
    edges = [_bin_edges(column, max_bins) for column in rows.T]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in feature_sets
    ]


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges halfway between quantiles, so that a wide gap in the values is split at its midpoint."""
    quantiles = np.unique(
        np.quantile(values.astype(float), np.linspace(0, 1, max_bins), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the stacked per-cell sums of the log loss's negative gradient and its Hessian for a term."""
    probs = _sigmoid(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _boost(
    terms: Sequence[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
    settings: BoostingSettings,
) -> None:
    """Add one tree per cycle to each term's table, updating the tables and `log_odds` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(n_cycles):
        for term, term_cells in zip(terms, cells_by_term):
            histogram = _histogram(term, term_cells, labels, log_odds)
            if term.table.ndim == 1:
                tree = _fit_interval_tree(histogram, settings.leaves, settings.ridge)
            else:
                tree = _fit_quadrant_tree(histogram, settings.ridge)
            term.table[...] += settings.learning_rate * tree
            log_odds += settings.learning_rate * tree.take(term_cells)


def _leaf_gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Return the gain of a Newton step on a leaf, given its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + ridge)


def _fit_interval_tree(
    histogram: np.ndarray, max_leaves: int, ridge: float
) -> np.ndarray:
    """Fit a single-feature tree by greedy best-first splitting, and return its value for each bin."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = [0, histogram.shape[1]]
    for _ in range(max_leaves - 1):
        gains = np.zeros(histogram.shape[1])
        for start, end in pairwise(splits):
            left = prefix_sums[:, start:end] - prefix_sums[:, [start]]
            total = prefix_sums[:, [end]] - prefix_sums[:, [start]]
            gains[start:end] = (
                _leaf_gain(left, ridge)
                + _leaf_gain(total - left, ridge)
                - _leaf_gain(total, ridge)
            )
        splits = sorted({*splits, int(gains.argmax())})
    gradient, hessian = np.diff(prefix_sums[:, splits])
    return np.repeat(gradient / (hessian + ridge), np.diff(splits))


def _quadrant_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """For each cell, return the sums of the four quadrants formed by splitting after its row and column."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return [top_left, top - top_left, left - top_left, total - top - left + top_left]


def _interaction_gain(histogram: np.ndarray, ridge: float) -> float:
    """Return the gain of the best pair of splits, as in the paper's FAST interaction ranking."""
    return sum(
        _leaf_gain(quadrant, ridge) for quadrant in _quadrant_sums(histogram)
    ).max()


def _fit_quadrant_tree(histogram: np.ndarray, ridge: float) -> np.ndarray:
    """Fit the best tree with one split on each of two features, and return its value for each cell."""
    quadrants = _quadrant_sums(histogram)
    gains = sum(_leaf_gain(quadrant, ridge) for quadrant in quadrants)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [
            quadrant[0, row, column] / (quadrant[1, row, column] + ridge)
            for quadrant in quadrants
        ]
    )
    row_indices, column_indices = np.indices(gains.shape)
    return leaf_values[2 * (row_indices > row) + (column_indices > column)]
