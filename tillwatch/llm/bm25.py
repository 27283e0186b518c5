"""A BM25 inverted index that finds all entries meeting a score threshold for a batch of queries.

The search is block-max WAND (Ding and Suel, SIGIR 2011) with blocks that cover the same entries in every
posting list (Dimopoulos, Nepomnyachiy and Suel, SIGIR 2013). Each query first sums its terms' block maxima
and prunes blocks whose upper bound is below the threshold. In the remaining blocks, WAND cursors skip to the
first entry whose upper bound meets the threshold, and only that entry is scored.

Scores are normalised so that an entry scores 1 against a query containing all its terms. The same threshold
therefore works for both short and long entries.
"""

from collections.abc import Iterator

import numpy as np

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    reduce_segments,
    run_offsets,
    slices_by_size,
    sorted_distinct,
)

# Weights are integer multiples of 1 / _FIXED_POINT_SCALE, so bounds and scores sum without rounding error.
_FIXED_POINT_SCALE = 1 << 20
_BLOCKS_PER_STEP = 1 << 17


class Bm25Index:
    """BM25 posting lists. Entry and term ids are zero-based, and term ids must be contiguous."""

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        k1: float = 1.2,
        b: float = 0.75,
        block_entries: int = 8,
    ) -> None:
        """Build the index from term occurrences, where terms[i] occurs in entries[i]."""
        lengths = np.bincount(entries)
        self._n_entries = len(lengths)
        self._n_blocks = -(-len(lengths) // block_entries)
        self._postings, term_freqs = np.unique(
            terms * self._n_entries + entries, return_counts=True
        )
        terms, self._entries = np.divmod(self._postings, self._n_entries)

        doc_freqs = np.bincount(terms)[terms]
        idf = np.log1p((self._n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (1 - b + b * lengths[self._entries] / lengths.mean())
        weights = idf * term_freqs * (k1 + 1) / (term_freqs + length_norm)
        self._weights = np.ceil(
            _FIXED_POINT_SCALE
            * weights
            / np.bincount(self._entries, weights)[self._entries]
        )

        self._block_offsets = run_offsets(terms, self._entries // block_entries)
        self._block_numbers = self._entries[self._block_offsets[:-1]] // block_entries
        self._block_maxima = reduce_segments(
            np.maximum, self._weights, self._block_offsets
        )
        self._blocks_per_term = np.bincount(terms[self._block_offsets[:-1]])
        self._first_blocks = lengths_to_offsets(self._blocks_per_term)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) scoring at least `threshold`, where queries[i] contains terms[i]."""
        pairs = sorted_distinct((queries << 32) + terms)
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        query_offsets = run_offsets(queries)
        block_counts = self._blocks_per_term[terms]
        min_score = max(threshold * _FIXED_POINT_SCALE, 1)

        for batch in slices_by_size(
            reduce_segments(np.add, block_counts, query_offsets) + self._n_blocks,
            _BLOCKS_PER_STEP,
        ):
            offsets = query_offsets[batch.start : batch.stop + 1]
            term_slice = slice(offsets[0], offsets[-1])
            blocks = ragged_range(
                self._first_blocks[terms[term_slice]], block_counts[term_slice]
            )
            # Each lane of the vectorised search is one (query, entry range) pair.
            lanes = (
                np.repeat(
                    lengths_to_segment_ids(np.diff(offsets)) * self._n_blocks,
                    block_counts[term_slice],
                )
                + self._block_numbers[blocks]
            )
            candidates = np.flatnonzero(
                (np.bincount(lanes, self._block_maxima[blocks]) >= min_score)[lanes]
            )
            for matched_lanes, entries, scores in self._wand(
                lanes[candidates], blocks[candidates], min_score
            ):
                yield from zip(
                    queries[offsets[matched_lanes // self._n_blocks]],
                    entries,
                    np.minimum(scores / _FIXED_POINT_SCALE, 1),
                )

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, min_score: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND with one cursor per block, advancing all lanes to their next pivot on each iteration."""
        cursors = self._block_offsets[blocks]
        while len(lanes):
            order = np.argsort(lanes * self._n_entries + self._entries[cursors])
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            lane_offsets = run_offsets(lanes)
            entries = self._entries[cursors]

            # The pivot is the first cursor where the cumulative maxima reach min_score. No earlier entry can qualify.
            cumulative_maxima = np.append(0, np.cumsum(self._block_maxima[blocks]))
            pivots = (
                np.searchsorted(
                    cumulative_maxima, cumulative_maxima[lane_offsets[:-1]] + min_score
                )
                - 1
            )
            has_pivot = pivots < lane_offsets[1:]
            cursor_counts = np.diff(lane_offsets)[has_pivot]
            active_indices = ragged_range(lane_offsets[:-1][has_pivot], cursor_counts)
            pivot_lanes = lanes[pivots[has_pivot]]
            pivot_entries = entries[pivots[has_pivot]]
            lanes = lanes[active_indices]
            blocks = blocks[active_indices]
            cursors = cursors[active_indices]

            target_postings = (
                self._postings[cursors]
                - entries[active_indices]
                + np.repeat(pivot_entries, cursor_counts)
            )
            before_pivot = np.flatnonzero(self._postings[cursors] < target_postings)
            cursors[before_pivot] = np.searchsorted(
                self._postings, target_postings[before_pivot]
            )
            on_pivot = self._postings.take(cursors, mode="clip") == target_postings
            scores = reduce_segments(
                np.add,
                self._weights.take(cursors, mode="clip") * on_pivot,
                lengths_to_offsets(cursor_counts),
            )
            yield pivot_lanes[scores >= min_score], pivot_entries[
                scores >= min_score
            ], scores[scores >= min_score]

            cursors += on_pivot
            remaining = np.flatnonzero(cursors < self._block_offsets[blocks + 1])
            lanes = lanes[remaining]
            blocks = blocks[remaining]
            cursors = cursors[remaining]
