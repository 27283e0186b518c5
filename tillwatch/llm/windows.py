"""Split texts into runs of fixed-length windows, so identical windows can be shuffled to the same task.

A window's anchor is the minimum hash of its half-length substrings. Identical windows share an anchor,
and adjacent windows usually do, so one anchor serves as the key for a whole run (winnowing: Schleimer,
Wilkerson and Aiken, SIGMOD 2003).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_segment_ids,
    ragged_range,
    slices_by_size,
)
from tillwatch.llm.texts import Texts

# Maximum windows in a run with one anchor. Only periodic text produces longer runs, which are split.
MAX_RUN_LENGTH = 255
# Windows hashed per pass. Longer texts are also split, so memory use does not grow with text length.
_WINDOWS_PER_PASS = 1 << 16


class Runs(NamedTuple):
    """Runs of consecutive positions: run i has `counts[i]` positions from byte `starts[i]` of text `owners[i]`."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def all_windows(cls, texts: Texts, window_size: int) -> Self:
        """Return the start positions of all windows of `window_size` bytes."""
        text_indices = np.flatnonzero(texts.lengths >= window_size)
        return cls(
            text_indices,
            np.zeros(len(text_indices), np.int64),
            texts.lengths[text_indices] - window_size + 1,
        )

    @classmethod
    def joined(cls, parts: Iterable["Runs"]) -> Self:
        """Concatenate the runs from all parts."""
        return cls(*np.concatenate([np.empty((3, 0), np.int64), *parts], axis=1))

    def take(self, indexer: np.ndarray | slice) -> "Runs":
        """Select runs by index array, boolean mask or slice."""
        return Runs(*(column[indexer] for column in self))

    def split(self, max_length: int) -> "Runs":
        """Split into runs of at most `max_length` positions."""
        n_chunks = -(-self.counts // max_length)
        parents = self.take(lengths_to_segment_ids(n_chunks))
        offsets = max_length * ragged_range(0, n_chunks)
        return Runs(
            parents.owners,
            parents.starts + offsets,
            np.minimum(parents.counts - offsets, max_length),
        )

    def merged(self) -> "Runs":
        """Merge overlapping and adjacent runs, and return them in sorted order."""
        if not len(self.starts):
            return self
        starts = (self.owners << 32) + self.starts
        starts, ends = np.sort(starts), np.sort(starts + self.counts)
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        return Runs(starts >> 32, starts & 0xFFFFFFFF, ends - starts)

    def covered(self, window_size: int) -> "Runs":
        """Return the byte ranges covered by windows of `window_size` bytes starting at these positions."""
        return Runs(self.owners, self.starts, self.counts + window_size - 1)

    def content(self, texts: Texts) -> Texts:
        """Extract the bytes at these positions, one text per run."""
        return texts.extract(texts.offsets[self.owners] + self.starts, self.counts)


def split_runs_by_anchor(
    texts: Texts, windows: Runs, window_size: int
) -> tuple[Runs, np.ndarray]:
    """Split runs of windows wherever the anchor changes. Return the new runs and their anchors."""
    results = list(_winnow(texts, windows, window_size))
    anchors = np.concatenate(
        [np.empty(0, np.uint64), *(anchors for _, anchors in results)]
    )
    return Runs.joined(runs for runs, _ in results), anchors


def _winnow(
    texts: Texts, windows: Runs, window_size: int
) -> Iterator[tuple[Runs, np.ndarray]]:
    windows = windows.split(_WINDOWS_PER_PASS)
    for batch_slice in slices_by_size(windows.counts + window_size, _WINDOWS_PER_PASS):
        batch = windows.take(batch_slice)
        content = batch.covered(window_size).content(texts)
        anchors = _compute_anchors(content, window_size)
        offsets = content.offsets[:-1]

        is_boundary = np.ones(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = is_boundary[offsets + batch.counts] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = Runs(
            np.searchsorted(offsets, boundaries[:-1], "right") - 1,
            boundaries[:-1],
            np.diff(boundaries),
        )
        # Drop windows that cross from one segment of `content` into the next.
        runs = runs.take(runs.starts < (offsets + batch.counts)[runs.owners]).split(
            MAX_RUN_LENGTH
        )
        starts = runs.starts + (batch.starts - offsets)[runs.owners]
        yield Runs(batch.owners[runs.owners], starts, runs.counts), mix(
            anchors[runs.starts]
        )


def _compute_anchors(content: Texts, window_size: int) -> np.ndarray:
    """Compute the anchor of the window starting at each byte."""
    gram_size = window_size // 2
    chunk_hashes = content.at_every_byte("<u8") * GOLDEN_GAMMA
    chunk_hashes ^= chunk_hashes >> 32
    min_hashes = np.zeros(len(content.data) - gram_size + 1, np.uint64)
    for offset in (*range(0, gram_size - 8, 8), gram_size - 8):
        min_hashes += chunk_hashes[offset : offset + len(min_hashes)]
        min_hashes *= GOLDEN_GAMMA

    n_covered = 1
    n_substrings = window_size - gram_size + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes
