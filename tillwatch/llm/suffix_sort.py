"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004), for many groups of suffixes at once.

Multikey quicksort orders suffixes by their first bytes, which separates most of them. The remaining ties
share a long prefix that quicksort would rescan for every pivot, so they are sorted with blind tries instead.
A blind trie stores only the positions where its strings branch, so inserting a suffix takes one comparison.

Both phases are vectorized across all groups.
"""

import numpy as np

from tillwatch.llm.arrays import mix, lengths_to_offsets
from tillwatch.llm.texts import Texts

KEY_BYTES = 8
SHALLOW_BYTES = 2 * KEY_BYTES


def suffix_ranks(
    texts: Texts, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array: the number of input suffixes that sort before it.

    Suffixes sort by group ID, a small non-negative integer, then by their first `depth` bytes. Ties share a
    rank. Every suffix must have at least `depth` bytes, and `depth` must be at least `SHALLOW_BYTES`.
    """
    keys = texts.at_every_byte(">u8")
    # The last suffix in a group becomes its pivot or trie root, so permute the input to randomize that choice.
    permutation = np.argsort(
        mix(np.arange(len(starts))).astype(np.uint16), kind="stable"
    )
    starts = starts[permutation]
    ranks = _multikey_quicksort(keys, starts, group_ids[permutation])

    is_tied = np.bincount(ranks) > 1
    tied_indices = np.flatnonzero(is_tied[ranks])
    if len(tied_indices) and depth > SHALLOW_BYTES:
        trie_ids = (np.cumsum(is_tied) - 1)[ranks[tied_indices]]
        ranks[tied_indices] += _BlindTries(
            _extract_deep_keys(keys, starts[tied_indices], depth), trie_ids
        ).ranks()

    ranks_in_input_order = np.empty_like(ranks)
    ranks_in_input_order[permutation] = ranks
    return ranks_in_input_order


def _multikey_quicksort(
    keys: np.ndarray, starts: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Rank suffixes by group ID and their first `SHALLOW_BYTES` bytes.

    Each pass splits every active partition three ways. Suffixes equal to the pivot advance to their next key.
    """
    ranks = np.empty(len(starts), np.int64)
    suffix_ids = np.arange(len(starts))
    partition_ids = group_ids
    partition_ranks = lengths_to_offsets(np.bincount(group_ids))[:-1]
    partition_depths = np.zeros(len(partition_ranks), np.int64)
    while len(suffix_ids):
        key = keys[starts + partition_depths[partition_ids]].astype(np.uint64)
        pivots = np.empty(len(partition_ranks), np.uint64)
        pivots[partition_ids] = key
        pivot = pivots[partition_ids]
        child_ids = 3 * partition_ids + (key >= pivot) + (key > pivot)

        sizes = np.bincount(child_ids, minlength=3 * len(partition_ranks))
        child_ranks = np.repeat(partition_ranks, 3)
        child_depths = np.repeat(partition_depths, 3)
        child_ranks[1::3] += sizes[0::3]
        child_ranks[2::3] += sizes[0::3] + sizes[1::3]
        child_depths[1::3] += KEY_BYTES
        ranks[suffix_ids] = child_ranks[child_ids]

        is_active = (sizes > 1) & (child_depths < SHALLOW_BYTES)
        pending = np.flatnonzero(is_active[child_ids])
        active_children = np.flatnonzero(is_active)
        suffix_ids = suffix_ids[pending]
        starts = starts[pending]
        partition_ids = (np.cumsum(is_active) - 1)[child_ids[pending]]
        partition_ranks = child_ranks[active_children]
        partition_depths = child_depths[active_children]
    return ranks


def _extract_deep_keys(keys: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bytes from `SHALLOW_BYTES` up to `depth` as a row of keys. The last two may overlap."""
    positions = np.minimum(
        np.arange(SHALLOW_BYTES, depth, KEY_BYTES), depth - KEY_BYTES
    )
    return keys[starts[:, None] + positions].astype(np.uint64)


class _BlindTries:
    """One binary blind trie per group of strings.

    `_links` holds the root of each trie, followed by the two children of each internal node. A link is either
    an internal node ID or, for a leaf, the bitwise complement of its string ID.
    """

    def __init__(self, strings: np.ndarray, trie_ids: np.ndarray) -> None:
        self._strings = strings
        self._roots = trie_ids.max() + 1
        self._nodes = 0
        self._links = np.empty(self._roots + 2 * len(strings), np.int64)
        self._branch_bits = np.empty(len(strings), np.int64)
        self._leaves = np.arange(len(strings))

        self._links[trie_ids] = ~self._leaves
        pending = np.flatnonzero(self._links[trie_ids] != ~self._leaves)
        while len(pending):
            pending = self._insert(pending, trie_ids[pending])

    def _bit(self, string_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._strings[string_ids, positions >> 6].view(np.int64)
            >> (63 - (positions & 63))
        ) & 1

    def _descend(
        self, string_ids: np.ndarray, roots: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Return the link index where each string reaches a leaf, or a node branching at or after its stop bit."""
        link_indices = roots.copy()
        active = np.arange(len(string_ids))
        while len(active):
            active = active[self._links[link_indices[active]] >= 0]
            active = active[
                self._branch_bits[self._links[link_indices[active]]] < stop_bits[active]
            ]
            nodes = self._links[link_indices[active]]
            link_indices[active] = (
                self._roots
                + 2 * nodes
                + self._bit(string_ids[active], self._branch_bits[nodes])
            )
        return link_indices

    def _insert(self, string_ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Map duplicates to existing leaves and insert at most one new string per link. Return the IDs to retry."""
        leaves = ~self._links[
            self._descend(
                string_ids, roots, np.full(len(string_ids), 64 * self._strings.shape[1])
            )
        ]
        self._leaves[string_ids] = leaves
        differences = self._strings.take(string_ids, axis=0) ^ self._strings.take(
            leaves, axis=0
        )
        mismatches = np.flatnonzero(differences.any(axis=1))
        string_ids = string_ids[mismatches]
        roots = roots[mismatches]
        differences = differences[mismatches]
        branch_bits = np.unpackbits(
            differences.astype(">u8").view(np.uint8), axis=1
        ).argmax(axis=1)

        link_indices, first_indices = np.unique(
            self._descend(string_ids, roots, branch_bits), return_index=True
        )
        inserted_ids = string_ids[first_indices]
        nodes = np.arange(self._nodes, self._nodes + len(first_indices))
        sides = self._bit(inserted_ids, branch_bits[first_indices])
        self._nodes += len(nodes)
        self._branch_bits[nodes] = branch_bits[first_indices]
        self._links[self._roots + 2 * nodes + sides] = ~inserted_ids
        self._links[self._roots + 2 * nodes + 1 - sides] = self._links[link_indices]
        self._links[link_indices] = nodes
        self._leaves[inserted_ids] = inserted_ids
        return np.delete(string_ids, first_indices)

    def ranks(self) -> np.ndarray:
        """Return each string's rank within its trie: the number of strings in leaves to the left of its own."""
        links = self._links[: self._roots + 2 * self._nodes]
        levels, level = [], np.arange(self._roots)
        while len(parents := level[links[level] >= 0]):
            left_children = self._roots + 2 * links[parents]
            levels.append((parents, left_children))
            level = np.concatenate([left_children, left_children + 1])

        leaf_links = np.flatnonzero(links < 0)
        subtree_sizes, offsets = np.zeros((2, len(links)), np.int64)
        subtree_sizes[leaf_links] = np.bincount(self._leaves)[~links[leaf_links]]
        for parents, left_children in reversed(levels):
            subtree_sizes[parents] = (
                subtree_sizes[left_children] + subtree_sizes[left_children + 1]
            )
        for parents, left_children in levels:
            offsets[left_children], offsets[left_children + 1] = (
                offsets[parents],
                offsets[parents] + subtree_sizes[left_children],
            )

        leaf_ranks = np.zeros(len(self._leaves), np.int64)
        leaf_ranks[~links[leaf_links]] = offsets[leaf_links]
        return leaf_ranks[self._leaves]
