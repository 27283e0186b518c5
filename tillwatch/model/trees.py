"""NumPy routines that run on executors to grow an isolation tree and score a batch of rows.

The trees follow Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Scoring replaces tree traversal
with leaf bitmasks, based on Lucchese et al., "QuickScorer" (SIGIR 2015), so a row costs
one lookup per feature instead of one step per level of every tree.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

EULER_GAMMA = 0.5772156649
LEAF = -1

WORD_BITS = 64
# Sized so that a block's masks and a chunk's working set stay in the CPU cache.
WORDS_PER_BLOCK = 32
ROWS_PER_CHUNK = 512


def average_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected path length needed to isolate one of `n_rows` rows."""
    n = np.asarray(n_rows, dtype=float)
    estimate = 2 * (np.log(np.maximum(n - 1, 1)) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(n <= 2, n - 1, estimate)


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """Split a sample at random, breadth first, until its rows are isolated or the depth limit is reached.

    Each node is (node_id, feature_no, cut, left_id, right_id, node_depth, n_rows).
    """
    max_depth = (len(sample) - 1).bit_length()
    queue, nodes = [(sample, 0)], []
    for node_id, (rows, depth) in enumerate(queue):
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if depth == max_depth or not splittable.size:
            nodes.append((node_id, LEAF, 0.0, node_id, node_id, depth, len(rows)))
            continue
        feature_no = splittable[rng.integers(splittable.size)]
        fraction = rng.random()
        threshold = low[feature_no] * (1 - fraction) + high[feature_no] * fraction
        if not low[feature_no] <= threshold < high[feature_no]:
            threshold = low[feature_no]
        goes_left = rows[:, feature_no] <= threshold
        nodes.append(
            (
                node_id,
                feature_no,
                threshold,
                len(queue),
                len(queue) + 1,
                depth,
                len(rows),
            )
        )
        queue += [(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)]
    return nodes


def _compute_node_bounds(
    nodes: pd.DataFrame, thresholds: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin range [start, stop) that reaches each node, per feature."""
    node_index = pd.MultiIndex.from_frame(nodes[["tree_id", "node_id"]])
    left, right = (
        node_index.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_id", child_col]]))
        for child_col in ("left_id", "right_id")
    )
    feature, threshold, depth = (
        nodes[name].to_numpy() for name in ("feature_no", "cut", "node_depth")
    )
    first_right_bin = np.zeros(len(nodes), np.int32)
    for feature_no, values in enumerate(thresholds):
        first_right_bin[feature == feature_no] = (
            np.searchsorted(values, threshold[feature == feature_no]) + 1
        )

    start = np.zeros((len(nodes), len(thresholds)), np.int32)
    stop = start + np.array([len(values) + 1 for values in thresholds], np.int32)
    for level in range(depth.max()):
        parents = np.flatnonzero((depth == level) & (feature != LEAF))
        for children in (left[parents], right[parents]):
            start[children], stop[children] = start[parents], stop[parents]
        split_feature = feature[parents]
        split_bin = first_right_bin[parents]
        stop[left[parents], split_feature] = np.minimum(
            stop[parents, split_feature], split_bin
        )
        start[right[parents], split_feature] = np.maximum(
            start[parents, split_feature], split_bin
        )
    return start, np.maximum(start, stop)


def _build_leaf_masks(
    start: np.ndarray, stop: np.ndarray, word: np.ndarray, bit: np.ndarray, n_bins: int
) -> tuple:
    """Return one feature's reachable-leaf bitmasks, run-length encoded over bins as (run lengths, masks)."""
    edges = np.unique(np.concatenate([[0, n_bins], start, stop]))
    toggles = np.zeros((len(edges), word[-1] + 1), np.uint64)
    for bound in (start, stop):
        np.bitwise_xor.at(
            toggles, (np.searchsorted(edges, bound), word), 1 << bit.astype(np.uint64)
        )
    return np.diff(edges), np.bitwise_xor.accumulate(toggles)[:-1]


def build_leaf_index(nodes: pd.DataFrame, n_features: int) -> tuple:
    """Build lookup tables for `total_path_length` as plain arrays that scale linearly with forest size.

    Split thresholds divide each feature into bins, and a leaf covers one bin range per feature.
    Each leaf is assigned one bit in a word shared only with leaves of the same tree.
    """
    nodes = nodes.sort_values(["tree_id", "node_id"], ignore_index=True)
    thresholds = [
        np.unique(nodes["cut"][nodes["feature_no"] == i]) for i in range(n_features)
    ]
    start, stop = _compute_node_bounds(nodes, thresholds)

    leaves = nodes[nodes["feature_no"] == LEAF]
    path_lengths = leaves["node_depth"].to_numpy() + average_path_length(
        leaves["n_rows"]
    )
    bits = leaves.groupby("tree_id").cumcount().to_numpy() % WORD_BITS
    block_nos, words = np.divmod(np.cumsum(bits == 0) - 1, WORDS_PER_BLOCK)

    blocks = []
    for block_no in range(block_nos[-1] + 1):
        in_block = block_nos == block_no
        leaf_idx, word, bit = leaves.index[in_block], words[in_block], bits[in_block]
        masks = [
            _build_leaf_masks(
                start[leaf_idx, i], stop[leaf_idx, i], word, bit, len(thresholds[i]) + 1
            )
            for i in range(n_features)
        ]
        # The extra last column handles words with no set bit, which contribute zero.
        length_by_bit = np.zeros((word[-1] + 1, WORD_BITS + 1))
        length_by_bit[word, bit] = path_lengths[in_block]
        blocks.append((masks, length_by_bit))
    return thresholds, blocks


def total_path_length(leaf_index: tuple, features: Sequence[np.ndarray]) -> np.ndarray:
    """Sum each row's path lengths over all trees, given one array per scaled feature.

    ANDing the masks of a row's bins leaves exactly one bit set per tree, which identifies the exit leaf.
    """
    thresholds, blocks = leaf_index
    bins = [
        np.searchsorted(values, column) for values, column in zip(thresholds, features)
    ]
    totals = np.zeros(len(features[0]))
    for masks, length_by_bit in blocks:
        lookups = [
            (
                table,
                np.repeat(np.arange(len(run_lengths)), run_lengths).take(feature_bins),
            )
            for (run_lengths, table), feature_bins in zip(masks, bins)
        ]
        word_offsets = np.arange(len(length_by_bit)) * (WORD_BITS + 1)
        for start in range(0, len(totals), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            feature_masks = (
                table.take(mask_idx[chunk], axis=0) for table, mask_idx in lookups
            )
            leaf_mask = next(feature_masks)
            for feature_mask in feature_masks:
                leaf_mask &= feature_mask
            leaf_mask -= 1
            totals[chunk] += length_by_bit.take(
                np.bitwise_count(leaf_mask) + word_offsets
            ).sum(axis=1)
    return totals


# Pickle this module into task closures, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
