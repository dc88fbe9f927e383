"""Grow a random forest tree by one level: build histograms per block, then merge them and split."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from starmart.learning import SEED

# A row goes to node `left`, or to `left + 1` if its bin for `feature` exceeds `last_bin`.
# A leaf points to itself. `drawn` holds the node's sample count per class.
_NODE = np.dtype(
    [
        ("drawn", "i8", 2),
        ("feature", "i8"),
        ("last_bin", "i8"),
        ("left", "i8"),
        ("gain", "f8"),
    ]
)

# Sparse (indices, sums) form of a flattened [candidate feature, active leaf, class, bin] array.
Histogram = tuple[np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A tree with `nodes` in level order, active leaves (`growing`) and their candidate features."""

    number: int
    depth: int
    nodes: np.ndarray
    growing: np.ndarray
    candidates: np.ndarray


def init_tree(tree_id: int, num_features: int, num_candidates: int) -> Tree:
    """Create a single-leaf tree that considers `num_candidates` random features per node."""
    nodes = _make_leaves(np.zeros((1, 2), np.int64), 0)
    return Tree(
        tree_id,
        0,
        nodes,
        np.arange(1),
        _sample_candidate_features(tree_id, 0, 1, num_features, num_candidates),
    )


def build_histogram(
    tree: Tree,
    bins: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    width: int,
) -> Histogram:
    """Sum `sample_counts` into `width` bins per candidate feature, active leaf and class."""
    if not len(tree.growing):
        return np.zeros(0, np.int64), np.zeros(0)
    row_indices = np.flatnonzero(sample_counts)
    row_offsets = row_indices * bins.shape[1]
    node_ids = np.zeros_like(row_indices)
    for _ in range(tree.depth):
        row_bins = bins.take(row_offsets + tree.nodes["feature"].take(node_ids))
        node_ids = tree.nodes["left"].take(node_ids) + (
            row_bins > tree.nodes["last_bin"].take(node_ids)
        )

    # Inactive leaves share one extra slot, which is sliced off the result.
    node_slots = np.full(len(tree.nodes), len(tree.growing))
    size = len(tree.growing) * 2 * width
    node_slots[tree.growing] = range(len(tree.growing))
    row_slots = node_slots.take(node_ids)
    weights = sample_counts.take(row_indices).astype(float)
    bin_offsets = (2 * row_slots + labels.take(row_indices)) * width
    candidate_bins = (
        bins.take(row_offsets + feature.take(row_slots, mode="clip"))
        for feature in tree.candidates.T
    )
    sums = np.hstack(
        [
            np.bincount(bin_offsets + row_bins, weights, size)[:size]
            for row_bins in candidate_bins
        ]
    )
    indices = np.flatnonzero(sums)
    return indices, sums[indices]


def split_leaves(
    tree: Tree,
    histograms: Iterable[Histogram],
    class_weights: np.ndarray,
    num_features: int,
    width: int,
) -> Tree:
    """Apply the split with the highest Gini gain to each active leaf, if that gain is positive."""
    indices, sums = map(np.hstack, zip(*histograms))
    num_leaves, num_candidates = tree.candidates.shape
    dense_histogram = np.bincount(
        indices, sums, num_candidates * num_leaves * 2 * width
    ).reshape(num_candidates, num_leaves, 2, width)
    left_counts = (
        dense_histogram.cumsum(axis=3)
        .transpose(1, 0, 3, 2)
        .reshape(num_leaves, num_candidates * width, 2)
    )
    parent_counts = left_counts[:, -1:]
    right_counts = parent_counts - left_counts
    child_impurity = sum(
        counts @ class_weights * gini_impurity(counts, class_weights)
        for counts in (left_counts, right_counts)
    )
    gains = gini_impurity(parent_counts, class_weights) - _share(
        child_impurity, parent_counts @ class_weights
    )
    gains[(left_counts @ class_weights == 0) | (right_counts @ class_weights == 0)] = 0

    splittable = np.flatnonzero(gains.max(axis=1) > 0)
    best_splits = gains[splittable].argmax(axis=1)
    parents = tree.growing[splittable]
    nodes = tree.nodes.copy()
    nodes["drawn"][tree.growing] = parent_counts[:, 0]
    nodes["feature"][parents] = tree.candidates[splittable, best_splits // width]
    nodes["last_bin"][parents] = best_splits % width
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(splittable))
    nodes["gain"][parents] = gains[splittable, best_splits]

    child_counts = np.hstack(
        [left_counts[splittable, best_splits], right_counts[splittable, best_splits]]
    ).reshape(-1, 2)
    active_leaves = len(nodes) + np.flatnonzero(child_counts.all(axis=1))
    depth = tree.depth + 1
    candidates = _sample_candidate_features(
        tree.number, depth, len(active_leaves), num_features, num_candidates
    )
    nodes = np.concatenate([nodes, _make_leaves(child_counts, len(nodes))])
    return Tree(tree.number, depth, nodes, active_leaves, candidates)


def gini_impurity(class_counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity of binary `class_counts`, weighted by `class_weights`."""
    positive_rate = _share(
        class_counts[..., 1] * class_weights[1], class_counts @ class_weights
    )
    return 2 * positive_rate * (1 - positive_rate)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)


def _make_leaves(class_counts: np.ndarray, first: int) -> np.ndarray:
    nodes = np.zeros(len(class_counts), _NODE)
    nodes["drawn"], nodes["left"] = class_counts, first + np.arange(len(class_counts))
    nodes["last_bin"] = np.iinfo(np.int64).max
    return nodes


def _sample_candidate_features(
    tree_id: int, depth: int, num_leaves: int, num_features: int, num_candidates: int
) -> np.ndarray:
    random_keys = np.random.default_rng([SEED, tree_id, depth]).random(
        (num_leaves, num_features)
    )
    return np.sort(random_keys.argsort(axis=1)[:, :num_candidates], axis=1)
