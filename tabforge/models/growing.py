"""Array-based trees, with the split constraints and numeric helpers shared by all tree growers.

Splits minimise the target's weighted squared error, which for a 0/1 target is the same as
minimising Gini impurity. The additive statistics (``amounts``) of a set of rows are its total
weight and weighted target sum, followed by any other sums the grower tracks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabforge.models.bootstrap import random_uint64

WEIGHT, TARGET, ROWS = 0, 1, 2
# No value exceeds this threshold, so a row that has reached a leaf stays there.
LEAF_THRESHOLD = float(np.finfo(float).max)
# Splits tie if their gains differ by at most this fraction of the node's squared error.
TIE_TOLERANCE = 1e-9
# Up to this many nodes, comparing whole columns is faster than per-row traversal.
SMALL_TREE_THRESHOLD = 15
LEVELS_PER_STRIDE = 10
# Batch size that keeps the working set in the CPU cache.
ROWS_PER_TURN = 2**14
# Maximum number of predicate results an evaluator caches. Each takes one bit per row.
MAX_CACHED_PREDICATES = 1_024


class BitsetTreeEvaluator:
    """Routes the rows of one matrix through many trees, caching predicate results across them.

    The rows at a node are stored as a bitset, so one instruction advances 64 rows by a level.
    """

    def __init__(self, x: np.ndarray) -> None:
        self.x, self.outcomes = x, {}
        self.low = x.min(axis=0).tolist()
        self.high = x.max(axis=0).tolist()

    def located(
        self, tree: "Tree", nodes: np.ndarray, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``row_mask`` that reach a leaf in ``nodes``, and its index there."""
        features = tree.feature.tolist()
        thresholds = tree.cut.tolist()
        lefts = tree.left.tolist()
        index_by_node = {node: i for i, node in enumerate(nodes.tolist())}
        path_nodes = set(index_by_node)
        for node in np.flatnonzero(~tree.is_leaf)[::-1].tolist():
            if lefts[node] in path_nodes or lefts[node] + 1 in path_nodes:
                path_nodes.add(node)

        stack = [(0, _to_bitset(row_mask))]
        # One bitset for the matched rows, plus one bit plane for each bit of their node index.
        n_bits = (len(nodes) - 1).bit_length()
        matched, *bit_planes = np.zeros((1 + n_bits, len(stack[0][1])), np.uint64)
        while stack:
            node, rows = stack.pop()
            if node in index_by_node:
                matched |= rows
                for bit, plane in enumerate(bit_planes):
                    if index_by_node[node] >> bit & 1:
                        plane |= rows
            elif node in path_nodes:
                feature = features[node]
                threshold = thresholds[node]
                left = lefts[node]
                if self.low[feature] <= threshold < self.high[feature]:
                    right_rows = rows & self._above(feature, threshold)
                    stack += [(left, rows ^ right_rows), (left + 1, right_rows)]
                else:
                    stack.append((left + (threshold < self.low[feature]), rows))

        node_idx = np.zeros(len(self.x), np.min_scalar_type(len(nodes)))
        for plane in reversed(bit_planes):
            node_idx += node_idx
            node_idx += self._marks(plane)
        row_idx = np.flatnonzero(self._marks(matched).view(bool))
        return row_idx, node_idx.take(row_idx).astype(np.intp)

    def reaches(
        self, features: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the feature ranges that overlap the data's min/max range."""
        return (low <= np.take(self.high, features)) & (
            np.take(self.low, features) <= high
        )

    def _above(self, feature: int, threshold: float) -> np.ndarray:
        bitset = self.outcomes.get((feature, threshold))
        if bitset is None:
            bitset = _to_bitset(self.x[:, feature] > threshold)
            if len(self.outcomes) < MAX_CACHED_PREDICATES:
                self.outcomes[feature, threshold] = bitset
        return bitset

    def _marks(self, bitset: np.ndarray) -> np.ndarray:
        return np.unpackbits(bitset.view(np.uint8), count=len(self.x))


def _to_bitset(mask: np.ndarray) -> np.ndarray:
    words = np.zeros((len(mask) + 63) // 64, np.uint64)
    words.view(np.uint8)[: (len(mask) + 7) // 8] = np.packbits(mask)
    return words


class TrainingData(NamedTuple):
    """Training data for a tree. Each entry, or cell, aggregates ``rows`` rows with identical ``x``.

    Cells with zero weight are ignored. A boolean target is cheaper to aggregate but does not
    support ``extras``. Trees that read the same cells may share a bitset evaluator (``sieve``).
    Providing ``grid.sole_values`` makes a numeric target cheaper to aggregate.
    """

    x: np.ndarray
    bins: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    rows: np.ndarray
    extras: Sequence[np.ndarray] = ()
    sieve: BitsetTreeEvaluator | None = None
    sole_values: np.ndarray | None = None

    def located(self, tree: "Tree", nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-weight cells that reach a leaf in ``nodes``, and its index there."""
        if self.sieve:
            return self.sieve.located(tree, nodes, self.weight > 0)
        node_idx = tree.places_among(nodes, self.x)
        cells = np.flatnonzero((node_idx >= 0) & (self.weight > 0))
        return cells, node_idx[cells]


class SplitConstraints(NamedTuple):
    """Constraints on which nodes may split and on which features. Sizes are unweighted counts."""

    max_depth: int | None
    min_leaf: int = 1
    min_split: int = 2
    features_per_split: int | None = None

    def may_split(self, depths: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that satisfy the depth and size limits for splitting."""
        below_max_depth = self.max_depth is None or depths < self.max_depth
        return below_max_depth & (row_counts >= max(2 * self.min_leaf, self.min_split))

    def tries_all(self, n_features: int) -> bool:
        """Return whether every feature is a split candidate at every node."""
        return (self.features_per_split or n_features) >= n_features

    def candidates(self, seeds: np.ndarray, n_features: int) -> np.ndarray:
        """Return a mask of the randomly sampled features that each node evaluates first."""
        shuffled = random_uint64(seeds, 3 + np.arange(n_features)).argsort(axis=1)
        return shuffled < (self.features_per_split or n_features)


class Tree(NamedTuple):
    """A tree's structure, stored as parallel arrays with one entry per node.

    A row goes to node ``left`` if its value of ``feature`` is at most the threshold ``cut``, and
    to ``left + 1`` otherwise. Children come after their parent, and a leaf is its own left child.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.left == np.arange(len(self.left))

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf reached by each row of a matrix of shape ``(n_rows, n_features)``."""
        if len(self.left) > SMALL_TREE_THRESHOLD:
            return self.leaves_below(np.zeros(len(x), np.intp), x)
        nodes = np.zeros(len(x), np.uint8)
        for node, left in enumerate(self.left.tolist()):
            if left != node:
                goes_right = x[:, self.feature[node]] > self.cut[node]
                nodes += (nodes == node).view(np.uint8) * (
                    goes_right.view(np.uint8) + left - node
                )
        return nodes.astype(np.intp)

    def leaves_below(self, start_nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Like :meth:`leaves`, but traverse from a separate start node for each row."""
        feature = self.feature.astype(np.intp)
        left = self.left.astype(np.intp)
        values = x.ravel()
        nodes = start_nodes.astype(np.intp)
        for start in range(0, len(x), ROWS_PER_TURN):
            rows = np.arange(start, min(start + ROWS_PER_TURN, len(x)))
            while len(rows):
                current = nodes[rows]
                row_offsets = rows * x.shape[1]
                for _ in range(min(self.depth or 1, LEVELS_PER_STRIDE)):
                    feature_values = values.take(row_offsets + feature.take(current))
                    current = left.take(current) + (
                        feature_values > self.cut.take(current)
                    )
                nodes[rows] = current
                rows = rows.compress(left.take(current) != current)
        return nodes

    def places_among(self, nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return the index in ``nodes`` of each row's leaf, or -1 if it is not listed."""
        node_idx = np.full(len(self.left), -1)
        node_idx[nodes] = np.arange(len(nodes))
        return node_idx.take(self.leaves(x))


class Splits(NamedTuple):
    """Each node's best split and child statistics. ``made`` flags the splits to apply."""

    made: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


class GrowingTree:
    """A tree under construction, with each node's depth, statistics, gain and random seed."""

    def __init__(self, n_features: int, seed: int = 0) -> None:
        self.n_features = n_features
        self.tree = Tree(np.int16([0]), np.array([LEAF_THRESHOLD]), np.int32([0]), 0)
        self.depths = np.int32([0])
        self.amounts = np.empty((0, 0))
        self.node_gains = np.zeros(1)
        self.seeds = np.uint64([seed])

    @property
    def gains(self) -> np.ndarray:
        """The total reduction in squared error from the splits on each feature."""
        return np.bincount(self.tree.feature, self.node_gains, self.n_features)

    @property
    def means(self) -> np.ndarray:
        """Each node's mean target; 0 if it has no rows."""
        weight, target = self.amounts.T[: TARGET + 1]
        return np.divide(target, weight, out=np.zeros_like(target), where=weight > 0)

    def grow(self, nodes: np.ndarray, splits: Splits) -> np.ndarray:
        """Apply the splits to the given leaves and return the new child nodes."""
        if not self.tree.depth:
            self.amounts = splits.sides.sum(axis=1)
        has_split = splits.made
        parents = nodes[has_split]
        children = len(self.tree.left) + np.arange(2 * len(parents), dtype=np.int32)
        feature = np.append(self.tree.feature, np.zeros_like(children, np.int16))
        threshold = np.append(self.tree.cut, np.full(len(children), LEAF_THRESHOLD))
        left = np.append(self.tree.left, children)
        self.node_gains = np.append(self.node_gains, np.zeros(len(children)))
        feature[parents], threshold[parents] = (
            splits.feature[has_split],
            splits.cut[has_split],
        )
        left[parents], self.node_gains[parents] = children[::2], splits.gain[has_split]
        self.depths = np.append(self.depths, np.repeat(self.depths[parents] + 1, 2))
        self.seeds = np.append(self.seeds, derive_child_seeds(self.seeds[parents]))
        self.tree = Tree(feature, threshold, left, int(self.depths.max()))
        child_stats = splits.sides[has_split].reshape(-1, self.amounts.shape[1])
        self.amounts = np.vstack([self.amounts, child_stats])
        return children


def derive_child_seeds(seeds: np.ndarray) -> np.ndarray:
    """Derive two seeds per parent, so a node's seed depends on its path, not where it is grown."""
    return random_uint64(seeds, np.array([1, 2])).ravel()


def normalize_gains(gains: np.ndarray) -> np.ndarray:
    """Scale the gains to sum to 1, unless they are all zero."""
    return gains / (gains.sum() or 1)


def split_gains(
    left: np.ndarray, right: np.ndarray, min_gap: float = 0.0
) -> np.ndarray:
    """Return each split's reduction in squared error, or 0 for child means within ``min_gap``."""
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        gap = left[TARGET] / left[WEIGHT] - right[TARGET] / right[WEIGHT]
        gains = (
            gap * gap * left[WEIGHT] * right[WEIGHT] / (left[WEIGHT] + right[WEIGHT])
        )
    return np.where((abs(gap) > min_gap) & (gains > 0), gains, 0)


def min_max_by_key(
    keys: np.ndarray, n_keys: int, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of ``low`` and the maximum of ``high`` per key. Both must be float64."""
    minima = np.full(n_keys, np.inf)
    maxima = np.full(n_keys, -np.inf)
    # Unpickled arrays carry a copy of their dtype, which makes ``at`` 10x slower without the view.
    np.minimum.at(minima, keys, low.view(float))
    np.maximum.at(maxima, keys, high.view(float))
    return minima, maxima


def pack_as_complex(real: np.ndarray, imag: np.ndarray) -> np.ndarray:
    """Pack two arrays into one complex array so that a single aggregation sums both."""
    packed = np.empty(len(real), complex)
    packed.real, packed.imag = real, imag
    return packed


def midpoints(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds, falling back to ``low`` where no double lies in between."""
    middle = low / 2 + high / 2
    return np.where((low <= middle) & (middle < high), middle, low)
