"""K-d trees for partitioning points across tasks and searching within a task (Bentley 1975).

Distances are squared Euclidean, with each feature's difference divided by a per-feature scale.
Differences are taken before scaling, so that equidistant points on either side tie exactly.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tabforge.models.growing import LEAF_THRESHOLD, Tree, midpoints
from tabforge.models.records import run_starts

POINTS_PER_LEAF = 64
# Approximate limit on the point-box or point-point pairs that a search holds in memory at once.
PAIRS_PER_STEP = 2**17
NO_NEIGHBOUR = np.iinfo(np.int64).max


class KdTree(NamedTuple):
    """A tree whose leaves partition the feature space, with each node's bounding box."""

    tree: Tree
    low: np.ndarray
    high: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, scales: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree using median splits on the feature with the highest scaled variance.

        Splitting stops when a node has at most ``leaf_size`` points or only identical points.
        """
        unbounded = np.full(len(scales), np.inf)
        boxes = [(x, -unbounded, unbounded, 0)]
        splits = []
        for node, (points, low, high, depth) in enumerate(boxes):
            if len(points) <= leaf_size or (points == points[0]).all():
                splits.append((0, LEAF_THRESHOLD, node))
                continue
            stddevs = np.where(
                (points != points[0]).any(axis=0), (points / scales).std(axis=0), -1
            )
            feature = stddevs.argmax()
            values = np.sort(points[:, feature])
            boundaries = np.flatnonzero(values[:-1] < values[1:])
            median_idx = boundaries[abs(2 * boundaries + 2 - len(points)).argmin()]
            threshold = float(midpoints(values[median_idx], values[median_idx + 1]))
            splits.append((feature, threshold, len(boxes)))
            goes_left = points[:, feature] <= threshold
            axis_mask = np.arange(len(scales)) == feature
            boxes.append(
                (
                    points[goes_left],
                    low,
                    np.where(axis_mask, threshold, high),
                    depth + 1,
                )
            )
            boxes.append(
                (
                    points[~goes_left],
                    np.where(axis_mask, threshold, low),
                    high,
                    depth + 1,
                )
            )
        _, low, high, depths = zip(*boxes)
        tree = Tree(*map(np.array, zip(*splits)), max(depths))
        return cls(tree, np.array(low), np.array(high), scales)

    def steps(self, points: np.ndarray) -> list[np.ndarray]:
        """Split points into batches small enough to pair with every leaf or one leaf's points."""
        batch_size = max(
            PAIRS_PER_STEP // max(self.tree.is_leaf.sum(), POINTS_PER_LEAF), 1
        )
        return np.split(points, range(batch_size, len(points), batch_size))

    def within(self, x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point, leaf) pairs with the leaf's box within squared distance ``reach``."""
        pairs = [
            self._within(x, reach, batch) for batch in self.steps(np.arange(len(x)))
        ]
        return tuple(np.hstack(pairs))

    def _within(
        self, x: np.ndarray, reach: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        nodes, pairs = np.zeros(len(points), int), []
        while len(points) or not pairs:
            coords = x[points]
            diffs = coords - coords.clip(self.low[nodes], self.high[nodes])
            in_range = squared_distances(diffs, self.units) <= reach[points]
            points, nodes = points[in_range], nodes[in_range]
            left = self.tree.left[nodes]
            pairs.append(np.stack([points, nodes])[:, left == nodes])
            points = points[left != nodes]
            left = left[left != nodes]
            points = np.tile(points, 2)
            nodes = np.concatenate([left, left + 1])
        return np.hstack(pairs)


def squared_distances(diffs: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Return the squared norms of the scaled differences, with features on the last axis."""
    return sum(
        (diffs[..., feature] / scale) ** 2 for feature, scale in enumerate(scales)
    )


def nearest(
    queries: np.ndarray,
    points: np.ndarray,
    reach: np.ndarray,
    k: int,
    scales: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest neighbours within ``reach``, excluding the query itself.

    Records have an ID ``no`` and coordinates ``x``, and ``points`` must be sorted by ID. Returns
    the neighbours' distances and their indices in ``points``, with ties broken by lowest ID.
    Missing neighbours have infinite distance and index ``NO_NEIGHBOUR``.
    """
    kdtree = KdTree.of(points["x"], scales, POINTS_PER_LEAF)
    point_leaves = kdtree.tree.leaves(points["x"])
    query_leaves = kdtree.tree.leaves(queries["x"])
    by_leaf = np.argsort(point_leaves, kind="stable")
    leaf_offsets = np.searchsorted(
        point_leaves[by_leaf], np.arange(len(kdtree.low) + 1)
    )
    best_dists = np.full((len(queries), k), np.inf)
    best_idx = np.full((len(queries), k), NO_NEIGHBOUR)

    def search_leaves(query_idx: np.ndarray, leaves: np.ndarray) -> None:
        order = np.argsort(leaves)
        for start, end in pairwise([*run_starts(leaves[order]), len(order)]):
            rows = query_idx[order[start:end]]
            leaf = leaves[order[start]]
            members = by_leaf[leaf_offsets[leaf] : leaf_offsets[leaf + 1]]
            dists = squared_distances(
                queries["x"][rows, None] - points["x"][members], scales
            )
            is_valid = (queries["no"][rows, None] != points["no"][members]) & (
                dists <= reach[rows, None]
            )
            dists = np.hstack([best_dists[rows], np.where(is_valid, dists, np.inf)])
            indices = np.hstack(
                [best_idx[rows], np.where(is_valid, members, NO_NEIGHBOUR)]
            )
            top_k = np.lexsort((indices, dists))[:, :k]
            best_dists[rows], best_idx[rows] = (
                np.take_along_axis(a, top_k, 1) for a in (dists, indices)
            )

    # Sort queries by leaf for spatial locality, so that each batch visits only a few leaves.
    for batch in kdtree.steps(np.argsort(query_leaves, kind="stable")):
        search_leaves(batch, query_leaves[batch])
        batch_idx, leaves = kdtree.within(
            queries["x"][batch], np.minimum(reach[batch], best_dists[batch, -1])
        )
        is_other_leaf = leaves != query_leaves[batch[batch_idx]]
        search_leaves(batch[batch_idx[is_other_leaf]], leaves[is_other_leaf])
    return best_dists, best_idx
