"""A packed R-tree over the count vectors of sets (based on Zhang et al. 2017).

Each set's elements are hashed into buckets, and the per-bucket counts form a point. The overlap of
two sets is at most the sum of the element-wise minima of their counts. Each bounding box stores the
element-wise maxima of its points, so the same sum bounds the overlap with every point in the box.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

from tabforge.llm.arrays import concat_ranges

FAN_OUT = 8
PACKING_DIMENSIONS = 4
PAIRS_PER_STEP = 2_048
STEPS_PER_SELECTION = 256

# Probe indices, point indices, and an upper bound on each pair's similarity.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Points(NamedTuple):
    """Sets as count vectors. Only sets with the same ``tile`` and different ``label`` are paired.

    ``reach`` is an additional upper bound on a set's overlap with another set.
    """

    tile: np.ndarray
    label: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "Points":
        """Return the points at the given indices."""
        return Points(*[values[indices] for values in self])

    def reduced(self, reducer: np.ufunc) -> "Points":
        """Compute one bounding box corner for each group of ``FAN_OUT`` consecutive points."""
        offsets = np.arange(0, len(self.tile), FAN_OUT)
        return Points(*[reducer.reduceat(values, offsets) for values in self])


class CountTree:
    """An R-tree stored as lower and upper bounding box corners per level, from leaves to root."""

    def __init__(self, points: Points) -> None:
        self.order = _packing_order(points)
        self.levels = [(points.take(self.order),) * 2]
        while len(self.levels[-1][0].tile) > 1:
            low, high = self.levels[-1]
            self.levels.append((low.reduced(np.minimum), high.reduced(np.maximum)))

    def search(self, probes: Points, min_percent: int) -> Iterator[Pairs]:
        """Yield probe-point pairs whose Jaccard upper bound is at least ``min_percent`` percent."""
        all_probe_idx = np.arange(len(probes.tile))
        stack = [(len(self.levels) - 1, all_probe_idx, np.zeros_like(all_probe_idx))]
        while stack:
            level, probe_idx, box_idx = stack.pop()
            if len(probe_idx) > PAIRS_PER_STEP:
                stack.append(
                    (level, probe_idx[PAIRS_PER_STEP:], box_idx[PAIRS_PER_STEP:])
                )
                probe_idx = probe_idx[:PAIRS_PER_STEP]
                box_idx = box_idx[:PAIRS_PER_STEP]
            probe_idx, box_idx, bounds = _filter_by_bound(
                probes, probe_idx, *self.levels[level], box_idx, min_percent
            )
            if level == 0:
                yield probe_idx, self.order[box_idx], bounds
            elif len(probe_idx):
                child_level_size = len(self.levels[level - 1][0].tile)
                n_children = np.minimum(child_level_size - FAN_OUT * box_idx, FAN_OUT)
                child_idx = concat_ranges(FAN_OUT * box_idx, n_children)
                stack.append((level - 1, np.repeat(probe_idx, n_children), child_idx))


def top_candidates(candidates: Iterable[Pairs], n: int) -> Pairs:
    """Return the top ``n`` pairs per probe, ranked by similarity upper bound."""
    top_pairs = np.empty(0, int), np.empty(0, int), np.empty(0)
    for batch in batched(candidates, STEPS_PER_SELECTION):
        probe_idx, point_idx, bounds = map(np.concatenate, zip(top_pairs, *batch))
        order = np.lexsort((-bounds, probe_idx))
        order = order[concat_ranges(0, np.bincount(probe_idx)) < n]
        top_pairs = probe_idx[order], point_idx[order], bounds[order]
    return top_pairs


def _packing_order(points: Points) -> np.ndarray:
    """Return indices that sort by tile, label (if it can fill a box), size bucket and counts."""
    _, label_idx, label_counts = np.unique(
        points.label, return_inverse=True, return_counts=True
    )
    label_key = np.where(label_counts[label_idx] >= FAN_OUT, label_idx, -1)
    size_bucket = np.log(points.size) // np.log(1.05)
    top_variance_dims = np.argsort(points.counts.var(axis=0))[-PACKING_DIMENSIONS:]
    return np.lexsort(
        (*points.counts[:, top_variance_dims].T, size_bucket, label_key, points.tile)
    )


def _filter_by_bound(
    probes: Points,
    probe_idx: np.ndarray,
    low: Points,
    high: Points,
    box_idx: np.ndarray,
    min_percent: int,
) -> Pairs:
    tile = probes.tile[probe_idx]
    label = probes.label[probe_idx]
    in_tile = (low.tile[box_idx] <= tile) & (tile <= high.tile[box_idx])
    is_candidate = in_tile & (
        (low.label[box_idx] != label) | (high.label[box_idx] != label)
    )
    probe_idx = probe_idx[is_candidate]
    box_idx = box_idx[is_candidate]
    overlap = np.minimum(probes.counts[probe_idx], high.counts[box_idx]).sum(axis=1)
    overlap = np.minimum(
        overlap, np.minimum(probes.reach[probe_idx], high.reach[box_idx])
    )
    union = probes.size[probe_idx] + low.size[box_idx] - overlap
    can_match = 100 * overlap >= min_percent * union
    return (
        probe_idx[can_match],
        box_idx[can_match],
        overlap[can_match] / union[can_match],
    )
