"""Feature binning for the histograms used in tree training."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import finite
from tabforge.models.base import NoTrainingRows
from tabforge.models.growing import Tree, min_max_by_key
from tabforge.models.samples import PART_COL, Samples
from tabforge.operators.quantiles import value_bins

DEFAULT_BINS = 255
# Tasks store bin indices as int16.
MAX_BINS_LIMIT = 2**15 - 1


class FeatureGrid(NamedTuple):
    """Ascending bin edges per feature, giving the lower bound of every bin except the first.

    Each bin ends just above its maximum value among the ``n_rows`` rows used to fit the grid.
    """

    features: Sequence[str]
    edges: Sequence[Sequence[float]]
    n_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], max_bins: int = DEFAULT_BINS
    ) -> "FeatureGrid":
        """Fit one bin per distinct value, or equal-frequency bins beyond ``max_bins`` values."""
        return cls.fit_each(Samples.of([df]), features, max_bins)[0]

    @classmethod
    def fit_each(
        cls, samples: Samples, features: Sequence[str], max_bins: int
    ) -> list["FeatureGrid"]:
        """Fit an independent grid for each sample, sharing the passes over the data."""
        _validate_max_bins(max_bins)
        grids = []
        for sample_bins in value_bins(
            samples.rows, features, max_bins, F.col(PART_COL), samples.parts
        ):
            if not all(sample_bins):
                raise NoTrainingRows()
            edges = [
                [math.nextafter(bucket.high, math.inf) for bucket in bins[:-1]]
                or [bins[0].low]
                for bins in sample_bins
            ]
            grids.append(
                cls(features, edges, sum(bucket.size for bucket in sample_bins[0]))
            )
        return grids

    @classmethod
    def of_values(
        cls, features: Sequence[str], x: np.ndarray, max_bins: int
    ) -> "FeatureGrid":
        """Fit a grid to an in-memory matrix of shape ``(n_rows, n_features)``."""
        _validate_max_bins(max_bins)
        edges = []
        for values in x.T:
            bin_maxima = np.unique(values)
            if len(bin_maxima) >= max_bins:
                bin_maxima = np.unique(
                    np.sort(values)[np.arange(1, max_bins) * len(x) // max_bins]
                )
            edges.append(np.nextafter(bin_maxima, np.inf).tolist())
        return cls(features, edges, len(x))

    @property
    def widths(self) -> list[int]:
        """The number of bins of each feature."""
        return [1 + len(edges) for edges in self.edges]

    def on_values(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to the equivalent feature values."""
        thresholds = tree.cut.copy()
        for node in np.flatnonzero(~tree.is_leaf):
            thresholds[node] = math.nextafter(
                self.edges[tree.feature[node]][int(thresholds[node])], -math.inf
            )
        return tree._replace(cut=thresholds)


def with_bins(
    df: DataFrame, grids: Sequence[FeatureGrid]
) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` with bin columns added, and an array expression of bin indices for each grid.

    Rows must have no missing feature values. A feature with identical edges in several grids is
    binned only once.
    """
    grid_axes = [list(zip(grid.features, map(tuple, grid.edges))) for grid in grids]
    distinct = list(dict.fromkeys(axis for axes in grid_axes for axis in axes))
    bin_cols = {axis: f"_bin_{i}" for i, axis in enumerate(distinct)}
    # Add zero to normalise -0.0 to 0.0; unlike NumPy, Bucketizer treats them as different values.
    value_cols = {
        f"_value_{i}": finite(name) + 0 for i, (name, _) in enumerate(distinct)
    }
    bucketizer = Bucketizer(
        inputCols=list(value_cols),
        outputCols=list(bin_cols.values()),
        splitsArray=[
            [-math.inf, *[e + 0.0 for e in edges], math.inf] for _, edges in distinct
        ],
    )
    bin_arrays = [
        F.array(*[F.col(bin_cols[axis]).cast("smallint") for axis in axes])
        for axes in grid_axes
    ]
    return bucketizer.transform(df.withColumns(value_cols)), bin_arrays


def to_bins(edges: Sequence[Sequence[float]], matrix: np.ndarray) -> np.ndarray:
    """Bin a matrix of shape ``(n_rows, n_features)``, matching :func:`with_bins` exactly."""
    bins = [
        np.searchsorted(starts, values, "right")
        for starts, values in zip(edges, matrix.T)
    ]
    return np.array(bins, np.int16).T


def sole_values(widths: Sequence[int], x: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each bin's only value, or NaN if it has several, concatenated across features."""
    ranges = [
        min_max_by_key(keys, n, values, values)
        for n, values, keys in zip(widths, x.T, bins.T)
    ]
    minima, maxima = np.hstack(ranges)
    return np.where(minima < maxima, np.nan, minima)


def _validate_max_bins(max_bins: int) -> None:
    if not 2 <= max_bins <= MAX_BINS_LIMIT:
        raise ValueError(f"max_bins must lie between 2 and {MAX_BINS_LIMIT}")
