"""Pre-aggregated training data for decision trees and boosted trees.

A cell is a group of rows that a tree cannot distinguish: they have the same label and feature
values, or the same label and bins if the tree splits only at bin edges. A single aggregation
deduplicates the rows of all samples into cells with row counts, and later passes read only the
cells.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tabforge.functions.columns import col
from tabforge.models.base import NoTrainingRows, feature_array
from tabforge.models.blocks import (
    SAMPLE_COLUMN,
    Block,
    BlockDataset,
    choose_partition_count,
)
from tabforge.models.grid import FeatureGrid, sole_values, to_bins, with_bins
from tabforge.models.samples import Samples
from tabforge.runtime import checkpoint

CELLS_PER_TASK = 8_000
CELLS_PER_BIN = 32


class CellDataset(NamedTuple):
    """Blocks of ``bins``, ``label``, ``counts`` and ``seed``, with per-sample grids and sizes."""

    blocks: BlockDataset
    grids: Sequence[FeatureGrid]
    sizes: Sequence[int]


def build_exact_cells(
    samples: Samples, features: Sequence[str], label: str, max_bins: int
) -> CellDataset:
    """Build cells that retain their raw feature values ``x``, with ``sole_values`` for each block.

    Exact split search finds the same splits on any grid, so all samples share one. The grid is
    fitted on the cells with the lowest seeds to avoid additional passes.
    """
    key_exprs = {"x": feature_array(features), "label": col(label).cast("double")}
    cells, sizes = _counted(samples, [key_exprs] * len(samples.parts))
    sampled_cells = (
        cells.orderBy("seed").limit(CELLS_PER_BIN * max_bins).select("x").toArrow()
    )
    x = (
        sampled_cells["x"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features))
    )
    grid = FeatureGrid.of_values(features, x, max_bins)
    prepare = partial(_assign_bins, grid.edges)
    finish = partial(with_sole_values, grid.widths)
    return CellDataset(
        _pack_cells(cells, sizes, list(key_exprs), prepare, finish),
        [grid] * len(sizes),
        sizes,
    )


def build_binned_cells(
    samples: Samples, features: Sequence[str], label: str, max_bins: int
) -> CellDataset:
    """Build cells from binned features, fitting a separate grid for each sample.

    The bins bound the number of cells regardless of the row count.
    """
    grids = FeatureGrid.fit_each(samples, features, max_bins)
    binned_df, bin_arrays = with_bins(samples.rows, grids)
    key_exprs_by_sample = [
        {"bins": bins, "label": col(label).cast("double")} for bins in bin_arrays
    ]
    cells, sizes = _counted(samples._replace(rows=binned_df), key_exprs_by_sample)
    return CellDataset(
        _pack_cells(cells, sizes, ["bins", "label"], _to_column_major), grids, sizes
    )


def with_sole_values(widths: Sequence[int], cells: Block) -> Block:
    """Return the block with :func:`sole_values` added, computed from its ``x`` and ``bins``."""
    return cells | {"sole_values": sole_values(widths, cells["x"], cells["bins"])}


def _counted(
    samples: Samples, key_exprs_by_sample: Sequence[Mapping]
) -> tuple[DataFrame, list[int]]:
    """Aggregate rows into cells and return the checkpointed cells and each sample's cell count."""
    observation = Observation()
    key = list(key_exprs_by_sample[0])
    count_exprs = [
        F.count_if(F.col(SAMPLE_COLUMN) == n).alias(str(n))
        for n in range(len(key_exprs_by_sample))
    ]
    cells = (
        samples.stacked(key_exprs_by_sample)
        .groupBy(SAMPLE_COLUMN, *key)
        .agg(F.count("*").alias("counts"))
    )
    checkpointed_df = checkpoint(
        cells.withColumn("seed", F.xxhash64(*key)).observe(observation, *count_exprs)
    )
    sizes = [observation.get.get(str(n)) for n in range(len(key_exprs_by_sample))]
    if not all(sizes):
        raise NoTrainingRows()
    return checkpointed_df, sizes


def _pack_cells(
    cells: DataFrame,
    sizes: Sequence[int],
    key: Sequence[str],
    *transforms: Callable[[Block], Block],
) -> BlockDataset:
    partition_counts = [choose_partition_count(size, CELLS_PER_TASK) for size in sizes]
    return BlockDataset.hashed(cells, sizes, partition_counts, key, *transforms)


def _assign_bins(edges: Sequence[Sequence[float]], cells: Block) -> Block:
    return _to_column_major(cells | {"bins": to_bins(edges, cells["x"])})


def _to_column_major(cells: Block) -> Block:
    """Convert arrays to column-major order, since training passes read one feature at a time."""
    return {name: np.asfortranarray(values) for name, values in cells.items()}
