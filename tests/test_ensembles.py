import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabforge.models import blocks, passes
from tabforge.models.bootstrap import Subsample, bootstrap_counts, row_seed
from tabforge.models.grid import DEFAULT_BINS, FeatureGrid, to_bins, with_bins
from tabforge.sources.tables import read_table
from tests import local_models
from tests.support import (
    NAN,
    cores_reported,
    collect_sorted_rows,
    table,
)

FEATURES = ["a", "b", "c"]
SCHEMA = "id int, a double, b double, c double, y int"


@pytest.fixture(scope="module")
def local():
    rng = np.random.default_rng(5)
    x = rng.integers(0, [6, 9, 3], (900, 3)).astype(float)
    probability = local_models.sigmoid((x[:, 0] - 2) * (x[:, 1] - 4) / 4 + x[:, 2] - 1)
    return x, (rng.random(900) < probability).astype(int)


@pytest.fixture(scope="module")
def examples(spark, local):
    rows = [
        (n, *x, y) for n, (x, y) in enumerate(zip(local[0].tolist(), local[1].tolist()))
    ]
    invalid_rows = [
        (-1, NAN, 1.0, 1.0, 1),
        (-2, 1.0, None, 1.0, 0),
        (-3, 1.0, 1.0, 1.0, -1),
    ]
    return table(spark, rows + invalid_rows, SCHEMA)


def probabilities(model, df):
    scored_df = model.transform(df.where("id >= 0")).select("id", "probability")
    return np.array([probability for _, probability in collect_sorted_rows(scored_df)])


def collect_bootstrap_draws(df, n_trees, seed=42):
    seeds = collect_sorted_rows(df.where("id >= 0").select("id", row_seed("id", seed)))
    return bootstrap_counts(np.array([row[1] for row in seeds]), n_trees)


@pytest.fixture
def collected_sums(monkeypatch):
    """Record the number of values per partial result and the fan-in of each aggregation pass."""

    def sums_spy(self, *args):
        totals = original_sums(self, *args)
        sizes.append((sum(total.size for total in totals.values()), self.fan_in))
        return totals

    sizes = []
    original_sums = blocks.BlockDataset.sums
    monkeypatch.setattr(blocks.BlockDataset, "sums", sums_spy)
    return sizes


def test_bootstrap_draws_are_independent_poisson_counts(spark):
    draws = collect_bootstrap_draws(spark.range(5000), 40, seed=1)
    moments = [draws.mean(), draws.var(), (draws == 0).mean()]
    assert moments == pytest.approx([1, 1, 0.368], abs=0.02)
    assert abs(np.corrcoef(draws.T) - np.eye(40)).max() < 0.06


def test_block_partition_count_is_multiple_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 100)
    df = spark.range(1_900).selectExpr("id", f"0 AS {blocks.SAMPLE_COLUMN}")
    with cores_reported(spark, 3), blocks.BlockDataset.hashed(
        df, [1_900], [19], ["id"]
    ) as dataset:
        sizes = dataset.sums(
            lambda _, part, part_blocks: [
                (part, len(block["id"])) for block in part_blocks
            ]
        )
        assert dataset._table.rdd.getNumPartitions() == 6
    assert len(sizes) == 19 and sum(sizes.values()) == 1_900


def test_grid_cells_are_bounded_and_match_scoring_bins(spark):
    df = spark.range(100_000).selectExpr(
        "exp(randn(1) * 4) AS wide", "int(id % 50 = 0) AS rare"
    )
    grid = FeatureGrid.fit(df, df.columns)
    binned_df, (bin_cols,) = with_bins(df, [grid])
    cell_counts = collect_sorted_rows(
        binned_df.groupBy(bin_cols[0], bin_cols[1]).count()
    )
    scoring_bins = to_bins(grid.edges, df.toPandas().to_numpy())
    cells, counts = np.unique(scoring_bins, axis=0, return_counts=True)
    assert cell_counts == [(*cell, count) for cell, count in zip(cells, counts)]
    assert (
        grid.widths == [DEFAULT_BINS, 2] and counts.max() < 1.3 * 100_000 / DEFAULT_BINS
    )


def test_rare_large_and_close_values_get_distinct_bins(spark):
    df = spark.range(50_000).selectExpr(
        "least(id, 254) AS whole",
        "least(id, 254) / 1000 AS close",
        "least(id, 254) * 1e7 AS far",
    )
    assert FeatureGrid.fit(df, df.columns).widths == [255] * 3


@pytest.mark.parametrize("rows", [1, 7, 64, 5000, 10**13])
def test_subsamples_are_independent_binomial_counts(rows):
    cells = np.full(20_000, rows), np.arange(20_000)
    first, second = (
        Subsample(0.8, seed=1).kept(*cells, tree_index) for tree_index in (0, 1)
    )
    assert [first.mean(), first.var()] == pytest.approx(
        [0.8 * rows, 0.16 * rows], rel=0.04
    )
    assert (
        0 <= first.min()
        and first.max() <= rows
        and abs(np.corrcoef(first, second)[0, 1]) < 0.03
    )


@pytest.mark.parametrize(
    ("rows", "share"), [(30, 0.8), (65, 0.8), (80, 0.3), (4_000, 0.999), (900, 0.5)]
)
def test_subsamples_follow_binomial_distribution(rows, share):
    n_draws = 1_000_000
    counts = Subsample(share, seed=3).kept(
        np.full(n_draws, rows), np.arange(n_draws), 0
    )
    log_odds = math.log(share / (1 - share))
    log_weights = [math.log(math.comb(rows, k)) + k * log_odds for k in range(rows + 1)]
    expected = n_draws * np.exp(np.array(log_weights) + rows * math.log1p(-share))
    observed = np.bincount(counts.astype(int), minlength=rows + 1)
    is_common = expected > 10
    chi_square = ((observed - expected)[is_common] ** 2 / expected[is_common]).sum()
    assert chi_square < is_common.sum() + 4 * math.sqrt(2 * is_common.sum())
