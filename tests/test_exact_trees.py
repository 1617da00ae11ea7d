"""Tree splits must match an exhaustive search over all rows, regardless of search strategy."""

from dataclasses import replace

import numpy as np
import pytest

from tabforge.models import blocks, exact, passes
from tabforge.models.grid import sole_values, to_bins
from tabforge.models.growing import TrainingData, SplitConstraints, BitsetTreeEvaluator
from tests.local_models import fit_exact_tree

FEATURES = ["x0", "x1", "x2"]


def make_random_dataset(seed):
    """Generate weighted data with ties, duplicates, outliers, plateaus and large offsets."""
    rng = np.random.default_rng(seed)
    n = rng.integers(2, 400)
    noise = rng.normal(size=n)
    levels = rng.integers(0, 12, n).astype(float)
    columns = [
        noise,
        -noise,
        levels,
        np.exp(40 * noise),
        np.arange(n) // 2.0,
        np.zeros(n),
    ]
    x = np.column_stack([columns[index] for index in rng.choice(len(columns), 3)])
    targets = [
        rng.normal(size=n),
        rng.standard_cauchy(n),
        1e9 + rng.integers(0, 3, n),
        1e-20 * (levels + rng.normal(size=n)),
        np.arange(n) % 2.0,
        1.0 * (rng.random(n) < 0.1 + (noise > 1)),
    ]
    return (
        x,
        targets[seed % len(targets)],
        rng.integers(1, 2 + seed % 4, n).astype(float),
    )


def get_splits_by_path(is_split, features, thresholds):
    """Map each split's path to its (feature, threshold) for a tree in breadth-first order."""
    paths, splits = ["T"], {}
    for node in np.flatnonzero(is_split):
        splits[paths[node]] = features[node], thresholds[node]
        paths += [paths[node] + "L", paths[node] + "R"]
    return splits


def searched_in_passes(x, target, weight, rules):
    """Fit a tree in multiple passes over three blocks with four bins and return its splits."""
    bins = to_bins(np.quantile(x, [0.2, 0.5, 0.9], axis=0).T, x)
    arrays = x, bins, target, weight, np.ones(len(x))
    partitions = [
        TrainingData(*[values[start::3] for values in arrays]) for start in range(3)
    ]
    grower = exact.grow_exact_tree(rules, [4] * x.shape[1])
    result = None
    with pytest.raises(StopIteration) as exc_info:
        while True:
            probe = grower.send(result)
            result = probe.conclude(probe.add(map(probe.measure, partitions)))
    tree = exc_info.value.value.tree
    return get_splits_by_path(~tree.is_leaf, tree.feature, tree.cut)


@pytest.mark.parametrize("grow", [searched_in_passes])
def test_split_search_matches_exhaustive_search(monkeypatch, grow):
    for name, value in {"FINER": 4, "LISTED_ROWS": 3, "SLOTS_PER_PROBE": 150}.items():
        monkeypatch.setattr(exact, name, value)
    for seed in range(90):
        x, target, weight = make_random_dataset(seed)
        min_leaf = [1, 2, 5, 17, 1][seed % 5]
        expected, _ = fit_exact_tree(x, target, weight, 3, min_leaf)
        assert grow(x, target, weight, SplitConstraints(3, min_leaf)) == expected, seed


@pytest.mark.parametrize("grow", [searched_in_passes])
def test_ties_prefer_first_feature_and_lowest_threshold_even_with_zero_gain(grow):
    x = np.array([[a, b] for a in range(4) for b in range(4)], float)
    splits = grow(x, x.sum(axis=1) % 2, np.ones(16), SplitConstraints(2))
    assert splits == {"T": (0, 0.5), "TL": (1, 0.5), "TR": (1, 0.5)}


@pytest.mark.parametrize("grow", [searched_in_passes])
@pytest.mark.parametrize("low", [1.0 + 2**-52, 0.0, -5e-324, 1.7e308, -1.7e308])
def test_splits_between_adjacent_doubles(grow, low):
    x = np.array([[low], [np.nextafter(low, np.inf)]])
    assert grow(x, np.array([0.0, 1.0]), np.ones(2), SplitConstraints(1)) == {
        "T": (0, low)
    }


def test_bins_with_one_value_per_block_are_searched_exactly(monkeypatch):
    monkeypatch.setattr(exact, "ROWS_PER_TURN", 40)
    for seed in range(36):
        x, target, weight = make_random_dataset(seed)
        # Each bin of the last feature has three distinct values, but each block sees only one.
        x[:, 2] = np.argsort(np.argsort(target)) * 12 // len(x)
        bins = to_bins(
            [*np.quantile(x[:, :2], [0.2, 0.5, 0.9], axis=0).T, [3, 6, 9]], x
        )
        arrays = x, bins, target, weight, np.ones(len(x))
        partitions = [
            [values[x[:, 2] % 3 == index] for values in arrays] for index in range(3)
        ]
        partitions = [
            TrainingData(*part, sole_values=sole_values([4] * 3, *part[:2]))
            for part in partitions
        ]
        grower = exact.grow_exact_tree(SplitConstraints(3, 2), [4] * 3)
        result = None
        with pytest.raises(StopIteration) as exc_info:
            while True:
                probe = grower.send(result)
                result = probe.conclude(probe.add(map(probe.measure, partitions)))
        tree, (expected, _) = exc_info.value.value.tree, fit_exact_tree(
            x, target, weight, 3, 2
        )
        assert (
            get_splits_by_path(~tree.is_leaf, tree.feature, tree.cut) == expected
        ), seed


def assert_same_tree(tree, expected):
    splits, leaves = expected
    assert tree.splits == {
        path: (FEATURES[f], threshold) for path, (f, threshold) in splits.items()
    }
    assert tree.leaves == pytest.approx(leaves, rel=1e-9)


def fit_tree_and_count_passes(x, target, weight, rules, evaluator=None):
    """Fit a tree on one block with eight bins and return its splits and the number of passes."""
    bins = to_bins(np.quantile(x, np.arange(1, 8) / 8, axis=0).T, x)
    data = TrainingData(x, bins, target, weight, np.ones_like(weight), sieve=evaluator)
    grower = exact.grow_exact_tree(rules, [8] * x.shape[1], 1)
    result = None
    n_passes = 0
    with pytest.raises(StopIteration) as exc_info:
        while True:
            probe = grower.send(result)
            result, n_passes = (
                probe.conclude(probe.add([probe.measure(data)])),
                n_passes + 1,
            )
    tree = exc_info.value.value.tree
    return get_splits_by_path(~tree.is_leaf, tree.feature, tree.cut), n_passes


@pytest.mark.parametrize("unit", [np.uint8(1), np.uint32(2**20)])
def test_splits_from_bitset_class_counts_match_exhaustive_search(unit):
    for seed in range(4, 90, 6):
        x, _, weight = make_random_dataset(seed)
        rng = np.random.default_rng(seed)
        target = rng.random(len(x)) < 0.3
        in_bag = np.arange(len(x)) % 3 != 2
        counts = (weight * in_bag).astype(unit.dtype) * unit
        expected, _ = fit_exact_tree(
            x[in_bag], 1.0 * target[in_bag], weight[in_bag], 4, 2
        )
        assert (
            fit_tree_and_count_passes(
                x, target, counts, SplitConstraints(4, 2), BitsetTreeEvaluator(x)
            )[0]
            == expected
        ), seed


def test_batched_refinement_of_noisy_nodes_reduces_passes(monkeypatch):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.permutation(60_000) + 60_000.0, rng.integers(0, 8, 60_000)]
    )
    fit_args = (
        x,
        9.0 * x[:, 1] + rng.normal(size=60_000),
        np.ones(60_000),
        SplitConstraints(4, 5),
    )
    monkeypatch.setattr(exact, "SLOTS_PER_PROBE", 2_000)
    monkeypatch.setattr(exact, "FINE_SLOTS", 10**9)
    baseline_splits, baseline_passes = fit_tree_and_count_passes(*fit_args)
    monkeypatch.setattr(exact, "FINE_SLOTS", 1_000)
    batched_splits, batched_passes = fit_tree_and_count_passes(*fit_args)
    assert batched_splits == baseline_splits and batched_passes < 0.6 * baseline_passes
