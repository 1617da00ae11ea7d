"""Deterministic, hash-based bootstrap sampling and subsampling.

In a random forest, a row's bootstrap count for each tree is a Poisson variate (Oza and Russell,
2001) derived by hashing the row key, the seed and the tree index. In boosting, the number of rows
sampled from each cell is a binomial variate derived in the same way. Neither requires storing the
sample, and both are reproducible across repartitioning, retries and cluster changes.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.columns import col

MAX_DRAWS = 12
# Binomials with at least this mean use rejection sampling instead of inverse transform sampling.
MIN_REJECTION_MEAN = 10
# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def row_seed(key: str, seed: int) -> Column:
    """Derive a per-row random seed by hashing the global seed and the row key."""
    return F.xxhash64(F.lit(seed), col(key))


def bootstrap_counts(row_seeds: np.ndarray, n_trees: int) -> np.ndarray:
    """Return a rows-by-trees matrix of Poisson(1) bootstrap counts."""
    # Each 64-bit word provides 16 random bits for each of four trees.
    words = random_uint64(row_seeds, np.arange(1, math.ceil(n_trees / 4) + 1))
    uniform = words.view(np.uint16)[:, :n_trees]
    cdf = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(MAX_DRAWS)])
    return (
        np.searchsorted(cdf * 2**16, np.arange(2**16) + 0.5)
        .astype(np.int8)
        .take(uniform)
    )


class Subsample(NamedTuple):
    """Bernoulli sampler that selects each row with probability ``share``, independently per tree."""

    share: float
    seed: int

    def kept(
        self, row_counts: np.ndarray, cell_seeds: np.ndarray, tree_index: int
    ) -> np.ndarray:
        """Return the number of rows sampled from each cell for the given tree."""
        if self.share >= 1:
            return row_counts.astype(float)
        step = np.array([self.seed % 2**31 * 2**32 + tree_index + 1])
        return binomial(row_counts, self.share, random_uint64(cell_seeds, step)[:, 0])


def binomial(trials: np.ndarray, chance: float, words: np.ndarray) -> np.ndarray:
    """Draw one exact binomial variate per random word, in time independent of ``trials``."""
    trials = trials.astype(float)
    if chance > 0.5:
        return trials - binomial(trials, 1 - chance, words)
    counts = (_uniform(words) > 1 - chance) * np.minimum(trials, 1)
    use_rejection = trials * chance >= MIN_REJECTION_MEAN
    for sampler, mask in (
        (_sample_by_inversion, (trials > 1) & ~use_rejection),
        (_sample_by_rejection, use_rejection),
    ):
        if mask.any():
            counts[mask] = sampler(trials[mask], chance, words[mask])
    return counts


def _sample_by_inversion(
    trials: np.ndarray, chance: float, words: np.ndarray
) -> np.ndarray:
    """Draw binomial variates by inverse transform sampling, searching the CDF sequentially."""
    counts = np.zeros(len(trials))
    pmf = np.exp(trials * math.log1p(-chance))
    pending = np.arange(len(trials))
    residual = _uniform(words)
    count = 0
    while len(pending):
        is_active = (residual > pmf) & (trials[pending] > count)
        pending = pending[is_active]
        residual = (residual - pmf)[is_active]
        pmf = (
            pmf[is_active]
            * (trials[pending] - count)
            / (count + 1)
            * chance
            / (1 - chance)
        )
        counts[pending] = count = count + 1
    return counts


def _sample_by_rejection(
    trials: np.ndarray, chance: float, words: np.ndarray
) -> np.ndarray:
    """Draw binomial variates by transformed rejection sampling.

    The hat function constants are from Hoermann (1993).
    """
    counts = np.zeros(len(trials))
    pending = np.arange(len(trials))
    attempt = 0
    while len(pending):
        n = trials[pending]
        u, v = _uniform(random_uint64(words[pending], 2 * attempt + np.array([1, 2]))).T
        stddev = np.sqrt(n * chance * (1 - chance))
        mode = np.floor((n + 1) * chance)
        b = 1.15 + 2.53 * stddev
        a = -0.0873 + 0.0248 * b + 0.01 * chance
        edge_distance = np.minimum(u, 1 - u)
        candidate = np.floor((2 * a / edge_distance + b) * (u - 0.5) + n * chance + 0.5)
        counts[pending] = k = candidate.clip(0, n)
        hat = (2.83 + 5.1 / b) * stddev / (a / edge_distance**2 + b)
        log_odds = (k - mode) * math.log(chance / (1 - chance))
        log_pmf_ratio = (
            log_odds
            + _log_factorial_ratio(mode, k)
            + _log_factorial_ratio(n - mode, n - k)
        )
        pending = pending[(k != candidate) | (np.log(v * hat) > log_pmf_ratio)]
        attempt += 1
    return counts


def _log_factorial_ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ln(a! / b!) in a form that is numerically stable for large, nearly equal inputs."""
    stirling = (a + 0.5) * np.log1p((a - b) / (b + 1)) + (a - b) * (np.log(b + 1) - 1)
    return stirling + _stirling_correction(a + 1) - _stirling_correction(b + 1)


def _stirling_correction(z: np.ndarray) -> np.ndarray:
    """Return the error term of Stirling's approximation to ln Gamma(z).

    Uses a lookup table for small z and a series expansion otherwise.
    """
    lookup_table = [math.lgamma(n) - (n - 0.5) * math.log(n) + n for n in range(1, 33)]
    exact = (
        np.array(lookup_table)[np.minimum(z, 32).astype(int) - 1]
        - math.log(2 * math.pi) / 2
    )
    return np.where(z <= 32, exact, (1 / 12 - (1 / 360 - 1 / 1260 / z**2) / z**2) / z)


def _uniform(words: np.ndarray) -> np.ndarray:
    """Convert random 64-bit words to uniform floats in the open interval (0, 1)."""
    return ((words >> 12).view(np.int64) + 0.5) / 2**52


def random_uint64(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output for each seed after each given number of steps."""
    increment, multiplier_1, multiplier_2 = np.array(SPLITMIX, np.uint64)
    words = seeds.view(np.uint64)[:, None] + steps.astype(np.uint64) * increment
    words = (words ^ (words >> 30)) * multiplier_1
    words = (words ^ (words >> 27)) * multiplier_2
    return words ^ (words >> 31)
