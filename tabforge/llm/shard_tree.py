"""Split the block quotas of any number of sources across shards using a hypergeometric tree.

Each node of a binary tree over the shards assigns a multivariate hypergeometric sample of its
blocks to its left child. Every shard gets the source mix that a global random shuffle of the blocks
would give it, and the quotas stay exact. An *allocation* is a source's ``quota`` consecutive slots
starting at ``first``, assigned to the node that covers shards ``[low, high)``.

Large nodes are sampled in two stages, across bands of sources and then within each band, so that no
task needs all sources. Once a node is small enough, a single task splits it down to its shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.arrays import concat_ranges
from tabforge.runtime import checkpoint

BLOCKS_PER_TASK = 2**20
NODE_KEY = ["low", "high"]
ALLOCATION_SCHEMA = (
    "low bigint, high bigint, source_no bigint, first bigint, quota bigint"
)


def assign_slots_to_shards(
    quotas: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``slot`` in ``[0, quota)`` for every ``source_no, quota`` row."""
    n_sources, n_blocks = quotas.agg(F.count("*"), F.zeroifnull(F.sum("quota"))).first()
    tree = _ShardTree(n_blocks, math.ceil(n_blocks / blocks_per_shard), seed)
    allocations = quotas.selectExpr(
        "0L AS low", f"{tree.n_shards}L AS high", "source_no", "0L AS first", "quota"
    )
    shards_per_node = tree.n_shards
    while shards_per_node > max(BLOCKS_PER_TASK // blocks_per_shard, 1):
        banded = allocations.withColumn(
            "band", F.col("source_no") % math.isqrt(n_sources)
        )
        bands = (
            banded.groupBy(*NODE_KEY, "band")
            .agg(F.sum("quota").alias("quota"))
            .groupBy(*NODE_KEY)
        )
        schema = "low bigint, high bigint, band bigint, n_left bigint"
        left_quotas = bands.applyInArrow(lambda node: tree.among_bands(node), schema)
        by_band = banded.join(left_quotas.hint("merge"), [*NODE_KEY, "band"]).groupBy(
            *NODE_KEY, "band"
        )
        allocations = checkpoint(
            by_band.applyInArrow(lambda band: tree.within_band(band), ALLOCATION_SCHEMA)
        )
        shards_per_node = math.ceil(shards_per_node / 2)
    schema = "source_no bigint, slot bigint, shard bigint"
    return allocations.groupBy(*NODE_KEY).applyInArrow(
        lambda node: tree.down_to_shards(node), schema
    )


def sample_hypergeometric(
    counts: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n`` items without replacement and return the count per category.

    Supports any population size. Items are added to or removed from the sample with equal
    probability until its size is ``n``, so every subset of that size is equally likely.
    """
    sampled = np.zeros_like(counts)
    while deficit := n - sampled.sum():
        pool = counts - sampled if deficit > 0 else sampled
        sampled += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sampled


@dataclass(frozen=True)
class _ShardTree:
    """Binary tree over shards. Samples are seeded by position, so any task can reproduce them."""

    n_blocks: int
    n_shards: int
    seed: int

    def among_bands(self, bands: pa.Table) -> pa.Table:
        bands = bands.sort_by("band")
        n_left = self._left_shares(
            *_first_row_values(bands, *NODE_KEY), bands["quota"].to_numpy()
        )
        return bands.drop_columns("quota").append_column("n_left", [n_left])

    def within_band(self, allocations: pa.Table) -> pa.Table:
        low, high, band, n_left = _first_row_values(
            allocations, *NODE_KEY, "band", "n_left"
        )
        matrix = _allocation_matrix(allocations)
        rng = np.random.default_rng([self.seed, low, high, band + 1])
        children = _split_allocation(
            low, high, matrix, sample_hypergeometric(matrix[-1], n_left, rng)
        )
        columns = np.hstack(
            [np.broadcast_arrays(*node, *alloc) for *node, alloc in children]
        )
        return pa.table(list(columns), [*NODE_KEY, "source_no", "first", "quota"])

    def down_to_shards(self, allocations: pa.Table) -> pa.Table:
        nodes = [
            (
                *_first_row_values(allocations, *NODE_KEY),
                _allocation_matrix(allocations),
            )
        ]
        slots = []
        while nodes:
            low, high, matrix = nodes.pop()
            sources, first, quota = matrix
            if high - low > 1:
                nodes += _split_allocation(
                    low, high, matrix, self._left_shares(low, high, quota)
                )
            else:
                slots.append(
                    np.broadcast_arrays(
                        sources.repeat(quota), concat_ranges(first, quota), low
                    )
                )
        return pa.table(list(np.hstack(slots)), ["source_no", "slot", "shard"])

    def _left_shares(self, low: int, high: int, quotas: np.ndarray) -> np.ndarray:
        start, mid = (
            self.n_blocks * n // self.n_shards for n in (low, (low + high) // 2)
        )
        return sample_hypergeometric(
            quotas, mid - start, np.random.default_rng([self.seed, low, high])
        )


def _first_row_values(table: pa.Table, *names: str) -> list[int]:
    return [table[name][0].as_py() for name in names]


def _allocation_matrix(allocations: pa.Table) -> np.ndarray:
    sorted_table = allocations.sort_by("source_no")
    return np.stack(
        [sorted_table[name].to_numpy() for name in ("source_no", "first", "quota")]
    )


def _split_allocation(
    low: int, high: int, matrix: np.ndarray, n_left: np.ndarray
) -> Iterator[tuple]:
    (sources, first, quota), mid = matrix, (low + high) // 2
    yield low, mid, np.stack([sources, first, n_left])[:, n_left > 0]
    yield mid, high, np.stack([sources, first + n_left, quota - n_left])[
        :, n_left < quota
    ]
