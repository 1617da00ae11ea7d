"""Training of multiple trees in shared passes over the data (PLANET; Panda et al., 2009).

A *grower* is a generator that yields a ``HistogramAggregator`` whenever it needs statistics on the
training cells, receives the aggregated result, and finally returns the fitted result.
"""

from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np

from tabforge.models.blocks import ReduceFunction, Block, BlockDataset
from tabforge.models.growing import TrainingData

# Trees are sent to executors in batches of up to this many nodes (about 25 bytes per node).
MAX_NODES_PER_BATCH = 4_000_000
# Histograms totalling up to this many slots (about 100 bytes each) are collected to the driver.
MAX_COLLECTED_SLOTS = 2**19
# Above this many partitions, merge histograms on the executors to bound the collected data size.
MAX_COLLECTED_PARTITIONS = 32


class HistogramAggregator(NamedTuple):
    """A histogram aggregation: ``measure`` maps blocks, ``add`` merges, ``conclude`` finalises.

    The aggregator holds a tree of ``n_nodes`` nodes, and its histogram has at most ``n_slots``
    slots. The optional ``concerns`` predicate selects the relevant cells by their values and bins.
    Skipping the others, whose targets may be expensive to compute, does not change the result.
    """

    measure: Callable[[TrainingData], Any]
    add: ReduceFunction
    conclude: Callable[[Any], Any]
    n_nodes: int
    n_slots: int
    concerns: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None


type Grower[Result] = Generator[HistogramAggregator, Any, Result]
# The index of a tree's training sample, and a function converting its blocks to training data.
TrainingSource = tuple[int, Callable[[Block], TrainingData]]


def grow_trees[Result](
    blocks: BlockDataset,
    growers: Sequence[Grower[Result]],
    get_source: Callable[[int, HistogramAggregator], TrainingSource],
    before_pass: Callable[[Sequence[int]], None] | None = None,
) -> list[Result]:
    """Run growers of the same type to completion and return their results.

    ``before_pass`` is called with the indices of the growers in each pass.
    """
    aggregators, results = {}, {}
    pass_results = dict.fromkeys(range(len(growers)))
    while True:
        for tree_id, pass_result in pass_results.items():
            try:
                aggregators[tree_id] = growers[tree_id].send(pass_result)
            except StopIteration as stop:
                results[tree_id] = stop.value
                aggregators.pop(tree_id, None)
        if not aggregators:
            return [results[tree_id] for tree_id in range(len(growers))]
        batch = next(
            batch_by_node_budget(
                {tree_id: agg.n_nodes for tree_id, agg in aggregators.items()}
            )
        )
        if before_pass:
            before_pass(batch)
        pass_results = _run_aggregators(
            blocks, {tree_id: aggregators[tree_id] for tree_id in batch}, get_source
        )


def batch_by_node_budget(sizes: Mapping[int, int]) -> Iterator[list[int]]:
    """Yield batches of tree IDs totalling at most ``MAX_NODES_PER_BATCH`` nodes.

    A tree that exceeds the limit gets its own batch.
    """
    batch, n_nodes = [], 0
    for tree_id, size in sizes.items():
        if batch and n_nodes + size > MAX_NODES_PER_BATCH:
            yield batch
            batch, n_nodes = [], 0
        batch.append(tree_id)
        n_nodes += size
    if batch:
        yield batch


def fits_node_budget(n_nodes: int) -> bool:
    """Return whether ``n_nodes`` nodes fit in a single batch."""
    return n_nodes <= MAX_NODES_PER_BATCH


def _run_aggregators(
    blocks: BlockDataset,
    aggregators: Mapping[int, HistogramAggregator],
    get_source: Callable[[int, HistogramAggregator], TrainingSource],
) -> dict[int, Any]:
    requests = {i: (*get_source(i, agg), agg.measure) for i, agg in aggregators.items()}
    map_fn = partial(_measure, requests)
    (reduce_fn,) = {agg.add for agg in aggregators.values()}
    n_slots = blocks.fan_in * sum(agg.n_slots for agg in aggregators.values())
    if n_slots <= MAX_COLLECTED_SLOTS and blocks.fan_in <= MAX_COLLECTED_PARTITIONS:
        return {
            i: aggregators[i].conclude(total)
            for i, total in blocks.sums(map_fn, reduce_fn).items()
        }
    return blocks.conclusions(
        map_fn, reduce_fn, {i: agg.conclude for i, agg in aggregators.items()}
    )


def _measure(
    questions: Mapping[int, tuple], sample_no: int, _: int, blocks: Iterable[Block]
) -> Iterator[tuple[int, Any]]:
    for block in blocks:
        for tree_id, (tree_sample_no, to_training_data, map_fn) in questions.items():
            if tree_sample_no == sample_no:
                yield tree_id, map_fn(to_training_data(block))
