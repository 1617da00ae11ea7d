"""Exact best-split search for nodes of any size, without sorting or shuffling their rows.

The first pass builds a histogram per feature. Its buckets, called *pieces*, are the grid's bins.
Prefix sums give the exact gain of every split between two pieces and an upper bound for splits
within a piece: the gain is convex in the left side's weight and target sums, and any subset of the
piece lies in a hexagon defined by its sums, minima and maxima (Alsabti, Ranka and Singh, 1998).

Pieces that could still contain the best split or a tie are merged into value intervals, called
*spans*. Each later pass subdivides these into finer pieces until no spans remain. The result
matches an exhaustive search over midpoints between adjacent values: the highest gain, with ties
broken by lowest feature index and then lowest threshold. The grid only affects performance.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import batched

import numpy as np

from tabforge.models.growing import (
    ROWS,
    ROWS_PER_TURN,
    TIE_TOLERANCE,
    WEIGHT,
    TrainingData,
    GrowingTree,
    SplitConstraints,
    Splits,
    Tree,
    min_max_by_key,
    midpoints,
    pack_as_complex,
    split_gains,
)
from tabforge.models.passes import Grower, HistogramAggregator
from tabforge.models.records import records, run_starts

# Approximate limit on pieces per tree per pass. Remaining nodes and spans stay queued.
SLOTS_PER_PROBE = 2**18
# Refinement factor per piece, and the row count up to which its distinct values are enumerated.
FINER, LISTED_ROWS = 256, 1_024
# Per-tree piece budget above which refinement is reduced, and the minimum refinement factor.
FINE_SLOTS, LEAST_FINER = 2**14, 8
PIECES_PER_SPAN = 256
# A span may cover one extra bin for every this many bins that a tree has to refine.
BINS_PER_WIDENING = 128
# A piece's slot is its span index followed by this many bits for its offset within the span.
PLACE_BITS = 40
# Marks the initial spans, whose pieces are grid bins. Later spans lie within a range of bins.
ALL_BINS = -1

# Layout of a piece's sums: target deviations above and below the node mean, squared deviations,
# then the node statistics. A piece also tracks the min and max of its values and deviations.
ABOVE = 0
BELOW = 1
SQUARES = 2
AMOUNTS = slice(3, None)
VALUE, DEVIATION = 0, 1
# For a boolean target, these all derive from the values, the two class weights and the row count.
CLASS_SUMS = 3
# Those three sums are packed into one word as long as they are integers of at most this many bits.
PACKED_BITS = 21

# A sparse histogram: the non-empty slots in ascending order, with their sums, minima and maxima.
_Pieces = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def grow_exact_tree(
    constraints: SplitConstraints,
    widths: Sequence[int],
    seed: int = 0,
    should_defer: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Grower[GrowingTree]:
    """Grow a tree by splitting every impure node that has a valid split, even with zero gain.

    A node with no valid split on its candidate features is retried on the remaining features.
    Non-root nodes selected by ``should_defer(depths, rows)`` are left as leaves.
    """
    builder = GrowingTree(len(widths), seed)
    pending = records(node=np.int32([0]), is_retry=np.zeros(1, bool))
    while len(pending):
        seeds = builder.seeds[pending["node"]]
        candidates = (
            constraints.candidates(seeds, len(widths)) ^ pending["is_retry"][:, None]
        )
        batch, pending = _split_at_capacity(pending, candidates @ np.array(widths))
        nodes = batch["node"]
        candidates = candidates[: len(batch)]
        splits, can_split = yield from _find_best_splits(
            builder, nodes, candidates, constraints, widths
        )
        children = builder.grow(nodes, splits)

        sizes = builder.depths[children], builder.amounts[children, ROWS]
        eligible = constraints.may_split(*sizes) & (
            should_defer is None or ~should_defer(*sizes)
        )
        failed = nodes[
            can_split & ~splits.made & ~batch["is_retry"] & ~candidates.all(axis=1)
        ]
        next_nodes = np.concatenate([failed, children[eligible]])
        is_retry = np.arange(len(next_nodes)) < len(failed)
        pending = np.concatenate([pending, records(node=next_nodes, is_retry=is_retry)])
    return builder


def _find_best_splits(
    builder: GrowingTree,
    nodes: np.ndarray,
    candidates: np.ndarray,
    constraints: SplitConstraints,
    widths: Sequence[int],
) -> Grower[tuple[Splits, np.ndarray]]:
    """Return each node's best split and a mask of the impure nodes that are allowed to split."""
    tree = builder.tree
    min_leaf = constraints.min_leaf
    make_aggregator = partial(
        HistogramAggregator, add=_merge_histograms, n_nodes=len(tree.left)
    )
    means = builder.means[nodes] if builder.amounts.size else np.zeros(1)
    for _ in range(2):
        totals, mean_offsets, errors, is_impure, splits, spans = yield make_aggregator(
            measure=partial(_pieces_of_grid, tree, nodes, means, candidates, widths),
            conclude=partial(_evaluate_nodes, candidates, means, min_leaf),
            n_slots=int(candidates.sum(axis=0) @ widths),
        )
        # The root mean is unknown up front. Rerun if the initial estimate lost too much precision.
        if not (is_impure & (totals[:, WEIGHT] * mean_offsets**2 > 1e3 * errors)).any():
            break
        means = means + mean_offsets

    can_split = is_impure & constraints.may_split(
        builder.depths[nodes], totals[:, ROWS]
    )
    slack = TIE_TOLERANCE * errors
    splits = splits[can_split[splits["node"]]]
    while True:
        best = _best_gains(splits, np.where(can_split, -np.inf, np.inf))
        spans = spans[spans["bound"] >= (best - slack)[spans["node"]]]
        if not len(spans):
            return _select_splits(splits, totals), can_split
        spans = _coarsen_spans(spans)
        batch, spans = _split_at_capacity(spans, spans["n_slots"])
        batch = batch[np.lexsort((batch["low"], batch["feature"], batch["node"]))]
        refined_splits, refined_spans = yield make_aggregator(
            measure=partial(_pieces_of_spans, tree, nodes, means, batch, widths),
            conclude=partial(_refine_intervals, batch, means, best, slack, min_leaf),
            n_slots=int(batch["n_slots"].sum()),
            concerns=partial(_candidate_cell_mask, tree, nodes, batch, widths),
        )
        splits = _best_split_candidates(
            np.concatenate([splits, refined_splits]), best, slack
        )
        # Process the newest spans first to keep the queue short.
        spans = np.concatenate([refined_spans, spans])


def _split_at_capacity(pending: np.ndarray, n_slots: np.ndarray) -> list[np.ndarray]:
    """Split the queue into a batch that fits in one pass (at least one item) and the remainder."""
    return np.split(
        pending, [max(np.count_nonzero(n_slots.cumsum() <= SLOTS_PER_PROBE), 1)]
    )


def _coarsen_spans(spans: np.ndarray) -> np.ndarray:
    """Lower span resolution when over budget, so bounds prune most rows before enumeration."""
    scale = FINE_SLOTS / spans["n_slots"].sum()
    n_steps = np.maximum(scale * spans["n_slots"] / 2, LEAST_FINER * spans["n_pieces"])
    spans, mask = spans.copy(), 2 * n_steps < spans["n_slots"]
    spans["shift"][mask] = _ordinal_shifts(
        spans["low"][mask], spans["high"][mask], n_steps[mask]
    )
    spans["n_slots"][mask] = 2 * n_steps[mask]
    return spans


def _ordinal_shifts(
    low: np.ndarray, high: np.ndarray, n_steps: np.ndarray
) -> np.ndarray:
    """Return the ordinal right shift that divides each range into at least ``n_steps`` steps."""
    step = (_float_to_ordinal(high) - _float_to_ordinal(low)) / n_steps
    return np.maximum(np.frexp(step)[1] - 1, 0).astype(np.uint64)


def _select_splits(splits: np.ndarray, totals: np.ndarray) -> Splits:
    preferred = splits[run_starts(splits["node"])]
    chosen = np.zeros(len(totals), splits.dtype)
    has_split = np.zeros(len(totals), bool)
    chosen["sides"][:, 0] = totals
    chosen[preferred["node"]], has_split[preferred["node"]] = preferred, True
    return Splits(
        has_split, chosen["feature"], chosen["cut"], chosen["gain"], chosen["sides"]
    )


def _pieces_of_grid(
    tree: Tree,
    nodes: np.ndarray,
    means: np.ndarray,
    candidates: np.ndarray,
    widths: Sequence[int],
    examples: TrainingData,
) -> _Pieces:
    """Build a block's grid histogram, with one span per node and candidate feature."""
    cells, node_idx = examples.located(tree, nodes)
    if (
        examples.sole_values is not None
        and examples.target.dtype != bool
        and candidates.all()
    ):
        return _pieces_of_all_features(examples, cells, node_idx, means, widths)
    sums, deviations = _cell_statistics(examples, cells, means, node_idx)
    sums = _pack_class_statistics(sums)
    x = examples.x.T.ravel()
    bins = examples.bins.T.ravel()
    n_candidates = candidates.sum(axis=1)
    features = np.nonzero(candidates)[1]
    parts = []
    span_offsets = n_candidates.cumsum() - n_candidates
    # Each iteration aggregates the next candidate feature of every node that still has one.
    for rank in range(n_candidates.max()):
        if rank in n_candidates:
            active = np.flatnonzero((n_candidates > rank).take(node_idx))
            cells = cells[active]
            node_idx = node_idx[active]
            sums = sums[:, active]
            deviations = [deviation[active] for deviation in deviations]
        span = span_offsets + np.minimum(rank, n_candidates - 1)
        sizes = np.take(widths, features[span]) * (n_candidates > rank)
        starts = sizes.cumsum() - sizes
        node = np.arange(len(nodes)).repeat(sizes)
        flat_idx = (features[span] * len(examples.x)).take(node_idx) + cells
        points = [x.take(flat_idx), *deviations]
        keys = starts.take(node_idx) + bins.take(flat_idx)
        keys, *stats = _aggregate_by_key(keys, len(node), sums, points, points)
        parts.append(
            (span[node[keys]] << PLACE_BITS | keys - starts[node[keys]], *stats)
        )
    return tuple(map(np.hstack, zip(*parts)))


def _pieces_of_all_features(
    examples: TrainingData,
    all_cells: np.ndarray,
    all_node_idx: np.ndarray,
    means: np.ndarray,
    widths: Sequence[int],
) -> _Pieces:
    """Fast path of :func:`_pieces_of_grid` that computes fewer aggregates for single-value bins.

    No split can separate the cells of such a bin, so the bounds treat them as one cell with their
    mean deviation. A node's error and impurity come from its first feature, the only one that is
    always fully aggregated.
    """
    bin_offsets = np.cumsum([0, *widths[:-1]])
    n_bins = sum(widths)
    is_mixed = np.isnan(examples.sole_values)
    n_keys = len(means) * n_bins
    is_mixed[: widths[0]] = True
    has_mixed = np.logical_or.reduceat(is_mixed, bin_offsets)
    moments, counts, spreads = np.zeros((3, n_keys), complex)
    squares, *extras = np.zeros((1 + len(examples.extras), n_keys))
    minima = np.full((2, n_keys), np.inf)
    maxima = np.full((2, n_keys), -np.inf)
    for start in range(0, len(all_cells), ROWS_PER_TURN):
        cells, node_idx = (
            arr[start : start + ROWS_PER_TURN] for arr in (all_cells, all_node_idx)
        )
        target = examples.target.take(cells)
        weight = examples.weight.take(cells).astype(float)
        deviations = target - means.take(node_idx)
        key_offsets = node_idx * n_bins
        weighted = weight * deviations
        spread = pack_as_complex(np.maximum(weighted, 0), np.maximum(-weighted, 0))
        summands = [
            pack_as_complex(weight, weight * target),
            pack_as_complex(examples.rows.take(cells), weighted),
        ]
        summands += [stat.take(cells).astype(float) for stat in examples.extras]
        for feature, bin_offset in enumerate(bin_offsets):
            bins = examples.bins[:, feature].take(cells) + bin_offset
            keys = key_offsets + bins
            for sums, summand in zip((moments, counts, *extras), summands):
                np.add.at(sums, keys, summand)
            if not feature:
                np.add.at(squares, keys, (weighted * deviations).view(float))
            if has_mixed[feature]:
                mask = is_mixed.take(bins)
                mixed_idx = slice(None) if mask.all() else np.flatnonzero(mask)
                keys = keys[mixed_idx]
                values = examples.x[:, feature].take(cells[mixed_idx])
                np.add.at(spreads, keys, spread[mixed_idx])
                for kind, points in (
                    (VALUE, values),
                    (DEVIATION, deviations[mixed_idx]),
                ):
                    np.minimum.at(minima[kind], keys, points.view(float))
                    np.maximum.at(maxima[kind], keys, points.view(float))

    nonempty = np.flatnonzero(moments.real)
    node, bins = np.divmod(nonempty, n_bins)
    feature = np.searchsorted(bin_offsets, bins, "right") - 1
    moment, count, spread, *others = (
        arr[nonempty] for arr in (moments, counts, spreads, squares, *extras)
    )
    is_constant = ~is_mixed[bins]
    deviation = count.imag
    spread[is_constant] = pack_as_complex(
        np.maximum(deviation, 0), np.maximum(-deviation, 0)
    )[is_constant]
    point = np.stack([examples.sole_values[bins], deviation / moment.real])
    sums = [
        spread.real,
        spread.imag,
        others[0],
        moment.real,
        moment.imag,
        count.real,
        *others[1:],
    ]
    return (
        (node * len(widths) + feature) << PLACE_BITS | bins - bin_offsets[feature],
        np.stack(sums),
        *[
            np.where(is_constant, point, extrema[:, nonempty])
            for extrema in (minima, maxima)
        ],
    )


def _pieces_of_spans(
    tree: Tree,
    nodes: np.ndarray,
    means: np.ndarray,
    spans: np.ndarray,
    widths: Sequence[int],
    examples: TrainingData,
) -> _Pieces:
    """Build a block's histogram within ``spans``, which are sorted by node, feature and value."""
    may_overlap = np.ones(len(spans), bool)
    if examples.sieve:
        # Always keep the first span so that an empty result still has the expected shape.
        may_overlap[1:] = examples.sieve.reaches(
            spans["feature"], spans["low"], spans["high"]
        )[1:]
    active_nodes = np.unique(spans["node"][may_overlap])
    parts = []
    all_cells, active_idx = examples.located(tree, nodes[active_nodes])
    all_node_idx = active_nodes.take(active_idx)
    for feature in np.unique(spans["feature"][may_overlap]):
        span_ids = np.flatnonzero(may_overlap & (spans["feature"] == feature))
        node, low, high, shift = (
            spans[name][span_ids] for name in ("node", "low", "high", "shift")
        )
        bins = examples.bins[:, feature].take(all_cells)
        in_bins = _in_span_bins(
            spans[span_ids], len(nodes), widths[feature], all_node_idx, bins
        )
        matched = np.flatnonzero(in_bins)
        cells = all_cells[matched]
        node_idx = all_node_idx[matched]
        values = examples.x[:, feature].take(cells)
        # Complex numbers sort by real then imaginary part, giving a composite (node, value) key.
        span = np.searchsorted(node + 1j * low, node_idx + 1j * values, "right") - 1
        inside = np.flatnonzero(
            (span >= 0) & (node[span] == node_idx) & (values <= high[span])
        )
        cells = cells[inside]
        span = span[inside]
        values = values[inside]
        offsets = (_float_to_ordinal(values) - _float_to_ordinal(low)[span]) >> shift[
            span
        ]
        sums, deviations = _cell_statistics(examples, cells, means, node[span])
        points = np.stack([values, *deviations])
        parts.append(
            (span_ids[span] << PLACE_BITS | offsets.astype(int), sums, points, points)
        )
    return _merge_histograms(parts)


def _candidate_cell_mask(
    tree: Tree,
    nodes: np.ndarray,
    spans: np.ndarray,
    widths: Sequence[int],
    x: np.ndarray,
    bins: np.ndarray,
) -> np.ndarray:
    node_idx = tree.places_among(nodes, x)
    mask = np.zeros(len(x), bool)
    for feature in np.unique(spans["feature"]):
        feature_spans = spans[spans["feature"] == feature]
        mask |= _in_span_bins(
            feature_spans, len(nodes), widths[feature], node_idx, bins[:, feature]
        )
    return mask & (node_idx >= 0)


def _in_span_bins(
    spans: np.ndarray, n_nodes: int, width: int, node_idx: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return a mask of the cells whose node and bin match one of a feature's spans."""
    n_bins = spans["last_bin"] - spans["bin"] + 1
    starts = spans["node"] * width + spans["bin"] - (n_bins.cumsum() - n_bins)
    has_span = np.zeros(n_nodes * width, bool)
    has_span[starts.repeat(n_bins) + np.arange(n_bins.sum())] = True
    return has_span.take(node_idx * width + bins)


def _cell_statistics(
    examples: TrainingData, cells: np.ndarray, means: np.ndarray, node_idx: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each cell's contribution to the histogram and, for numeric targets, its deviation."""
    target = examples.target.take(cells)
    weight = examples.weight.take(cells)
    if target.dtype == bool:
        positives = weight * target
        return np.stack([weight - positives, positives, examples.rows.take(cells)]), []
    deviations = target - means.take(node_idx)
    weighted = weight * deviations
    spread = [np.maximum(weighted, 0), np.maximum(-weighted, 0), weighted * deviations]
    others = [stat.take(cells) for stat in (examples.rows, *examples.extras)]
    return np.stack([*spread, weight, weight * target, *others]), [deviations]


def _pack_class_statistics(sums: np.ndarray) -> np.ndarray:
    """Bit-pack unsigned class statistics into one row if their totals fit in ``PACKED_BITS``."""
    if sums.dtype.kind != "u" or sums.sum(axis=1).max() >= 2**PACKED_BITS:
        return sums
    words = sums[-1:].astype(np.int64)
    for stat in sums[-2::-1]:
        words <<= PACKED_BITS
        words |= stat
    return words


def _sum_by_key(keys: np.ndarray, n_keys: int, sums: np.ndarray) -> np.ndarray:
    """Sum statistics by key, whether plain or packed by :func:`_pack_class_statistics`."""
    if len(sums) > 1:
        return np.stack([np.bincount(keys, stat, n_keys) for stat in sums], dtype=float)
    words = np.zeros(n_keys, np.int64)
    np.add.at(words, keys, sums[0])
    fields = words >> PACKED_BITS * np.arange(CLASS_SUMS)[:, None]
    return (fields & 2**PACKED_BITS - 1).astype(float)


def _with_deviations(pieces: _Pieces, span_means: np.ndarray) -> _Pieces:
    """Derive deviation statistics for pieces that were aggregated by class."""
    slots, sums, minima, maxima = pieces
    if len(sums) > CLASS_SUMS:
        return pieces
    (negatives, positives, rows), mean = sums, span_means[slots >> PLACE_BITS]
    above = positives * (1 - mean)
    below = negatives * mean
    return (
        slots,
        np.stack(
            [
                above,
                below,
                above * (1 - mean) + below * mean,
                negatives + positives,
                positives,
                rows,
            ]
        ),
        np.vstack([minima, (negatives == 0) - mean]),
        np.vstack([maxima, (positives > 0) - mean]),
    )


def _aggregate_by_key(
    keys: np.ndarray,
    n_keys: int,
    sums: np.ndarray,
    lows: Sequence[np.ndarray],
    highs: Sequence[np.ndarray],
) -> _Pieces:
    """Return the distinct keys with their sums, minima and maxima."""
    totals = _sum_by_key(keys, n_keys, sums)
    minima, maxima = np.stack(
        [min_max_by_key(keys, n_keys, *pair) for pair in zip(lows, highs)], axis=1
    )
    nonempty = np.flatnonzero(minima[VALUE] <= maxima[VALUE])
    return nonempty, *[stat.take(nonempty, axis=1) for stat in (totals, minima, maxima)]


def _merge_histograms(parts: Iterable[_Pieces]) -> _Pieces:
    merged = []
    for batch in batched(parts, 8):
        slots, *stats = map(np.hstack, zip(*merged, *batch))
        distinct, keys = np.unique(slots, return_inverse=True)
        merged = [(distinct, *_aggregate_by_key(keys, len(distinct), *stats)[1:])]
    return merged[0]


def _float_to_ordinal(values: np.ndarray) -> np.ndarray:
    """Map doubles to order-preserving integers, so that bisecting a range always terminates."""
    bits = (values + 0.0).view(np.int64)
    return (bits ^ (bits >> 63 | np.int64(-(2**63)))).view(np.uint64)


def _evaluate_nodes(
    candidates: np.ndarray, means: np.ndarray, min_leaf: int, pieces: _Pieces
) -> tuple:
    """Return each node's totals, mean deviation, squared error and impurity flag.

    These are followed by the splits and spans from :func:`_evaluate_splits`.
    """
    node, feature = np.nonzero(candidates)
    slots, *stats = pieces = _with_deviations(pieces, means[node])
    span = slots >> PLACE_BITS
    n_nodes = len(candidates)
    # Every span of a node covers all its rows, so use only the first to avoid double counting.
    is_first = np.isin(span, run_starts(node))
    nonempty, sums, minima, maxima = _aggregate_by_key(
        node[span[is_first]], n_nodes, *[s[:, is_first] for s in stats]
    )
    totals = np.zeros((n_nodes, len(sums[AMOUNTS])))
    (mean_offsets, errors), is_impure = np.zeros((2, n_nodes)), np.zeros(n_nodes, bool)
    totals[nonempty], deviation = sums[AMOUNTS].T, sums[ABOVE] - sums[BELOW]
    mean_offsets[nonempty] = deviation / sums[AMOUNTS][WEIGHT]
    errors[nonempty] = np.maximum(sums[SQUARES] - deviation * mean_offsets[nonempty], 0)
    is_impure[nonempty] = minima[DEVIATION] < maxima[DEVIATION]

    zeros = np.zeros((len(node), 1))
    bins = np.full(len(node), ALL_BINS)
    spans = records(
        node=node, feature=feature, bin=bins, last_bin=bins, before=zeros, after=zeros
    )
    best = np.where(is_impure, -np.inf, np.inf)
    splits, pending_spans = _evaluate_splits(
        spans, best, TIE_TOLERANCE * errors, min_leaf, pieces
    )
    return totals, mean_offsets, errors, is_impure, splits, pending_spans


def _refine_intervals(
    spans: np.ndarray,
    means: np.ndarray,
    best: np.ndarray,
    slack: np.ndarray,
    min_leaf: int,
    pieces: _Pieces,
) -> tuple[np.ndarray, np.ndarray]:
    return _evaluate_splits(
        spans, best, slack, min_leaf, _with_deviations(pieces, means[spans["node"]])
    )


def _evaluate_splits(
    spans: np.ndarray,
    best: np.ndarray,
    slack: np.ndarray,
    min_leaf: int,
    pieces: _Pieces,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the splits between pieces within ``slack`` of the best gain, and the spans to refine.

    A span needs refining if it may contain such a split. Prefix sums hold the ``AMOUNTS``
    statistics followed by the net deviation.
    """
    slots, sums, minima, maxima = pieces
    span = slots >> PLACE_BITS
    node = spans["node"][span]
    feature = spans["feature"][span]
    stats = np.vstack([sums[AMOUNTS], sums[ABOVE] - sums[BELOW]])
    before = spans["before"][span].T + _exclusive_prefix_sums(stats, span)
    after = (
        spans["after"][span].T
        + _exclusive_prefix_sums(stats[:, ::-1], span[::-1])[:, ::-1]
    )

    left = before + stats
    has_min_rows = np.minimum(left[ROWS], after[ROWS]) >= min_leaf
    valid = np.flatnonzero(has_min_rows[:-1] & (span[:-1] == span[1:]))
    splits = records(
        node=node[valid],
        feature=feature[valid],
        cut=midpoints(maxima[VALUE, valid], minima[VALUE, valid + 1]),
        gain=split_gains(left[[WEIGHT, -1]], after[[WEIGHT, -1]])[valid],
        sides=np.stack([left[:-1, valid].T, after[:-1, valid].T], axis=1),
    )
    splits = _best_split_candidates(splits, best, slack)

    bounds = _gain_upper_bounds(before[[WEIGHT, -1]], after[[WEIGHT, -1]], pieces)
    has_min_rows = np.minimum(before[ROWS], after[ROWS]) + stats[ROWS] > min_leaf
    may_be_best = bounds >= (_best_gains(splits, best) - slack)[node]
    active = np.flatnonzero(
        may_be_best & has_min_rows & (minima[VALUE] < maxima[VALUE])
    )
    follows_gap = np.diff(slots[active], prepend=-2) > 1
    is_grid_pass = spans["bin"][0] == ALL_BINS
    pieces_per_span = (
        1 + len(active) // BINS_PER_WIDENING if is_grid_pass else PIECES_PER_SPAN
    )
    starts = np.flatnonzero(follows_gap | (active % pieces_per_span == 0))
    first = active[starts]
    last = np.maximum.reduceat(active, starts)
    low = minima[VALUE, first]
    high = maxima[VALUE, last]
    rows = np.add.reduceat(stats[ROWS, active], starts)
    n_pieces = last - first + 1
    n_steps = np.where(
        rows <= LISTED_ROWS * n_pieces, 2 ** (PLACE_BITS - 1), FINER * n_pieces
    )
    return splits, records(
        node=node[first],
        feature=feature[first],
        bin=(
            slots[first] % 2**PLACE_BITS
            if is_grid_pass
            else spans["bin"][span[first]]
        ),
        last_bin=(
            slots[last] % 2**PLACE_BITS
            if is_grid_pass
            else spans["last_bin"][span[first]]
        ),
        low=low,
        high=high,
        shift=_ordinal_shifts(low, high, n_steps),
        n_pieces=n_pieces,
        n_slots=np.minimum(rows, 2 * n_steps),
        bound=np.maximum.reduceat(bounds[active], starts),
        before=before[:, first].T,
        after=after[:, last].T,
    )


def _exclusive_prefix_sums(stats: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Compute exclusive prefix sums per span, avoiding subtraction to preserve precision."""
    parts = np.hsplit(stats, run_starts(span)[1:])
    sums = np.roll(np.hstack([part.cumsum(axis=1) for part in parts]), 1, axis=1)
    sums[:, run_starts(span)] = 0
    return sums


def _gain_upper_bounds(
    before: np.ndarray, after: np.ndarray, pieces: _Pieces
) -> np.ndarray:
    """Bound the gain of any split within each piece, given the weight and deviation on each side.

    A subset's deviation is at most ``above``, the piece's total positive deviation. Reaching that
    requires including a weight of at least ``min_pos_weight`` and excluding at least
    ``min_neg_weight``. The negative case is symmetric.
    """
    _, sums, minima, maxima = pieces
    above = sums[ABOVE]
    below = sums[BELOW]
    weight = sums[AMOUNTS][WEIGHT]
    min_pos_weight = np.divide(
        above, maxima[DEVIATION], out=np.zeros_like(above), where=above > 0
    )
    min_neg_weight = np.divide(
        below, -minima[DEVIATION], out=np.zeros_like(below), where=below > 0
    )
    extreme_splits = [
        ((0 * weight, 0 * weight), (weight, above - below)),
        (
            (min_pos_weight, above),
            (np.maximum(weight - min_pos_weight, min_neg_weight), -below),
        ),
        (
            (np.maximum(weight - min_neg_weight, min_pos_weight), above),
            (min_neg_weight, -below),
        ),
    ]
    vertices = [*extreme_splits, *[split[::-1] for split in extreme_splits]]
    return np.max(
        [split_gains(before + left, after + right) for left, right in vertices], axis=0
    )


def _best_gains(splits: np.ndarray, initial_gains: np.ndarray) -> np.ndarray:
    best = initial_gains.copy()
    np.maximum.at(best, splits["node"], splits["gain"])
    return best


def _best_split_candidates(
    splits: np.ndarray, best: np.ndarray, slack: np.ndarray
) -> np.ndarray:
    """Return, in tie-break order, the splits that tie with the best and beat all earlier ones."""
    splits = splits[
        splits["gain"] >= (_best_gains(splits, best) - slack)[splits["node"]]
    ]
    splits = splits[np.lexsort((splits["cut"], splits["feature"], splits["node"]))]
    ranks = np.lexsort(
        (-np.arange(len(splits)), splits["gain"], splits["node"])
    ).argsort()
    return splits[ranks == np.maximum.accumulate(ranks)]
