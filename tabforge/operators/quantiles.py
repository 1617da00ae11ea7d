"""Exact quantiles without sorting, shuffling or buffering the values.

Spark's exact ``percentile`` holds all distinct values of a column in one task. Here each pass
builds a histogram with a few thousand bins, and the next pass refines only the bins that contain
a target rank. Columns of small integers take one pass and a trillion distinct doubles about
five. All columns share the passes, and the result does not depend on how rows are partitioned.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import cols, finite, explode_records
from tabforge.runtime import create_small_df

# The first pass uses one bin per integer up to this magnitude, enough to cover calendar years.
INTEGER_BIN_LIMIT = 2500
REFINED_BINS_PER_PASS = 2048


class Bin(NamedTuple):
    """A histogram bin: the minimum, maximum and count of the values it contains."""

    low: float
    high: float
    size: int


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Return quantiles of each column's finite values, linearly interpolated at ``p * (n - 1)``.

    A positive ``rank_error`` saves passes by allowing the rank to be off by up to that fraction
    of the rows. A column with no finite values returns ``None`` for each quantile.
    """
    if not columns:
        return {}
    initial_bins = _count_bins(
        _unpivot_finite_values(df, columns), columns, F.col("whole")
    )
    bins = _refine_bins(
        df,
        initial_bins,
        lambda histogram: _find_bins_to_refine(histogram, probabilities, rank_error),
    )
    return {name: _interpolate(bins[name], probabilities) for name in columns}


def value_bins(
    df: DataFrame,
    columns: Sequence[str],
    max_bins: int,
    part_id: Column,
    subsets: Sequence[Collection[int]],
) -> list[list[list[Bin]]]:
    """Build a histogram of finite values for each subset and column.

    A column with at most ``max_bins`` distinct values gets one bin per value. Other columns get
    up to ``max_bins`` bins of roughly equal frequency. Each row has one ``part_id``, and a subset
    is a collection of these IDs. All subsets share every pass, and each gets the same bins as if
    it were processed alone. The first pass counts each row only once, under its part ID.
    """

    def select_bins_to_refine(histogram: Sequence[Bin]) -> list[Bin]:
        splittable = [b for b in histogram if b.low < b.high]
        if len(histogram) + len(splittable) <= max_bins:
            return splittable
        target_size = sum(b.size for b in histogram) / max_bins
        return [b for b in splittable if b.size > target_size / 4]

    def merge_bins(histogram: Sequence[Bin]) -> list[Bin]:
        cum_counts = dict(zip(histogram, accumulate(b.size for b in histogram)))
        runs = groupby(
            histogram,
            lambda b: (cum_counts[b] - b.size / 2)
            * max_bins
            // cum_counts[histogram[-1]],
        )
        runs = [list(run) for _, run in runs]
        return [Bin(run[0].low, run[-1].high, sum(b.size for b in run)) for run in runs]

    grouped = _unpivot_finite_values(df, columns, part_id.alias("part")).groupBy(
        "column_no", "whole", "part"
    )
    part_stats = sorted(
        grouped.agg(F.min("value"), F.max("value"), F.count("*")).collect()
    )
    value_exprs, initial_bins = {}, defaultdict(list)
    for subset_no, part_ids in enumerate(subsets):
        for column_no, name in enumerate(columns):
            value_exprs[f"{subset_no}:{column_no}"] = F.when(
                part_id.isin(*part_ids), finite(name)
            )
        subset_stats = (row for row in part_stats if row.part in part_ids)
        for (column_no, _), rows in groupby(subset_stats, itemgetter(0, 1)):
            *_, lows, highs, sizes = zip(*rows)
            initial_bins[f"{subset_no}:{column_no}"].append(
                Bin(min(lows), max(highs), sum(sizes))
            )
    bins = _refine_bins(
        df.withColumns(value_exprs),
        {name: initial_bins[name] for name in value_exprs},
        select_bins_to_refine,
    )
    capped_bins = (
        histogram if len(histogram) <= max_bins else merge_bins(histogram)
        for histogram in bins.values()
    )
    return list(map(list, batched(capped_bins, len(columns))))


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, averaging the two middle values for an even count."""
    return {name: values[0] for name, values in quantiles(df, columns, [0.5]).items()}


def grouped_medians(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return the exact ``median`` per group for a low-cardinality column, such as days.

    Values are pre-aggregated into counts, so a group of any size sends only one row per distinct
    value to its window task.
    """
    counts_df = (
        df.groupBy(*cols(by), finite(column).alias("_value"))
        .count()
        .dropna(subset="_value")
    )
    window = Window.partitionBy(*cols(by))
    cum_count = F.sum("count").over(window.orderBy("_value"))
    total = F.sum("count").over(window)
    ranked_df = counts_df.withColumn("_beyond_half", 2 * cum_count - total)
    lower, upper = (
        F.min(F.when(F.col("_beyond_half") >= n, F.col("_value"))) for n in (0, 1)
    )
    return ranked_df.groupBy(*cols(by)).agg((lower / 2 + upper / 2).alias("median"))


def _refine_bins(
    df: DataFrame,
    bins: dict[str, list[Bin]],
    select_bins: Callable[[Sequence[Bin]], list[Bin]],
) -> dict[str, list[Bin]]:
    """Subdivide each column's bins in repeated passes until ``select_bins`` returns none."""
    while pending := {
        name: selected for name in bins if (selected := select_bins(bins[name]))
    }:
        for name, refined in _count_refined_bins(df, pending).items():
            bins[name] = sorted({*bins[name], *refined}.difference(pending[name]))
    return bins


def _integer_bin(column: str) -> Column:
    """Return the bin index: the value's floor, clamped to +/- ``INTEGER_BIN_LIMIT``."""
    limit = F.lit(float(INTEGER_BIN_LIMIT))
    return F.floor(F.greatest(F.least(column, limit), -limit)).cast("int")


def _unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *id_cols: Column
) -> DataFrame:
    """Unpivot the columns to one row per finite value, with its integer bin in ``whole``."""
    records = [
        {"column_no": F.lit(i), "value": finite(name)} for i, name in enumerate(columns)
    ]
    values_df = df.select(*id_cols, explode_records(records)).filter(
        F.col("value").isNotNull()
    )
    return values_df.withColumn("whole", _integer_bin("value"))


def _count_bins(
    values_df: DataFrame, columns: Sequence[str], *bin_key: Column
) -> dict[str, list[Bin]]:
    """Return each column's non-empty bins in ascending order, bounded by their observed values."""
    grouped = values_df.groupBy("column_no", *bin_key)
    bins: dict[str, list[Bin]] = {name: [] for name in columns}
    for row in grouped.agg(F.min("value"), F.max("value"), F.count("*")).collect():
        bins[columns[row[0]]].append(Bin(*row[-3:]))
    return {name: sorted(histogram) for name, histogram in bins.items()}


def _count_refined_bins(
    df: DataFrame, bins_to_refine: dict[str, list[Bin]]
) -> dict[str, list[Bin]]:
    """Split the given bins, whose number does not grow with the data, into equal-width sub-bins."""
    columns = list(bins_to_refine)
    ranges_df = create_small_df(
        df.sparkSession,
        [
            (column_no, low, high, max(REFINED_BINS_PER_PASS // len(column_bins), 2))
            for column_no, column_bins in enumerate(bins_to_refine.values())
            for low, high, _ in column_bins
        ],
        "column_no int, low double, high double, steps int",
    ).withColumn("whole", _integer_bin("low"))
    value, low, high, n_sub_bins = cols(["value", "low", "high", "steps"])
    candidates_df = _unpivot_finite_values(df, columns).join(
        F.broadcast(ranges_df), ["column_no", "whole"]
    )
    sub_bin = F.floor((value - low) / (high - low) * n_sub_bins)
    return _count_bins(
        candidates_df.filter(value.between(low, high)), columns, low, sub_bin
    )


def _find_bracketing_bins(
    bins: Sequence[Bin], probabilities: Sequence[float]
) -> list[tuple[Bin, Bin, float]]:
    """Return the two bins that bracket each quantile and the upper bin's interpolation weight."""
    cum_counts = list(accumulate(b.size for b in bins))
    ranks = [p * (cum_counts[-1] - 1) for p in probabilities] if bins else []
    return [
        (
            bins[bisect_right(cum_counts, math.floor(rank))],
            bins[bisect_right(cum_counts, math.ceil(rank))],
            rank % 1,
        )
        for rank in ranks
    ]


def _find_bins_to_refine(
    bins: Sequence[Bin], probabilities: Sequence[float], rank_error: float
) -> list[Bin]:
    max_bin_size = rank_error * sum(b.size for b in bins)
    target_bins = {
        b
        for lower, upper, _ in _find_bracketing_bins(bins, probabilities)
        for b in (lower, upper)
    }
    return sorted(b for b in target_bins if b.low < b.high and b.size > max_bin_size)


def _interpolate(
    bins: Sequence[Bin], probabilities: Sequence[float]
) -> list[float | None]:
    if not bins:
        return [None] * len(probabilities)
    return [
        lower.low if lower is upper else lower.low * (1 - weight) + upper.low * weight
        for lower, upper, weight in _find_bracketing_bins(bins, probabilities)
    ]
