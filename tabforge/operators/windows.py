"""Skew-aware running totals and lag/lead values over ordered groups of any size.

A standard window sends each group to a single task, which does not scale to skewed groups. Those
are range-partitioned into slices instead. Window functions then run within each slice, and the
few values needed across slice boundaries are propagated separately.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName, all_of, col, cols, quoted
from tabforge.operators.ordering import (
    POSITION_COL,
    PARTITION_ID_COL,
    sort_into_partitions,
)
from tabforge.operators.skew import find_skewed_keys

# A group is sliced if it exceeds both half an average shuffle partition and this row count.
MIN_SLICED_ROWS = 20_000


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame prepared for window calculations, with chainable methods that add columns."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[ColumnOrName]
    n_slices: int = 1
    is_dealt: bool = False

    def with_running_totals(self, amounts: Mapping[str, Column]) -> "OrderedGroups":
        """Add the inclusive running sum ``<name>_so_far`` and the group total ``<name>_total``."""
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        segment_aggs = {}
        carry_exprs = {}
        output_cols = []
        for name, amount in amounts.items():
            segment_aggs[f"_sum_{name}"] = F.sum(amount)
            carry_exprs[f"_earlier_{name}"] = F.sum(f"_sum_{name}").over(
                preceding_window
            )
            carry_exprs[f"_all_{name}"] = F.sum(f"_sum_{name}").over(
                _unbounded_frame(self._across_slices())
            )
            running_sum = F.zeroifnull(f"_earlier_{name}") + F.sum(amount).over(
                running_window
            )
            total = F.coalesce(
                f"_all_{name}",
                F.sum(amount).over(_unbounded_frame(self._within_slice())),
            )
            output_cols += [
                running_sum.alias(f"{name}_so_far"),
                total.alias(f"{name}_total"),
            ]
        return self._adding(self._carry(segment_aggs, carry_exprs), output_cols)

    def with_neighbours(self, columns: Sequence[str]) -> "OrderedGroups":
        """Add ``<name>_previous`` (lag) and ``<name>_next`` (lead), null at group boundaries."""
        segment_aggs = {}
        carry_exprs = {}
        output_cols = []
        for suffix, offset_fn, boundary_agg in (
            ("previous", F.lag, F.max_by),
            ("next", F.lead, F.min_by),
        ):
            is_boundary = (
                offset_fn(PARTITION_ID_COL).over(self._within_slice()).isNull()
            )
            for name in columns:
                output_name = f"{name}_{suffix}"
                segment_aggs[f"_edge_{output_name}"] = boundary_agg(
                    col(name), POSITION_COL
                )
                carry_exprs[f"_{output_name}"] = offset_fn(
                    col(f"_edge_{output_name}")
                ).over(self._across_slices())
                local_value = offset_fn(col(name)).over(self._within_slice())
                carried_value = col(f"_{output_name}")
                output_cols.append(
                    F.when(is_boundary, carried_value)
                    .otherwise(local_value)
                    .alias(output_name)
                )
        return self._adding(self._carry(segment_aggs, carry_exprs), output_cols)

    def with_local(self, name: str, aggregate: Column) -> "OrderedGroups":
        """Add an aggregate over the rows in the same group and slice."""
        local_agg = aggregate.over(_unbounded_frame(self._within_slice()))
        return self._adding(self._dealt(), [local_agg.alias(name)])

    def with_column(self, name: str, value: Column) -> "OrderedGroups":
        """Add a column from a row-level expression."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def table(self) -> DataFrame:
        """Return the resulting DataFrame without the internal partition and position columns."""
        return self.rows.drop(PARTITION_ID_COL, POSITION_COL)

    def _adding(self, source: DataFrame, columns: Sequence[Column]) -> "OrderedGroups":
        return replace(
            self, rows=source.select(*cols(self.rows.columns), *columns), is_dealt=True
        )

    def _dealt(self) -> DataFrame:
        """Repartition to one slice per task. Hash partitioning would put several in one task."""
        if self.is_dealt or self.n_slices == 1:
            return self.rows
        return self.rows.repartitionById(self.n_slices, PARTITION_ID_COL)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(PARTITION_ID_COL, *cols(self.by)).orderBy(
            *cols(self.order)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*cols(self.by)).orderBy(PARTITION_ID_COL)

    def _carry(
        self, segment_aggs: Mapping[str, Column], carry_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Join each row to values from its group's other segments, or null if there are none.

        A segment is the part of a group in one slice. Only a slice's first and last groups can
        span other slices, so at most two rows per slice are broadcast.
        """
        if self.n_slices == 1:
            return self.rows.withColumns(dict.fromkeys(carry_exprs, F.lit(None)))
        key_aliases = {
            name: f"_piece_key_{i}"
            for i, name in enumerate([PARTITION_ID_COL, *self.by])
        }
        segments_df = self.rows.groupBy(*cols(key_aliases)).agg(
            *[expr.alias(name) for name, expr in segment_aggs.items()]
        )
        carry_df = (
            segments_df.withColumns(dict(carry_exprs))
            .withColumn(
                "_pieces", F.count("*").over(_unbounded_frame(self._across_slices()))
            )
            .filter(F.col("_pieces") > 1)
            .select(
                *[col(name).alias(alias) for name, alias in key_aliases.items()],
                *carry_exprs,
            )
        )
        join_condition = all_of(
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        )
        return self._dealt().join(F.broadcast(carry_df), join_condition, "left")


def apply_window(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    calculate: Callable[[OrderedGroups], OrderedGroups],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add the columns of a window calculation. ``order`` must be unique within each group.

    If ``df`` is an aggregate, pass its input as ``sized_like`` for skew detection; counting the
    input's groups is much cheaper than recomputing ``df``.
    """

    def apply_sliced(input_df: DataFrame) -> DataFrame:
        sliced_df = sort_into_partitions(input_df, [*by, *order])
        n_slices = max(sliced_df.rdd.getNumPartitions(), 1)
        return calculate(OrderedGroups(sliced_df, by, [POSITION_COL], n_slices)).table()

    def apply_unsliced(input_df: DataFrame) -> DataFrame:
        return calculate(
            OrderedGroups(input_df.withColumn(PARTITION_ID_COL, F.lit(0)), by, order)
        ).table()

    if not by:
        return apply_sliced(df)
    key_hash = f"xxhash64({', '.join(map(quoted, by))})"
    skewed_keys = find_skewed_keys(
        sized_like or df, F.expr(key_hash), 2, MIN_SLICED_ROWS
    )
    if not skewed_keys:
        return apply_unsliced(df)
    is_skewed = F.expr(f"{key_hash} IN ({', '.join(f'{key}L' for key in skewed_keys)})")
    return apply_unsliced(df.filter(~is_skewed)).unionByName(
        apply_sliced(df.filter(is_skewed))
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
