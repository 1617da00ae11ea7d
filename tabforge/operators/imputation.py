"""Missing value imputation with a constant, the median or the mode."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabforge.functions.columns import col, finite, is_floating, is_usable
from tabforge.operators.profiling import commonest_values
from tabforge.operators.quantiles import quantiles
from tabforge.runtime import run_concurrently
from tabforge.stages import PortableStage, Stage


@dataclass(eq=False)
class ConstantImputer(PortableStage):
    """Replaces null, NaN and infinite values with one constant per column.

    If ``as_double`` is set, columns are cast to double even when their fill value is ``None``.
    """

    values: Mapping[str, object]
    as_double: bool = False

    def null_counts(self, field: StructField) -> dict[str, Column]:
        """Return aggregates that count a column's missing values before and after imputation."""
        return {
            "missing_before": F.count_if(~is_usable(field)),
            "missing_after": F.count_if(self._filled(field).isNull()),
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: self._filled(df.schema[name]) for name in self.values}
        )

    def _filled(self, field: StructField) -> Column:
        valid_value = (
            finite(field.name)
            if self.as_double or is_floating(field)
            else col(field.name)
        )
        return F.coalesce(valid_value, F.lit(self.values.get(field.name)))


@dataclass(eq=False)
class MedianImputer(Stage):
    """Imputes numeric columns with their median.

    The median is exact by default. A non-zero ``rank_error`` saves passes by using an approximate
    median with at most that relative rank error. Columns with no valid values remain null.
    """

    columns: Sequence[str]
    rank_error: float = 0.0

    def _fit(self, df: DataFrame) -> ConstantImputer:
        medians = quantiles(df, self.columns, [0.5], self.rank_error)
        return ConstantImputer(
            {name: median for name, (median,) in medians.items()}, as_double=True
        )


@dataclass(eq=False)
class ModeImputer(Stage):
    """Imputes string columns with their mode, or with ``fallback`` if a column has no values.

    Ties are broken by lowest value.
    """

    columns: Sequence[str]
    fallback: str = "Unknown"

    def _fit(self, df: DataFrame) -> ConstantImputer:
        mode_queries = [partial(commonest_values, df, name, 1) for name in self.columns]
        modes = run_concurrently(df.sparkSession, *mode_queries)
        return ConstantImputer(
            {c: next(iter(mode), self.fallback) for c, mode in zip(self.columns, modes)}
        )
