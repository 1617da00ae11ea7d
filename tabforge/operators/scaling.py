"""Feature scaling for numeric columns.

Unlike MLlib's scalers, these work on named columns, skip null, NaN and infinite values, use the
population standard deviation and scale constant columns to zero.
"""

import math
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import finite
from tabforge.stages import PortableStage, Stage

# Multiplying by a power of two is exact, and this one keeps any double's square from overflowing.
OVERFLOW_SAFE_UNIT = 2.0**-600


class ScaleParams(NamedTuple):
    """Parameters of the transform ``(x * unit - offset) / divisor``."""

    offset: float
    divisor: float
    unit: float


@dataclass(eq=False)
class ScalerModel(PortableStage):
    """Writes each scaled column to ``<name><suffix>``, or null if it has no fitted scale."""

    scales: Mapping[str, ScaleParams | None]
    suffix: str = ""

    @property
    def outputs(self) -> list[str]:
        """The names of the scaled columns."""
        return [name + self.suffix for name in self.scales]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name + self.suffix: self._scaled(name) for name in self.scales}
        )

    def _scaled(self, name: str) -> Column:
        if self.scales[name] is None:
            return F.lit(None).cast("double")
        offset, divisor, unit = self.scales[name]
        return (finite(name) * unit - offset) / divisor


@dataclass(eq=False)
class _Scaler(Stage):
    columns: Sequence[str]
    suffix: str = ""

    @abstractmethod
    def _offset_and_divisor(self, x: Column) -> tuple[Column, Column]:
        """Return the aggregate expressions for a non-constant column's offset and divisor."""

    def _fit(self, df: DataFrame) -> ScalerModel:
        scales = self._measure(df, self.columns, unit=1.0)
        overflowed = [
            c for c, s in scales.items() if s and not all(map(math.isfinite, s))
        ]
        if overflowed:
            scales |= self._measure(df, overflowed, OVERFLOW_SAFE_UNIT)
        return ScalerModel(scales, self.suffix)

    def _measure(self, df: DataFrame, columns: Sequence[str], unit: float) -> dict:
        values = [finite(name) * unit for name in columns]
        stats_df = df.agg(
            *[F.array(F.min(x), F.max(x), *self._offset_and_divisor(x)) for x in values]
        )
        scales = {}
        for name, (min_value, max_value, offset, divisor) in zip(
            columns, stats_df.first()
        ):
            if min_value is None:
                scales[name] = None
            elif min_value == max_value or not divisor:
                scales[name] = ScaleParams(min_value, unit, unit)
            else:
                scales[name] = ScaleParams(offset, divisor, unit)
        return scales


class MinMaxScaler(_Scaler):
    """Scales each column's fitted range to [0, 1]. Values outside that range are not clipped."""

    def _offset_and_divisor(self, x: Column) -> tuple[Column, Column]:
        return F.min(x), F.max(x) - F.min(x)


class StandardScaler(_Scaler):
    """Subtracts each column's mean and divides by its population standard deviation."""

    def _offset_and_divisor(self, x: Column) -> tuple[Column, Column]:
        return F.avg(x), F.stddev_pop(x)
