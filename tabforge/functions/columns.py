"""Expression helpers for column name quoting, missing values and 0/1 flags."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(value: ColumnOrName) -> Column:
    """Return the column with this literal name; a Column is returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def cols(values: Iterable[ColumnOrName]) -> list[Column]:
    """Apply :func:`col` to each value."""
    return [col(value) for value in values]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    if isinstance(value, str):
        cast_sql = f"double({quoted(value)})"
        return F.expr(f"CASE WHEN abs({cast_sql}) < double('inf') THEN {cast_sql} END")
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type, which can hold NaN and infinities."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null, leaving non-floating-point columns unchanged."""
    value = col(field.name)
    return F.when(~F.isnan(value), value) if is_floating(field) else value


def is_usable(field: StructField) -> Column:
    """Check that a value of any type is not null, NaN or infinite."""
    return (finite(field.name) if is_floating(field) else col(field.name)).isNotNull()


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record of named expressions."""
    structs = [
        F.struct(*[value.alias(name) for name, value in r.items()]) for r in records
    ]
    return F.inline(F.array(*structs))
