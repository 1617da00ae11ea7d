"""Column projection, row filtering and deduplication."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabforge.functions.columns import all_of, col, cols, is_usable
from tabforge.sources.schemas import require_columns

ColumnKind = Literal["numeric", "non_numeric"]


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    ignore_missing: bool = False,
) -> DataFrame:
    """Select and drop columns by name. Missing columns raise an error unless ``ignore_missing``."""
    keep = df.columns if keep is None else keep
    if not ignore_missing:
        require_columns(df, [*keep, *drop])
    return df.select(
        *cols(name for name in keep if name in df.columns and name not in drop)
    )


def columns_of_type(
    df: DataFrame, kind: ColumnKind, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the numeric or non-numeric columns, in schema order."""
    select_numeric = {"numeric": True, "non_numeric": False}[kind]
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) == select_numeric
        and field.name not in exclude
    ]


def select_by_type(
    df: DataFrame, kind: ColumnKind, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the numeric or non-numeric columns, except those in ``exclude``."""
    return df.select(*cols(columns_of_type(df, kind, exclude)))


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no null, NaN or infinity in ``subset`` (default: all)."""
    return all_of(
        is_usable(df.schema[name])
        for name in (df.columns if subset is None else subset)
    )


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any ``subset`` column (default: all)."""
    return df.filter(is_complete(df, subset))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value``. ``None`` matches nulls."""
    return df.filter(col(column).eqNullSafe(value))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order``. Nulls sort lowest.

    Map-side partial aggregation means that even a hot key shuffles only one row per task.
    """
    values = F.struct(*cols(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*cols(key)).agg(
        F.max_by(values, F.struct(*cols(order))).alias("_latest")
    )
    return latest_df.select(*cols(key), "_latest.*").select(*cols(df.columns))
