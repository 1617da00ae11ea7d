"""Global row ranking without moving the whole DataFrame into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName, cols
from tabforge.runtime import checkpoint, create_small_df

PARTITION_ID_COL = "_slice"
POSITION_COL = "_position"


def sort_into_partitions(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort into roughly equal range partitions, adding ``PARTITION_ID_COL`` and ``POSITION_COL``.

    Positions increase monotonically and are consecutive within a partition. Range boundaries are
    sampled, so the result is checkpointed to keep them stable.
    """
    sorted_df = df.repartitionByRange(*cols(order)).sortWithinPartitions(*cols(order))
    position_cols = {
        PARTITION_ID_COL: F.spark_partition_id(),
        POSITION_COL: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def with_rank(
    df: DataFrame, order: Sequence[ColumnOrName], rank_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order`` must have no ties."""
    sorted_df = sort_into_partitions(df, order)
    partition_stats = (
        sorted_df.groupBy(PARTITION_ID_COL)
        .agg(F.min(POSITION_COL), F.count("*"))
        .collect()
    )
    offsets = []
    for partition_id, first_position, size in sorted(partition_stats):
        offsets.append((partition_id, start - first_position))
        start += size
    offsets_df = create_small_df(
        df.sparkSession, offsets, f"{PARTITION_ID_COL} int, _shift bigint"
    )
    return sorted_df.join(F.broadcast(offsets_df), PARTITION_ID_COL).select(
        *cols(df.columns), (F.col(POSITION_COL) + F.col("_shift")).alias(rank_col)
    )


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each partition emits only its local top ``k``."""
    top_df = df.orderBy(*cols(order)).limit(k)
    return top_df.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*cols(order)))
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest keys, with ``row_no`` as the first column."""
    return top_k(df, [key], n, "row_no").select("row_no", *cols(df.columns))
