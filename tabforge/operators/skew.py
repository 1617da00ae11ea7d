"""Detection of skewed keys that have too many rows for a single task."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_skewed_keys(
    df: DataFrame, key_hash: Column, pieces_per_task: int, min_chunk_size: int = 1
) -> dict[int, int]:
    """Map the hash of each key that exceeds one chunk of rows to the number of chunks it needs.

    The chunk size is the average row count per shuffle partition divided by ``pieces_per_task``,
    and at least ``min_chunk_size``. There are therefore always fewer skewed keys than chunks,
    regardless of the data.
    """
    n_chunks = pieces_per_task * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = df.select(key_hash.alias("key_hash")).rollup("key_hash").count()
    top_counts = dict(counts_df.orderBy(F.desc("count")).take(n_chunks + 1))
    chunk_size = max(top_counts.pop(None, 0) / n_chunks, min_chunk_size)
    return {
        key: math.ceil(n / chunk_size)
        for key, n in top_counts.items()
        if n > chunk_size
    }
