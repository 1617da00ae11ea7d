"""Join helpers that handle skewed keys."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from tabforge.functions.columns import all_of, col, cols
from tabforge.operators.skew import find_skewed_keys
from tabforge.runtime import checkpoint, create_small_df

MAX_BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 24
FIELD_BYTES = 8
# Split skewed keys into chunks this many times smaller than a task so that they hash evenly.
CHUNKS_PER_TASK = 8
# Coalesce targets for a checkpoint: use all cores if each gets at least MIN_TASK_BYTES, and add
# more partitions only once they would exceed FULL_TASK_BYTES.
MIN_TASK_BYTES, FULL_TASK_BYTES = 2**18, 2**23


class Measured(NamedTuple):
    """A checkpointed DataFrame and its estimated in-memory size."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Measured":
        """Checkpoint ``df`` and estimate its size in one pass, then coalesce small partitions."""
        observation = Observation()
        sizes = (
            _estimate_bytes(col(field.name), field.dataType) for field in df.schema
        )
        total = F.sum(sum(sizes, F.lit(ROW_OVERHEAD_BYTES))).alias("n_bytes")
        checkpointed_df = checkpoint(df.observe(observation, total))
        n_bytes = observation.get.get("n_bytes") or 0
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(cores, n_bytes // MIN_TASK_BYTES),
            math.ceil(n_bytes / FULL_TASK_BYTES),
            1,
        )
        return cls(checkpointed_df.coalesce(n_partitions), n_bytes)

    @property
    def join_side(self) -> DataFrame:
        """The rows with a broadcast hint if small, else a merge hint so AQE can handle skew."""
        return self.rows.hint(
            "broadcast" if self.n_bytes <= MAX_BROADCAST_BYTES else "merge"
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int | None = None,
    salted: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, using null-safe equality.

    The lookup is materialised once and its size estimated. Small lookups are broadcast; large ones
    use a sort-merge join with skewed keys salted across tasks. Detecting skew costs an extra pass
    over ``rows``; with ``salted=False``, Spark's adaptive skew join handles it instead. ``how`` is
    ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    threshold = (
        MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
    )
    key_aliases = {name: f"_lookup_key_{i}" for i, name in enumerate(on)}
    lookup, n_bytes = Measured.of(lookup.withColumnsRenamed(key_aliases))
    if n_bytes <= threshold:
        joined = rows.join(
            F.broadcast(lookup), _null_safe_join_condition(key_aliases), how
        )
    elif salted:
        joined = _salted_join(rows, lookup, key_aliases, how)
    else:
        joined = rows.join(
            lookup.hint("merge"), _null_safe_join_condition(key_aliases), how
        )
    return joined.drop(*key_aliases.values())


def align_rows(df: DataFrame, reference_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``reference_df`` on ``key``, preserving duplicates in ``df``."""
    return join_lookup(df, reference_df.select(*cols(key)), key, "left_semi")


def attach_columns(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Full outer join two DataFrames that each have one row per key.

    ``found_in`` is ``both``, or the name of the only side that has the key.
    """
    left = left.withColumn("_in_left", F.lit(True))
    right = right.withColumn("_in_right", F.lit(True))
    found_in = (
        F.when(F.col("_in_left") & F.col("_in_right"), "both")
        .when(F.col("_in_left"), names[0])
        .otherwise(names[1])
    )
    joined = left.join(right, list(key), "full")
    return joined.withColumn("found_in", found_in).drop("_in_left", "_in_right")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    base_size = F.lit(FIELD_BYTES).cast("bigint")
    if isinstance(kind, NumericType):
        return base_size
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            base_size,
        )
    if not isinstance(kind, ArrayType):
        return base_size + F.zeroifnull(F.octet_length(value.cast("string")))
    if isinstance(kind.elementType, NumericType):
        return base_size * (1 + F.zeroifnull(F.array_size(value)))
    return F.coalesce(
        F.aggregate(
            value, base_size, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        ),
        base_size,
    )


def _null_safe_join_condition(key_aliases: Mapping[str, str]) -> Column:
    return all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key_aliases: Mapping[str, str], how: str
) -> DataFrame:
    """Join with skewed keys salted, replicating their lookup rows once per salt value."""
    row_hash = F.xxhash64(*cols(key_aliases))
    lookup_hash = F.xxhash64(
        *[
            col(key_aliases[name]).cast(rows.schema[name].dataType)
            for name in key_aliases
        ]
    )
    salt_counts = find_skewed_keys(rows, row_hash, CHUNKS_PER_TASK).items()
    hot_keys = F.broadcast(
        create_small_df(
            rows.sparkSession, salt_counts, "_key_hash bigint, _ways bigint"
        )
    )
    n_salts = F.coalesce("_ways", F.lit(1))
    # Derive the salt from the row position so that duplicate rows are spread out too. Sorting
    # first makes positions deterministic, so a retried task assigns the same salts.
    salt = F.pmod(F.xxhash64("_position"), n_salts)
    salted = (
        rows.sortWithinPartitions(F.xxhash64(*cols(rows.columns)))
        .withColumn("_position", F.monotonically_increasing_id())
        .join(hot_keys, row_hash == F.col("_key_hash"), "left")
        .select(*cols(rows.columns), salt.alias("_salt"))
    )
    replicated = lookup.join(
        hot_keys, lookup_hash == F.col("_key_hash"), "left"
    ).select(
        *cols(lookup.columns),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_lookup_salt"),
    )
    joined = salted.join(
        replicated.hint("merge"),
        _null_safe_join_condition({**key_aliases, "_salt": "_lookup_salt"}),
        how,
    )
    return joined.drop("_salt", "_lookup_salt")
