"""Idempotent Parquet sinks that let a stream safely replay batches after a crash.

Each batch is written to its own versioned directory and becomes visible only once committed. A
replayed batch overwrites its directory, which prevents duplicates and partial writes. Consecutive
directories are compacted in tiers, so a batch reads O(log n) directories after n batches, locates
them without listing the others, and never rewrites the whole table.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforge.functions.columns import all_of, any_of, col
from tabforge.operators.relational import latest_per_key
from tabforge.sources.outputs import list_committed_folders, is_finished

# Compaction fan-in: the number of directories merged into one directory of the next tier.
FOLDERS_PER_MERGE = 16
KEY_RANGES_PER_BATCH = 32


@dataclass(frozen=True)
class _BatchStore:
    """Stores batches in ``version=<n>`` directories and compacts consecutive ones with ``merge``.

    A compacted directory is stored under ``_tier_<t>`` and takes the version of its last batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]

    def count(self) -> int:
        return len(list_committed_folders(self.spark, self._folder(0, "*")))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.parquet(self._folder(0, batch_id), mode="overwrite")
        tier = 1
        while (batch_id + 1) % FOLDERS_PER_MERGE**tier == 0:
            merged_df = self.merge(
                self.read(tier - 1, _compacted_versions(tier, batch_id))
            )
            merged_df.drop("version").write.parquet(
                self._folder(tier, batch_id), mode="overwrite"
            )
            tier += 1

    def first(self, n_batches: int) -> DataFrame:
        """Read the first ``n_batches`` batches from as few directories as possible."""
        versions, tier = defaultdict(list, {0: []}), 0
        while n_batches:
            while n_batches % FOLDERS_PER_MERGE ** (tier + 1) == 0:
                tier += 1
            for committed_tier, version in self._finished(tier, n_batches - 1):
                versions[committed_tier].append(version)
            n_batches -= FOLDERS_PER_MERGE**tier
        return reduce(DataFrame.union, map(self.read, versions, versions.values()))

    def read(self, tier: int, versions: Sequence[int]) -> DataFrame:
        """Read the given versions from a tier, including the ``version`` partition column."""
        schema = StructType(list(self.schema)).add("version", "long")
        if not versions:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._tier(tier))
        return reader.parquet(*[self._folder(tier, version) for version in versions])

    def _finished(self, tier: int, version: int) -> Iterator[tuple[int, int]]:
        """Yield ``(tier, version)``, falling back to lower tiers if compaction was interrupted."""
        if tier == 0 or is_finished(self.spark, self._folder(tier, version)):
            yield tier, version
        else:
            for source_version in _compacted_versions(tier, version):
                yield from self._finished(tier - 1, source_version)

    def _tier(self, tier: int) -> str:
        return f"{self.path}/_tier_{tier}" if tier else self.path

    def _folder(self, tier: int, version: object) -> str:
        return f"{self._tier(tier)}/version={version}"


def _compacted_versions(tier: int, version: int) -> range:
    return range(
        version, version - FOLDERS_PER_MERGE**tier, -(FOLDERS_PER_MERGE ** (tier - 1))
    )


class InsertOnceTable:
    """Append-only table deduplicated on a non-null numeric key, however late duplicates arrive.

    Keys are checked against the table itself, which avoids unbounded streaming state.
    Compacted directories contain only the sorted keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        self._batches = _BatchStore(
            spark, path, schema, lambda df: df.select(col(key)).sort(col(key))
        )
        self._key = key

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch by key and drop keys already written by earlier batches.

        Only stored keys in a few narrow ranges covering the batch's keys are read. If keys increase
        over time, Parquet statistics prune nearly all of the table, even when some arrive late.
        """
        deduped_df = batch_df.dropDuplicates([self._key])
        key = col(self._key)
        min_key, max_key = (
            batch_df.agg(F.min(key), F.max(key)).first() if batch_id else (None, None)
        )
        if min_key is None:
            return deduped_df
        bucket = F.floor(key / ((max_key - min_key + 1) / KEY_RANGES_PER_BATCH))
        key_ranges = batch_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        in_range = any_of(key.between(lower, upper) for _, lower, upper in key_ranges)
        return deduped_df.join(
            self._batches.first(batch_id).filter(in_range), self._key, "left_anti"
        )

    def insert(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, which must be derived from the output of :meth:`unseen`."""
        self._batches.append(rows, batch_id)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._batches.read(0, range(self._batches.count())).drop("version")


class UpsertTable:
    """Merge-on-read table that keeps the latest row per key, by ``order`` and then by batch ID.

    The initial snapshot is stored in ``seed`` and never rewritten. Each batch writes only its own
    rows under ``changes``, where compaction keeps one row per changed key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        self._latest = partial(latest_per_key, key=key, order=[*order, "version"])
        self._changes = _BatchStore(spark, f"{path}/changes", schema, self._latest)
        self._seed = _BatchStore(spark, f"{path}/seed", schema, self._latest)
        self._key, self._order = key, order

    def is_seeded(self) -> bool:
        """Return whether the initial snapshot has been committed."""
        return self._seed.count() > 0

    def seed(self, rows: DataFrame) -> None:
        """Write the initial snapshot unless one exists. ``rows`` must have one row per key."""
        if not self.is_seeded():
            self._seed.append(rows, 0)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. If no ``order`` is set, the batch must have at most one row per key."""
        latest_df = (
            latest_per_key(batch_df, self._key, self._order)
            if self._order
            else batch_df
        )
        self._changes.append(latest_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current snapshot, merging only the keys that have changed."""
        seed_df = self._seed.first(self._seed.count()).withColumn("version", F.lit(-1))
        changes = self._changes.first(self._changes.count())
        changed_keys = changes.select(
            [col(name).alias(f"_changed_{name}") for name in self._key]
        )
        keys_match = all_of(
            col(name).eqNullSafe(col(f"_changed_{name}")) for name in self._key
        )
        unchanged_df = seed_df.join(changed_keys, keys_match, "left_anti")
        candidates_df = seed_df.join(changed_keys, keys_match, "left_semi").unionByName(
            changes
        )
        return unchanged_df.unionByName(self._latest(candidates_df)).drop("version")
