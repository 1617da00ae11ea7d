"""Block-based training data storage for iterative models.

Each sample is split into logical partitions, packed into NumPy blocks of bounded size, cached and
checkpointed. On each pass, every task computes partial aggregates over its own blocks, such as a
histogram or a weight update, and Spark reduces them. Tasks are stateless between passes, so they
can be retried on any executor with the same result. Logical partitioning depends only on the data;
the number of cores only determines which partitions share a task.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate, batched, groupby, pairwise
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabforge.functions.columns import cols
from tabforge.models.base import NoTrainingRows
from tabforge.models.records import narrowed
from tabforge.runtime import checkpoint

Block = dict[str, np.ndarray]
# Takes a sample ID, a logical partition ID and that partition's blocks in order.
MapFunction = Callable[[int, int, Iterator[Block]], Iterable[tuple[int, Any]]]
ReduceFunction = Callable[[Iterable[Any]], Any]

SAMPLE_COLUMN = "_sample"
MAX_BLOCK_ROWS = 250_000
# Blocks grouped into one task to amortise startup, which costs as much as a light pass on a block.
BLOCKS_PER_TASK = 4
# Maximum input size, in blocks, for a task that runs a streaming aggregation over sorted rows.
BLOCKS_PER_RANGE = 16
# Maximum number of partial aggregates per key that any task, or the driver, reduces.
FAN_IN = 64

_Record = tuple[int, int, bytes | pa.Buffer]
_RECORD = pa.schema({"key": pa.int32(), "source": pa.int32(), "payload": pa.binary()})
_RECORDS_PER_BATCH = 8


def add_up(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Sum arrays element-wise in iteration order."""
    return reduce(operator.add, parts)


class BlockDataset:
    """Training samples cached as blocks. Use as a context manager to unpersist them on exit."""

    def __init__(
        self,
        partitioned_df: DataFrame,
        count: int,
        prepare: Callable[[Block], Block],
        finish: Callable[[Block], Block] = dict,
    ) -> None:
        """Pack rows, applying ``prepare`` to each input chunk and ``finish`` to each block."""
        self._count = count
        self._cores = partitioned_df.sparkSession.sparkContext.defaultParallelism
        packed_df = partitioned_df.mapInArrow(
            partial(_pack_blocks, prepare, finish), from_arrow_schema(_RECORD)
        )
        self._table = checkpoint(packed_df).persist()

    @classmethod
    def hashed(
        cls,
        rows: DataFrame,
        sizes: Sequence[int],
        counts: Sequence[int],
        key: Sequence[str],
        prepare: Callable[[Block], Block] = dict,
        finish: Callable[[Block], Block] = dict,
    ) -> Self:
        """Build a dataset by hash-partitioning each sample in ``SAMPLE_COLUMN``.

        ``sizes`` and ``counts`` give each sample's row count and partition count. The hash of a
        row's unique key determines its partition and its position within that partition.
        """
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(sum(sizes) / (n_cores * BLOCKS_PER_TASK * MAX_BLOCK_ROWS))
        n_tasks = min(sum(counts), n_cores * max(n_waves, 1))
        sample_id = F.col(SAMPLE_COLUMN)
        key_hash = F.xxhash64(*cols(key))
        global_partition_id = F.lit([0, *accumulate(counts)])[sample_id] + F.col(
            "_block"
        )
        partitioned_df = (
            rows.withColumn(
                "_block", F.pmod(key_hash, F.lit(counts)[sample_id]).cast("int")
            )
            .repartitionById(n_tasks, global_partition_id)
            .sortWithinPartitions(SAMPLE_COLUMN, "_block", key_hash, *cols(key))
        )
        return cls(partitioned_df, max(counts), prepare, finish)

    @classmethod
    def reduced(
        cls,
        rows: DataFrame,
        n_rows: int,
        min_rows: int,
        merge: Callable[[Block], Block],
        finish: Callable[[Block], Block] = dict,
    ) -> Self:
        """Range-partition and sort one sample by all columns, applying ``merge`` to each chunk.

        Duplicate rows may be split across any boundary, so aggregations over the dataset must be
        order-independent.
        """
        n_tasks = choose_partition_count(n_rows, min_rows, BLOCKS_PER_RANGE)
        sort_keys = cols(rows.columns)
        partitioned_df = rows.repartitionByRange(
            n_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        partition_cols = {SAMPLE_COLUMN: F.lit(0), "_block": F.spark_partition_id()}
        return cls(partitioned_df.withColumns(partition_cols), n_tasks, merge, finish)

    @property
    def fan_in(self) -> int:
        """The maximum number of partial aggregates per key that :meth:`sums` collects."""
        return min(self._count, FAN_IN)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._table.unpersist()

    def update(self, change: Callable[[int, Block], Block]) -> None:
        """Replace every block with ``change(sample_id, block)``."""
        updated_df = checkpoint(
            _map_records(self._table, partial(_transform_blocks, change))
        )
        self._table.unpersist()
        self._table = updated_df.persist()

    def table(
        self, rows_of: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the record batches that ``rows_of`` yields for each block."""
        return self._table.mapInArrow(partial(_unpack_blocks, rows_of), schema)

    def sums(
        self, measure: MapFunction, add: ReduceFunction = add_up
    ) -> dict[int, Any]:
        """Reduce the output of ``measure`` by key.

        The final reduction runs on the driver, so the values should be small.
        """
        records = sorted(self._measurements(measure, add).collect())
        return {
            key: _total(add, group)
            for key, group in groupby(records, operator.itemgetter(0))
        }

    def conclusions(
        self,
        measure: MapFunction,
        add: ReduceFunction,
        conclude: Mapping[int, Callable],
    ) -> dict[int, Any]:
        """Reduce large values by key on the executors.

        Unlike :meth:`sums`, this collects only ``conclude[key](total)`` to the driver.
        """
        partitioned_df = self._measurements(measure, add).repartitionById(
            self._cores, "key"
        )
        finalize = partial(_finalize_aggregates, add, conclude)
        result_df = _map_records(
            partitioned_df.sortWithinPartitions("key", "source"), finalize
        )
        return {key: pickle.loads(payload) for key, _, payload in result_df.collect()}

    def _measurements(self, measure: MapFunction, add: ReduceFunction) -> DataFrame:
        """Tree-aggregate to at most ``FAN_IN`` sources per key, in a deterministic order."""
        partials_df = _map_records(self._table, partial(_measure, measure))
        n_sources = self._count
        while n_sources > FAN_IN:
            n_sources = math.ceil(n_sources / FAN_IN)
            group_id = F.floor(F.col("source") / FAN_IN)
            partitioned_df = partials_df.repartition(
                max(n_sources, self._cores), "key", group_id
            )
            partials_df = _map_records(
                partitioned_df.sortWithinPartitions("key", "source"),
                partial(_partial_aggregate, add, FAN_IN),
            )
        return partials_df


def sample_sizes(rows: DataFrame, n_samples: int) -> list[int]:
    """Count rows per ``SAMPLE_COLUMN`` value, raising an error if any sample is empty."""
    sizes = dict(rows.groupBy(SAMPLE_COLUMN).count().collect())
    if len(sizes) < n_samples:
        raise NoTrainingRows()
    return [sizes[sample_id] for sample_id in range(n_samples)]


def choose_partition_count(
    rows: int, min_rows: int, blocks_per_partition: int = 1
) -> int:
    """Choose the number of partitions for a row count.

    Up to ``min_rows`` rows use one partition. Beyond that, partition count and size both grow with
    the square root of the row count until partitions reach their maximum size.
    """
    return math.ceil(
        max(math.sqrt(rows / min_rows), rows / blocks_per_partition / MAX_BLOCK_ROWS)
    )


def _map_records(
    df: DataFrame, transform: Callable[[Iterator[_Record]], Iterator[_Record]]
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(transform(_iter_records(batches)))

    return df.mapInArrow(map_partition, from_arrow_schema(_RECORD))


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[_Record]:
    for batch in batches:
        payloads = (payload.as_buffer() for payload in batch["payload"])
        yield from zip(batch["key"].to_pylist(), batch["source"].to_pylist(), payloads)


def _batches(records: Iterable[_Record]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(records, _RECORDS_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=_RECORD)


def _pack_blocks(
    prepare: Callable[[Block], Block],
    finish: Callable[[Block], Block],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each logical partition's rows into serialized blocks.

    Partitions are split about every ``2 * MAX_BLOCK_ROWS`` rows, so that one only slightly larger
    than ``MAX_BLOCK_ROWS`` stays in a single block.
    """

    def iter_chunks() -> Iterator[tuple[tuple[int, int, int], Block]]:
        row_counts = {}
        for batch in batches:
            columns = dict(zip(batch.schema.names, map(_to_numpy, batch.columns)))
            partition_keys = np.column_stack(
                [columns.pop(SAMPLE_COLUMN), columns.pop("_block")]
            )
            starts = np.flatnonzero(
                np.diff(partition_keys, axis=0, prepend=-1).any(axis=1)
            )
            for start, end in pairwise([*starts, len(partition_keys)]):
                partition_key = tuple(partition_keys[start].tolist())
                chunk = prepare(
                    {name: values[start:end] for name, values in columns.items()}
                )
                row_counts[partition_key] = row_counts.get(partition_key, 0) + max(
                    map(len, chunk.values())
                )
                yield (
                    *partition_key,
                    row_counts[partition_key] // (2 * MAX_BLOCK_ROWS),
                ), chunk

    for (sample_id, partition_id, _), group in groupby(
        iter_chunks(), operator.itemgetter(0)
    ):
        chunks = [chunk for _, chunk in group]
        block = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
        yield from _batches(
            [(sample_id, partition_id, _serialize_block(finish(block)))]
        )


def _serialize_block(block: Block) -> bytes:
    """Pickle a block, losslessly downcasting each column because every pass copies all blocks."""
    encoded_columns = {}
    for name, values in block.items():
        downcast_per_column = (
            values.ndim == 2 and np.isfortran(values) and values.itemsize > 1
        )
        downcast_values = (
            list(map(narrowed, values.T)) if downcast_per_column else narrowed(values)
        )
        encoded_columns[name] = downcast_values, values.dtype.str
    return pickle.dumps(encoded_columns, pickle.HIGHEST_PROTOCOL)


def _deserialize_block(payload: bytes | pa.Buffer) -> Block:
    return {
        name: (
            np.array(values, dtype).T
            if isinstance(values, list)
            else values.astype(dtype, copy=False)
        )
        for name, (values, dtype) in pickle.loads(payload).items()
    }


def _unpack_blocks(
    rows_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, _, payload in _iter_records(batches):
        yield from rows_of(_deserialize_block(payload))


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to NumPy. A column of equal-length lists becomes a matrix."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy().reshape(len(column), -1)


def _transform_blocks(
    change: Callable[[int, Block], Block], records: Iterator[_Record]
) -> Iterator[_Record]:
    for sample_id, partition_id, payload in records:
        yield sample_id, partition_id, _serialize_block(
            change(sample_id, _deserialize_block(payload))
        )


def _measure(measure: MapFunction, records: Iterator[_Record]) -> Iterator[_Record]:
    for (sample_id, partition_id), group in groupby(records, operator.itemgetter(0, 1)):
        blocks = (_deserialize_block(payload) for _, _, payload in group)
        for key, value in measure(sample_id, partition_id, blocks):
            yield key, partition_id, pickle.dumps(value)


def _finalize_aggregates(
    add: ReduceFunction, conclude: Mapping[int, Callable], records: Iterator[_Record]
) -> Iterator[_Record]:
    for key, group in groupby(records, operator.itemgetter(0)):
        yield key, 0, pickle.dumps(conclude[key](_total(add, group)))


def _partial_aggregate(
    add: ReduceFunction, size: int, records: Iterator[_Record]
) -> Iterator[_Record]:
    for (key, group_id), group in groupby(
        records, lambda record: (record[0], record[1] // size)
    ):
        yield key, group_id, pickle.dumps(_total(add, group))


def _total(add: ReduceFunction, parts: Iterable[_Record]) -> Any:
    return add(pickle.loads(payload) for _, _, payload in parts)
