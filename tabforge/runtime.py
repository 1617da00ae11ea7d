"""Utilities for storing intermediate results and running Spark actions concurrently.

Results reused by later steps are written to the shared directory set by ``spark.checkpoint.dir``,
so they survive executor loss.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = _temporary_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tabforge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def unique_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage and preserving its partitioning.

    In a session from ``build_session``, Spark deletes the files once no DataFrame references them.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and reload it, retaining the files for the caller to read later."""
    return _write_and_reload(df, unique_shared_path(df.sparkSession, "result"))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as temporary Parquet files, deleted when the ``with`` block exits.

    Any result needed after the block must be computed or written inside it.
    """
    spark = df.sparkSession
    path = unique_shared_path(spark, "table")
    try:
        yield _write_and_reload(df, path)
    finally:
        file_system, table_dir = hadoop_path(spark, path)
        file_system.delete(table_dir, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` up to the default parallelism before expensive per-row work.

    Inputs that already have enough partitions are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, such as one per feature or epoch."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(1)


def scalar_column(df: DataFrame, name: str) -> Column:
    """Return a column of a single-row DataFrame as a literal, or null if ``df`` is empty."""
    rows = df.select(name).head(1)
    return F.lit(rows[0][0] if rows else None).cast(df.schema[name].dataType)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
