"""Write a job's tables and reports to its output directory."""

import json
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from tabforge.runtime import (
    run_concurrently,
    unique_shared_path,
    hadoop_path,
    create_small_df,
)
from tabforge.sources.csv import write_csv
from tabforge.stages import save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """Writer for named outputs in one directory. Reusing a name overwrites only that output."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, job_name: str, folder: str | None) -> "JobOutput":
        """Use ``folder`` if given, otherwise a unique path in the session's shared directory."""
        return cls(spark, folder or unique_shared_path(spark, job_name))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def csv(self, name: str, df: DataFrame, decimals: int | None = None) -> DataFrame:
        """Write ``<name>.csv`` and return a DataFrame backed by the written files."""
        path = self.path(f"{name}.csv")
        log.info("Writing %s", path)
        return write_csv(df, path, decimals, mode="overwrite")

    def csvs(self, **tables: DataFrame) -> None:
        """Write several independent DataFrames to CSV concurrently."""
        run_concurrently(
            self.spark, *[partial(self.csv, name, df) for name, df in tables.items()]
        )

    def parquet(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``<name>.parquet`` and return a DataFrame backed by the written files."""
        path = self.path(f"{name}.parquet")
        log.info("Writing %s", path)
        df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def json(self, name: str, document: object) -> None:
        """Write a small document, such as a run summary, as ``<name>.json``."""
        path = self.path(f"{name}.json")
        log.info("Writing %s", path)
        json_df = create_small_df(
            self.spark, [(json.dumps(document, indent=2),)], "value string"
        )
        json_df.write.mode("overwrite").text(path)

    def model(self, name: str, model: Transformer) -> str:
        """Save a fitted model as ``<name>.model`` and return its path."""
        path = self.path(f"{name}.model")
        log.info("Writing %s", path)
        save_model(self.spark, model, path, mode="overwrite")
        return path


def read_json(spark: SparkSession, path: str) -> object:
    """Read a document written by :meth:`JobOutput.json`; return ``None`` if it is not committed."""
    if not is_finished(spark, path):
        return None
    return json.loads(spark.read.text(f"{path}/part-*", wholetext=True).first().value)


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of directories that match a path or glob and have a ``_SUCCESS`` marker."""
    file_system, marker_glob = hadoop_path(spark, f"{pattern}/_SUCCESS")
    statuses = file_system.globStatus(marker_glob)
    return [status.getPath().getParent().getName() for status in statuses or []]


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether Spark has committed the write to this directory."""
    return bool(list_committed_folders(spark, path))
