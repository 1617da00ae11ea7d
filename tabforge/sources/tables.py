"""Locate, read and validate input tables."""

import hashlib
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tabforge.runtime import hadoop_path, temporary_table
from tabforge.sources.csv import read_csv
from tabforge.sources.schemas import (
    CATALOGUE_HEADER,
    TABLE_SCHEMAS,
    Schema,
    UnusableInput,
    conform_to_schema,
    require_types,
)

log = logging.getLogger(__name__)

CSV_SUFFIXES = (".csv", ".csv.gz")
# Spark error messages that indicate a missing or malformed input rather than a storage failure.
INPUT_ERROR_PATTERN = re.compile(
    "PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|MALFORMED_CSV_RECORD|MALFORMED_RECORD_IN_PARSING"
    "|CSV header does not conform|Number of column in CSV header|is not a Parquet file"
    "|EMPTY_SCHEMA_NOT_SUPPORTED"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a giveaway table and conform it to its schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name]
    )


def read_input(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a file or directory as CSV if it has a CSV extension, otherwise as Parquet.

    Catalogue export headers are renamed to the catalogue's column names. If a schema is given,
    only its columns are returned and a missing column raises an error; otherwise, CSV types
    are inferred.
    """
    df = _read_raw(spark, path, infer_types=schema is None)
    return conform_to_schema(df, schema) if schema else df


@contextmanager
def open_input(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> Iterator[DataFrame]:
    """Context manager version of :func:`read_input` for inputs that are scanned repeatedly.

    CSV is parsed once and staged as temporary Parquet until the block exits. Raises
    ``UnusableInput`` if the input is missing, malformed, or fails type validation.
    """
    with ExitStack() as stack:
        try:
            df = _read_raw(spark, path, infer_types=schema is None)
            if _is_csv(path):
                df = stack.enter_context(temporary_table(df))
        except (PySparkException, Py4JJavaError) as error:
            if reason := INPUT_ERROR_PATTERN.search(str(error)):
                raise UnusableInput(f"absent or malformed ({reason[0]})") from error
            raise
        if schema:
            require_types(df, schema)
        yield conform_to_schema(df, schema) if schema else df


@contextmanager
def open_first_usable(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema | None = None,
    check: Callable[[DataFrame], object] | None = None,
) -> Iterator[DataFrame]:
    """Yield the first non-empty input that passes both :func:`open_input` and ``check``.

    ``check`` rejects an input by raising ``UnusableInput``. If all paths are rejected, the
    error lists the reason for each. Other errors, such as storage failures, propagate immediately.
    """
    errors = []
    for path in paths:
        with ExitStack() as stack:
            try:
                df = stack.enter_context(open_input(spark, path, schema))
                if df.isEmpty():
                    raise UnusableInput("no rows")
                if check:
                    check(df)
            except UnusableInput as error:
                errors.append(f"{path}: {error}")
                log.warning("Skipping input %s", errors[-1])
            else:
                log.info("Reading %s", path)
                yield df
                return
    raise UnusableInput("\n".join(["no usable input", *errors]))


def input_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash an input's file paths, sizes and modification times; return ``None`` if no files match."""
    file_system, pattern = hadoop_path(spark, path)
    files = []
    for match in file_system.globStatus(pattern) or []:
        statuses = file_system.listFiles(match.getPath(), True)
        while statuses.hasNext():
            file = statuses.next()
            files.append(
                (file.getPath().toString(), file.getLen(), file.getModificationTime())
            )
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest() if files else None


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(CSV_SUFFIXES)


def _read_raw(spark: SparkSession, path: str, infer_types: bool) -> DataFrame:
    df = (
        read_csv(spark, path, None, infer_types)
        if _is_csv(path)
        else spark.read.parquet(path)
    )
    return df.withColumnsRenamed(
        {header: name for name, header in CATALOGUE_HEADER.items()}
    )
