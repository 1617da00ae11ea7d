"""Shared test helpers."""

import csv
import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabforge.runtime import create_small_df
from tabforge.sources.schemas import TABLE_SCHEMAS
from tabforge.sources.tables import table_path
from tabforge.stages import load_model, save_model

NAN, INF = math.nan, math.inf


def table(spark, rows: Iterable, schema: str, partitions: int = 3) -> DataFrame:
    """Create a small DataFrame with the given number of partitions."""
    return create_small_df(spark, rows, schema).repartition(partitions)


def create_df_from_arrays(
    spark, x: np.ndarray, y: np.ndarray, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``id``, feature columns ``x0``, ``x1``, ..., and label ``y``."""
    features = {f"x{i}": values.copy() for i, values in enumerate(x.T)}
    arrow_table = pa.table({"id": np.arange(len(x)), **features, "y": y})
    return spark.createDataFrame(arrow_table).repartition(partitions)


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function that reads and resets its scan count."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    n_rows = df.count()

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def get_and_reset_scan_count() -> float:
        n_read, rows_read.value = rows_read.value, 0
        return n_read / n_rows

    return df.mapInArrow(count_rows, df.schema), get_and_reset_scan_count


def collect_column_by_id(df: DataFrame, column: str) -> np.ndarray:
    """Collect a column as a float array ordered by ``id``, with nulls as NaN."""
    return df.select("id", column).toPandas().sort_values("id")[column].to_numpy(float)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def save_and_load_model(spark, model, directory: Path):
    """Save a model and return the reloaded copy."""
    save_model(spark, model, str(directory / "saved"))
    return load_model(spark, str(directory / "saved"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def settings_changed(spark, changes: dict[str, str]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cores_reported(spark, cores: int) -> Iterator[None]:
    """Patch ``defaultParallelism`` to simulate a cluster resized to ``cores`` cores."""
    with patch.object(type(spark.sparkContext), "defaultParallelism", cores):
        yield


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    """Run a DuckDB query over views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_csv_folder(path: Path) -> pd.DataFrame:
    """Read a directory of CSV part files with pandas. All files must have the same header."""
    files = sorted(Path(path).glob("part-*"))
    headers = set()
    for file in files:
        with file.open(encoding="utf-8", newline="") as stream:
            headers.add(tuple(next(csv.reader(stream))))
    assert len(headers) == 1
    parts = [pd.read_csv(file, float_precision="round_trip") for file in files]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_complete_rows(
    data_dir: str, name: str, key: str, columns: list[str]
) -> pd.DataFrame:
    """Read a table with pandas, indexed by ``key``.

    Drop rows with a null, NaN or infinite value in any of ``columns``.
    """
    df = (
        pd.read_parquet(table_path(data_dir, name))
        .set_index(key, drop=False)
        .sort_index()
    )
    return df.replace([INF, -INF], NAN).dropna(subset=columns)


def shuffle_keys(keys: Iterable, seed: object = 42) -> list:
    """Sort keys by seeded MD5 hash, matching the order used for splitting and sampling."""
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


def get_holdout_keys(labels: dict) -> set:
    """Compute the holdout keys of a stratified 70/30 split by brute force."""
    n = len(labels)
    n_holdout = -(-3 * n // 10)
    classes = sorted(set(labels.values()), key=lambda value: (value is not None, value))
    strata = [
        shuffle_keys(key for key in labels if labels[key] == value) for value in classes
    ]
    quotas = [n_holdout * len(keys) // n for keys in strata]
    by_remainder = sorted(
        range(len(classes)), key=lambda i: -(n_holdout * len(strata[i]) % n)
    )
    for i in by_remainder[: n_holdout - sum(quotas)]:
        quotas[i] += 1
    return {key for keys, quota in zip(strata, quotas) for key in keys[:quota]}


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def r_squared(y_true, y_pred) -> float:
    """Compute R-squared, the fraction of variance explained."""
    return 1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true)


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    return sorted(zip(*arrow_table.to_pydict().values()), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    exact = [
        (v is not None, v) if not isinstance(v, float) else (False, None) for v in row
    ]
    return exact + [v for v in row if isinstance(v, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
