"""Data profiling: row counts, missing values, summary statistics, cardinality and frequencies.

Each profile computes all of its columns together, sharing the same table scans.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabforge.functions.columns import col, finite, nan_to_null
from tabforge.operators.ordering import with_rank
from tabforge.operators.quantiles import quantiles
from tabforge.operators.relational import columns_of_type
from tabforge.runtime import checkpoint, create_small_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Merge per-partition sketches in this many groups so that no single task receives them all.
NUM_SKETCHES = 512
# With frequent-items sketches of this size, a value's total count error is under 0.04% of the rows.
COUNTERS_PER_SKETCH = 20_000
TOP_ITEMS_PER_SKETCH = 5_000


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate the given columns together and return one row per column."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[expr.alias(alias) for alias, expr in build_aggs(df.schema[name]).items()],
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and present and missing (null or NaN) counts."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        n_present = F.count(nan_to_null(field))
        return {
            "column_no": F.lit(df.columns.index(field.name) + 1),
            "data_type": F.lit(field.dataType.simpleString()),
            "n_rows": F.count("*"),
            "n_present": n_present,
            "n_missing": F.count("*") - n_present,
        }

    return aggregate_per_column(df, df.columns, build_aggs)


def table_summary(df: DataFrame) -> DataFrame:
    """Return one row with the table's shape, column count per type and total missing values."""
    type_counts = Counter(dtype for _, dtype in df.dtypes)
    n_present = sum(F.count(nan_to_null(field)) for field in df.schema)
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(
            ", ".join(f"{n} {dtype}" for dtype, n in sorted(type_counts.items()))
        ).alias("column_types"),
        (F.count("*") * len(df.columns) - n_present).alias("n_missing"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of finite values."""
    columns = columns or columns_of_type(df, "numeric")
    quartiles = quantiles(df, columns, list(QUARTILES.values()))

    def build_aggs(field: StructField) -> dict[str, Column]:
        value = finite(field.name)
        return {
            "n": F.count(value),
            "mean": F.avg(value),
            "std_dev": F.stddev_samp(value),
            "min_value": F.min(value),
            **{
                name: F.lit(q).cast("double")
                for name, q in zip(QUARTILES, quartiles[field.name])
            },
            "max_value": F.max(value),
        }

    return aggregate_per_column(df, columns, build_aggs)


def describe_numeric_approx(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return the exact count, min and max, and quartiles within a relative ``rank_error``."""
    quartiles = quantiles(df, columns, list(QUARTILES.values()), rank_error)

    def build_aggs(field: StructField) -> dict[str, Column]:
        value = finite(field.name)
        return {
            "n": F.count(value),
            "min_value": F.min(value),
            **{
                name: F.lit(q).cast("double")
                for name, q in zip(QUARTILES, quartiles[field.name])
            },
            "max_value": F.max(value),
        }

    return aggregate_per_column(df, columns, build_aggs)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's exact distinct count, excluding null and NaN."""
    return aggregate_per_column(
        df,
        columns or df.columns,
        lambda field: {"n_distinct": F.count_distinct(nan_to_null(field))},
    )


def distinct_counts_approx(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return non-missing and approximate distinct counts per column, without shuffling values."""
    columns = list(columns or df.columns)

    def build_sketch(index: int, name: str) -> Column:
        value = nan_to_null(df.schema[name])
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        return F.struct(F.count(value).alias("n"), sketch.alias("seen")).alias(
            f"_sketch_{index}"
        )

    def build_aggs(field: StructField) -> dict[str, Column]:
        n_present = F.sum(col(field.name)["n"])
        merged_sketch = F.hll_union_agg(col(field.name)["seen"])
        return {
            "n_present": F.zeroifnull(n_present),
            "n_distinct": F.least(
                F.hll_sketch_estimate(merged_sketch), F.zeroifnull(n_present)
            ),
        }

    grouped = df.withColumn("_group", F.spark_partition_id() % NUM_SKETCHES).groupBy(
        "_group"
    )
    sketches_df = grouped.agg(
        *[build_sketch(*column) for column in enumerate(columns)]
    ).drop("_group")
    return aggregate_per_column(sketches_df.toDF(*columns), columns, build_aggs)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value's count ``n`` and ``frequency_rank``; lower values win ties."""
    return with_rank(_value_counts(df, column), [F.desc("n"), column], "frequency_rank")


def commonest_values(df: DataFrame, column: str, k: int) -> dict:
    """Return the top ``k`` non-null values and counts in frequency order; lower values win ties."""
    values_df = df.select(col(column).alias("value"))
    return dict(
        _value_counts(values_df, "value")
        .orderBy(F.desc("n"), "value")
        .limit(k)
        .collect()
    )


def commonest_values_approx(df: DataFrame, column: str, k: int) -> DataFrame:
    """Estimate the ``k`` most frequent values from sketches, without shuffling all distinct values.

    Top items are computed per group of partitions and their counts are summed, so no task merges
    a sketch from every partition. A sketch only reports values whose counts exceed its error
    bound. If there are too few of these heavy hitters, fall back to exact counts.
    """
    sketch = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(TOP_ITEMS_PER_SKETCH),
        F.lit(COUNTERS_PER_SKETCH),
    )
    groups_df = checkpoint(
        df.filter(col(column).isNotNull())
        .select(
            col(column).alias("value"),
            (F.spark_partition_id() % NUM_SKETCHES).alias("group"),
        )
        .groupBy("group")
        .agg(F.count("*").alias("n"), sketch.alias("leaders"))
    )
    total = groups_df.agg(F.zeroifnull(F.sum("n"))).first()[0]
    estimates_df = (
        groups_df.select(F.inline("leaders"))
        .groupBy("item")
        .agg(F.sum("count").alias("n"))
    )
    counts = dict(estimates_df.orderBy(F.desc("n"), "item").limit(k).collect())
    if len(counts) < k and sum(counts.values()) != total:
        counts = commonest_values(df, column, k)
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    dtype = df.schema[column].dataType.simpleString()
    return create_small_df(
        df.sparkSession,
        [(rank, value, n, total) for rank, (value, n) in enumerate(ranked, start=1)],
        f"frequency_rank int, value {dtype}, n_estimate bigint, n_total bigint",
    ).withColumnRenamed("value", column)


def class_balance(
    df: DataFrame, label: str, subset: str | None = None, rows: Column | None = None
) -> DataFrame:
    """Return each class's row count and percentage, overall (``all``) and per ``subset`` value.

    For pre-aggregated input, ``rows`` is the number of source rows that each row represents.
    """
    subsets = [F.lit("all"), col(subset).cast("string")] if subset else [F.lit("all")]
    counts_df = (
        df.withColumn("_subset", F.explode(F.array(*subsets)))
        .groupBy(F.col("_subset").alias("subset"), col(label).alias("label"))
        .agg((F.count("*") if rows is None else F.sum(rows)).alias("n_rows"))
    )
    totals_df = counts_df.groupBy("subset").agg(F.sum("n_rows").alias("total"))
    percentage = 100 * F.col("n_rows") / F.col("total")
    return (
        counts_df.join(totals_df, "subset", "left")
        .withColumn("percentage", percentage)
        .drop("total")
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    non_missing_df = df.filter(nan_to_null(df.schema[column]).isNotNull())
    return non_missing_df.groupBy(col(column)).agg(F.count("*").alias("n"))
