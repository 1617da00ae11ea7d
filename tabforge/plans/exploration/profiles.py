"""Source table profiling: sizes, types, missing values, summary statistics and frequencies."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabforge.functions.columns import finite
from tabforge.metrics.comparison import union_with_source
from tabforge.operators import profiling
from tabforge.operators.imputation import MedianImputer
from tabforge.operators.ordering import preview
from tabforge.operators.splits import SPLIT_COL, stratified_sizes
from tabforge.plans import catalogue
from tabforge.plans.tasks import RATING_PREDICTIONS
from tabforge.sources.tables import read_table

SOURCE_TABLES = ["giveaways", "game_ratings", "game_profiles"]


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings with the lowest serial numbers."""
    return preview(read_table(spark, data_dir, "giveaways"), catalogue.KEY, 10)


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, position and missing values of each column in the three source tables."""
    return _profile_tables(spark, data_dir, SOURCE_TABLES, profiling.profile_columns)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per source table: shape, column counts by type and total missing values."""
    return _profile_tables(spark, data_dir, SOURCE_TABLES, profiling.table_summary)


def preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null counts, median fill value and range of each derived catalogue feature."""
    features = [
        "duration_days",
        "start_year",
        "start_month",
        "start_weekday",
        "name_length",
    ]
    feature_df = catalogue.with_features(read_table(spark, data_dir, "giveaways"))
    imputer = MedianImputer(features).fit(feature_df)

    def build_aggregations(field: StructField) -> dict[str, Column]:
        return {
            **imputer.null_counts(field),
            "fill_value": F.lit(imputer.values[field.name]).cast("double"),
            "min_value": F.min(finite(field.name)),
            "max_value": F.max(finite(field.name)),
        }

    feature_stats = profiling.aggregate_per_column(
        feature_df, features, build_aggregations
    )
    return feature_stats.withColumnRenamed("column_name", "feature")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric rating column."""
    return profiling.describe_numeric(read_table(spark, data_dir, "game_ratings"))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and approximate quartiles of the logged actual and predicted ratings."""
    columns = ["actual_rating", *RATING_PREDICTIONS.values()]
    return profiling.describe_numeric_approx(
        read_table(spark, data_dir, "rating_scores"), columns
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per column to identify candidates for one-hot encoding."""
    return _profile_tables(
        spark, data_dir, ["giveaways", "game_ratings"], profiling.distinct_counts
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each catalogue column's cardinality to size vocabularies before building them."""
    return profiling.distinct_counts_approx(read_table(spark, data_dir, "giveaways"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct genre values by listing count."""
    return profiling.value_counts(read_table(spark, data_dir, "giveaways"), "genre")


def top_genres_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent genres without shuffling all distinct values."""
    return profiling.commonest_values_approx(
        read_table(spark, data_dir, "giveaways"), "genre", 10
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``is_popular`` class distribution, overall and per stratified train/test set."""
    labels = read_table(spark, data_dir, "giveaways").select(
        catalogue.KEY, catalogue.is_popular()
    )
    split_sizes = stratified_sizes(labels, catalogue.KEY, "is_popular")
    return profiling.class_balance(
        split_sizes, "is_popular", SPLIT_COL, rows=F.col("n_rows")
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_with_source(
        "table_name", {n: profile_fn(read_table(spark, data_dir, n)) for n in names}
    )
