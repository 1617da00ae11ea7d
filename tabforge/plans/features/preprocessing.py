"""Imputation, scaling, encoding and class weighting jobs for the source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import col, cols, finite, explode_records
from tabforge.metrics.comparison import union_with_source
from tabforge.operators.encoding import (
    AutoOneHotEncoder,
    LabelEncoder,
    OneHotEncoder,
    RareLevelGrouper,
    with_balanced_weights,
)
from tabforge.operators.imputation import ConstantImputer, MedianImputer, ModeImputer
from tabforge.operators.relational import drop_missing, select_by_type
from tabforge.operators.scaling import MinMaxScaler, StandardScaler
from tabforge.operators.splits import SPLIT_COL, split_random, train_rows
from tabforge.plans import catalogue
from tabforge.plans.tasks import RATING_FEATURES
from tabforge.runtime import run_concurrently, create_small_df
from tabforge.sources.outputs import JobOutput
from tabforge.sources.tables import read_table

GAME_ATTRIBUTES = [name for name in RATING_FEATURES if name != "game_id"]
GAME_NUMERIC_COLUMNS = [*GAME_ATTRIBUTES, "user_rating"]


def complete_numeric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select numeric columns and drop incomplete games, for models that need complete input."""
    return drop_missing(
        select_by_type(read_table(spark, data_dir, "game_ratings"), "numeric")
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric game column with its exact median."""
    games = read_table(spark, data_dir, "game_ratings").select(
        "game_id", *GAME_NUMERIC_COLUMNS
    )
    return MedianImputer(GAME_NUMERIC_COLUMNS).fit(games).transform(games)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute both continuous columns with one-pass approximate medians and flag imputed values."""
    flags = {"popularity_score": "popularity_missing", "user_rating": "rating_missing"}
    games = read_table(spark, data_dir, "game_ratings").select(
        "game_id",
        *flags,
        *[finite(name).isNull().alias(alias) for name, alias in flags.items()],
    )
    return MedianImputer(list(flags), rank_error=0.0005).fit(games).transform(games)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing listing titles and genres with each column's mode."""
    listings = read_table(spark, data_dir, "giveaways").select(
        catalogue.KEY, "game", "genre"
    )
    return ModeImputer(["game", "genre"]).fit(listings).transform(listings)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric game columns to [0, 1]."""
    games = read_table(spark, data_dir, "game_ratings").select(
        "game_id", *GAME_NUMERIC_COLUMNS
    )
    return MinMaxScaler(GAME_NUMERIC_COLUMNS).fit(games).transform(games)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise both splits, fitting on the training set only to avoid data leakage."""
    games = split_random(read_table(spark, data_dir, "game_ratings"), "game_id")
    scaler = StandardScaler(GAME_ATTRIBUTES).fit(train_rows(games))
    return scaler.transform(games).select("game_id", SPLIT_COL, *GAME_ATTRIBUTES)


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode each listing's genre and write the mapping as ``genre_dictionary``."""
    output = JobOutput.of(spark, "label_encode", output_dir)
    listings = read_table(spark, data_dir, "giveaways").select(catalogue.KEY, "genre")
    imputed = ConstantImputer({"genre": catalogue.UNKNOWN_GENRE}).transform(listings)
    encoder = LabelEncoder("genre", "genre_code").fit(imputed)
    output.parquet("genre_dictionary", encoder.dictionary)
    return encoder.transform(imputed).drop("genre")


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the logged actual and predicted price codes to category names."""
    encoder = LabelEncoder("price_category", "code").fit(
        read_table(spark, data_dir, "game_ratings")
    )
    scores = read_table(spark, data_dir, "category_scores")
    decoded = scores.select(
        "run_id", "game_id", "actual_code", "predicted_code"
    ).distinct()
    for prefix in ("actual", "predicted"):
        decoded = encoder.decode(decoded, f"{prefix}_code", f"{prefix}_category").drop(
            f"{prefix}_code"
        )
    return decoded


def one_hot_top_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the ten most frequent genres and ``Other`` as an array per listing.

    Writes ``genre_indicators``: the catalogue with ``genre`` replaced by a named column per level.
    """
    output = JobOutput.of(spark, "one_hot_top_genres", output_dir)
    listings = read_table(spark, data_dir, "giveaways")
    grouped = RareLevelGrouper("genre", "genre").fit(listings).transform(listings)
    encoder = OneHotEncoder("genre").fit(grouped)
    encoded = encoder.transform(grouped.withColumn("genre_group", F.col("genre")))
    output.parquet("genre_indicators", encoded.drop("genre_group"))
    indicators = F.array(*cols(encoder.levels["genre"])).cast("array<int>")
    return encoded.select(catalogue.KEY, "genre_group", indicators.alias("indicators"))


def auto_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode every string column with at most five distinct values.

    Writes each table under its own name, with those columns replaced by indicator columns.
    Returns the indicators in long format, with one row per source row, column and level.
    """
    output = JobOutput.of(spark, "auto_one_hot", output_dir)
    keys = {"game_ratings": "game_id", "giveaways": catalogue.KEY}
    encode_fns = [
        partial(_encode_table, data_dir, name, key, output)
        for name, key in keys.items()
    ]
    return union_with_source(
        "table_name", dict(zip(keys, run_concurrently(spark, *encode_fns)))
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-game sample weights that balance the price categories in training."""
    games = read_table(spark, data_dir, "game_ratings").select(
        "game_id", "price_category"
    )
    return with_balanced_weights(games, "price_category")


def _encode_table(data_dir: str, name: str, key: str, output: JobOutput) -> DataFrame:
    df = read_table(output.spark, data_dir, name)
    encoder = AutoOneHotEncoder().fit(df)
    encoded = output.parquet(name, encoder.transform(df))
    records = [
        {
            "column_name": F.lit(column),
            "level_value": F.lit(level),
            "indicator_value": col(flag),
        }
        for column, levels in encoder.levels.items()
        for flag, level in levels.items()
    ]
    if not records:
        schema = (
            "row_id bigint, column_name string, level_value string, indicator_value int"
        )
        return create_small_df(output.spark, [], schema)
    return encoded.select(col(key).alias("row_id"), explode_records(records))
