"""Features and labels derived from dates, titles, genres and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import numeric
from tabforge.functions.columns import flag
from tabforge.functions.text import keyword_tier
from tabforge.operators.distributions import with_median_split
from tabforge.operators.scaling import StandardScaler
from tabforge.operators.splits import SPLIT_COL
from tabforge.plans import catalogue
from tabforge.plans.tasks import impute_and_split
from tabforge.sources.tables import read_table


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's parsed dates, duration and start date components."""
    return catalogue.with_features(read_table(spark, data_dir, "giveaways")).select(
        catalogue.KEY,
        "start_date",
        "end_date",
        "duration_days",
        "start_year",
        "start_month",
        "start_day",
        "start_weekday",
    )


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's length in code points and whether it contains a digit."""
    feature_df = catalogue.with_features(read_table(spark, data_dir, "giveaways"))
    return feature_df.select(catalogue.KEY, "name_length", "has_digit")


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one 0/1 indicator column per genre keyword."""
    flagged = read_table(spark, data_dir, "giveaways").withColumns(
        catalogue.genre_flags()
    )
    return flagged.select(catalogue.KEY, *catalogue.GENRE_FLAGS)


def keyword_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's most popular matching genre tier (0 if none) and a tier 1 flag."""
    tier = keyword_tier("genre", catalogue.GENRE_TIERS).alias("tier")
    tiers = read_table(spark, data_dir, "giveaways").select(catalogue.KEY, tier)
    return tiers.withColumn("is_popular", flag(F.col("tier") == 1))


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rule-based labels for big-budget games and long offers in popular genres."""
    feature_df = catalogue.with_features(read_table(spark, data_dir, "giveaways"))
    return feature_df.select(
        catalogue.KEY, catalogue.is_aaa(), catalogue.is_popular_genre()
    )


def median_split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a binary label indicating whether a game's popularity is above the median."""
    labelled = with_median_split(
        read_table(spark, data_dir, "game_ratings"), "popularity_score"
    )
    return labelled.select("game_id", "median_value", "label")


def period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive period codes and an interaction term to enrich profiles that have few features."""
    profiles = read_table(spark, data_dir, "game_profiles")
    features = catalogue.period_features(profiles.columns)
    return profiles.withColumns(features).select("profile_id", *features)


def activation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply five common activation functions to the standardised popularity score ``x``."""
    ratings = read_table(spark, data_dir, "game_ratings")
    scores = ratings.select("game_id", F.col("popularity_score").alias("x"))
    activations = {
        "relu": numeric.relu("x"),
        "sigmoid": numeric.sigmoid("x"),
        "tanh_value": numeric.tanh("x"),
        "leaky_relu": numeric.leaky_relu("x"),
        "elu": numeric.elu("x"),
    }
    return StandardScaler(["x"]).fit(scores).transform(scores).withColumns(activations)


def tree_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree study's features and both targets, dropping listings with no duration."""
    return catalogue.build_tree_table(read_table(spark, data_dir, "giveaways"))


def ensemble_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputed, standardised table for the popularity task, with a train/test split."""
    task = impute_and_split(
        catalogue.build_popularity_table(read_table(spark, data_dir, "giveaways"))
    )
    features = ["serial_scaled" if name == task.key else name for name in task.features]
    feature_df = task.rows.withColumn("serial_scaled", F.col(task.key))
    scaled = StandardScaler(features).fit(feature_df).transform(feature_df)
    return scaled.select(task.key, *features, task.label, SPLIT_COL)
