"""Shared feature and label definitions for the giveaway catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions import text
from tabforge.functions.dates import date_parts, duration_days, parse_date, period_codes
from tabforge.functions.numeric import interaction
from tabforge.operators.encoding import LabelEncoder
from tabforge.operators.imputation import ConstantImputer
from tabforge.operators.quantiles import medians
from tabforge.operators.relational import drop_missing

KEY = "serial_no"
# Name of the second copy of the serial number in the prepared files.
SCALED_KEY = "serial_scaled"
UNKNOWN_GENRE = "Unknown"

# Genre keywords that each get an indicator column.
GENRE_KEYWORDS = (
    "rpg",
    "horror",
    "action",
    "strategy",
    "puzzle",
    "adventure",
    "simulator",
)
# Genre keywords by popularity tier; tier 1 is the most popular.
GENRE_TIERS = {
    1: ("action", "rpg", "shooter", "fps", "adventure"),
    2: ("puzzle", "sim", "strategy", "horror"),
}
# Genre keywords that identify a big-budget game.
BIG_BUDGET_KEYWORDS = ("aaa", "open-world")
# An offer in one of these genres is labelled popular if it lasts longer than LONG_OFFER_DAYS.
LONG_OFFER_KEYWORDS = ("action", "rpg", "adventure")
LONG_OFFER_DAYS = 7

GENRE_FLAGS = [f"genre_{keyword}" for keyword in GENRE_KEYWORDS]
# Derived numeric features that may be null.
NUMERIC_FEATURES = [
    "duration",
    "start_year",
    "start_month",
    "start_weekday",
    "name_length",
]
TREE_FEATURES = [
    KEY,
    "start_year",
    "start_month",
    "start_day",
    "start_weekday",
    "genre_code",
    "name_length",
]
POPULARITY_FEATURES = [
    "duration_days",
    "start_month",
    "start_weekday",
    "start_year",
    "name_length",
    "has_digit",
    KEY,
]


def with_features(listings: DataFrame) -> DataFrame:
    """Add the date and title features whose source columns exist; unknown values are null."""
    prefixes = [
        prefix for prefix in ("start", "end") if f"{prefix}_text" in listings.columns
    ]
    features = date_parts("start_date", "start_") if "start" in prefixes else {}
    if len(prefixes) == 2:
        features["duration_days"] = duration_days("start_date", "end_date")
    if "game" in listings.columns:
        features |= {
            "name_length": text.text_length("game"),
            "has_digit": text.has_digit("game"),
        }
    dates = {f"{prefix}_date": parse_date(f"{prefix}_text") for prefix in prefixes}
    return listings.withColumns(dates).withColumns(features)


def with_numeric_features(listings: DataFrame) -> DataFrame:
    """Add the columns listed in ``NUMERIC_FEATURES``."""
    return with_features(listings).withColumn("duration", F.col("duration_days"))


def period_features(available_columns: Sequence[str]) -> dict[str, Column]:
    """Return the period codes and interaction term derivable from the available columns."""
    features = {}
    if {"start_year", "start_month"} <= set(available_columns):
        features |= period_codes("start_year", "start_month")
    if {"start_year", "name_length"} <= set(available_columns):
        features["year_name_interaction"] = interaction("start_year", "name_length")
    return features


def genre_flags() -> dict[str, Column]:
    """Return the column expressions for ``GENRE_FLAGS``."""
    return text.keyword_flags("genre", GENRE_KEYWORDS, "genre_")


def is_popular() -> Column:
    """Return a binary label that is 1 for a tier 1 genre."""
    return text.any_keyword_flag("genre", GENRE_TIERS[1]).alias("is_popular")


def is_aaa() -> Column:
    """Return a binary label that is 1 for a big-budget game."""
    return text.any_keyword_flag("genre", BIG_BUDGET_KEYWORDS).alias("is_aaa")


def is_popular_genre() -> Column:
    """Return a label that is 1 for a long offer in a popular genre. Requires ``duration_days``."""
    label = text.rule_label(
        "genre", LONG_OFFER_KEYWORDS, "duration_days", LONG_OFFER_DAYS
    )
    return label.alias("is_popular_genre")


def build_tree_table(listings: DataFrame) -> DataFrame:
    """Return ``TREE_FEATURES``, ``duration_days`` and ``is_aaa`` for listings with a duration.

    The genre encoder is fitted on all listings so that codes do not depend on date validity.
    """
    imputed = ConstantImputer({"genre": UNKNOWN_GENRE}).transform(listings)
    encoder = LabelEncoder("genre", "genre_code").fit(imputed)
    valid_listings = drop_missing(with_features(imputed), ["duration_days"])
    encoded = encoder.transform(
        ConstantImputer({"name_length": 0}).transform(valid_listings)
    )
    return encoded.select(*TREE_FEATURES, "duration_days", is_aaa())


def build_popularity_table(listings: DataFrame) -> DataFrame:
    """Return the available ``POPULARITY_FEATURES``, without imputation, and ``is_popular``."""
    feature_df = with_features(listings)
    return feature_df.select(
        *[f for f in POPULARITY_FEATURES if f in feature_df.columns], is_popular()
    )


def fit_popularity_imputer(df: DataFrame, features: Sequence[str]) -> ConstantImputer:
    """Fit an imputer that fills missing durations with the median and other features with 0."""
    median_values = medians(df, [name for name in features if name == "duration_days"])
    return ConstantImputer({name: median_values.get(name) or 0 for name in features})
