"""ML task definitions for the giveaway tables, and the models compared on them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabforge.models.boosting import AdaBoost, GradientBoosting
from tabforge.models.ensembles import EnsembleLearner
from tabforge.models.forest import RandomForest
from tabforge.models.linear import Lasso, LeastSquares, LinearModel, Ridge
from tabforge.models.tasks import Task
from tabforge.operators.relational import columns_of_type
from tabforge.plans import catalogue
from tabforge.runtime import create_small_df, temporary_table
from tabforge.sources.tables import read_table

RATING_FEATURES = [
    "game_id",
    "days_available",
    "popularity_score",
    "start_year",
    "start_month",
    "genre_encoded",
    "is_holiday",
    "repeat_game",
]
PRICE_CATEGORIES = ["AAA", "Free", "Premium"]
PROFILE_FEATURES = ["start_year", "start_month", "name_length", "category_code"]

# Maps each ensemble, in order of preference, to its column prefix in wide tables.
ENSEMBLE_PREFIXES = {
    "random_forest": "rf",
    "adaboost": "ada",
    "gradient_boosting": "gb",
}
# Maps each rating model to its prediction column.
RATING_PREDICTIONS = {
    name: f"predicted_{name}" for name in ("linear", "ridge", "lasso")
}


def rating_task(ratings: DataFrame) -> Task:
    """Build the regression task that predicts a game's ``user_rating``."""
    return Task.regression(ratings, "game_id", RATING_FEATURES, "user_rating")


def price_task(ratings: DataFrame) -> Task:
    """Build the classification task that predicts a game's ``price_category``."""
    return Task.classification(
        ratings, "game_id", RATING_FEATURES, "price_category", PRICE_CATEGORIES
    )


def budget_task(spark: SparkSession, data_dir: str) -> Task:
    """Build the classification task that predicts ``is_aaa`` from a game's profile."""
    profiles = read_table(spark, data_dir, "game_profiles")
    return Task.classification(profiles, "profile_id", PROFILE_FEATURES, "is_aaa")


def duration_task(spark: SparkSession, data_dir: str) -> Task:
    """Build the regression task that predicts offer duration in days from a game's profile."""
    profiles = read_table(spark, data_dir, "game_profiles")
    return Task.regression(profiles, "profile_id", PROFILE_FEATURES, "duration_days")


def popularity_task(df: DataFrame) -> Task:
    """Build the task that predicts genre popularity from a listing's dates and title.

    Accepts raw listings or a prepared table of numeric features and ``is_popular``. The task's
    data is materialized because training makes many passes over it.
    """
    if "is_popular" in df.columns:
        return impute_and_split(df).stored()
    with temporary_table(catalogue.build_popularity_table(df)) as features_df:
        return impute_and_split(features_df).stored()


def impute_and_split(df: DataFrame) -> Task:
    """Impute the numeric features and build the ``is_popular`` task as a projection of ``df``."""
    features = columns_of_type(df, "numeric", exclude=["is_popular"])
    imputed = catalogue.fit_popularity_imputer(df, features).transform(df)
    return Task.classification(imputed, catalogue.KEY, features, "is_popular")


def fit_rating_models(task: Task) -> dict[str, LinearModel]:
    """Fit OLS, ridge and lasso regression in a single pass over the training set."""
    learners = [
        learner_cls(task.features, task.label)
        for learner_cls in (LeastSquares, Ridge, Lasso)
    ]
    moments = learners[0].moments(task.train)
    return {
        name: learner.solve(moments)
        for name, learner in zip(RATING_PREDICTIONS, learners)
    }


def rating_coefficients(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per feature, with a ``<model>_coefficient`` column per model."""
    schema = ", ".join(
        ["feature string", *[f"{name}_coefficient double" for name in models]]
    )
    return create_small_df(
        spark, zip(RATING_FEATURES, *[m.weights for m in models.values()]), schema
    )


def ensemble_learners(task: Task, **overrides: Mapping) -> dict[str, EnsembleLearner]:
    """Build the three ensemble learners, with hyperparameter overrides keyed by ensemble name."""
    learner_specs = [
        (RandomForest, {"key": task.key}),
        (AdaBoost, {}),
        (GradientBoosting, {}),
    ]
    return {
        name: learner_cls(
            task.features, task.label, **required_kwargs, **overrides.get(name, {})
        )
        for name, (learner_cls, required_kwargs) in zip(
            ENSEMBLE_PREFIXES, learner_specs
        )
    }
