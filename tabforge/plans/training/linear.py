"""Linear and logistic regression for ratings, price categories and AAA classification."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.metrics.comparison import rank_features
from tabforge.models.base import PREDICTED_LABEL, PREDICTION, PROBABILITY
from tabforge.models.linear import Lasso, LeastSquares, LinearLearner, Ridge
from tabforge.models.logistic import PROBABILITIES, BinaryLogistic, MultinomialLogistic
from tabforge.operators.relational import drop_missing, is_complete
from tabforge.operators.scaling import StandardScaler
from tabforge.plans import tasks
from tabforge.plans.tasks import PRICE_CATEGORIES, RATING_FEATURES
from tabforge.sources.outputs import JobOutput
from tabforge.sources.tables import read_table
from tabforge.stages import load_model


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set ratings with ordinary least squares."""
    return _predict_ratings(spark, data_dir, LeastSquares)


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set ratings with ridge (L2-regularised) regression."""
    return _predict_ratings(spark, data_dir, Ridge)


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set ratings with lasso (L1-regularised) regression, dropping weak features."""
    return _predict_ratings(spark, data_dir, Lasso)


def coefficient_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the three rating models' ``coefficients`` for each standardised feature."""
    task = tasks.rating_task(read_table(spark, data_dir, "game_ratings")).standardised()
    models = tasks.fit_rating_models(task)
    coefficients = tasks.rating_coefficients(spark, models)
    JobOutput.of(spark, "coefficient_table", output_dir).csv(
        "coefficients", coefficients
    )
    return coefficients


def logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities and predicted price category for each test set game."""
    task = tasks.price_task(read_table(spark, data_dir, "game_ratings")).standardised()
    model = MultinomialLogistic(task.features, task.label, PRICE_CATEGORIES).fit(
        task.train
    )
    return model.transform(task.test).select(
        task.key,
        task.label,
        *[
            F.col(PROBABILITIES)[i].alias(f"p_{c.lower()}")
            for i, c in enumerate(PRICE_CATEGORIES)
        ],
        F.col(PREDICTED_LABEL).alias("predicted_category"),
    )


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price category model's top ten features by mean absolute coefficient."""
    task = tasks.price_task(read_table(spark, data_dir, "game_ratings")).standardised()
    model = MultinomialLogistic(task.features, task.label, PRICE_CATEGORIES).fit(
        task.train
    )
    return rank_features(model.importances(spark, RATING_FEATURES), top=10)


def logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test profile's AAA probability with the logistic regression baseline."""
    task = tasks.budget_task(spark, data_dir).standardised()
    model = BinaryLogistic(task.features, task.label).fit(task.train)
    return model.transform(task.test).select(
        task.key, task.label, PROBABILITY, PREDICTED_LABEL
    )


def score_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a ``rating`` model, then write its ``predictions`` for every game."""
    output = JobOutput.of(spark, "score_saved_model", output_dir)
    games = read_table(spark, data_dir, "game_ratings")
    model_path = output.model("rating", fit_rating_model(games))
    is_training = is_complete(games, [*RATING_FEATURES, "user_rating"]).alias(
        "used_in_training"
    )
    scored = score_ratings(games, model_path)
    return output.parquet(
        "predictions", scored.select("game_id", "predicted_rating", is_training)
    )


def fit_rating_model(games: DataFrame) -> PipelineModel:
    """Fit a scaler and ridge pipeline on all games with no missing features or rating."""
    scaled_cols = [f"{name}_scaled" for name in RATING_FEATURES]
    pipeline = Pipeline(
        stages=[
            StandardScaler(RATING_FEATURES, suffix="_scaled"),
            Ridge(scaled_cols, "user_rating"),
        ]
    )
    return pipeline.fit(drop_missing(games, [*RATING_FEATURES, "user_rating"]))


def score_ratings(games: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_rating`` using a saved model. The input does not need a label column."""
    model = load_model(games.sparkSession, model_path)
    return model.transform(games).withColumnRenamed(PREDICTION, "predicted_rating")


def _predict_ratings(
    spark: SparkSession, data_dir: str, learner_cls: type[LinearLearner]
) -> DataFrame:
    task = tasks.rating_task(read_table(spark, data_dir, "game_ratings")).standardised()
    model = learner_cls(task.features, task.label).fit(task.train)
    return task.test.select(
        task.key, task.label, model.score().alias("predicted_rating")
    )
